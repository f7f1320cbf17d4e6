"""The divergence of sources equals a plain version in whole numbers, odd rows included."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from earmark.llm.source_divergence import SHARES, source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, n long, value double"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows: list[tuple[str, str, str]], top: int) -> set[tuple]:
    documents, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        terms = TERM.findall(text.translate(LOWER))
        documents[lang].update(set(terms))
        counts[lang, source].update(terms)
        groups[lang].add(source)
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= 3]

        def shares(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + SHARES * (count[t] + 1) // total for t in kept}

        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        of = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = [(sum((p - of[o][t]) ** 2 // of[o][t] for t, p in of[s].items()), o) for o in sources if o != s]
            terms = [((of[s][t] - q) ** 2 // q, t) for t, q in whole.items() if counts[lang, s][t] and of[s][t] > q]
            for part, found, most in (("pair", pairs, len(pairs)), ("term", terms, top)):
                ordered = sorted(found, key=lambda f: (-f[0], f[1].encode()))[:most]
                out |= {(lang, s, part, item, value, rank) for rank, (value, item) in enumerate(ordered, 1)}
    return out


def made_up_rows() -> list[tuple[str | None, str | None, str | None]]:
    rng = random.Random(11)
    words = ["".join(rng.choices("abçdÉßñ", k=rng.randint(1, 3))) for _ in range(150)]
    rows = [
        (rng.choice([" ", "-", "\n"]).join(rng.choices(words, weights=range(1, 151), k=rng.randint(0, 60))), rng.choice(["xx", "yy", None]), rng.choice("abcde"))
        for _ in range(160)
    ]
    odd = [(None, "xx", "silent"), ("", "xx", None), ("one two", "rare", "a"), ("three", "rare", "b"), ("Ab AB ab 12ab3", "xx", "a"), ("\U0001F3B5 ｱ \U0001F3B5", "yy", "a")]
    return rows + odd * 3 + rows[:5]


def test_equals_plain_version(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, lang, s, "x", 1, 0.5) for i, (t, lang, s) in enumerate(rows)], SCHEMA).repartition(5)
    expected = plain([tuple(v or "" for v in r) for r in rows], 12)
    assert {tuple(r) for r in source_divergence(docs, top=12).collect()} == expected
    assert any(r[0] == "rare" for r in expected)


def test_empty_table_has_no_rows(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
