"""Corpus operators on small made-up texts, odd rows included, against plain Python versions."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from earmark.llm import (
    decontamination,
    exact_dedup,
    language_mixture,
    license_rules,
    licenses,
    packing,
    repeated_passages,
    secrets,
    shingle_join,
    token_files,
    toxicity,
)
from earmark.llm.tokens import default_tokenizer, piece_cache

# Extra columns whose names also occur inside the operators.
SCHEMA = "doc_id long, text string, lang string, source string, n long, part string, _copy string, _dropped string, score double"


def made_up_texts() -> dict[int, str | None]:
    """Random words, copies, near copies, shared passages, and empty, null, very short and very long texts."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(2, 9))) for _ in range(900)]
    texts: dict[int, str | None] = {i: " ".join(rng.choices(words, k=rng.randint(1, 300))) for i in range(60)}
    shared = " ".join(rng.choices(words, k=90))
    for i in range(60, 75):
        texts[i] = f"{' '.join(rng.choices(words, k=20))} {shared}\n{' '.join(rng.choices(words, k=i))}"
    base = rng.choices(words, k=200)
    for i in range(75, 95):
        near = list(base)
        near[rng.randrange(200)] = "changed"
        texts[i] = " ".join(near)
    texts |= {95: None, 96: "", 97: "é", 98: texts[3], 99: texts[3], 100: "a  b \n\n c", 101: "!?", 102: " ".join(words * 20), 103: "x", 104: "ünï çødé " * 80}
    return texts


TEXTS = made_up_texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 3 else None, ["a", "b", None][i % 3], 1, "p", "c", "d", 0.5) for i, t in TEXTS.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def ids():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in TEXTS.items()}


def crc(values: list[int]) -> int:
    return zlib.crc32(np.array(values, "<u4").tobytes())


def test_exact_copies(docs, none):
    rows = {r.doc_id: r for r in exact_dedup.mark_copies(docs).collect()}
    for i, text in TEXTS.items():
        same = [j for j, t in TEXTS.items() if (t or "") == (text or "")]
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        assert (rows[i].keep_id, rows[i].group_size, rows[i].kept, rows[i].text_sha256) == (max(same), len(same), i == max(same), digest)
    assert exact_dedup.drop_copies(docs).columns == docs.columns
    assert exact_dedup.mark_copies(none).count() == 0


def test_token_files_give_back_every_document(spark, docs, none, ids, tmp_path):
    token_files.write_token_files(docs, str(tmp_path / "ids"), default_tokenizer())
    start = 0
    for row in token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("doc_id").collect():
        own = [*ids[row.doc_id], 0]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(own), crc(own))
        start += len(own)
    token_files.write_token_files(none, str(tmp_path / "none"), default_tokenizer())
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("text", ["a <|endoftext|> b", "a  <|endoftext|>b", "<|endoftext|>", "a.\n<|endoftext|>\n b c"])
def test_names_of_special_tokens_get_their_own_id(text):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    coded = np.frombuffer(piece_cache(default_tokenizer()).encode(text), "<u4").tolist()
    assert coded == tokenizer.encode(text, add_special_tokens=False).ids and 50256 in coded


@pytest.mark.parametrize("values", [[0], [3, 3, 9, 1000], sorted(random.Random(1).choices(range(10**6), k=2000))])
def test_elias_fano_selects_every_value(values):
    coded = token_files.EliasFano.of(np.array(values))
    assert coded.values().tolist() == values == [coded.select(i) for i in range(len(values))]


def test_packing_places_each_token_once(docs, none, ids):
    rows = packing.pack(docs, default_tokenizer()).orderBy("sequence_id", "offset").collect()
    ends: dict[int, int] = {}
    covered: dict[int, list] = {}
    for r in rows:
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
        assert r.ids_crc32 == crc([*ids[r.doc_id], 1][r.start : r.start + r.length])
        covered.setdefault(r.doc_id, []).append((r.start, r.length))
    assert set(list(ends.values())[:-1]) <= {2048}
    for i, parts in covered.items():
        assert sum(n for _, n in parts) == len(ids[i]) + 1 and len({s for s, _ in parts}) == len(parts)
    assert len(covered) == len(TEXTS)
    assert packing.pack(none, default_tokenizer()).count() == 0


def test_every_round_of_packing_mixes_the_queues():
    robin = packing.RoundRobin((512 * 300, 512 * 100, 100))
    served = [place // 2048 for _, _, place in robin.spans(1, 0, 512 * 100)]
    assert served == list(range(100))


def test_repeated_passages_to_the_byte(docs, none):
    data = {i: (t or "").encode() for i, t in TEXTS.items()}
    seen: dict[bytes, int] = {}
    for b in data.values():
        for k in range(len(b) - 399):
            seen[b[k : k + 400]] = seen.get(b[k : k + 400], 0) + 1
    for r in repeated_passages.find_repeats(docs).collect():
        b, gone = data[r.doc_id], bytearray(len(data[r.doc_id]))
        for k in range(len(b) - 399):
            if seen[b[k : k + 400]] > 1:
                gone[k : k + 400] = b"\1" * 400
        rest = bytes(x for x, g in zip(b, gone) if not g)
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(b), sum(gone), len(re.findall(b"\1+", gone)))
        assert r.kept_sha256 == hashlib.sha256(rest).hexdigest()
    assert repeated_passages.find_repeats(none).count() == 0


def test_a_repeated_or_missing_id_removes_no_unique_text(spark):
    rng = random.Random(9)
    copied, unique, shared = ("".join(rng.choices("abcdefgh ", k=600)) for _ in range(3))
    rows = [(1, copied), (1, unique), (2, copied), (None, shared), (None, shared), (3, "x" + shared)]
    found = repeated_passages.find_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in found) == [(0, 600, 600), (0, 600, 600), (1, 600, 0), (1, 600, 600), (2, 600, 600), (3, 601, 600)]


def test_a_column_named_like_the_row_key_keeps_its_values(spark):
    rows = [(1, "same", 7), (2, "same", 8), (3, "other", 9)]
    kept = exact_dedup.drop_copies(spark.createDataFrame(rows, "doc_id long, text string, _row_key long"))
    assert sorted(map(tuple, kept.collect())) == [(2, "same", 8), (3, "other", 9)]


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80), (1, 50)])
def test_near_copies_by_brute_force(docs, none, words, percent):
    sets = {}
    for i, t in TEXTS.items():
        w = (t or "").lower().split(" ") if i != 100 and t else re.findall(r"\S+", t or "")
        w = [x for x in re.split(r"[ \t-\r]+", " ".join(w)) if x]
        sets[i] = {tuple(w[k : k + words]) for k in range(len(w) - words + 1)} or ({tuple(w)} if w else set())
    label = {i: i for i in sets}
    links = dict.fromkeys(sets, 0)
    for _ in sets:
        before = dict(label)
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if a != b and common and 100 * common >= percent * len(sets[a] | sets[b]):
                    label[a] = min(label[a], label[b])
                    links[a] += before == {i: i for i in sets}
        if before == label:
            break
    rows = {r.doc_id: r for r in shingle_join.link_documents(docs, words, percent).collect()}
    assert {i: (r.n_shingles, r.component_id) for i, r in rows.items()} == {i: (len(sets[i]), label[i]) for i in sets}
    assert shingle_join.link_documents(none, words, percent).count() == 0


def test_large_families_keep_only_documents_that_may_link(spark, docs, monkeypatch, tmp_path):
    quoted = " ".join(TEXTS[102].split()[:90])
    texts = [f"{quoted} {' '.join(f'own{i}x{k}' for k in range(70))}" for i in range(shingle_join.LEAF_DOCS + 1)]
    texts.append(f"{texts[5]} end")
    plain = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    members = plain.select(F.col("doc_id").alias("_member"), F.lit(0).cast("long").alias("family"))
    small = spark.createDataFrame([(900, 7), (901, 7)], members.schema)
    kept = shingle_join.split_families(plain, members.union(small), 5, 80, str(tmp_path)).collect()
    assert sorted((r._member, r.family) for r in kept) == [(5, 5), (len(texts) - 1, 5), (900, 7), (901, 7)]

    whole = sorted(shingle_join.link_documents(docs).collect())
    monkeypatch.setattr(shingle_join, "LEAF_DOCS", 3)  # every family is split
    assert sorted(shingle_join.link_documents(docs).collect()) == whole


def test_filter_before_the_join_keeps_every_member(spark):
    docs = spark.range(20_000).withColumnRenamed("id", "doc_id")
    members = docs.where("doc_id % 40 = 0")
    kept = {r.doc_id for r in shingle_join._likely(docs, members).collect()}
    assert kept >= set(range(0, 20_000, 40)) and len(kept) < 600
    assert shingle_join._likely(docs, members.limit(0)).count() == 0


def test_benchmark_passages_are_found(spark, docs, none):
    passage = " ".join(TEXTS[102].split()[40:80])
    changed = passage.split()
    changed[7] = changed[21] = "other"
    held = spark.createDataFrame([(1, f"one two {passage} three"), (2, " ".join(changed)), (3, "clean text of other words"), (4, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, passage), (8, None), (9, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(held, benchmark).collect()} == {(1, 7), (2, 7)}
    assert decontamination.find_leaks(none, benchmark).count() == 0
    assert {r.doc_id for r in decontamination.drop_leaks(held, benchmark).collect()} == {3, 4}


def test_only_terms_of_passages_are_collected(spark, monkeypatch):
    passages = spark.createDataFrame([(7, " ".join(TEXTS[102].split()[40:80]))], "item_id long, text string")
    docs = spark.createDataFrame([(1, TEXTS[102])], "doc_id long, text string")
    sizes, frames = [], type(docs)

    def watched(collect):
        def counted(frame):
            rows = collect(frame)
            values = rows.to_numpy().ravel() if hasattr(rows, "to_numpy") else [value for row in rows for value in row]
            sizes.extend(len(value) for value in values if isinstance(value, (bytes, bytearray)))
            return rows

        return counted

    monkeypatch.setattr(frames, "collect", watched(frames.collect))
    monkeypatch.setattr(frames, "toPandas", watched(frames.toPandas))
    index = decontamination.build_index(docs, passages)
    assert sum(sizes) <= 3 * 39 * 4 * decontamination.RANK  # three rounds, 39 pairs of words
    assert index.similar(index.vectors)[0, 0] >= 1


@pytest.mark.parametrize("replaced", [8, 12, 16])
def test_paraphrases_with_scattered_changes_are_found(spark, replaced):
    words = TEXTS[102].split()[100:140]
    words[35] += "."  # the last four words are the answer
    changed = list(words)
    for k in range(replaced):
        changed[k * 35 // replaced] = f"other{k}"
    around = " ".join(TEXTS[102].split()[300:360])
    held = spark.createDataFrame([(i, f"{' '.join(['before'] * i)} {' '.join(changed)} {around}") for i in range(0, 64, 9)], "doc_id long, text string")
    held = held.union(spark.createDataFrame([(100, around)], held.schema))
    benchmark = spark.createDataFrame([(7, " ".join(words)), (8, "two words")], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.find_leaks(held, benchmark).collect()}
    assert sorted(found) == list(range(0, 64, 9))
    assert {round(40 * r.coverage) for r in found.values()} == {40 - replaced}


def test_filters_decide_on_repeated_rows_and_rows_without_an_id(spark):
    long, other, bad = TEXTS[75], TEXTS[102][:900], "awful words. " * 3
    rows = [(1, long), (1, long), (None, long), (2, other), (2, other), (None, bad), (None, bad), (3, bad), (3, other + " more"), (None, "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = lambda frame: sorted(((r.doc_id, r.text) for r in frame.collect()), key=str)
    assert left(exact_dedup.drop_copies(docs)) == sorted([(1, long), (2, other), (3, bad), (3, other + " more"), (None, "alone")], key=str)
    assert left(shingle_join.drop_near_copies(docs)) == sorted([(1, long), (2, other), (3, bad), (None, "alone")], key=str)
    clean = sorted([r for r in rows if r[1] != bad], key=str)
    benchmark = spark.createDataFrame([(7, bad)], "item_id long, text string")
    assert left(decontamination.drop_leaks(docs, benchmark)) == clean
    labelled = spark.createDataFrame([(i, bad if i % 2 else "plain words only.", i % 2) for i in range(40)], "doc_id long, text string, toxic int")
    assert left(toxicity.drop_toxic(docs, toxicity.fit(labelled.select("doc_id", "toxic"), labelled))) == clean


def test_license_phrases_and_rules(spark, docs):
    assert len(license_rules.rules()) > 200
    texts = {1: "Licensed under the Apache License, Version 2.0. CC BY-SA 4.0; All rights\nreserved", 2: None, 3: "", 4: "_cc by"}
    rows = {r.doc_id: r for r in licenses.scan(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert (rows[1].n_base, rows[1].first_word, rows[1].last_word, rows[1].base_labels) == (2, 8, 13, "cc-by,reserved")
    assert {"apache-2.0", "cc-by-sa-4.0"} <= set(rows[1].labels.split(",")) and "apache" not in rows[1].labels.split(",")
    assert (rows[2].n_words, rows[3].labels, rows[4].n_base) == (0, "", 1)
    assert licenses.scan(docs).count() == len(TEXTS)


def test_secrets_by_pattern_and_by_field(spark, docs):
    # Invented credentials, made up for this test.
    rng = random.Random(3)
    secret = lambda: "".join(rng.choices("0123456789abcdef", k=24))
    rows = [(i, f"some words here\nlong é text password = {secret()} and more words") for i in range(60)]
    rows += [(100, f"the pass-phrase password {secret()} and more"), (101, None), (102, "plain words only"), (103, "AKIA" + "Q" * 11), (104, "token: short")]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in secrets.find_secrets(texts, secrets.fit(texts)).collect()}
    assert all(found[i].n_assign == 1 and found[i].spans.startswith("assign:28:") for i in range(60))
    assert found[100].spans.startswith("tagged:25:49")
    assert [found[i].n_assign + found[i].n_access + found[i].n_hex for i in (101, 102, 103, 104)] == [0] * 4
    assert secrets.fit(docs) is None


def test_language_and_toxicity_on_held_out_documents(spark, sf001, none):
    documents, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    languages = language_mixture.document_languages(spark, sf001).where("held_out").join(documents.select("doc_id", "lang"), "doc_id")
    assert languages.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    toxic = toxicity.toxic_documents(spark, sf001).where("held_out").join(labels, "doc_id")
    right, clean = toxic.select(F.avg((F.col("toxic") == F.col("predicted")).cast("int")), F.avg(1 - F.col("toxic"))).first()
    assert right > clean  # better than calling every document clean, even with some 300 labels
    assert language_mixture.identify(none, language_mixture.fit(none)).count() == 0
    odd = spark.createDataFrame([(1, None), (2, "?! 12"), (3, "日本")], "doc_id long, text string")
    named = {r.doc_id: r.lang_pred for r in language_mixture.identify(odd, language_mixture.fit(documents)).collect()}
    assert named[1] == named[2] == "und" and named[3] != "und"


def test_pipeline_keeps_columns_and_packs_what_is_left(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    kept = corpus_pipeline.without_copies(spark, docs, sf001)
    assert kept.columns == docs.columns
    packed = corpus_pipeline.run(spark, sf001)
    assert 0 < packed.select("doc_id").distinct().count() < kept.count()
