"""Whole documents in few sequences: every id once, no overlap, and no worse than best fit."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from earmark.llm.best_fit import pack_whole
from earmark.llm.bin_search import best_fit, local_search
from earmark.llm.word_tokens import WordCache, word_tokenizer

SCHEMA = "doc_id long, text string, length long, part string, number double"


def made_up_texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghiklmnoprstuéßÅ", k=rng.randint(1, 9))) + rng.choice(["", "", ".", ",", "!?"]) for _ in range(400)]
    texts = [(i, " ".join(rng.choices(words, k=rng.randint(1, 120)))) for i in range(150)]
    odd = [None, "", " ", "\n\n", "it's 12\t3", "ΣΑΣ İi ǅ", "a<|endoftext|>b", "한글 éé", "..........", " ".join(words * 3), "x" * 3000]
    return texts + [(150 + i, t) for i, t in enumerate(odd)] + [(3, texts[3][1]), (None, "no id")]


@pytest.mark.parametrize("window", [64, 500])
def test_every_id_has_one_place(spark, window):
    texts = made_up_texts()
    tokenizer = Tokenizer.from_file(word_tokenizer())
    docs = spark.createDataFrame([(i, t, 1, "p", 0.5) for i, t in texts], SCHEMA).repartition(4)
    rows = pack_whole(docs, word_tokenizer(), 0, window).collect()
    expected = Counter()
    for doc, text in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), window)):
            cut = ids[start : start + window]
            expected[doc, piece, start, len(cut), zlib.crc32(np.array(cut, "<u4").tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == expected
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for held in sequences.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= window
    assert len(sequences) <= best_fit(Counter(r.length for r in rows), window).total()


def test_empty_table_has_no_pieces(spark):
    assert pack_whole(spark.createDataFrame([], SCHEMA), word_tokenizer()).count() == 0


def test_search_empties_bins_and_loses_nothing():
    rng = random.Random(1)
    lengths = Counter(rng.randint(60, 140) for _ in range(5000))
    start = best_fit(lengths, 400)
    found = local_search(start, 400, 300)
    held = Counter()
    for kind, n in found.items():
        assert sum(kind) <= 400
        for length in kind:
            held[length] += n
    assert held == lengths
    assert found.total() < start.total()


def test_cached_words_have_the_tokenizers_ids():
    cache, tokenizer = WordCache(word_tokenizer(), most_bytes=2000), Tokenizer.from_file(word_tokenizer())
    for _, text in made_up_texts():
        assert np.frombuffer(cache.encode(text or ""), "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids
