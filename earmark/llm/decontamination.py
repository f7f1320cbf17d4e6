"""Benchmark decontamination by latent semantic retrieval.

Terms are pairs of neighbouring words. A randomised singular value decomposition of
the benchmark passages' TF-IDF matrix gives every term a short latent vector. Windows
of every document are summed up in that space and compared with all passages.

A word changed here and there breaks most pairs of neighbours. Windows are therefore
also searched for each passage's rarest words: so many of them that a window without
a few can't hold enough of the passage. No window that could count is passed over.

Pairs found in either way are settled on the words themselves: by the longest common
subsequence with the passage, and for paraphrases by whether its answer is there.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.llm.rows import row_key, without
from earmark.llm.texts import ALPHANUMERIC, LOWER_VALUES, mix, running_sums, span_keys, text_chunks, word_spans

TERM_BITS = 15
RANK = 64
STRIDE = 32
# Benchmarks are searched in blocks of so many passages, which bounds what each task holds.
BLOCK_PASSAGES = 5_000
SIMILARITY = 0.5
COPIED = 0.8
PARAPHRASED = 0.6
# A window is looked at if it holds so many of a passage's rare words; more of them must then count as rare.
RARE_WORDS = 4
# Products with the subspace are added up in slices of so many terms.
SLICE_TERMS = 1_024
_SEEN_BITS = 22
_ENDS_SENTENCE = np.isin(np.arange(256), np.frombuffer(b".!?\n", np.uint8))


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts, ends, doc = word_spans(data, offsets, ALPHANUMERIC)
    return span_keys(running_sums(LOWER_VALUES[data]), starts, ends), doc, starts


def _terms(words: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of neighbouring words, and the place of the first of each pair."""
    if len(words) < 2:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    at = np.flatnonzero(doc[1:] == doc[:-1])
    return mix(mix(words[at]) + words[at + 1]), at


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence of two word sequences, one machine word of ``a`` at a time."""
    places: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for word in b.tolist():
        if match := places.get(word):
            hit = row & match
            row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


@dataclass(frozen=True)
class Passage:
    item_id: int
    words: np.ndarray
    answer: np.ndarray


@dataclass(frozen=True)
class RareWords:
    """The rarest words of each passage: sorted words, and the passages that each leads to."""

    words: np.ndarray
    begin: np.ndarray
    passages: np.ndarray
    needed: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, passages: list[Passage], frequency: np.ndarray) -> RareWords:
        """Choose so many words that ``needed`` of them are left in any copy that counts."""
        chosen, needed = [], []
        for passage in passages:
            words, times = np.unique(passage.words, return_counts=True)
            order = np.argsort(frequency[_hashed(words)], kind="stable")
            least = math.ceil(PARAPHRASED * len(passage.words) - 1e-9)
            needed.append(min(RARE_WORDS, least))
            enough = np.searchsorted(np.cumsum(times[order]), len(passage.words) - least + needed[-1])
            chosen.append(words[order[: enough + 1]])
        words, owner = np.concatenate(chosen), np.repeat(np.arange(len(passages)), [len(c) for c in chosen])
        order = np.argsort(words, kind="stable")
        words, begin = np.unique(words[order], return_index=True)
        return cls(words, np.append(begin, len(order)), owner[order], np.array(needed), np.array([len(p.words) for p in passages]))

    def windows(self, words: np.ndarray, doc: np.ndarray, first: np.ndarray, strides: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All windows, by their first stride, that with their surroundings hold enough rare words of a passage, and the passage."""
        word = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        at = np.flatnonzero(self.words[word] == words)
        passage, at = _spread(self.begin[word[at]], self.begin[word[at] + 1], at)
        passage = self.passages[passage]
        order = np.lexsort((at, passage))
        passage, at = passage[order], at[order]
        last = np.minimum(np.arange(len(at)) + self.needed[passage] - 1, len(at) - 1)
        size = self.sizes[passage]
        near = (passage[last] == passage) & (doc[at[last]] == doc[at]) & (at[last] - at < 2 * STRIDE + 2 * size)
        near &= last - np.arange(len(at)) == self.needed[passage] - 1
        passage, size, begin, end = passage[near], size[near], at[near], at[last[near]]
        row = doc[begin]
        low = np.maximum((end - first[row] - size) // STRIDE - 1, 0)
        high = np.minimum((begin - first[row] + size) // STRIDE, strides[row + 1] - strides[row] - 2)
        return _spread(strides[row] + low, strides[row] + high + 1, passage)


def _spread(begin: np.ndarray, end: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges [begin, end), each with its range's value."""
    n = np.maximum(end - begin, 0)
    return np.arange(n.sum()) + np.repeat(begin - np.cumsum(n) + n, n), np.repeat(values, n)


@dataclass(frozen=True)
class LatentIndex:
    """Passages, their latent vectors and rare words, and the latent vector of every hashed term."""

    passages: list[Passage]
    seen: np.ndarray
    terms: np.ndarray
    vectors: np.ndarray
    rare: RareWords

    def similar(self, windows: np.ndarray) -> np.ndarray:
        """How much of each passage each window holds: the cosine, scaled to the passage's length."""
        scale = np.maximum((self.vectors**2).sum(1), 1e-9)
        share = np.array([min(1.0, 1.5 * STRIDE / max(len(p.words), 1)) for p in self.passages])
        return windows @ (self.vectors / (scale * share)[:, None]).T.astype(np.float32)


def _read_passages(benchmark: DataFrame) -> list[Passage]:
    passages = []
    for row in benchmark.select("item_id", "text").dropDuplicates().collect():  # one block of passages
        data = np.frombuffer((row["text"] or "").encode(), np.uint8)
        words, _, starts = _words(data, np.array([0, len(data)]))
        stops = np.flatnonzero(_ENDS_SENTENCE[data])
        inner = stops[stops < starts[-1]] if len(words) else stops
        answer = words[starts > inner[-1]] if len(inner) else words
        passages.append(Passage(row["item_id"], words, answer))
    return [p for p in passages if len(p.words) > 1]


def _seen_table(passages: list[Passage]) -> np.ndarray:
    seen = np.zeros(1 << _SEEN_BITS, bool)
    for p in passages:
        seen[_terms(p.words, np.zeros(len(p.words), int))[0] >> np.uint64(64 - _SEEN_BITS)] = True
    return seen


def _hashed(keys: np.ndarray) -> np.ndarray:
    return (keys & np.uint64((1 << TERM_BITS) - 1)).astype(np.int64)


def _document_frequencies(docs: DataFrame, passages: list[Passage], seen: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """In how many of all documents each benchmark term occurs, how often each benchmark word does, and the number of documents."""
    known = np.unique(_hashed(np.concatenate([p.words for p in passages])))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows_seen = np.zeros(2 << TERM_BITS, np.int64), 0
        for rows, data, offsets in text_chunks(batches):
            words, doc, _ = _words(data, offsets)
            keys, at = _terms(words, doc)
            hit = seen[keys >> np.uint64(64 - _SEEN_BITS)]
            pairs = np.unique(doc[at[hit]] << TERM_BITS | _hashed(keys[hit]))
            total += np.bincount(pairs & (1 << TERM_BITS) - 1, minlength=len(total))
            total[known + (1 << TERM_BITS)] += np.bincount(_hashed(words), minlength=1 << TERM_BITS)[known]
            rows_seen += len(rows)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(found, -1), pa.int32()), pa.array(np.append(total[found], rows_seen))], ["term", "n"])

    counted = docs.select("text").mapInArrow(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    frequency = np.zeros((2 << TERM_BITS) + 1, np.int64)  # the last one, -1, counts documents
    frequency[counted["term"].to_numpy()] = counted["n"].to_numpy()
    return frequency[: 1 << TERM_BITS], frequency[1 << TERM_BITS : -1], int(frequency[-1])


def _decompose(spark: SparkSession, passages: list[Passage], weights: np.ndarray, rank: int, rounds: int = 3) -> np.ndarray:
    """Leading right singular vectors of the passages' TF-IDF matrix, by randomised subspace iteration.

    Tasks hold the matrix's rows and add up their products with the current subspace.
    Only terms that occur in passages travel, once each way in a round.
    """
    own = [np.unique(_hashed(_terms(p.words, np.zeros(len(p.words), int))[0])) for p in passages]
    used = np.unique(np.concatenate(own))
    rows = spark.createDataFrame([(np.searchsorted(used, terms).tolist(),) for terms in own], "terms array<long>").repartition(4)
    basis = np.linalg.qr(np.random.default_rng(7).standard_normal((1 << TERM_BITS, rank)).astype(np.float32))[0]
    for _ in range(rounds):
        parts = rows.mapInArrow(_products(basis[used], weights[used]), "slice int, part binary")
        total = 1e-6 * basis
        for piece in parts.groupBy("slice").applyInArrow(_added, "slice int, part binary").collect():  # one row of numbers per term
            at = used[piece["slice"] * SLICE_TERMS :][:SLICE_TERMS]
            total[at] += np.frombuffer(piece["part"], np.float32).reshape(len(at), rank)
        basis = np.linalg.qr(total)[0]
    return basis


def _products(basis: np.ndarray, weights: np.ndarray):
    """The product of some of the matrix's rows with the subspace and back, in slices of terms."""

    def part(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(basis)
        for batch in batches:
            for terms in batch.column("terms"):
                own = terms.values.to_numpy()
                values = weights[own] / np.linalg.norm(weights[own])
                total[own] += values[:, None] * (values @ basis[own])
        for number, first in enumerate(range(0, len(total), SLICE_TERMS)):
            piece = total[first : first + SLICE_TERMS].tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([piece], pa.binary())], ["slice", "part"])

    return part


def _added(pieces: pa.Table) -> pa.Table:
    """The sum of one slice's parts."""
    total = reduce(np.add, (np.frombuffer(piece.as_py(), np.float32) for piece in pieces.column("part")))
    return pa.table({"slice": pieces.column("slice")[:1], "part": pa.array([total.tobytes()], pa.binary())})


def build_index(docs: DataFrame, benchmark: DataFrame, rank: int = RANK) -> LatentIndex | None:
    """An index over one block of passages; passages of fewer than two words can't be searched for."""
    passages = _read_passages(benchmark)
    if not passages:
        return None
    seen = _seen_table(passages)
    frequency, word_frequency, n = _document_frequencies(docs, passages, seen)
    weights = (np.log((1 + n) / (1 + frequency)) + 0.1).astype(np.float32)
    terms = weights[:, None] * _decompose(docs.sparkSession, passages, weights, rank)
    vectors = np.array([terms[np.unique(_hashed(_terms(p.words, np.zeros(len(p.words), int))[0]))].sum(0) for p in passages])
    return LatentIndex(passages, seen, terms, vectors, RareWords.of(passages, word_frequency))


def _search(index: LatentIndex):
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches):
            words, doc, _ = _words(data, offsets)
            keys, at = _terms(words, doc)
            hit = index.seen[keys >> np.uint64(64 - _SEEN_BITS)]
            keys, at = keys[hit], at[hit]
            first = np.searchsorted(doc, np.arange(len(rows) + 1))
            strides = np.cumsum(np.append(0, np.diff(first) // STRIDE + 2))
            stride = strides[doc[at]] + (at - first[doc[at]]) // STRIDE
            best: dict[tuple[int, int], tuple[float, float, float, int]] = {}
            sums = np.zeros((strides[-1] + 1, index.terms.shape[1]), np.float32)
            pairs = [np.stack(index.rare.windows(words, doc, first, strides))]
            if len(at):
                used, begin = np.unique(stride, return_index=True)
                sums[used] = np.add.reduceat(index.terms[_hashed(keys)], begin)
                near = np.unique(np.concatenate([used, np.maximum(used - 1, 0)]))
                for part in range(0, len(near), 4096):
                    windows = near[part : part + 4096]
                    w, p = np.nonzero(index.similar(sums[windows] + sums[windows + 1]) >= SIMILARITY)
                    pairs.append(np.stack([windows[w], p]))
            previous = None
            for w, p in np.unique(np.concatenate(pairs, axis=1), axis=1).T.tolist():
                row = int(np.searchsorted(strides, w, "right")) - 1
                passage, start = index.passages[p], int(first[row] + (w - strides[row]) * STRIDE)
                a, b = max(first[row], start - len(passage.words)), min(first[row + 1], start + 2 * STRIDE + len(passage.words))
                coverage = common_subsequence(passage.words, words[a:b]) / len(passage.words)
                if coverage >= PARAPHRASED:
                    answer = common_subsequence(passage.answer, words[a:b]) / len(passage.answer)
                    if coverage >= COPIED or answer == 1:
                        if w != previous:
                            previous, similar = w, index.similar(sums[w : w + 1] + sums[w + 1 : w + 2])[0]
                        place = (coverage, answer, float(similar[p]), int(start - first[row]))
                        best[row, p] = max(best.get((row, p), place), place)
            ids = rows.column("doc_id").to_pylist()
            out = [(ids[r], index.passages[p].item_id, *place) for (r, p), place in best.items()]
            if out:
                kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*out), kinds)], ["doc_id", "item_id", "coverage", "answer_coverage", "similarity", "near_word"]
                )

    return search


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each document that holds a benchmark passage, with the passage and how much of it is there.

    ``coverage`` and ``answer_coverage`` are the shares of the passage's words and
    of its last sentence's words that follow in order around word ``near_word``. A
    pair is reported for 80 % coverage, or for 60 % with the whole answer. Null and
    empty texts hold nothing; repeated rows are reported each.
    """
    spark = docs.sparkSession
    schema = "doc_id long, item_id long, coverage double, answer_coverage double, similarity double, near_word long"
    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    blocks = math.ceil(benchmark.count() / BLOCK_PASSAGES)
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        index = build_index(plain, benchmark.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block))
        if index:
            found = found.union(plain.mapInArrow(_search(index), schema))
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with all its columns and without the documents that hold a benchmark passage."""
    keyed = docs.select(row_key().alias("doc_id"), "text")
    return without(docs, find_leaks(keyed, benchmark).select("doc_id").distinct())


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages of ``benchmark`` that stand in ``documents``."""
    return find_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
