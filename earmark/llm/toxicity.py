"""Toxicity of documents and of their sentences, by multiple-instance learning.

Labels say whether a document is toxic, not where. Each sentence gets a
probability from its words; a document is toxic if at least one sentence is
(noisy-or). Fitting the documents' probabilities to their labels teaches the
sentence scores, which then point out the offending sentences.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.llm.holdout import held_out
from earmark.llm.rows import row_key, without
from earmark.llm.texts import ALPHANUMERIC, LOWER_VALUES, running_sums, span_keys, text_chunks, word_spans

WORD_BITS = 18
FIT_DOCS = 6_000
STEM_BYTES = (4, 5)
_ENDS_SENTENCE = np.isin(np.arange(256), np.frombuffer(b".!?\n", np.uint8))


def _sentences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct features of each sentence, and per sentence its first feature, document, start and end.

    A word's features are its hash and those of its first bytes, which inflected forms share.
    """
    starts, ends, doc = word_spans(data, offsets, ALPHANUMERIC)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 5
    sums = running_sums(LOWER_VALUES[data])
    stops = np.cumsum(_ENDS_SENTENCE[data])[starts]
    opens = np.diff(stops, prepend=-1).astype(bool) | np.diff(doc, prepend=-1).astype(bool)
    sentence, first = np.cumsum(opens) - 1, np.flatnonzero(opens)
    hashed = np.concatenate([span_keys(sums, starts, np.minimum(ends, starts + n)) >> np.uint64(64 - WORD_BITS) for n in (len(data), *STEM_BYTES)])
    pairs = np.unique(np.tile(sentence, 1 + len(STEM_BYTES)) << WORD_BITS | hashed.astype(np.int64))
    begins = np.searchsorted(pairs, np.arange(len(first)) << WORD_BITS)
    return pairs & ((1 << WORD_BITS) - 1), begins, doc[first], starts[first], ends[np.append(first[1:], len(starts)) - 1]


def noisy_or(odds: np.ndarray, doc: np.ndarray, n: int) -> np.ndarray:
    """Probability that any of a document's sentences is toxic, from the sentences' log-odds."""
    return -np.expm1(-np.bincount(doc, np.logaddexp(0, odds), minlength=n))


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of hashed words and the bias of a sentence."""

    weights: np.ndarray
    bias: float

    def sentences(self, words: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Log-odds of each sentence."""
        return self.bias + np.add.reduceat(self.weights[words], first) if len(first) else np.zeros(0)


def _features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_chunks(batches):
        words, first, doc, _, _ = _sentences(data, offsets)
        sizes = np.diff(np.append(first, len(words)))
        cut = np.searchsorted(doc, np.arange(len(rows) + 1))
        word_cut = np.append(first, len(words))[cut]
        yield pa.RecordBatch.from_arrays(
            [
                rows.column("toxic"),
                pa.array([words[a:b].astype(np.int32).tobytes() for a, b in zip(word_cut, word_cut[1:])], pa.binary()),
                pa.array([sizes[a:b].astype(np.int32).tobytes() for a, b in zip(cut, cut[1:])], pa.binary()),
            ],
            ["toxic", "words", "sizes"],
        )


def fit(labelled: DataFrame, docs: DataFrame, most: int = FIT_DOCS, steps: int = 100) -> ToxicityModel:
    """Learn from at most ``most`` labelled documents, drawn by a hash of their id.

    ``labelled`` has doc_id and toxic (0, 1 or null; nulls are left out). Words
    found in fewer than three of these documents carry no weight. Without
    labels of both kinds, every document scores the share of toxic labels.
    """
    sample = labelled.where(F.col("toxic").isNotNull()).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("toxic", "text").mapInArrow(_features, "toxic int, words binary, sizes binary").toPandas()
    toxic = rows["toxic"].to_numpy(float)
    weights = np.zeros(1 << WORD_BITS)
    if not 0 < toxic.sum() < len(toxic):
        return ToxicityModel(weights, 8.0 if len(toxic) and toxic.all() else -20.0)
    in_docs = np.zeros(len(weights), np.int32)
    for coded in rows["words"]:
        in_docs[np.unique(np.frombuffer(coded, np.int32))] += 1
    words = np.frombuffer(b"".join(rows["words"]), np.int32)
    sizes = np.frombuffer(b"".join(rows["sizes"]), np.int32)
    doc = np.repeat(np.arange(len(rows)), [len(s) // 4 for s in rows["sizes"]])
    common = (in_docs >= 3)[words]
    sentence, words = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[common], words[common]

    bias, mean, square = -5.0, np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    for step in range(1, steps + 1):
        odds = bias + np.bincount(sentence, weights[words], len(sizes))
        score = np.clip(noisy_or(odds, doc, len(rows)), 1e-9, 1)
        pull = np.where(toxic == 1, -(1 - score) / score, 1.0)[doc] / (1 + np.exp(-odds))
        slope = np.append(np.bincount(words, pull[sentence], len(weights)) + 0.1 * weights, pull.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        move = 0.15 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        weights, bias = weights - move[:-1], bias - move[-1]
    return ToxicityModel(weights, float(bias))


def _score(model: ToxicityModel):
    model = ToxicityModel(model.weights.astype(np.float32), model.bias)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches):
            words, first, doc, starts, ends = _sentences(data, offsets)
            odds = model.sentences(words, first)
            total = np.clip(noisy_or(odds, doc, len(rows)), 0, 1)
            guilty = np.flatnonzero(odds >= 0)
            characters = np.cumsum((data & 0xC0) != 0x80)
            before = np.append(0, characters)
            spans: list[list[dict]] = [[] for _ in range(len(rows))]
            for k in guilty:
                base = before[offsets[doc[k]]]
                spans[doc[k]].append({"start": before[starts[k]] - base, "end": before[ends[k]] - base, "score": 1 / (1 + np.exp(-float(odds[k])))})
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("held_out"), pa.array(total, pa.float64()), pa.array((total >= 0.5).astype(np.int32)), pa.array(spans, _SPANS)],
                ["doc_id", "held_out", "score", "predicted", "sentences"],
            )

    return score


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Each document's toxicity, and where in its text (in characters) the sentences of 0.5 or more stand.

    An empty or null text has no sentence and scores 0. Repeated rows get a row each.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out().alias("held_out"), "text")
    return rows.mapInArrow(
        _score(model), "doc_id long, held_out boolean, score double, predicted int, sentences array<struct<start: long, end: long, score: double>>"
    )


def fit_on_labels(spark: SparkSession, sf_dir: str, docs: DataFrame) -> ToxicityModel:
    """A model from the labels outside the held-out fifth."""
    return fit(spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out()), docs)


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of ``labels``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return score_documents(docs, fit_on_labels(spark, sf_dir, docs))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with all its columns and without the documents that score 0.5 or more."""
    keyed = docs.select(row_key().alias("doc_id"), "text")
    return without(docs, score_documents(keyed, model).where("predicted = 1").select("doc_id"))
