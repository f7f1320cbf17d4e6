"""Language identification as a mixture of languages within each document.

A document's letters, each seen with its two neighbouring bytes, are draws from a
mixture of per-language distributions. Expectation-maximisation estimates the
mixture's proportions; languages are then removed one by one for as long as the
likelihood, less a penalty per language, does not fall. Foreign passages thus get
a share of their own instead of tilting the decision.

Only the ratio of a trigram's likelihoods between languages matters to the
proportions. Trigrams with nearly equal ratios are pooled into one class, so a
document of any length becomes one short row of class counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.llm.holdout import held_out
from earmark.llm.texts import text_chunks

TRIGRAM_BITS = 16
FIT_DOCS_PER_LANGUAGE = 5_000
PENALTY = 3.0
UNKNOWN = "und"

# Letters in lower case; every other ASCII character separates words.
_LETTERS = np.array([b if b > 127 or chr(b).isalpha() else 32 for b in range(256)], np.uint8)
_LETTERS[65:91] += 32


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Document number and hashed trigram around each letter byte; documents are framed by spaces."""
    plain = np.full(len(data) + 2, 32, np.uint32)
    plain[1:-1] = _LETTERS[data]
    # Capital accented Latin letters, two bytes long, differ from the small ones in the second byte.
    capital = (plain[:-1] == 0xC3) & (plain[1:] >= 0x80) & (plain[1:] <= 0x9E)
    plain[1:][capital] += 32
    left, right = plain[:-2].copy(), plain[2:].copy()
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    left[inner], right[inner - 1] = 32, 32
    at = np.flatnonzero(plain[1:-1] != 32)
    grams = ((left[at] << 16 | plain[1:-1][at] << 8 | right[at]) * np.uint32(0x9E3779B1)) >> np.uint32(32 - TRIGRAM_BITS)
    return np.searchsorted(offsets, at, "right") - 1, grams


@dataclass(frozen=True)
class LanguageModel:
    """Languages, the class of every hashed trigram, and each class's probability by language."""

    languages: tuple[str, ...]
    classes: np.ndarray
    likelihood: np.ndarray

    @classmethod
    def of(cls, counts: dict[str, np.ndarray], levels: int = 8) -> LanguageModel:
        languages = tuple(sorted(counts))
        smooth = np.array([counts[x] + 0.5 for x in languages]).T
        smooth /= smooth.sum(0)
        ratios = np.rint(levels * smooth / smooth.sum(1, keepdims=True)).astype(np.int8)
        classes = np.unique(ratios, axis=0, return_inverse=True)[1].reshape(-1)
        likelihood = np.array([np.bincount(classes, smooth[:, k]) for k in range(len(languages))]).T
        return cls(languages, classes.astype(np.int32), likelihood)

    def _settle(self, counts: np.ndarray, shares: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
        """Expectation-maximisation: the shares after ``rounds`` steps and their log-likelihood."""
        total = np.maximum(counts.sum(1, keepdims=True), 1)
        for _ in range(rounds):
            shares = shares * ((counts / np.maximum(shares @ self.likelihood.T, 1e-30)) @ self.likelihood) / total
        return shares, (counts * np.log(np.maximum(shares @ self.likelihood.T, 1e-30))).sum(1)

    def shares(self, counts: np.ndarray, penalty: float = PENALTY) -> np.ndarray:
        """Language proportions of each row of class counts, zero for languages outside the chosen set."""
        shares, _ = self._settle(counts, np.full((len(counts), len(self.languages)), 1 / len(self.languages)), 20)
        shares = np.where(shares < 0.01, 0, shares)
        shares /= np.maximum(shares.sum(1, keepdims=True), 1e-30)
        shares, fit = self._settle(counts, shares, 5)
        price = penalty * np.log(np.maximum(counts.sum(1), 2))
        open_rows = np.flatnonzero((shares > 0).sum(1) > 1)
        while len(open_rows):
            fewer = shares[open_rows]
            fewer[np.arange(len(fewer)), np.where(fewer > 0, fewer, 2).argmin(1)] = 0
            fewer, fewer_fit = self._settle(counts[open_rows], fewer / fewer.sum(1, keepdims=True), 10)
            better = fewer_fit + price[open_rows] >= fit[open_rows]
            open_rows, fewer, fewer_fit = open_rows[better], fewer[better], fewer_fit[better]
            shares[open_rows], fit[open_rows] = fewer, fewer_fit
            open_rows = open_rows[(fewer > 0).sum(1) > 1]
        return shares


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for rows, data, offsets in text_chunks(batches):
        doc, grams = _trigrams(data, offsets)
        languages = np.array(rows.column("lang").to_pylist(), object)
        for language in set(languages):
            found = np.bincount(grams[(languages == language)[doc]], minlength=1 << TRIGRAM_BITS)
            counts[language] = counts.get(language, 0) + found
    for language, found in counts.items():
        seen = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array([language] * len(seen), pa.string()), pa.array(seen, pa.int32()), pa.array(found[seen], pa.int64())], ["lang", "gram", "n"])


def fit(docs: DataFrame, docs_per_language: int = FIT_DOCS_PER_LANGUAGE) -> LanguageModel | None:
    """Learn trigram distributions from about ``docs_per_language`` documents of each ``lang``, drawn by a hash of their id.

    Rows without a language are left out; without any other, there is no model.
    """
    known = docs.select("doc_id", "lang", "text").where(F.col("lang").isNotNull())
    sizes = known.groupBy(F.col("lang").alias("_lang")).agg(F.count(F.lit(1)).alias("_n"))
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    drawn = known.join(F.broadcast(sizes), F.col("lang") == F.col("_lang")).where(share < docs_per_language / F.col("_n"))
    counted = drawn.select("lang", "text").mapInArrow(_count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    if counted.empty:
        return None
    return LanguageModel.of({x: np.bincount(rows["gram"], rows["n"], 1 << TRIGRAM_BITS) for x, rows in counted.groupby("lang")})


def _predict(model: LanguageModel | None):
    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches):
            doc, grams = _trigrams(data, offsets)
            has_letter = np.bincount(doc, minlength=len(rows)) > 0
            for i in np.flatnonzero(np.bincount(doc[data[np.minimum(_letter_positions(data), len(data) - 1)] < 128], minlength=len(rows)) == 0):
                has_letter[i] = any(c.isalpha() for c in bytes(data[offsets[i] : offsets[i + 1]]).decode("utf-8", "ignore"))
            best, share = np.zeros(len(rows), int), np.zeros(len(rows))
            if model:
                width = len(model.likelihood)
                counts = np.bincount(doc * width + model.classes[grams], minlength=len(rows) * width).reshape(len(rows), width).astype(float)
                shares = model.shares(counts)
                best, share = shares.argmax(1), shares.max(1)
            names = [model.languages[b] if model and letter else UNKNOWN for b, letter in zip(best, has_letter)]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("held_out"), pa.array(names, pa.string()), pa.array(np.where(has_letter, np.clip(share, 0, 1), 0.0))],
                ["doc_id", "held_out", "lang_pred", "score"],
            )

    return predict


def _letter_positions(data: np.ndarray) -> np.ndarray:
    return np.flatnonzero(_LETTERS[data] != 32)


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The language with the largest share of each whole text, and that share as its score.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text if there is no model. Repeated rows get a row each.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out().alias("held_out"), "text")
    return rows.mapInArrow(_predict(model), "doc_id long, held_out boolean, lang_pred string, score double")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document, learned from four fifths of ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return identify(docs, fit(docs.where(~held_out())))
