"""Packing whole documents into as few training sequences as possible.

Only the number of documents of each length matters to a packing, and a sequence
of 2048 tokens knows 2048 lengths. Tasks encode the texts and count lengths, the
search over bin types (:mod:`earmark.llm.bin_search`) runs on those counts, which
do not grow with the corpus, and tasks then look up each document's place by its
length and its number among the documents of that length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earmark.llm.bin_search import Bin, best_fit, local_search
from earmark.llm.storage import saved
from earmark.llm.word_tokens import word_cache, word_tokenizer
from earmark.session import fresh_dir

SEQUENCE_TOKENS = 2048

ENCODED_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, number long"
PLACED_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


def _types(schema: str) -> pa.Schema:
    return pa.schema([(name, pa.int32() if kind == "int" else pa.int64()) for name, kind in (c.split() for c in schema.split(", "))])


def _encode(tokenizer: str, end_id: int, window: int):
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, part, end = word_cache(tokenizer), TaskContext.get().partitionId(), end_id.to_bytes(4, "little")
        seen = Counter()
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = memoryview(cache.encode(text.as_py() or "") + end)
                for piece, start in enumerate(range(0, len(ids) // 4, window)):
                    cut = ids[4 * start : 4 * (start + window)]
                    length = len(cut) // 4
                    rows.append((doc, piece, start, length, zlib.crc32(cut), part, seen[length]))
                    seen[length] += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * 7, _types(ENCODED_SCHEMA))], schema=_types(ENCODED_SCHEMA))

    return encode


def _places(bins: Counter[Bin]) -> dict[str, np.ndarray]:
    """For each run of equal lengths in a bin type: where its pieces start among all of that length, and where they go."""
    rows, sequences, used = [], 0, Counter()
    for kind, n in bins.items():
        offset = 0
        for length, each in Counter(kind).items():
            rows.append((length, used[length], each, sequences, offset))
            used[length] += each * n
            offset += length * each
        sequences += n
    rows.sort()
    return dict(zip(("length", "first", "each", "sequence", "offset"), np.array(rows, np.int64).reshape(-1, 5).T))


def _place(places: dict[str, np.ndarray]):
    runs = np.searchsorted(places["length"], np.arange(places["length"].max(initial=0) + 2))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "number"))
            at = np.zeros(len(length), np.int64)
            for one in np.unique(length):
                rows = length == one
                at[rows] = runs[one] + np.searchsorted(places["first"][runs[one] : runs[one + 1]], number[rows], "right") - 1
            in_run = number - places["first"][at]
            sequence = places["sequence"][at] + in_run // places["each"][at]
            offset = places["offset"][at] + in_run % places["each"][at] * length
            kept = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence), pa.array(offset)], schema=_types(PLACED_SCHEMA))

    return place


def pack_whole(docs: DataFrame, tokenizer: str, end_id: int = 0, window: int = SEQUENCE_TOKENS, most_exchanges: int = 2_000) -> DataFrame:
    """Every piece of every document with its sequence and its offset there.

    A document is cut only if it is longer than a sequence: into full sequences
    and a rest. A null or empty text holds only ``end_id``; repeated rows and
    null ids are packed each; an empty table has no pieces; ties between equal
    lengths go by the order of rows. ``most_exchanges`` bounds the search's effort
    and never leaves out a piece.
    """
    folder = fresh_dir(docs.sparkSession, "whole-documents")
    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = saved(plain.mapInArrow(_encode(tokenizer, end_id, window), ENCODED_SCHEMA), f"{folder}/pieces")

    counts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = F.sum("_n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    counts = saved(counts.withColumn("_before", F.coalesce(earlier, F.lit(0))), f"{folder}/counts")
    # One row for each possible length.
    lengths = Counter({r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()})
    places = _places(local_search(best_fit(lengths, window), window, most_exchanges))
    numbered = pieces.join(counts.drop("_n"), ["length", "part"]).withColumn("number", F.col("number") + F.col("_before"))
    return numbered.select("doc_id", "piece", "start", "length", "ids_crc32", "number").mapInArrow(_place(places), PLACED_SCHEMA)


def tightly_packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All ``documents`` in as few sequences of 2048 tokens as the search finds."""
    return pack_whole(spark.read.parquet(f"{sf_dir}/documents.parquet"), word_tokenizer())
