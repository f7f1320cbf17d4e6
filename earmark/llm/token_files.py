"""Token-id files with Elias-Fano coded document boundaries.

A corpus is written as one long array of token ids in ascending document order,
cut into blocks. Each block keeps where its documents end as an Elias-Fano
sequence: about 2 + log2(ids per document) bits a document instead of 64, and a
sampled select index returns any single boundary without decoding the others.
Blocks are rows of Parquet files, so any store that Spark reads can hold them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earmark.llm.tokens import default_tokenizer, piece_cache
from earmark.session import fresh_dir

BLOCK_IDS = 1_000_000
SELECT_EVERY = 256


@dataclass(frozen=True)
class EliasFano:
    """A non-decreasing sequence of integers: low bits packed, high bits in unary, sampled select."""

    size: int
    width: int
    low: bytes
    high: bytes
    samples: bytes

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        n = len(values)
        width = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
        bits = (values[:, None] >> np.arange(width)) & 1
        ones = (values >> width) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        high[ones] = 1
        return cls(n, width, np.packbits(bits.astype(np.uint8)).tobytes(), np.packbits(high).tobytes(), ones[::SELECT_EVERY].astype("<u4").tobytes())

    def select(self, i: int) -> int:
        """The i-th value, read from the nearest sampled position on."""
        if not 0 <= i < self.size:
            raise IndexError(i)
        sample = int(np.frombuffer(self.samples, "<u4")[i // SELECT_EVERY])
        left, byte = i % SELECT_EVERY, sample // 8
        word = self.high[byte] & (0xFF >> sample % 8)
        while (ones := word.bit_count()) <= left:
            left, byte = left - ones, byte + 1
            word = self.high[byte]
        place = byte * 8 + [k for k in range(8) if word >> (7 - k) & 1][left]
        first = i * self.width
        low = np.unpackbits(np.frombuffer(self.low, np.uint8)[first // 8 : (first + self.width + 7) // 8])[first % 8 :][: self.width]
        return (place - i << self.width) + int(sum(int(bit) << k for k, bit in enumerate(low)))

    def values(self) -> np.ndarray:
        """The whole sequence."""
        high = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8)))[: self.size] - np.arange(self.size)
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8))[: self.size * self.width].reshape(self.size, self.width)
        return (high << self.width) + bits.astype(np.int64) @ (1 << np.arange(self.width, dtype=np.int64))


BLOCK_SCHEMA = (
    "part int, ids_before long, n_ids long, id_bytes int, ids binary, doc_ids binary, null_docs binary, "
    "n_docs int, width int, low binary, high binary, samples binary"
)


def _blocks(tokenizer: str, end_id: int):
    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, part, before = piece_cache(tokenizer), TaskContext.get().partitionId(), 0
        end = end_id.to_bytes(4, "little")
        docs: list[int | None] = []
        coded: list[bytes] = []
        held = 0

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(coded), "<u4")
            small = ids.max() < 65_536
            ends = EliasFano.of(np.cumsum([len(c) // 4 for c in coded]))
            row = {
                "part": part, "ids_before": before, "n_ids": len(ids), "id_bytes": 2 if small else 4,
                "ids": ids.astype("<u2" if small else "<u4").tobytes(),
                "doc_ids": np.array([d or 0 for d in docs], "<i8").tobytes(), "null_docs": np.packbits([d is None for d in docs]).tobytes(),
                "n_docs": ends.size, "width": ends.width, "low": ends.low, "high": ends.high, "samples": ends.samples,
            }
            return pa.RecordBatch.from_pylist([row], _arrow_blocks)

        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                coded.append(cache.encode(text.as_py() or "") + end)
                docs.append(doc)
                held += len(coded[-1]) // 4
                if held >= BLOCK_IDS:
                    yield block()
                    before, held, docs, coded = before + held, 0, [], []
        if docs:
            yield block()

    return blocks


_arrow_blocks = pa.schema(
    [("part", pa.int32()), ("ids_before", pa.int64()), ("n_ids", pa.int64()), ("id_bytes", pa.int32()), ("ids", pa.binary()), ("doc_ids", pa.binary()),
     ("null_docs", pa.binary()), ("n_docs", pa.int32()), ("width", pa.int32()), ("low", pa.binary()), ("high", pa.binary()), ("samples", pa.binary())]
)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode every whole text, end it with ``end_id`` and write all ids to ``folder`` by ascending doc_id.

    A null text is an empty one (its only id is ``end_id``); null ids come
    first; rows that repeat an id stay side by side, each with its own ids.
    """
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_blocks(tokenizer, end_id), BLOCK_SCHEMA).write.option("compression", "zstd").parquet(folder)


def _documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}").astype("<u4")
            ends = EliasFano(row["n_docs"], row["width"], row["low"], row["high"], row["samples"]).values()
            starts = np.concatenate([[0], ends[:-1]])
            absent = np.unpackbits(np.frombuffer(row["null_docs"], np.uint8))[: len(ends)].astype(bool)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.frombuffer(row["doc_ids"], "<i8"), mask=absent),
                    pa.array(row["before"] + row["ids_before"] + starts),
                    pa.array(ends - starts),
                    pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)], pa.int64()),
                ],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of the files: doc_id, start (ids of all documents before it), n_tokens and ids_crc32."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(folder)
    # One row for each part that was written, whatever the number of documents.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return blocks.join(F.broadcast(parts.select("part", before.alias("before"))), "part").mapInArrow(
        _documents, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write ``documents`` as token-id files and read every document's place and checksum back from them."""
    folder = fresh_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), folder, default_tokenizer())
    return read_token_files(spark, folder)
