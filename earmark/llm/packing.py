"""Packing documents into training windows with a controlled mixture of sources.

Each source is a queue of tokens. Deficit round-robin deals them out: in every
round, one window's worth of tokens, a queue earns its target share, is served as
many whole slots as it has earned, and carries the rest of its credit to later
rounds. After r rounds a queue of n slots has been served floor(r n / rounds), so
the place of any slot follows from the queues' sizes alone. Tasks place their own
documents without waiting for each other, and deficits carry across windows and
partitions as if one task had dealt out everything.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earmark.llm.storage import saved
from earmark.llm.tokens import default_tokenizer, piece_cache
from earmark.session import fresh_dir

WINDOW_TOKENS = 2048
SLOT_TOKENS = 512
# Sources below this share of all tokens wait in one common queue, which bounds the number of queues.
OWN_QUEUE_SHARE = 1 / 256

PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


@dataclass(frozen=True)
class RoundRobin:
    """Where each queue's tokens stand in the packed stream, for queues of ``tokens`` tokens."""

    tokens: tuple[int, ...]
    window: int = WINDOW_TOKENS
    slot: int = SLOT_TOKENS

    def spans(self, queue: int, start: int, length: int) -> list[tuple[int, int, int]]:
        """Cut the queue's tokens [start, start + length) into (tokens before, length, stream position)."""
        full = [n // self.slot for n in self.tokens]
        rounds = max(1, -(-sum(full) * self.slot // self.window))
        slots = np.array(full, np.int64 if max(full) * (rounds + 1) < 2**62 else object)
        first, last = start // self.slot, (start + length - 1) // self.slot
        j = np.arange(first, min(last + 1, full[queue])).astype(slots.dtype)
        places: list[int] = []
        if len(j):
            r = -(-(j + 1) * rounds // full[queue]) - 1
            served, after = r[:, None] * slots // rounds, (r + 1)[:, None] * slots // rounds
            places = (served.sum(1) + (after - served)[:, :queue].sum(1) + j - served[:, queue]).tolist()
        if last == full[queue]:  # what is left of a queue, less than a slot, closes the stream
            places.append(None)
        cut: list[list[int]] = []
        for k, place in enumerate(places, first):
            at, end = max(start, k * self.slot), min(start + length, (k + 1) * self.slot)
            base = place * self.slot if place is not None else sum(full) * self.slot + sum(n % self.slot for n in self.tokens[:queue])
            to = base + at - k * self.slot
            while at < end:
                n = min(end - at, self.window - to % self.window)
                if cut and to % self.window and cut[-1][2] + cut[-1][1] == to:
                    cut[-1][1] += n
                else:
                    cut.append([at - start, n, to])
                at, to = at + n, to + n
        return [tuple(c) for c in cut]


def _encode(tokenizer: str, end_id: int):
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, part, end = piece_cache(tokenizer), TaskContext.get().partitionId(), end_id.to_bytes(4, "little")
        before: dict[str, int] = {}
        for batch in batches:
            for first in range(0, len(batch), 500):
                rows = batch.slice(first, 500)
                ids = [cache.encode(text.as_py() or "") + end for text in rows.column("text")]
                starts = []
                for source, coded in zip(sources := rows.column("source").to_pylist(), ids):
                    starts.append(before.get(source, 0))
                    before[source] = starts[-1] + len(coded) // 4
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(sources, pa.string()), pa.array([part] * len(ids), pa.int32()), pa.array(starts, pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "source", "part", "start", "ids"],
                )

    return encode


def _cut(robin: RoundRobin):
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for doc, queue, start, ids in zip(*(batch.column(c) for c in ("doc_id", "queue", "start", "ids"))):
                doc, ids = doc.as_py(), memoryview(ids.as_buffer())
                for at, length, place in robin.spans(queue.as_py(), start.as_py(), len(ids) // 4):
                    rows.append((doc, at, length, zlib.crc32(ids[4 * at : 4 * (at + length)]), len(ids) // 4, place // robin.window, place % robin.window))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], [c.split()[0] for c in PIECE_SCHEMA.split(", ")])

    return cut


def pack(docs: DataFrame, tokenizer: str, end_id: int = 1, window: int = WINDOW_TOKENS) -> DataFrame:
    """Every piece of every document with its sequence and its offset there.

    The target mixture is the corpus's own token shares by ``source``: the one
    mixture that can hold to the last window when each token is used exactly
    once. All sequences but the last are full. A null text holds only
    ``end_id``; a null source is a source of its own; repeated rows are packed
    each; an empty table has no pieces.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "packing")
    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), "text")
    encoded = saved(plain.mapInArrow(_encode(tokenizer, end_id), "doc_id long, source string, part int, start long, ids binary"), f"{folder}/ids")

    parts = encoded.groupBy("source", "part").agg(F.sum(F.octet_length("ids") / 4).cast("long").alias("_n"))
    before = lambda window: F.coalesce(F.sum("_n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.withColumn("_in_source", before(Window.partitionBy("source").orderBy("part")))
    sources = parts.groupBy("source").agg(F.sum("_n").alias("_n"))
    large = [r["source"] for r in sources.where(F.col("_n") >= OWN_QUEUE_SHARE * sources.agg(F.sum("_n")).scalar()).orderBy("source").collect()]
    own = reduce(lambda rest, i: F.when(F.col("source").eqNullSafe(large[i]), i).otherwise(rest), range(len(large)), F.lit(len(large)))
    sources = sources.withColumn("queue", own)
    tokens = {r["queue"]: r["_n"] for r in sources.groupBy("queue").agg(F.sum("_n").alias("_n")).collect()}
    if not tokens:
        return spark.createDataFrame([], PIECE_SCHEMA)
    robin = RoundRobin(tuple(tokens.get(q, 0) for q in range(len(large) + 1)), window)

    sources = sources.withColumn("_in_queue", before(Window.partitionBy("queue").orderBy("source"))).select(F.col("source").alias("_s"), "queue", "_in_queue")
    places = parts.join(sources, F.col("source").eqNullSafe(F.col("_s")))
    places = places.select("_s", F.col("part").alias("_p"), "queue", (F.col("_in_source") + F.col("_in_queue")).alias("_before"))
    placed = encoded.join(saved(places, f"{folder}/places"), F.col("source").eqNullSafe(F.col("_s")) & (F.col("part") == F.col("_p")))
    return placed.select("doc_id", "queue", (F.col("start") + F.col("_before")).alias("start"), "ids").mapInArrow(_cut(robin), PIECE_SCHEMA)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All ``documents`` packed into sequences of 2048 tokens that mix the sources evenly."""
    return pack(spark.read.parquet(f"{sf_dir}/documents.parquet"), default_tokenizer())
