"""Removal of every passage that occurs more than once, to the byte.

A byte goes if any string of ``length`` bytes around it also starts elsewhere. To
find those strings, suffixes of all texts would be sorted and neighbours compared;
here that happens one bucket of suffixes at a time and only where it can matter:

1. A difference cover is a small set of offsets such that, from any two places, the
   same short step leads to sampled offsets in both. Suffixes at sampled offsets are
   named by the bytes that a repeated string must share from there on, and names
   that occur twice are found by sorting one bucket of names after another.
2. Only suffixes within a step of a repeated sample can start a repeated string.
   They are named by their first ``length`` bytes and sorted in buckets as well.

Nothing past ``length`` bytes decides, so names are fingerprints rather than ranks,
and equal neighbours in a bucket are repeats. Of equal texts only one takes part, as
the others need no search. Texts are dealt into blocks of a few megabytes; a block
sends each name once, however often it holds it, so a passage found in a third of
all rows burdens no bucket. Buckets answer with one bit per name.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.llm.texts import BYTE_VALUES, running_sums, span_keys, text_chunks

LENGTH = 400
# A difference cover modulo 133: every remainder is a difference of two of these numbers.
COVER_PERIOD = 133
COVER = (0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109)

BLOCK_BYTES = 3_000_000
BUCKET_NAMES = 2_000_000
_SENT = "stage int, bucket long, block long, names binary, twice binary"
_ANSWER = "stage int, bucket long, block long, repeated binary, docs array<long>"
# Rows of an answer that list the keys of a block's documents with equal texts elsewhere: those left out, and the one that stands for them.
LEFT_OUT, STANDING = -1, -2
# A sampled name only narrows the search, so what follows its bucket's number is cut to 32 bits.
_WIDTH = {1: np.dtype("<u4"), 2: np.dtype("<u8")}


class Block:
    """The texts of one block, and which of their suffixes may start a repeated string."""

    def __init__(self, rows: pa.Table, answers: pa.Table, length: int):
        given = answers.to_pylist()
        self.answers = {stage: [a for a in given if a["stage"] == stage] for stage in (1, 2)}
        self.left_out, self.standing = ({d for a in given if a["stage"] == kind for d in a["docs"]} for kind in (LEFT_OUT, STANDING))
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
        parts = [(d, o) for batch in rows.to_batches() for _, d, o in text_chunks([batch], max_bytes=2**62)]
        self.ids, self.keys = (rows.column(c).to_pylist() for c in ("doc_id", "key"))
        self.data, self.offsets = parts[0] if parts else (np.zeros(0, np.uint8), np.zeros(1, np.int64))
        self.length = length
        self.sums = running_sums(BYTE_VALUES[self.data])
        sizes = np.diff(self.offsets)
        ends = np.where([k in self.left_out for k in self.keys], self.offsets[:-1], self.offsets[1:])  # nothing to search
        self.starts, self.ends = (np.repeat(x.astype(np.int32), sizes) for x in (self.offsets[:-1], ends))

    def samples(self) -> tuple[np.ndarray, int]:
        """Sampled suffixes, and how many bytes a repeated string shares from there on."""
        shared = self.length - COVER_PERIOD + 1
        sampled = np.zeros(COVER_PERIOD, bool)
        sampled[list(COVER)] = True
        places = np.arange(len(self.data), dtype=np.int32)
        return np.flatnonzero(sampled[(places - self.starts) % COVER_PERIOD] & (self.ends - places >= shared)), shared

    def candidates(self, repeated: np.ndarray) -> tuple[np.ndarray, int]:
        """Suffixes of at least ``length`` bytes from which a short step leads to a repeated sample."""
        near = np.zeros(len(self.data) + 1, np.int32)
        np.add.at(near, np.maximum(repeated - COVER_PERIOD + 1, self.starts[repeated]), 1)
        np.add.at(near, repeated + 1, -1)
        places = np.flatnonzero(np.cumsum(near[:-1]) > 0)
        return places[self.ends[places] - places >= self.length], self.length

    def names(self, suffixes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct names in order, the number of each suffix's name, and how often each occurs."""
        return np.unique(span_keys(self.sums, suffixes, suffixes + size), return_inverse=True, return_counts=True)

    def repeated(self, stage: int, suffixes: np.ndarray, size: int, bits: int) -> np.ndarray:
        """Those of ``suffixes`` whose name the buckets found to be repeated."""
        names, number, _ = self.names(suffixes, size)
        cuts, found = _cuts(names, bits), np.zeros(len(names), bool)
        for a in self.answers[stage]:
            first, last = cuts[a["bucket"]], cuts[a["bucket"] + 1]
            found[first:last] = np.unpackbits(np.frombuffer(a["repeated"], np.uint8))[: last - first]
        return suffixes[found[number]]


def _cuts(names: np.ndarray, bits: int) -> np.ndarray:
    """Where each bucket's share of the sorted names begins; a bucket holds the names with the same first ``bits`` bits."""
    bounds = np.array([i << 64 - bits for i in range(1, 1 << bits)], np.uint64)
    return np.concatenate([[0], np.searchsorted(names, bounds), [len(names)]])


def _send(stage: int, block: int, names: np.ndarray, counts: np.ndarray, bits: int) -> pa.Table:
    cuts, width = _cuts(names, bits), _WIDTH[stage]
    kept = (names << np.uint64(bits) >> np.uint64(64 - 8 * width.itemsize)).astype(width)
    rows = [
        {"stage": stage, "bucket": i, "block": block, "names": kept[a:b].tobytes(), "twice": np.packbits(counts[a:b] > 1).tobytes()}
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a
    ]
    return pa.Table.from_pylist(rows, pa.schema([("stage", pa.int32()), ("bucket", pa.int64()), ("block", pa.int64()), ("names", pa.binary()), ("twice", pa.binary())]))


def _sort_bucket(rows: pa.Table) -> pa.Table:
    """Sort one bucket's names; tell each block which of its names stand next to an equal one."""
    sent = rows.to_pylist()
    width = _WIDTH[sent[0]["stage"]]
    names = np.concatenate([np.frombuffer(r["names"], width) for r in sent])
    order = np.argsort(names)
    same = names[order[1:]] == names[order[:-1]]
    found = np.zeros(len(names), bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    answers, at = [], 0
    for r in sent:
        n = len(r["names"]) // width.itemsize
        repeated = found[at : at + n] | np.unpackbits(np.frombuffer(r["twice"], np.uint8))[:n].astype(bool)
        at += n
        if repeated.any():
            answers.append({"stage": r["stage"], "bucket": r["bucket"], "block": r["block"], "repeated": np.packbits(repeated).tobytes(), "docs": []})
    return pa.Table.from_pylist(answers, pa.schema([("stage", pa.int32()), ("bucket", pa.int64()), ("block", pa.int64()), ("repeated", pa.binary()), ("docs", pa.list_(pa.int64()))]))


def _name_samples(length: int, bits: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def name(rows: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(rows, answers, length)
        names, _, counts = block.names(*block.samples())
        return _send(1, rows.column("block")[0].as_py(), names, counts, bits)

    return name


def _name_candidates(length: int, bits: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def name(rows: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(rows, answers, length)
        names, _, counts = block.names(*block.candidates(block.repeated(1, *block.samples(), bits)))
        return _send(2, rows.column("block")[0].as_py(), names, counts, bits)

    return name


def _remove(length: int, bits: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def remove(rows: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(rows, answers, length)
        covered = np.zeros(len(block.data) + 1, np.int32)
        samples = block.repeated(1, *block.samples(), bits)
        starts = block.repeated(2, *block.candidates(samples), bits)
        covered[starts] += 1
        np.add.at(covered, starts + length, -1)
        copied = block.left_out | block.standing
        for key, a, b in zip(block.keys, block.offsets, block.offsets[1:]):
            if key in copied and b - a >= length:
                covered[a] += 1
                covered[b] -= 1
        gone = np.cumsum(covered[:-1]) > 0
        result = []
        for doc, a, b in zip(block.ids, block.offsets, block.offsets[1:]):
            out = gone[a:b]
            edges = np.flatnonzero(np.diff(out, prepend=False, append=False)).reshape(-1, 2)
            kept = block.data[a:b][~out] if len(edges) else block.data[a:b]
            result.append({
                "doc_id": doc, "n_bytes": int(b - a), "n_removed": int(out.sum()), "n_spans": len(edges),
                "kept_sha256": hashlib.sha256(kept.tobytes()).hexdigest(), "removed": [{"start": int(x), "end": int(y)} for x, y in edges],
            })
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.Table.from_pylist(result, pa.schema(
            [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string()), ("removed", span)]
        ))

    return remove


def find_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per document: its size, the bytes to remove as spans [start, end), and a digest of the rest.

    ``length`` has to exceed the cover's period. Null texts are empty. Repeated
    rows are repeats of each other; texts shorter than ``length`` stay whole.
    """
    if length <= COVER_PERIOD:
        raise ValueError(f"length must be over {COVER_PERIOD}")
    text = F.coalesce("text", F.lit(""))
    size = docs.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()[0]
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    bits = math.ceil(math.log2(max(1, size * len(COVER) / COVER_PERIOD / BUCKET_NAMES)))
    block = F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block")
    # An id may be missing, or name several texts, so copies are told apart by id and text.
    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).withColumn("key", F.xxhash64("doc_id", "text"))
    by_block = plain.select(block, "doc_id", "key", "text").groupBy("block")

    digests = plain.select("doc_id", "key", F.sha2(F.col("text").cast("binary"), 256).alias("_digest"))
    groups = digests.groupBy("_digest").agg(F.max("key").alias("_last"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    kind = F.when(F.col("key") == F.col("_last"), STANDING).otherwise(LEFT_OUT).alias("stage")
    copies = digests.join(groups, "_digest").select(kind, block, "key").groupBy("stage", "block").agg(F.collect_list("key").alias("docs"))
    answers = copies.select("stage", F.lit(0).cast("long").alias("bucket"), "block", F.lit(None).cast("binary").alias("repeated"), "docs")

    for name in (_name_samples, _name_candidates):
        sent = by_block.cogroup(answers.groupBy("block")).applyInArrow(name(length, bits), _SENT)
        answers = answers.union(sent.groupBy("bucket").applyInArrow(_sort_bucket, _ANSWER))
    return by_block.cogroup(answers.groupBy("block")).applyInArrow(
        _remove(length, bits), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, removed array<struct<start: long, end: long>>"
    )


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What stays of every document once all strings of 400 bytes that occur twice are removed."""
    return find_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
