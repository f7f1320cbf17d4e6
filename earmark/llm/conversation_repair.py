"""Finding and mending the structure of conversations.

A well-formed conversation is an optional system turn and then pairs of a user's
turn and an assistant's reply. Logs lose turns, repeat them, cut them short or name
the wrong role. For every conversation the cheapest edits that restore the structure
are found (:mod:`earmark.llm.sequence_grammar`), with an audit of what was done.

Only a symbol for each turn takes part in the search. Texts are moved once, to write
the repaired conversation, and read turn by turn, so a long conversation never has
to fit in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earmark.llm.sequence_grammar import (
    ASSISTANT, BLANK, DELETE, DUPLICATE, FAULTS, FIRST_SYMBOL, INSERT, KEEP, NOTHING, ROLES, SOUND, SYSTEM, TRUNCATED, USER,
    Repairs, learn_rules, replaced,
)
from earmark.llm.storage import saved
from earmark.session import fresh_dir

SPACES = " \t\n\x0b\x0c\r"
ENDINGS = ".!?"
PROPER_NEIGHBOURS = {"su", "ua", "au"}
ORDER = ("turn", "role", "digest", "copy")


def _turns(conversations: DataFrame) -> DataFrame:
    texts = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    turns = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), *texts)
    return turns.withColumn("digest", F.unhex(F.sha2(F.col("text").cast("binary"), 256)))


def _symbols(turns: DataFrame) -> DataFrame:
    """One symbol a turn: its role's initial and the first fault that applies."""
    inked = F.rtrim("text", F.lit(SPACES))
    said = turns.select(
        "conv_id", "turn", "role", "digest", (inked == "").alias("blank"), (~F.right(inked, F.lit(1)).isin(*ENDINGS)).alias("cut")
    )
    # Blank turns need no search for copies; apart by turn, they don't gather in one group.
    copies = Window.partitionBy("conv_id", "role", "digest", F.when(F.col("blank"), F.col("turn"))).orderBy("turn")
    said = said.withColumn("copy", F.row_number().over(copies))
    fault: Column = F.when(F.col("blank"), BLANK).when(F.col("copy") > 1, DUPLICATE).when(F.col("cut"), TRUNCATED).otherwise(SOUND)
    initial = F.instr(F.lit(ROLES[:3]), F.left("role", F.lit(1)))
    role = F.when((F.col("role") == "") | (initial == 0), len(ROLES) - 1).otherwise(initial - 1)
    return said.select("conv_id", *ORDER, F.char(F.lit(FIRST_SYMBOL) + role * len(FAULTS) + fault).alias("symbol"))


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The symbols of each conversation in this task, in blocks of at most a batch."""
    part, number = TaskContext.get().partitionId(), 0
    for batch in batches:
        ids, symbols = batch.column("conv_id").to_pylist(), "".join(batch.column("symbol").to_pylist())
        first = [i for i, conv in enumerate(ids) if not i or conv != ids[i - 1]]
        runs = [symbols[a:b] for a, b in zip(first, [*first[1:], len(ids)])]
        places = [(part << 32) + number + i for i in range(len(first))]
        number += len(first)
        yield pa.RecordBatch.from_arrays([batch.column("conv_id").take(pa.array(first, pa.int64())), pa.array(places, pa.int64()), pa.array(runs, pa.string())], ["conv_id", "place", "symbols"])


def _evaluate(rules: list[str]):
    def evaluate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repairs = Repairs(rules)
        for batch in batches:
            rows = []
            for sequence, coded in zip(batch.column("sequence").to_pylist(), batch.column("coded").to_pylist()):
                turns = [divmod(ord(s) - FIRST_SYMBOL, len(FAULTS)) for s in sequence]
                faults = [fault for _, fault in turns]
                roles = "".join(ROLES[role] for role, _ in turns)
                illegal = sum(roles[i : i + 2] not in PROPER_NEIGHBOURS for i in range(len(roles) - 1))
                rows.append((sequence, faults.count(BLANK), faults.count(DUPLICATE), faults.count(TRUNCATED), illegal, *repairs.cheapest(coded)))
            columns = [pa.array(c) for c in zip(*rows)] if rows else []
            if columns:
                yield pa.RecordBatch.from_arrays(columns, ["sequence", "blank", "duplicate", "truncated", "illegal", "cost", "audit"])

    return evaluate


def edited(audit: str, turns: Iterable[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Role and text of each turn that ``audit`` leaves of ``turns``, which are read one by one."""
    state, rows = NOTHING, iter(turns)
    for letter in audit:
        role, text = ("", "") if letter == INSERT else next(rows)
        if letter == DELETE:
            continue
        if letter == KEEP:
            state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]
        else:
            state = ASSISTANT if state == USER else USER
            role = "assistant" if state == ASSISTANT else "user"
        yield role, text


def _write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each repaired conversation; its audit comes first, then its turns in order."""

    def rows() -> Iterator[tuple]:
        for batch in batches:
            for first in range(0, len(batch), 200):
                some = batch.slice(first, 200)
                yield from zip(*(some.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text")))

    def results(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*found)], ["conv", "repaired_sha256"])

    stream, found = rows(), []
    head = next(stream, None)
    while head is not None:
        conv, audit = head[:2]
        following: list[tuple | None] = [None]

        def turns() -> Iterator[tuple[str, str]]:
            for row in stream:
                if row[1] is not None:
                    following[0] = row
                    return
                yield row[2], row[3]

        digest, between, source = hashlib.sha256(), b"", turns()
        for role, text in edited(audit, source):
            digest.update(between + f"{role}:{text}".encode())
            between = b"\n"
        for _ in source:  # the next conversation's audit ends this one's turns
            raise ValueError(f"conversation {conv} has more turns than its audit")
        found.append((conv, digest.hexdigest()))
        if len(found) == 1000:
            yield results(found)
            found = []
        head = following[0]
    if found:
        yield results(found)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and the repaired text's SHA-256.

    Columns: conv_id, gaps (turn numbers missing between the first and the last),
    blank, duplicate, truncated, illegal (neighbours that may not follow each
    other), cost, audit and repaired_sha256 (of ``role:text`` lines).
    Each turn counts for its first fault. The audit has a letter for each edit:
    K keeps a turn, R changes its role, D deletes it and I inserts an empty one;
    of equally cheap repairs the first in ASCII order is taken. Turns without a
    number come first; turns of one number go by role and then by their text's
    digest; a null role or text counts as one space; an empty table has no rows.
    """
    folder = fresh_dir(conversations.sparkSession, "conversation-repair")
    turns = _turns(conversations)
    symbols = saved(_symbols(turns), f"{folder}/symbols")
    ordered = symbols.repartitionByRange("conv_id", *ORDER).sortWithinPartitions("conv_id", *ORDER)
    id_type = symbols.schema["conv_id"].dataType.simpleString()
    blocks = ordered.select("conv_id", "symbol").mapInArrow(_blocks, f"conv_id {id_type}, place long, symbols string")
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("place", "symbols"))), lambda b: b["symbols"])
    sequences = saved(blocks.groupBy("conv_id").agg(F.array_join(in_order, "").alias("sequence")), f"{folder}/sequences")

    distinct = saved(sequences.select("sequence").distinct(), f"{folder}/distinct")
    rules = learn_rules(distinct)
    coded = replaced(distinct.withColumn("coded", F.col("sequence")), rules, "coded")
    found = "sequence string, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    repairs = saved(coded.mapInArrow(_evaluate(rules), found), f"{folder}/repairs")
    repaired = saved(sequences.join(repairs, "sequence").drop("sequence"), f"{folder}/repaired")

    # A conversation's audit travels ahead of its turns.
    conv = F.to_json(F.struct("conv_id")).alias("conv_id")
    heads = repaired.select(conv, "audit", *[F.lit(None).alias(c) for c in ("turn", "role", "digest", "text")])
    texts = turns.select(conv, F.lit(None).alias("audit"), "turn", "role", "digest", "text")
    by_conversation = heads.union(texts).repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "digest")
    written = by_conversation.select("conv_id", "audit", "role", "text").mapInArrow(_write, "conv string, repaired_sha256 string")

    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    gaps = symbols.groupBy(conv.alias("conv")).agg(F.coalesce(span, F.lit(0)).cast("long").alias("gaps"))
    return (
        repaired.withColumn("conv", F.to_json(F.struct("conv_id"))).join(gaps, "conv").join(written, "conv")
        .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
    )
