"""Near-duplicate documents: an exact Jaccard join of word shingles by signature trees.

Documents link when their sets of word shingles overlap enough. Equal sets are
merged first, so a text copied any number of times takes part once. The rest goes
in two steps, neither of which can lose a link:

1. Families. A set is split by hash into more parts than two linked sets can
   differ in, so linked sets have a part in common. They still have one if each
   set leaves out the parts that most other sets hold, as many as there are parts
   beyond the largest difference; text that many documents quote so drops out.
   Documents that share one of the other parts, directly or through others, form
   a family; most documents have none. A family too large for one comparison is
   split again in the same way, now with every shingle as a part of its own.
2. Trees. A family's documents are cut into leaves by size and signature. Leaves,
   and the nodes above them, hold an OR-combined bitmap of shingles and the range
   of set sizes. Pairs of nodes are descended together, and a pair is dropped as
   soon as sizes and bitmaps rule out the overlap a link needs. Only pairs of
   leaves that survive are compared set by set.

A leaf has a bounded size, so a family of any size is compared by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earmark.llm.rows import row_key, without
from earmark.llm.storage import saved
from earmark.llm.texts import LOWER_VALUES, NOT_SPACE, mix, running_sums, span_keys, text_chunks, word_spans
from earmark.operators.graph import connected_components
from earmark.session import fresh_dir

LEAF_DOCS = 128
LEAF_SHINGLES = 200_000
FANOUT_BITS = 4
BITMAP_LONGS = 16
BROADCAST_PAIRS = 100_000
PART_BITS = 6
FILTER_ROWS = 1 << 18


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of all documents, and where each document's begin (and end).

    A document with fewer than ``words`` words has one shingle, its whole
    sequence; one without words has none.
    """
    starts, ends, doc = word_spans(data, offsets, NOT_SPACE)
    keys = span_keys(running_sums(LOWER_VALUES[data]), starts, ends)
    n = np.bincount(doc, minlength=len(offsets) - 1)
    first = np.cumsum(n) - n
    shingles, owner = np.zeros(max(len(keys) - words + 1, 0), np.uint64), doc[: max(len(keys) - words + 1, 0)]
    for k in range(words):
        shingles = mix(shingles + keys[k : k + len(shingles)])
    whole = owner == doc[words - 1 :] if len(shingles) else np.zeros(0, bool)
    short = np.flatnonzero((n > 0) & (n < words))
    few = np.array([_sequence(keys[first[i] : first[i] + n[i]]) for i in short], np.uint64)
    shingles, owner = np.concatenate([shingles[whole], few]), np.concatenate([owner[whole], short])
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(owner), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return shingles[new], np.searchsorted(owner[new], np.arange(len(offsets)))


def _sequence(keys: np.ndarray) -> int:
    value = np.full(1, len(keys), np.uint64)
    for key in keys:
        value = mix(value + key)
    return int(value[0])


def _parts(size: np.ndarray, percent: int) -> np.ndarray:
    """Number of parts for a pair whose larger set has ``size`` shingles: a power of two above all differences."""
    differ = (100 - percent) * 2 * size // (100 + percent)
    return 1 << np.ceil(np.log2(differ + 1)).astype(np.int64)


def _part_keys(shingles: np.ndarray, bounds: np.ndarray, percent: int) -> list[np.ndarray]:
    """Per document, keys of all parts of its set, for every number of parts that a linked set may use.

    The lowest bits of a key hold the logarithm of that number.
    """
    n = np.diff(bounds)
    low, high = _parts(n, percent), _parts(100 * n // percent, percent)
    result = []
    for a, b, *numbers in zip(bounds, bounds[1:], low.tolist(), high.tolist()):
        keys = [np.zeros(0, np.uint64)]
        own = shingles[a:b]
        for parts in sorted({*numbers} - {1}):  # a set with one part links to equal sets only
            bits = parts.bit_length() - 1
            part = (own >> np.uint64(64 - bits)).astype(np.int64)
            begin = np.flatnonzero(np.diff(part, prepend=-1))
            sums = np.zeros(parts, np.uint64)
            sums[part[begin]] = np.add.reduceat(own, begin)
            keys.append(mix(sums + mix(np.arange(parts, 2 * parts, dtype=np.uint64))) << np.uint64(PART_BITS) | np.uint64(bits))
        result.append(np.concatenate(keys))
    return result


def _summaries(words: int):
    def summarise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches):
            shingles, bounds = shingle_sets(data, offsets, words)
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles))])
            least = np.append(shingles, np.uint64(0))[bounds[:-1]] >> np.uint64(1)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id"), pa.array(np.diff(bounds), pa.int64()), pa.array((total[bounds[1:]] - total[bounds[:-1]]).view(np.int64)),
                    pa.array(least.view(np.int64)),
                ],
                ["doc_id", "n_shingles", "set_key", "signature"],
            )

    return summarise


def _parts_of(texts: DataFrame, words: int, percent: int | None = None) -> DataFrame:
    """The parts of every document's set, as doc_id, n (the set's size) and part; without ``percent``, each shingle is one."""

    def list_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches):
            keys, ends = shingle_sets(data, offsets, words)
            sizes = np.diff(ends)
            if percent is not None:
                parts = _part_keys(keys, ends, percent)
                keys, ends = np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])
            listed = pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(keys.view(np.int64)))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(sizes, pa.int64()), listed], ["doc_id", "n", "parts"])

    return texts.mapInArrow(list_parts, "doc_id long, n long, parts array<long>").select("doc_id", "n", F.explode("parts").alias("part"))


_BITS = [f"b{k}" for k in range(BITMAP_LONGS)]
_SETS = ["docs", "copies", "sizes", "names", "steps"]
_LEAF_SCHEMA = ", ".join(
    [f"{c} long" for c in ("family", "part", "node", "least", "most", "bits")] + [f"{c} binary" for c in _SETS] + [f"{b} long" for b in _BITS]
)


def _leaf(family: int, part: int, number: int, held: list[tuple[int, int, np.ndarray]]) -> pa.RecordBatch:
    """One leaf of (doc_id, copies, set) rows.

    A shingle is written once in ``names``, however many sets hold it. The sets
    are positions there, as steps from one to the next, which compress well.
    """
    docs, copies, sets = zip(*held)
    bitmap, fewest = np.zeros(64 * BITMAP_LONGS, np.uint8), 64 * BITMAP_LONGS
    for own in sets:  # a quarter of all shingles, so that the bitmaps of many sets stay sparse
        bits = np.unique(own[own & np.uint64(3) == 0] >> np.uint64(2) & np.uint64(64 * BITMAP_LONGS - 1)).astype(np.int64)
        bitmap[bits], fewest = 1, min(fewest, len(bits))
    sizes = np.array([len(s) for s in sets], np.int64)
    names, position = np.unique(np.concatenate(sets), return_inverse=True)
    row = {
        "family": family, "part": part, "node": number, "least": int(sizes.min()), "most": int(sizes.max()), "bits": fewest,
        "docs": np.array(docs, np.int64).tobytes(), "copies": np.array(copies, np.int64).tobytes(), "sizes": sizes.tobytes(),
        "names": names.tobytes(), "steps": np.diff(position, prepend=0).astype(np.int32).tobytes(),
    }
    return pa.RecordBatch.from_pylist([row | dict(zip(_BITS, np.packbits(bitmap).view(np.int64).tolist()))], _ARROW_LEAF)


def _leaf_shingles(names: bytes, steps: bytes) -> np.ndarray:
    """The sets of a leaf, one after the other."""
    return np.frombuffer(names, np.uint64)[np.cumsum(np.frombuffer(steps, np.int32), dtype=np.int64)]


def _leaves(words: int):
    """Cut documents in order into leaves of one family each, numbered within the task."""

    def leaves(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, held, size, current = TaskContext.get().partitionId(), 0, [], 0, None
        for rows, data, offsets in text_chunks(batches):
            shingles, bounds = shingle_sets(data, offsets, words)
            columns = [rows.column(c).to_pylist() for c in ("family", "doc_id", "copies")]
            for family, doc, copies, a, b in zip(*columns, bounds, bounds[1:]):
                if held and (family != current or len(held) == LEAF_DOCS or size + b - a > LEAF_SHINGLES):
                    yield _leaf(current, part, number, held)
                    number, held, size = number + 1, [], 0
                current = family
                held.append((doc, copies, shingles[a:b]))
                size += b - a
        if held:
            yield _leaf(current, part, number, held)

    return leaves


_ARROW_LEAF = pa.schema([(c.split()[0], pa.binary() if c.endswith("binary") else pa.int64()) for c in _LEAF_SCHEMA.split(", ")])


def _may_link(percent: int) -> Column:
    """Whether sizes and bitmaps of two nodes leave room for a link between them."""
    common = sum((F.bit_count(F.col(f"x.{b}").bitwiseAND(F.col(f"y.{b}"))).cast("long") for b in _BITS), F.lit(0))
    sizes = (100 * F.col("x.most") >= percent * F.col("y.least")) & (100 * F.col("y.most") >= percent * F.col("x.least"))
    missing = lambda side: 100 * (F.col(f"{side}.bits") - common) <= (100 - percent) * F.col(f"{side}.most")
    return sizes & missing("x") & missing("y")


def _compare(percent: int):
    """Links between two leaves, as (document, smallest linked document in the pair, weight of its links)."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                same = row["same"]
                sides = ("x",) if same else ("x", "y")
                docs, copies, sizes = (np.concatenate([np.frombuffer(row[f"{s}_{c}"], np.int64) for s in sides]) for c in ("docs", "copies", "sizes"))
                shingles = np.concatenate([_leaf_shingles(row[f"{s}_names"], row[f"{s}_steps"]) for s in sides])
                split = len(docs) if same else len(row["x_docs"]) // 8
                overlap = _overlaps(shingles, sizes, split, same)
                left, right = sizes[:split], sizes if same else sizes[split:]
                linked = 100 * overlap >= percent * (left[:, None] + right[None, :] - overlap)
                if same:
                    np.fill_diagonal(linked, False)
                weight = np.concatenate([linked @ (copies if same else copies[split:])] + ([] if same else [linked.T @ copies[:split]]))
                a, b = np.nonzero(linked)
                b = b if same else b + split
                label = docs.copy()
                while True:  # the smallest document that links lead to within this pair
                    lower = label.copy()
                    np.minimum.at(lower, a, label[b])
                    np.minimum.at(lower, b, label[a])
                    if (lower == label).all():
                        break
                    label = lower
                found = weight > 0
                yield pa.RecordBatch.from_arrays([pa.array(docs[found]), pa.array(label[found]), pa.array(weight[found])], ["a", "b", "links"])

    return compare


def _overlaps(shingles: np.ndarray, sizes: np.ndarray, split: int, same: bool) -> np.ndarray:
    """Shingles in common of every document before ``split`` with every one after it (or of all, if ``same``)."""
    names, column = np.unique(shingles, return_inverse=True)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    total = np.zeros((split, len(sizes) if same else len(sizes) - split), np.float64)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    for first in range(0, len(names), 8192):
        a, b = np.searchsorted(column, (first, first + 8192))
        held = np.zeros((len(sizes), min(8192, len(names) - first)), np.float32)
        held[owner[a:b], column[a:b] - first] = 1
        total += held[:split] @ (held if same else held[split:]).T
    return total.astype(np.int64)


def _linked_pairs(leaves: DataFrame, percent: int) -> DataFrame:
    """Descend the trees from their roots; returns the surviving pairs of different leaves."""
    highest = leaves.agg(F.coalesce(F.max("node"), F.lit(0))).first()[0]
    levels = -(-int(highest).bit_length() // FANOUT_BITS)
    light = leaves.select("family", "part", "node", "least", "most", "bits", *_BITS)
    pairs = None
    for level in range(levels, -1, -1):
        nodes = light.withColumn("node", F.shiftright("node", FANOUT_BITS * level)).groupBy("family", "part", "node").agg(
            F.min("least").alias("least"), F.max("most").alias("most"), F.min("bits").alias("bits"), *[F.bit_or(b).alias(b) for b in _BITS]
        )
        x, y = nodes.alias("x"), nodes.alias("y")
        ordered = F.struct("x.part", "x.node") <= F.struct("y.part", "y.node")
        if pairs is None:
            joined = x.join(y, F.col("x.family") == F.col("y.family"))
        else:
            above = lambda side: (
                (F.col(f"{side}.family") == F.col("p.family")) & (F.col(f"{side}.part") == F.col(f"p.{side}_part"))
                & (F.shiftright(f"{side}.node", FANOUT_BITS) == F.col(f"p.{side}_node"))
            )
            joined = pairs.alias("p").join(x, above("x")).join(y, above("y"))
        if level == 0:
            ordered = F.struct("x.part", "x.node") < F.struct("y.part", "y.node")
        pairs = joined.where(ordered & _may_link(percent)).select(
            F.col("x.family").alias("family"), F.col("x.part").alias("x_part"), F.col("x.node").alias("x_node"), F.col("y.part").alias("y_part"), F.col("y.node").alias("y_node")
        )
    return pairs


def _related(parts: DataFrame, level: Column, spare: Column) -> DataFrame:
    """Links (a, b) that lead from every document to all it may link with; ``parts`` holds doc_id, n and part.

    Linked sets have more than ``spare`` parts of a ``level`` in common. Of these, take
    the one that the fewest sets hold: at least ``spare`` others come before it when
    the commonest are first, in either set, so it is never among those left out here.
    """
    held = parts.withColumn("_held", F.count(F.lit(1)).over(Window.partitionBy("part"))).where("_held > 1")
    commonest = Window.partitionBy("doc_id", "n", level).orderBy(F.desc("_held"), F.desc("part"))
    rare = held.withColumn("_place", F.row_number().over(commonest)).where(F.col("_place") > spare)
    rare = rare.select("part", F.col("doc_id").alias("a"))
    return rare.withColumn("b", F.min("a").over(Window.partitionBy("part"))).where("a > b").select("a", "b").distinct()


def _families(related: DataFrame) -> DataFrame:
    """The family of every document (``_member``) in ``related``."""
    nodes = related.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return connected_components(nodes, related).select(F.col("node").alias("_member"), F.col("label").alias("family"))


def split_families(plain: DataFrame, members: DataFrame, words: int, percent: int, folder: str) -> DataFrame:
    """``members`` with families of more than ``LEAF_DOCS`` documents split, and without those that can't link.

    Linked sets share ``percent`` of either one's shingles. So they also share one of
    the rarest, as many as a set may have beyond that share. Few documents that only
    quote the same passages do.
    """
    large = members.groupBy("family").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > LEAF_DOCS).select("family")
    inside = saved(members.join(large, "family", "leftsemi"), f"{folder}/large")
    shingles = _parts_of(_likely(plain, inside.select(F.col("_member").alias("doc_id"))), words)
    related = saved(_related(shingles, F.lit(0), F.expr(f"({percent} * n + 99) div 100 - 1")), f"{folder}/close")
    return members.join(large, "family", "leftanti").unionByName(inside.drop("family").join(_families(related), "_member"))


def _likely(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose doc_id may be in ``ids``: all that are, and few others.

    The ids' hashes are marked in a table of ``FILTER_ROWS`` times 64 bits, small
    enough to send to every task however many ids there are. It spares most other
    texts the shuffle of a join; with tens of millions of ids it spares fewer.
    """
    hashed = F.xxhash64("doc_id")
    row, bit = F.pmod(hashed, F.lit(FILTER_ROWS)), F.expr("shiftleft(1L, cast(shiftrightunsigned(xxhash64(doc_id), 58) as int))")
    marked = ids.groupBy(row.alias("_row")).agg(F.bit_or(bit).alias("_bits"))
    return docs.join(F.broadcast(marked), (row == F.col("_row")) & (F.col("_bits").bitwiseAND(bit) != 0), "leftsemi")


def link_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per document: n_shingles, component_id (smallest doc_id that links lead to) and n_links.

    Two documents link when ``percent`` or more of their distinct shingles of
    ``words`` words are shared. Null and empty texts have no shingles and no
    links. Equal texts link; a repeated row links to its twin.
    """
    folder = fresh_dir(docs.sparkSession, "shingle-join")
    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    summaries = saved(plain.mapInArrow(_summaries(words), "doc_id long, n_shingles long, set_key long, signature long"), f"{folder}/summaries")
    distinct = summaries.where("n_shingles > 0").groupBy("n_shingles", "set_key").agg(
        F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.min("signature").alias("signature")
    )

    # Usually few sets are repeated. Their ids then go to every task, and no text has to travel.
    firsts = distinct.select(F.col("first_id").alias("doc_id"))
    repeated = saved(summaries.select("doc_id").join(firsts, "doc_id", "leftanti"), f"{folder}/repeated")
    parts = _parts_of(plain.where(F.col("doc_id").isNotNull()).join(repeated, "doc_id", "leftanti"), words, percent)
    number = F.col("part").bitwiseAND((1 << PART_BITS) - 1)
    differ = F.expr(f"{100 - percent} * (n + 100 * n div {percent}) div {100 + percent}")
    related = saved(_related(parts, number, F.pow(F.lit(2), number) - 1 - differ), f"{folder}/related")
    members = _families(related).join(
        distinct.select(F.col("first_id").alias("_member"), F.col("n_shingles").alias("n"), "signature", "copies"), "_member"
    )
    members = saved(split_families(plain, saved(members, f"{folder}/families"), words, percent, folder), f"{folder}/members")
    # Texts travel, not their sets, which are larger.
    likely = _likely(plain, members.select(F.col("_member").alias("doc_id")))
    in_family = likely.join(members, F.col("doc_id") == F.col("_member")).drop("_member")
    order = ["family", "n", "signature", "doc_id"]
    leaves = saved(in_family.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_leaves(words), _LEAF_SCHEMA), f"{folder}/leaves")
    side = lambda s: leaves.select(F.col("part").alias(f"{s}_part"), F.col("node").alias(f"{s}_node"), *[F.col(c).alias(f"{s}_{c}") for c in _SETS])
    # A leaf is compared with itself where it lies; only pairs of different leaves travel.
    within = side("x").where(F.octet_length("x_docs") > 8).withColumn("same", F.lit(True))
    pairs = saved(_linked_pairs(leaves, percent).hint("rebalance"), f"{folder}/pairs")
    if pairs.count() <= BROADCAST_PAIRS:  # few pairs go to the leaves; beyond that, both are shuffled
        pairs = F.broadcast(pairs)
    x, y = pairs.join(side("x"), ["x_part", "x_node"]), pairs.join(side("y"), ["y_part", "y_node"])
    between = x.join(y, pairs.columns).withColumn("same", F.lit(False))
    found = [part.mapInArrow(_compare(percent), "a long, b long, links long") for part in (within, between)]
    links = saved(found[0].union(found[1]), f"{folder}/links")

    weight = links.groupBy("a").agg(F.sum("links").alias("links"))
    components = connected_components(weight.select(F.col("a").alias("node")), links.select("a", "b")).join(weight.withColumnRenamed("a", "node"), "node")
    classes = distinct.join(components, F.col("first_id") == F.col("node"), "left").select(
        "n_shingles", "set_key", F.coalesce("label", "first_id").alias("_component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("_links")
    )
    return summaries.drop("signature").join(classes, ["n_shingles", "set_key"], "left").select(
        "doc_id", "n_shingles", F.coalesce("_component", "doc_id").alias("component_id"), F.coalesce("_links", F.lit(0)).alias("n_links")
    )


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with all its columns and one row (of the smallest id) of each component; a null id only stays if all are null."""
    linked = link_documents(docs.select(row_key().alias("doc_id"), "text"), words, percent).where("n_links > 0").select(F.col("doc_id").alias("_key"), "component_id")
    ids = docs.select(row_key().alias("_key"), F.col("doc_id").alias("_id"))
    members = linked.distinct().join(ids, "_key").withColumn("_rank", F.struct(F.col("_id").isNull(), "_id", "_key"))
    first = members.groupBy("component_id").agg(F.min("_rank").alias("_first"))
    others = members.join(first, "component_id").where(F.col("_key") != F.col("_first._key")).select("_key")
    return without(docs, saved(others, f"{fresh_dir(docs.sparkSession, 'near-copies')}/others"), once=True)


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of ``documents`` that share at least 90 % of their shingles of three words."""
    return link_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), words=3, percent=90)
