"""How far the sources of each language diverge in their words, in exact whole numbers.

Every source of a language, and the language as a whole, gives each kept term a
smoothed share of a thousand million. A source's distance from another is the sum
over all terms of (p - q)^2 / q, and the terms that set a source apart are those
with the largest such value against the language.

Most terms are rare, so few combinations of counts occur. Terms are therefore
grouped into cells by their count in the source and in the language; the value is
worked out once per cell, cells are ranked by how many terms stand before them, and
only the cells that reach the top are turned back into terms.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earmark.llm.storage import saved
from earmark.session import fresh_dir

SHARES = 1_000_000_000
LEAST_DOCUMENTS = 3
TOP_TERMS = 200
# Distinct terms that a task counts before it hands them on.
HELD_TERMS = 200_000
# Shares that a task compares at once.
CELL_SHARES = 500_000

# ASCII letters in lower case and all bytes of other characters belong to terms; the rest separates them.
_TERM_BYTES = bytes(b if b > 127 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, summed within the task."""
    counts: dict[tuple[str, str], Counter[bytes]] = defaultdict(Counter)
    documents: dict[tuple[str, str], Counter[bytes]] = defaultdict(Counter)

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in counts.items():
            found = list(terms)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([lang] * len(found), pa.string()),
                    pa.array([source] * len(found), pa.string()),
                    pa.array(found, pa.binary()).cast(pa.string()),
                    pa.array([terms[t] for t in found], pa.int64()),
                    pa.array([documents[lang, source][t] for t in found], pa.int64()),
                ],
                ["lang", "source", "term", "n", "docs"],
            )
        counts.clear()
        documents.clear()

    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts):
            terms = Counter(text.as_py().translate(_TERM_BYTES).split())
            counts[lang, source].update(terms)
            documents[lang, source].update(terms.keys())
        if sum(map(len, counts.values())) > HELD_TERMS:
            yield from rows()
    yield from rows()


def _share(count: str, total: str) -> Column:
    """1 + floor(SHARES * (count + 1) / (total + vocabulary)), in decimals that no count overflows."""
    return F.expr(
        f"1L + (cast({SHARES} as decimal(10,0)) * cast({count} + 1 as decimal(20,0))) div cast({total} + vocabulary as decimal(20,0))"
    )


def _add_pairs(languages: dict[str, tuple[dict[str, int], list[int], int]]):
    """Sum the distances of every ordered pair of sources over a task's cells of terms with equal counts."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            by_lang: dict[str, list[int]] = defaultdict(list)
            for row, lang in enumerate(batch.column("lang").to_pylist()):
                by_lang[lang].append(row)
            for lang, rows in by_lang.items():
                numbers, totals, vocabulary = languages[lang]
                absent = np.array([1 + SHARES // (total + vocabulary) for total in totals], np.int64)
                total = sums.setdefault(lang, np.zeros((len(totals), len(totals)), np.int64))
                step = max(1, CELL_SHARES // len(totals))
                for first in range(0, len(rows), step):
                    cells = batch.take(pa.array(rows[first : first + step]))
                    shares = np.tile(absent, (len(cells), 1))
                    for row, counts in zip(shares, cells.column("sources").to_pylist()):
                        for count in counts:
                            at = numbers[count["source"]]
                            row[at] = 1 + SHARES * (count["n"] + 1) // (totals[at] + vocabulary)
                    terms = cells.column("terms").to_numpy()
                    for at in range(len(totals)):
                        apart = shares[:, at : at + 1] - shares
                        total[at] += terms @ (apart * apart // shares)
        for lang, total in sums.items():
            sources, n = list(languages[lang][0]), len(total)
            columns = [pa.array([lang] * n * n), pa.array(np.repeat(sources, n)), pa.array(np.tile(sources, n)), pa.array(total.ravel())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "item", "value"])

    return add


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences of each kept term (in at least three documents of its language) by language and source."""
    clean = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    partial = clean.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    by_source = partial.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    # A term has at most one row for each source of its language.
    sources = F.collect_list(F.struct("source", "n"))
    terms = by_source.groupBy("lang", "term").agg(sources.alias("sources"), F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
    return terms.where(F.col("docs") >= LEAST_DOCUMENTS).select("lang", "term", "lang_n", "sources")


def source_divergence(docs: DataFrame, top: int = TOP_TERMS) -> DataFrame:
    """Per language and source: its distance from each other source, and the ``top`` terms that set it apart.

    Columns: lang, source, part ('pair' or 'term'), item (a source or a term),
    value and rank, largest value first and ties by the item's UTF-8 bytes. Null
    texts, languages and sources count as empty ones; repeated rows count each;
    sources without terms take part with equal shares; an empty table has no
    rows. A task holds the square of a language's number of sources, which is
    also the size of the result.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "source-divergence")
    terms = saved(term_counts(docs), f"{folder}/terms")
    counts = terms.select("lang", "term", "lang_n", F.inline("sources"))
    groups = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    languages = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("vocabulary"), F.sum("lang_n").alias("lang_total"))
    groups = groups.join(totals, ["lang", "source"], "left").join(languages, "lang", "left").na.fill(0)
    groups = saved(groups, f"{folder}/groups")
    return _pairs(terms, groups).unionByName(_terms(counts, groups, top))


def _pairs(terms: DataFrame, groups: DataFrame) -> DataFrame:
    # One row for each source, whose number squared is the number of rows that this part returns.
    languages: dict[str, tuple[dict[str, int], list[int], int]] = {}
    for row in groups.orderBy("lang", "source").toLocalIterator():
        numbers, totals, _ = languages.setdefault(row["lang"], ({}, [], row["vocabulary"]))
        numbers[row["source"]] = len(numbers)
        totals.append(row["total"])
    # Terms with equal counts in every source add the same to each pair: one row stands for all of them.
    cells = terms.groupBy("lang", F.array_sort("sources").alias("sources")).agg(F.count(F.lit(1)).alias("terms"))
    sums = cells.mapInArrow(_add_pairs(languages), "lang string, source string, item string, value long")
    sums = sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    ours = groups.select("lang", "source")
    pairs = ours.join(ours.withColumnRenamed("source", "item"), "lang").where(F.col("source") != F.col("item"))
    pairs = pairs.join(sums, ["lang", "source", "item"], "left").na.fill(0, ["value"])
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", rank.alias("rank"))


def _terms(counts: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    cells = counts.groupBy("lang", "source", "n", "lang_n").agg(F.count(F.lit(1)).alias("terms"))
    cells = cells.join(groups.select("lang", "source", "total", "vocabulary", "lang_total"), ["lang", "source"])
    cells = cells.withColumns({"p": _share("n", "total"), "q": _share("lang_n", "lang_total")}).where(F.col("p") > F.col("q"))
    cells = cells.withColumn("value", F.expr("((p - q) * (p - q)) div q"))
    # Cells of one value share their ranks, so they count together.
    values = cells.groupBy("lang", "source", "value").agg(F.sum("terms").alias("terms"))
    group = Window.partitionBy("lang", "source")
    falling = group.orderBy(F.desc("value"))
    # Each value has at least one term: only the first ``top`` values can matter, and Spark drops the others before it moves them.
    values = values.withColumn("_place", F.row_number().over(falling)).where(F.col("_place") <= top)
    before = F.coalesce(F.sum("terms").over(falling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    values = values.withColumn("before", before).where(F.col("before") < top).select("lang", "source", "value", "before")
    reached = cells.join(values, ["lang", "source", "value"]).select("lang", "source", "n", "lang_n", "value", "before")
    expanded = counts.join(reached, ["lang", "source", "n", "lang_n"])
    in_value = F.row_number().over(Window.partitionBy("lang", "source", "value", "before").orderBy("term"))
    ranked = expanded.withColumn("_in_value", in_value).where(F.col("_in_value") <= top).withColumn("rank", (F.col("before") + F.col("_in_value")).cast("int"))
    return ranked.where(F.col("rank") <= top).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank")


def divergence_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the sources of ``documents`` diverge from each other and from their language."""
    return source_divergence(spark.read.parquet(f"{sf_dir}/documents.parquet"))
