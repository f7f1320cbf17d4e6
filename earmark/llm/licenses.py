"""Licence scan: ordered signature rules over the words of each text.

A text first has to contain one of a few general keywords, and a rule is tried
only at words that are its own keyword. Detections then compete: one that lies
within another of better priority, or within a longer one of the same priority,
is suppressed. Everything is a column expression, so the scan is one pass over the
table without a shuffle.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.llm.license_rules import rules

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Every signature contains one of these words; a text without any of them is not searched.
GATE = """
license licence licensed licenses reserved copyright domain clause apache asl bsd 0bsd gpl gplv1 gplv2 gplv3 lgpl
lgplv2 lgplv3 agpl agplv3 gnu fdl mpl mozilla epl cddl eupl cecill bsl busl wtfpl ofl mulan odbl pddl openrail cc cc0
spdx commons creativecommons permission redistribution advertising contributors reproduced unauthorized proprietary
commercial purposes perl evil released unlicense attribution ncsa ms opensource zero psl psf sspl
""".split()
LONGEST = 24
CONFIDENCE = {1: 1.0, 2: 0.9, 3: 0.6}


def _rule_table() -> Column:
    """Rules by keyword, as one constant map."""
    by_keyword = defaultdict(list)
    for rule in rules():
        by_keyword[rule.keyword].append(rule)
    entries = []
    for keyword, found in by_keyword.items():
        structs = [
            F.struct(F.lit(r.pattern).alias("pattern"), F.lit(r.label).alias("label"), F.lit(r.priority).alias("priority"), F.lit(r.phrase).alias("phrase"))
            for r in found
        ]
        entries += [F.lit(keyword), F.array(*structs)]
    return F.create_map(*entries)


def _hits(words: Column, table: Column) -> Column:
    """All rules that match at each word, as (start, end, label, priority, phrase), by start."""

    def at(word: Column, place: Column) -> Column:
        ahead = F.array_join(F.slice(words, place + 1, F.lit(LONGEST)), " ")

        def tried(rule: Column) -> Column:
            found = F.call_function("regexp_extract", ahead, rule["pattern"], F.lit(0))
            end = F.when(found != "", place + F.length(found) - F.length(F.replace(found, F.lit(" "), F.lit(""))) + 1)
            return F.struct(place.alias("start"), end.alias("end"), rule["label"].alias("label"), rule["priority"].alias("priority"), rule["phrase"].alias("phrase"))

        return F.filter(F.transform(F.coalesce(table[word], F.expr("array()")), tried), lambda hit: hit["end"].isNotNull())

    return F.flatten(F.transform(words, at))


def _kept(hits: Column) -> Column:
    """Detections that no other one suppresses; fixed phrases always stay."""

    def stands(hit: Column, place: Column) -> Column:
        near = F.slice(hits, F.greatest(place - 4 * LONGEST, F.lit(1)), F.lit(8 * LONGEST))
        longer = lambda o: o["end"] - o["start"] > hit["end"] - hit["start"]
        covers = lambda o: (
            (o["start"] <= hit["start"]) & (o["end"] >= hit["end"])
            & ((o["priority"] < hit["priority"]) | ((o["priority"] == hit["priority"]) & longer(o)))
        )
        return hit["phrase"] | ~F.exists(near, covers)

    return F.filter(hits, stands)


def scan(docs: DataFrame) -> DataFrame:
    """Licence labels of each text, the fixed phrases among them, and a confidence.

    A null or empty text has no words, no labels and score 0. Word positions
    count from 0. Repeated rows get a row each.
    """
    text = F.coalesce("text", F.lit(""))
    # lower() is the faster way, but turns two characters outside ASCII into the letters i and k.
    by_letter = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    lowered = F.when(F.contains(text, F.lit("\u0130")) | F.contains(text, F.lit("\u212a")), by_letter).otherwise(F.lower(text))
    none = F.expr("array()").cast("array<struct<start:int,end:int,label:string,priority:int,phrase:boolean>>")
    listed = lambda hits: F.array_join(F.array_sort(F.array_distinct(F.transform(hits, lambda h: h["label"]))), ",")
    words = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.array_remove(F.split(lowered, BETWEEN_WORDS), "").alias("_words"))
    candidate = F.arrays_overlap("_words", F.array(*map(F.lit, GATE)))
    hits = words.select("doc_id", F.size("_words").cast("long").alias("n_words"), F.when(candidate, _hits(F.col("_words"), _rule_table())).otherwise(none).alias("_hits"))
    split = hits.select("doc_id", "n_words", F.filter("_hits", lambda h: h["phrase"]).alias("_phrases"), _kept(F.col("_hits")).alias("detections"))
    starts = F.transform("_phrases", lambda h: h["start"].cast("long"))
    score = F.aggregate(
        "detections", F.lit(0.0), lambda best, h: F.greatest(best, F.when(h["priority"] == 1, CONFIDENCE[1]).when(h["priority"] == 2, CONFIDENCE[2]).otherwise(CONFIDENCE[3]))
    )
    return split.select(
        "doc_id", "n_words", F.size("_phrases").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        listed(F.col("_phrases")).alias("base_labels"), listed(F.col("detections")).alias("labels"), score.alias("score"), "detections",
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences named in every text of ``documents``."""
    return scan(spark.read.parquet(f"{sf_dir}/documents.parquet"))
