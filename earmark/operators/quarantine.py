"""Raw records that can't be read: set aside with a reason, so that all others are staged."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from earmark.operators import staging as G
from earmark.schemas import FEATURE_RECORD_TEXT, PLAY_RECORD_TEXT
from earmark.sources.store import replace_table

BROKEN = "_broken"
NO_OBJECT = "not a JSON object"
# What staging reads as something else than text.
PLAY_FIELDS = {"played_at": "time", "duration_ms": "number", "popularity": "number", "explicit": "boolean"}
FEATURE_FIELDS = {
    c: "number"
    for c in (
        "danceability", "energy", "key", "loudness", "mode", "speechiness", "acousticness", "instrumentalness", "liveness", "valence", "tempo", "time_signature",
    )
}
DATE_AND_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}"


def _readable(text: Column, kind: str) -> Column:
    if kind == "time":
        return text.rlike(DATE_AND_TIME) & text.try_cast("timestamp").isNotNull()
    return text.try_cast("double" if kind == "number" else "boolean").isNotNull()


def check_records(raw: DataFrame, record: T.StructType, fields: dict[str, str]) -> DataFrame:
    """Add ``reason`` to every raw row: why its record can't be staged, or NULL.

    A record has to be a JSON object, and what staging reads as a number, boolean
    or time has to be one, also if written as text. Missing keys and nulls are fine.
    """
    typed = T.StructType([f for f in record.fields if f.name in fields] + [T.StructField(BROKEN, T.StringType())])
    parsed = F.from_json("raw_data", typed, {"columnNameOfCorruptRecord": BROKEN})
    checked = raw.withColumn("_r", parsed)
    whole = F.col(f"_r.{BROKEN}").isNull() & F.trim("raw_data").startswith("{") & F.trim("raw_data").endswith("}")
    wrong = [
        F.when(F.col(f"_r.{name}").isNotNull() & ~_readable(F.col(f"_r.{name}"), kind), F.lit(f"{name} is not a {kind}"))
        for name, kind in fields.items()
    ]
    return checked.withColumn("reason", F.when(~F.coalesce(whole, F.lit(False)), NO_OBJECT).otherwise(F.coalesce(*wrong))).drop("_r")


def stage_readable(play_log: DataFrame, feature_log: DataFrame, root: str) -> DataFrame:
    """Stage all readable records under ``root`` and write the others, unchanged, to ``quarantine``.

    If the latest record of a play or track is unreadable, its latest readable one is
    staged. Returns the number of accepted and quarantined rows by source and batch.
    """
    checked = {
        "play_log": check_records(play_log, PLAY_RECORD_TEXT, PLAY_FIELDS),
        "feature_log": check_records(feature_log, FEATURE_RECORD_TEXT, FEATURE_FIELDS),
    }
    stage = {"play_log": ("plays", G.stage_plays), "feature_log": ("audio_features", G.stage_audio_features)}
    counts = []
    for source, rows in checked.items():
        name, staged = stage[source]
        rows = replace_table(rows, f"{root}/checked/{source}")  # the check is the costliest step: done once
        replace_table(rows.where(F.col("reason").isNotNull()), f"{root}/quarantine/{source}")
        replace_table(staged(rows.where(F.col("reason").isNull()).drop("reason")), f"{root}/staging/{name}")
        accepted = F.count_if(F.col("reason").isNull()).alias("accepted")
        counts.append(rows.groupBy(F.lit(source).alias("source"), "batch_id").agg(accepted, F.count("reason").alias("quarantined")))
    return reduce(DataFrame.unionByName, counts)
