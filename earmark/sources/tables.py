"""Read the landed tables of a data folder, one Parquet table per name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from earmark import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan ``<root>/<name>.parquet``, with a declared schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def spread(log: DataFrame) -> DataFrame:
    """Deal the records of a small log out over all cores.

    Parsing JSON is the costliest step for a row. A large log arrives in many splits
    and is left alone; one that is a single small file would be parsed by one task.
    """
    cores = log.sparkSession.sparkContext.defaultParallelism
    return log.repartition(cores, F.xxhash64("raw_data")) if log.rdd.getNumPartitions() < cores else log


def play_log(spark: SparkSession, root: str) -> DataFrame:
    """The raw play log: listener_id, raw_data (JSON text), loaded_at, batch_id."""
    return spread(read_table(spark, root, "play_log", schemas.RAW_PLAYS))


def feature_log(spark: SparkSession, root: str) -> DataFrame:
    """The raw audio-feature log: raw_data (JSON text), loaded_at, batch_id."""
    return spread(read_table(spark, root, "feature_log", schemas.RAW_LOG))


def play_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "play_pages", schemas.PLAY_PAGES)


def feature_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feature_pages", schemas.FEATURE_PAGES)


def playlist_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "playlist_pages", schemas.PLAYLIST_PAGES)


def playlist_track_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "playlist_track_pages", schemas.PLAYLIST_TRACK_PAGES)


def artist_profiles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "artist_profiles", schemas.ARTIST_PROFILES)
