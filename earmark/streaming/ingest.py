"""Load each newly landed recently-played page file into a raw play log, once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark import schemas
from earmark.schemas import PLAY_RECORD_KEYS
from earmark.sources import pages as P
from earmark.sources import raw as R
from earmark.streaming.runner import run_available


def play_page_stream(spark: SparkSession, landing: str, file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """New page files under ``landing`` as a stream of raw play records.

    The load time (and batch id) is the time of the trigger that reads them.
    """
    reader = spark.readStream.schema(schemas.PLAY_PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    pages = reader.parquet(landing)
    records = P.play_records(pages, P.iso_text(F.current_timestamp()))
    raw = R.stream_to_raw(records, PLAY_RECORD_KEYS, R.LISTENING_HISTORY, carry=("listener_id",))
    return raw.withColumn("load_date", F.to_date("loaded_at"))


def stream_ingest_plays(
    spark: SparkSession,
    landing: str,
    log_path: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append every page file not yet loaded to the raw play log at ``log_path``.

    Restarting from ``checkpoint`` resumes after the last committed file.
    Returns a scan of the log.
    """
    run_available(play_page_stream(spark, landing, file_glob, max_files_per_trigger), log_path, checkpoint, ("load_date",))
    return spark.read.parquet(log_path).select("listener_id", "raw_data", "loaded_at", "batch_id")
