"""Running a streaming query over all available input, then stopping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def run_available(
    stream: DataFrame,
    sink: str,
    checkpoint: str,
    partition_by: Sequence[str] = (),
    output_mode: str = "append",
    state_partitions: int | None = None,
) -> None:
    """Write ``stream`` to the Parquet file sink ``sink`` until no input is left.

    The sink's metadata log and the checkpoint make the output exactly-once:
    a batch interrupted before commit is redone, a committed one never is.
    A stateful query fixes its number of state partitions when it first
    starts: ``state_partitions``, by default the session's number of shuffle
    partitions. Choose it for the largest load to come, not for the first.
    """
    spark = stream.sparkSession
    writer = stream.writeStream.format("parquet").outputMode(output_mode).option("checkpointLocation", checkpoint).option("path", sink)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    previous = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(state_partitions or previous))
    try:
        query = writer.trigger(availableNow=True).start()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, previous)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
