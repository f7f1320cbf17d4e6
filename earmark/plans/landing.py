"""Loading all landed pages into the raw logs, one registered load per table and fetch date."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.sources import loads as L
from earmark.sources import raw as R
from earmark.sources import tables


class Landing(NamedTuple):
    """How a table of landed pages is read, turned into records, and where those go."""

    read: Callable[[SparkSession, str], DataFrame]
    to_raw: Callable[..., DataFrame]
    log: str


LANDINGS = {
    "play_pages": Landing(tables.play_pages, L.play_pages_to_raw, "plays"),
    "feature_pages": Landing(tables.feature_pages, L.feature_pages_to_raw, "features"),
    "playlist_pages": Landing(tables.playlist_pages, L.playlist_pages_to_raw, "playlists"),
    "playlist_track_pages": Landing(tables.playlist_track_pages, L.playlist_track_pages_to_raw, "playlist_tracks"),
}


def load_landed_pages(spark: SparkSession, root: str, raw_root: str, loaded_at: dt.datetime | str, fetched_until: dt.datetime | str | None = None) -> DataFrame:
    """Load the pages landed under ``root`` into the four raw logs below ``raw_root``; return the register.

    All pages of one table that were fetched on one UTC date are a load, whose id
    is that date. Running again, after a stop or when further pages have landed,
    replaces the records of the loads concerned. ``fetched_until`` leaves out
    later pages. Columns: source, load_date and records.
    """
    extracted_at = R.as_utc(loaded_at).isoformat()
    registers = []
    for source, landing in LANDINGS.items():
        pages = landing.read(spark, root)
        if fetched_until is not None:
            pages = pages.where(F.col("fetched_at") <= R.utc_instant(fetched_until))
        load = F.date_format("fetched_at", "yyyy-MM-dd").alias("load")
        records = landing.to_raw(pages, loaded_at, extracted_at, carry=("fetched_at",)).withColumn("load", load).drop("fetched_at")
        path = f"{raw_root}/{landing.log}"
        R.append_loads(records, pages.select(load), path)
        registers.append(R.read_loads(spark, path).select(F.lit(source).alias("source"), F.to_date("load").alias("load_date"), "records"))
    return reduce(DataFrame.unionByName, registers)
