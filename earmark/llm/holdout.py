"""A fixed fifth of all documents that no model may learn from."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(id_col: str = "doc_id", parts: int = 5) -> Column:
    """True for the documents kept aside to measure accuracy; a null id is kept aside too."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % parts == 0, F.lit(True))
