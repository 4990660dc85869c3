"""Date expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_to_date(seconds: Column) -> Column:
    """UTC calendar date of epoch seconds (floor division, so -1 is 1969-12-31),
    independent of the session time zone."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))
