"""Lookups of one origin's ranking for one month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.schemas import RANK_COLUMN

# Stored ranking tables and their (origin, destination) columns.
RANKING_TABLES = {
    "popular_destination_zones": ("pickup_zone", "dropoff_zone"),
    "popular_destination_borough_rides": ("pickup_borough", "dropoff_borough"),
}


def ranking_columns(table: str) -> tuple[str, str]:
    """Origin and destination columns of a ranking table; unknown names raise."""
    try:
        return RANKING_TABLES[table]
    except KeyError:
        raise ValueError(
            f"unknown ranking table {table!r}; expected one of {sorted(RANKING_TABLES)}"
        ) from None


def as_date(month) -> dt.date:
    """Accept a date, a datetime or ``yyyy-MM-dd`` text."""
    if isinstance(month, dt.datetime):
        return month.date()
    if isinstance(month, dt.date):
        return month
    return dt.date.fromisoformat(str(month))


def lookup(ranking: DataFrame, table: str, pickup: str, month) -> DataFrame:
    """Rows of one origin's ranking in one month, most popular first.

    The origin matches exactly (case, blanks and quotes matter) and the
    month must be the stored month start; values travel as typed literals.
    ``month`` comes back as ``yyyy-MM-dd`` text.
    """
    origin, dest = ranking_columns(table)
    month_ts = F.lit(as_date(month)).cast("timestamp_ntz")
    hit = ranking.where((F.col(origin) == F.lit(pickup)) & (F.col("month") == month_ts))
    return (hit.select(F.date_format("month", "yyyy-MM-dd").alias("month"),
                       origin, dest, RANK_COLUMN)
            .orderBy("month", RANK_COLUMN))
