"""Destination rankings per month and origin, and their rank-change history.

A ranking aggregates staged trips per (month, origin, destination) with a
partial map-side aggregate, then numbers the destinations of each
(month, origin) with ``row_number``.  Both shuffles carry aggregated rows
only, whose count is bounded by months x origins x destinations, so a hot
pickup zone never lands whole in one task.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.text import REQUIRED_PARTS
from tripflow.schemas import RANK_COLUMN

ZONES = ("pickup_zone", "dropoff_zone")
BOROUGHS = ("pickup_borough", "dropoff_borough")


def rankable(staged: DataFrame) -> DataFrame:
    """Staged rows that count for rankings: total amount zero or more."""
    return staged.where(F.col("total_amount") >= 0)


def passengers_metric() -> Column:
    """Sum of filled passenger counts."""
    return F.sum("c_passenger_count").cast("long")


def rides_metric(staged: DataFrame) -> Column:
    """Rides with a trip key: rows whose unique_id is not NULL.

    That is told from the parts of the key if the rows have them, so that no key is built only to be counted.
    """
    if not set(REQUIRED_PARTS) <= set(staged.columns):
        return F.count("unique_id")
    return F.count_if(reduce(and_, [F.col(part).isNotNull() for part in REQUIRED_PARTS]))


def pair_totals(staged: DataFrame, origin: str, dest: str, **metrics: Column) -> DataFrame:
    """Aggregates per (month, origin, destination) over rankable rows."""
    return (rankable(staged)
            .groupBy("month", origin, dest)
            .agg(*[m.alias(name) for name, m in metrics.items()]))


def rank_by(totals: DataFrame, origin: str, dest: str, metric: str) -> DataFrame:
    """Number each (month, origin)'s destinations 1..n, metric descending.

    Ties go to the destination name ascending (code-point order), NULL
    last; a NULL metric sorts first, as in descending SQL order.
    """
    w = Window.partitionBy("month", origin).orderBy(
        F.col(metric).desc_nulls_first(), F.col(dest).asc_nulls_last())
    return totals.withColumn(RANK_COLUMN, F.row_number().over(w).cast("long"))


def rank_destinations(staged: DataFrame, origin: str, dest: str, metric: Column,
                      keep_metric: str | None = None) -> DataFrame:
    """Full destination ranking; every destination is kept.

    Returns ``month, origin, dest, rank_sum_passenger_count`` and, when
    ``keep_metric`` names it, the metric as an extra column.
    """
    name = keep_metric or "_metric"
    ranked = rank_by(pair_totals(staged, origin, dest, **{name: metric}), origin, dest, name)
    cols = ["month", origin, dest, RANK_COLUMN] + ([name] if keep_metric else [])
    return ranked.select(*cols)


def zone_ranking(staged: DataFrame) -> DataFrame:
    """Dropoff zones ranked by passengers per month and pickup zone."""
    return rank_destinations(staged, *ZONES, passengers_metric())


def borough_ranking(staged: DataFrame) -> DataFrame:
    """Dropoff boroughs ranked by rides per month and pickup borough."""
    return rank_destinations(staged, *BOROUGHS, rides_metric(staged))


def rank_changes(ranking: DataFrame, origin: str, dest: str) -> DataFrame:
    """Months in which a (origin, rank) gets a new holder.

    ``lag_d`` is the holder of the same origin and rank in the latest
    earlier stored month.  A row is kept when ``lag_d`` is NULL or differs
    from the destination under SQL three-valued logic: a change to a NULL
    destination is dropped, NULL after NULL is kept.
    """
    w = Window.partitionBy(RANK_COLUMN, origin).orderBy("month")
    with_lag = ranking.withColumn("lag_d", F.lag(dest, 1).over(w))
    keep = (F.col(dest) != F.col("lag_d")) | F.col("lag_d").isNull()
    return with_lag.where(keep).select("month", origin, dest, RANK_COLUMN, "lag_d")


def zone_history(ranking: DataFrame) -> DataFrame:
    return rank_changes(ranking, *ZONES)


def borough_history(ranking: DataFrame) -> DataFrame:
    return rank_changes(ranking, *BOROUGHS)


def fine_totals(staged: DataFrame) -> DataFrame:
    """Passengers and rides per month, both zones and both boroughs: all that either ranking needs."""
    return (rankable(staged).groupBy("month", *ZONES, *BOROUGHS)
            .agg(passengers_metric().alias("_passengers"), rides_metric(staged).alias("_rides")))


def both_rankings(fine: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Zone and borough rankings from one table of ``fine_totals``.

    Its size is bounded by months x zone pairs.  Write it first: each ranking reads it once.
    """
    zone_totals = fine.groupBy("month", *ZONES).agg(F.sum("_passengers").cast("long").alias("_metric"))
    borough_totals = fine.groupBy("month", *BOROUGHS).agg(F.sum("_rides").cast("long").alias("_metric"))
    zones = rank_by(zone_totals, *ZONES, "_metric").select("month", *ZONES, RANK_COLUMN)
    boroughs = rank_by(borough_totals, *BOROUGHS, "_metric").select("month", *BOROUGHS, RANK_COLUMN)
    return zones, boroughs
