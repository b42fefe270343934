"""Staging: key, date, month-check, enrich and fill landed trips.

Staging never shuffles trip rows: the zone dimension is joined by
broadcast (after a size check) in both roles, and the passenger fill value
is one global aggregate evaluated as a scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow import schemas
from tripflow.functions import dates, text
from tripflow.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small

UNKNOWN = "Unknown"


def passenger_stats(landing: DataFrame) -> DataFrame:
    """One row over the whole landing table: the passenger fill value.

    ``rows`` counts all rows, ``counted`` those with a passenger count,
    ``mean_passengers`` is their mean and ``fill`` that mean rounded to a
    whole number, halves away from zero (exact integer arithmetic).
    """
    return combined_stats(landing.agg(*passenger_totals()))


def passenger_totals() -> list[Column]:
    """Aggregates that ``combined_stats`` needs: rows, counted rows and their passengers."""
    return [F.count(F.lit(1)).alias("rows"), F.count("passenger_count").alias("counted"),
            F.sum(F.col("passenger_count").cast("long")).alias("total")]


def combined_stats(totals: DataFrame) -> DataFrame:
    """As ``passenger_stats``, from totals of parts of the landing table, such as its files."""
    whole = totals.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"), F.coalesce(F.sum("counted"), F.lit(0)).alias("counted"),
                       F.sum("total").alias("total"))
    return whole.select("rows", "counted", F.try_divide("total", "counted").alias("mean_passengers"),
                        rounded_mean(F.col("total"), F.col("counted")).alias("fill"))


def rounded_mean(total: Column, count: Column) -> Column:
    """round(total / count) with halves away from zero; NULL when count is 0."""
    num = F.abs(total) * 2 + count
    den = count * 2
    magnitude = F.floor(num / den).cast("long")
    # Correct the floating quotient so the result is exact for any longs.
    magnitude = (F.when(magnitude * den > num, magnitude - 1)
                 .when((magnitude + 1) * den <= num, magnitude + 1)
                 .otherwise(magnitude))
    return F.when(count > 0, F.when(total < 0, -magnitude).otherwise(magnitude))


def fill_value(landing: DataFrame) -> Column:
    """The fill value as a scalar-subquery column over the landing table."""
    return passenger_stats(landing).select("fill").scalar()


def in_file_month(trips: DataFrame) -> Column:
    """True for trips whose pickup falls in the month their file covers.

    The pickup text is parsed with an ANSI cast, so malformed text raises
    instead of being dropped silently.  NULL pickups give NULL (dropped).
    """
    pickup_date = dates.parse_pickup(F.col("tpep_pickup_datetime")).cast("date")
    return F.trunc(pickup_date, "month") == dates.file_month(F.col("file_name"))


def zone_roles(zones: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS):
    """The dimension projected for the pickup and dropoff roles."""
    dim = zones.select("locationid", "borough", "zone", "service_zone")
    dim = broadcast_if_small(dim, max_broadcast_rows)
    pickup = dim.select(
        F.col("locationid").alias("_pu_locationid"),
        F.col("borough").alias("_pu_borough"),
        F.col("zone").alias("_pu_zone"),
        F.col("service_zone").alias("_pu_service_zone"))
    dropoff = dim.select(
        F.col("locationid").alias("_do_locationid"),
        F.col("borough").alias("_do_borough"),
        F.col("zone").alias("_do_zone"),
        F.col("service_zone").alias("_do_service_zone"))
    return pickup, dropoff


def stage_trips(trips: DataFrame, zones: DataFrame, fill: Column,
                max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Stage landed trips.

    Keeps trips with a pickup in their file's month, adds the trip key,
    month and day, joins the zone dimension as pickup and dropoff (left
    joins, so an unmatched trip keeps one row and a repeated location id
    multiplies rows), fills missing zone and service-zone names with
    ``Unknown`` (boroughs stay NULL) and fills a missing passenger count
    with ``fill``.  Returns the staged columns in table order.
    """
    pickup_ts = dates.parse_pickup(F.col("tpep_pickup_datetime"))
    kept = text.with_trip_key(trips.where(in_file_month(trips)))
    pickup, dropoff = zone_roles(zones, max_broadcast_rows)
    joined = (kept
              .join(pickup, F.col("pulocationid") == F.col("_pu_locationid"), "left")
              .join(dropoff, F.col("dolocationid") == F.col("_do_locationid"), "left"))
    out = [
        F.col("unique_id"),
        dates.month_start(pickup_ts).alias("month"),
        dates.day_start(pickup_ts).alias("day"),
        *[F.col(c) for c in schemas.LANDING_COLUMNS],
        F.col("_pu_borough").alias("pickup_borough"),
        F.coalesce(F.col("_pu_zone"), F.lit(UNKNOWN)).alias("pickup_zone"),
        F.coalesce(F.col("_pu_service_zone"), F.lit(UNKNOWN)).alias("pickup_service_zone"),
        F.col("_do_borough").alias("dropoff_borough"),
        F.coalesce(F.col("_do_zone"), F.lit(UNKNOWN)).alias("dropoff_zone"),
        F.coalesce(F.col("_do_service_zone"), F.lit(UNKNOWN)).alias("dropoff_service_zone"),
        F.coalesce(F.col("passenger_count").cast("long"), fill)
        .cast("decimal(10,0)").alias("c_passenger_count"),
    ]
    return joined.select(*out)


def stage_landing(landing: DataFrame, zones: DataFrame, **kw) -> DataFrame:
    """Stage a whole landing table with its own fill value (nothing staged before)."""
    return stage_trips(landing, zones, fill_value(landing), **kw)


def trip_unique_ids(landing: DataFrame) -> DataFrame:
    """Every landed row with its hash input and trip key (NULL when a part is NULL)."""
    keyed = text.with_trip_key(landing.select(*schemas.LANDING_COLUMNS), hash_col="hash_input")
    return keyed.select("file_name", "hash_input", "unique_id")
