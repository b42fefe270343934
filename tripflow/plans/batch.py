"""Batch jobs over a folder of input tables; each returns a DataFrame.

Every job takes ``(spark, folder)``: ``folder`` holds the input tables as
``<name>.parquet`` (``trip_records`` is the landing table of landed trip
files, ``zone_lookup`` the zone dimension as loaded, ``bucket_objects`` a
bucket listing, ``trip_file_lines`` raw uploaded CSV lines and
``lookup_requests`` ranking lookups).  Results are lazy DataFrames.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions import dates
from tripflow.operators import lookups, profiles, reports, requests, rankings, staging
from tripflow.session import stored
from tripflow.sources import bucket, tables, uploads

DEFAULT_ZONE = "Central Terminal"
DEFAULT_BOROUGH = "Northbridge"
DEFAULT_MONTH = dt.date(2019, 8, 1)


def staged_trips(spark: SparkSession, folder: str) -> DataFrame:
    """All landed trips staged at once (one fill value over the landing table)."""
    return staging.stage_landing(tables.trip_records(spark, folder), tables.zone_lookup(spark, folder))


def month_staged(spark: SparkSession, folder: str, month) -> DataFrame:
    """Staged trips of one month.

    Staging keeps a trip only in its file's month, so only files of that month are read; the fill
    value still covers the whole landing table.
    """
    landing = tables.trip_records(spark, folder)
    files = landing.where(F.col("file_name").endswith(f"{lookups.as_date(month):%Y-%m}.csv"))
    return staging.stage_trips(files, tables.zone_lookup(spark, folder), staging.fill_value(landing))


# -- trips ----------------------------------------------------------------
def stage_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Staged trips: keyed, dated, month-checked, enriched and filled."""
    return staged_trips(spark, folder)


def trip_unique_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed row's hash input and trip key."""
    return staging.trip_unique_ids(tables.trip_records(spark, folder))


def landing_mean_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """The global passenger fill value and the counts behind it."""
    return staging.passenger_stats(tables.trip_records(spark, folder))


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files the landing table holds, with row counts."""
    return profiles.landed_files(tables.trip_records(spark, folder))


def out_of_month_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows dropped by the month check, per file and reason."""
    return profiles.out_of_month_trips(tables.trip_records(spark, folder))


def unmatched_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Location ids used by trips but absent from the zone dimension."""
    return profiles.unmatched_locations(tables.trip_records(spark, folder),
                                        tables.zone_lookup(spark, folder))


def trip_quality_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per-file defect counts that change staging and ranking results."""
    return profiles.trip_quality_by_file(tables.trip_records(spark, folder),
                                         tables.zone_lookup(spark, folder))


def reconcile_stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Landed, in-month and staged row counts per file."""
    return profiles.reconcile_stage_counts(tables.trip_records(spark, folder),
                                           tables.zone_lookup(spark, folder))


def repeated_trip_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Trip keys held by several rows: exact repeats versus hash collisions."""
    return profiles.repeated_trip_ids(tables.trip_records(spark, folder))


def zone_dimension_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated ids, shared names and missing values in the zone dimension."""
    return profiles.zone_dimension_issues(tables.zone_lookup(spark, folder))


# -- bucket listing -------------------------------------------------------
def list_trip_files(spark: SparkSession, folder: str) -> DataFrame:
    """Yellow 2019 trip-file keys in listing order, the last five marked."""
    return bucket.trip_files(tables.bucket_objects(spark, folder))


def file_month_from_key(spark: SparkSession, folder: str) -> DataFrame:
    """The month each object key covers (``yyyy-MM`` before a final ``.csv``)."""
    return tables.bucket_objects(spark, folder).select(
        "object_key", dates.file_month(F.col("object_key")).alias("file_month"))


# -- rankings -------------------------------------------------------------
def popular_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Dropoff zones ranked by passengers per month and pickup zone."""
    return rankings.zone_ranking(staged_trips(spark, folder))


def popular_boroughs(spark: SparkSession, folder: str) -> DataFrame:
    """Dropoff boroughs ranked by rides per month and pickup borough."""
    return rankings.borough_ranking(staged_trips(spark, folder))


def zone_history(spark: SparkSession, folder: str) -> DataFrame:
    """Months in which a pickup zone's rank gets a new dropoff zone."""
    return rankings.zone_history(popular_zones(spark, folder))


def borough_history(spark: SparkSession, folder: str) -> DataFrame:
    """Months in which a pickup borough's rank gets a new dropoff borough."""
    return rankings.borough_history(popular_boroughs(spark, folder))


def lookup_zone(spark: SparkSession, folder: str, pickup: str = DEFAULT_ZONE,
                month=DEFAULT_MONTH) -> DataFrame:
    """One pickup zone's destination ranking for one month."""
    return lookups.lookup(rankings.zone_ranking(month_staged(spark, folder, month)), "popular_destination_zones", pickup, month)


def lookup_borough(spark: SparkSession, folder: str, pickup: str = DEFAULT_BOROUGH,
                   month=DEFAULT_MONTH) -> DataFrame:
    """One pickup borough's destination ranking by rides for one month."""
    return lookups.lookup(rankings.borough_ranking(month_staged(spark, folder, month)), "popular_destination_borough_rides",
                          pickup, month)


def zone_pair_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """Passenger totals behind the zone ranking."""
    return reports.zone_pair_passengers(staged_trips(spark, folder))


def borough_pair_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Ride counts behind the borough ranking, with and without trip keys."""
    return reports.borough_pair_rides(staged_trips(spark, folder))


def top_destinations(spark: SparkSession, folder: str) -> DataFrame:
    """The three most popular dropoff zones per month and pickup zone."""
    return reports.top_destinations(staged_trips(spark, folder))


def daily_zone_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and passengers per pickup day and pickup zone."""
    return reports.daily_zone_passengers(staged_trips(spark, folder))


def origin_monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly passengers per pickup zone with the previous month's total."""
    return reports.origin_monthly_totals(staged_trips(spark, folder))


def rank_one_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive months with the same favourite destination."""
    return reports.rank_one_streaks(popular_zones(spark, folder))


def current_rank_holders(spark: SparkSession, folder: str) -> DataFrame:
    """Current holder of each pickup zone's rank and since when it holds it."""
    return reports.current_rank_holders(popular_zones(spark, folder))


def destination_rank_moves(spark: SparkSession, folder: str) -> DataFrame:
    """How each destination's rank moved since the pickup zone's previous ranked month."""
    return reports.destination_rank_moves(popular_zones(spark, folder))


def zone_history_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Months in which a rank is absent between two months that have it."""
    return reports.zone_history_gaps(popular_zones(spark, folder))


def ranking_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Where the zone ranking had to break ties between equal totals."""
    return reports.ranking_ties(staged_trips(spark, folder))


def approx_distinct_trips_per_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct trip keys per month and pickup zone."""
    return reports.approx_distinct_trips_per_origin(staged_trips(spark, folder))


def approx_trip_distance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile distance per month and pickup borough."""
    return reports.approx_trip_distance_quantiles(staged_trips(spark, folder))


# -- lookup requests ------------------------------------------------------
def lookup_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per table, pickup and month, retries counted once."""
    return requests.lookup_demand(tables.lookup_requests(spark, folder))


def answer_lookup_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every request answered against both rankings, or given a status."""
    fine = stored(rankings.fine_totals(staged_trips(spark, folder)), "totals")
    zone_ranking, borough_ranking = rankings.both_rankings(fine)
    return requests.answer_requests(tables.lookup_requests(spark, folder), zone_ranking, borough_ranking)


# -- uploaded CSV lines ---------------------------------------------------
def check_file_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Each uploaded file's header checked against the trip columns."""
    return uploads.check_file_headers(tables.trip_file_lines(spark, folder))


def count_null_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Fields per uploaded file and column that landing turns into NULL."""
    return uploads.count_null_tokens(tables.trip_file_lines(spark, folder))


def infer_landing_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Integer, real or text per uploaded file and column."""
    return uploads.infer_landing_schema(tables.trip_file_lines(spark, folder))


def validate_trip_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected uploaded lines, each with its reason."""
    return uploads.validate_trip_lines(tables.trip_file_lines(spark, folder))
