"""Daily-run jobs over a folder of input tables, writing a fresh table store.

Inputs: ``bucket_objects`` is the bucket listing, ``trip_records`` holds
the rows of every trip file (a file's content is its rows with that
``file_name``), ``zone_lookup`` the zone file's rows.  Each job builds a new
store under the session's shared checkpoint folder, runs the daily steps
and returns a stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import staging
from tripflow.operators.lookups import ranking_columns
from tripflow.plans import incremental as inc
from tripflow.session import fresh_work_dir
from tripflow.sources import tables
from tripflow.sources.bucket import TableTripSource
from tripflow.sources.store import TableStore

# Files staged before the run in ``stage_pending_files`` unless told otherwise.
DEFAULT_STAGED = [f"trip data/yellow_rides_2019-{m:02d}.csv" for m in range(1, 7)]


def new_store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, fresh_work_dir(spark, label))


def inputs(spark: SparkSession, folder: str):
    listing = tables.bucket_objects(spark, folder)
    source = TableTripSource(tables.trip_records(spark, folder))
    zones = tables.zone_lookup(spark, folder)
    return listing, source, zones


def load_zones(spark: SparkSession, folder: str, runs: int = 2) -> DataFrame:
    """The zone dimension after ``runs`` loads of the same file (loaded once)."""
    store = new_store(spark, "load-zones")
    zones = tables.zone_lookup(spark, folder)
    for _ in range(runs):
        inc.load_zones(store, zones)
    return store.read("zone_lookup")


def ingest_trips(spark: SparkSession, folder: str, runs: int = 1) -> DataFrame:
    """The landing table after ``runs`` daily landings from an empty store."""
    store = new_store(spark, "ingest")
    listing, source, _ = inputs(spark, folder)
    for _ in range(runs):
        inc.ingest_trips(store, listing, source)
    return store.read("taxis")


def stage_pending_files(spark: SparkSession, folder: str, staged=None) -> DataFrame:
    """The staged table after one staging run, when the files in ``staged`` were staged elsewhere.

    ``trip_records`` is the landing table; the fill value is the rounded
    mean over all of it, staged files included.
    """
    store = new_store(spark, "stage-pending")
    rows = inc.pending_rows(tables.trip_records(spark, folder), list(DEFAULT_STAGED if staged is None else staged),
                            tables.zone_lookup(spark, folder))
    store.replace_partitions("stg_taxis_data", rows)
    return store.read("stg_taxis_data")


def _run_all(spark: SparkSession, folder: str, label: str, rank_mode=None, histories=False, verbatim=True):
    """A store after daily runs until nothing is pending.

    With ``verbatim``, zone names are the zone file's text as it is; otherwise null tokens count as
    missing names.
    """
    store = new_store(spark, label)
    listing, source, zones = inputs(spark, folder)
    inc.run_until_no_pending(store, listing, source, zones, rank_mode=rank_mode, histories=histories,
                             dimension=zones if verbatim else None)
    return store


def run_until_no_pending(spark: SparkSession, folder: str) -> DataFrame:
    """The staged table after daily runs until nothing is pending."""
    return _run_all(spark, folder, "daily").read("stg_taxis_data")


def fill_value_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """The passenger fill value each daily run's staging used."""
    return inc.fill_values_by_run(tables.bucket_objects(spark, folder),
                                  tables.trip_records(spark, folder))


def rankings_append_mode(spark: SparkSession, folder: str) -> DataFrame:
    """The zone ranking table when every run re-ranks all months and appends."""
    store = _run_all(spark, folder, "append", rank_mode="append")
    return store.read("popular_destination_zones")


def rerank_new_months(spark: SparkSession, folder: str) -> DataFrame:
    """The zone ranking table when each run replaces only the months it staged."""
    store = _run_all(spark, folder, "rerank", rank_mode="replace")
    return store.read("popular_destination_zones")


def lookup_stored_ranking(spark: SparkSession, folder: str, table: str = "popular_destination_zones",
                          pickup: str = "Central Terminal", month="2019-12-01") -> DataFrame:
    """One origin and month from the rankings that the daily runs stored, most popular first."""
    ranking_columns(table)
    store = _run_all(spark, folder, "lookup", rank_mode="replace")
    return inc.lookup_stored(store, table, pickup, month).toDF("month", "pickup", "dropoff", "rank")


def refresh_all(spark: SparkSession, folder: str) -> DataFrame:
    """Bring all seven tables up to date; returns each table's row count."""
    store = _run_all(spark, folder, "refresh", rank_mode="replace", histories=True, verbatim=False)
    return inc.table_counts(store)


# A user transform: staged trips and passengers per pickup borough and
# service zone per month, written against table parameters.
BOROUGH_SERVICE_SUMMARY = [
    """CREATE OR REPLACE TEMP VIEW staged_in_scope AS
       SELECT month, pickup_borough, pickup_service_zone, c_passenger_count
       FROM IDENTIFIER(:staged) WHERE total_amount >= :min_total""",
    """SELECT month, pickup_borough, pickup_service_zone,
              count(*) AS trips, CAST(sum(c_passenger_count) AS BIGINT) AS passengers
       FROM staged_in_scope GROUP BY month, pickup_borough, pickup_service_zone""",
]


def sql_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Run user SQL statements over the tables, names passed as parameters."""
    staged = staging.stage_landing(tables.trip_records(spark, folder), tables.zone_lookup(spark, folder))
    return inc.run_sql(spark, BOROUGH_SERVICE_SUMMARY, {"staged": staged}, {"min_total": 0})


def staging_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """Staging run log of a full daily sequence (run, files, counts, fill)."""
    return _run_all(spark, folder, "runlog").read("staging_runs").orderBy(F.col("run"))
