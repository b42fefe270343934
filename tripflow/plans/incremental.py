"""Incremental runs over the table store: the daily refresh and its steps.

One daily run: load the zone dimension once, stage landed files that are
not staged yet (recovery from an earlier failure), land the oldest pending
trip file of the last five in the bucket, stage it, re-rank the months it
touched and rebuild both histories.  Every step is repeatable: landing and
staging replace whole ``file_name`` partitions, rankings replace whole
``month`` partitions, histories are rebuilt in full.

Only file keys and month values (a handful per run) are collected to the
Spark driver; all row work runs as Spark jobs.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions import text
from tripflow.operators import rankings, staging
from tripflow.operators.lookups import lookup, ranking_columns
from tripflow.sources import bucket
from tripflow.sources.store import TableStore

RANK_MODES = ("replace", "append")


@dataclass
class RunResult:
    run: int
    landed: list[str] = field(default_factory=list)
    staged: list[str] = field(default_factory=list)
    months: list = field(default_factory=list)

    @property
    def did_work(self) -> bool:
        return bool(self.landed or self.staged)


# -- dimension ------------------------------------------------------------
def normalize_zone_rows(zone_rows: DataFrame) -> DataFrame:
    """Zone file rows with null tokens turned into NULL (other text verbatim)."""
    return zone_rows.select(
        F.col("locationid").cast("int").alias("locationid"),
        *[text.null_tokens_to_null(F.col(c)).alias(c) for c in ("borough", "zone", "service_zone")],
        "bucket", "file_name")


def load_zones(store: TableStore, zone_rows: DataFrame) -> bool:
    """Load the dimension file once; later runs for the same file append nothing.

    Returns True when rows were appended.
    """
    store.create_namespace("landing")
    present = store.file_names("zone_lookup")
    incoming = zone_rows.select("file_name").distinct()
    new_files = [r.file_name for r in incoming.join(present, "file_name", "left_anti").collect()]
    if not new_files:
        return False
    rows = normalize_zone_rows(zone_rows.where(F.col("file_name").isin(new_files)))
    store.append("zone_lookup", rows)
    return True


# -- landing --------------------------------------------------------------
def pending_keys(store: TableStore, listing: DataFrame, max_files: int = 1,
                 last_n: int = bucket.DEFAULT_WINDOW, **match) -> list[str]:
    """The oldest not-yet-landed keys among the last ``last_n`` matching keys."""
    window = bucket.window_keys(listing, last_n=last_n, **match)
    todo = window.join(store.file_names("landed_files"), "file_name", "left_anti")
    return [r.file_name for r in todo.orderBy("position").limit(max_files).collect()]


def land_files(store: TableStore, source, keys: list[str]) -> list[str]:
    """Land whole files; each file's partition is replaced atomically at commit.

    Afterwards every key is recorded with its totals, one without rows too, so that an empty file
    neither comes up again nor holds up later ones.  If a run fails in between, the next one lands
    the same files again in place of the first copy.
    """
    if keys:
        store.replace_partitions("taxis", source.read(keys))
        record_landed(store, keys)
    return keys


def record_landed(store: TableStore, keys: list[str]) -> None:
    named = store.spark.createDataFrame([(key,) for key in keys], "file_name string")
    totals = store.read("taxis").where(F.col("file_name").isin(keys)).groupBy("file_name").agg(*staging.passenger_totals())
    store.replace_partitions("landed_files", named.join(totals, "file_name", "left").fillna(0, ["rows", "counted"]))


def ingest_trips(store: TableStore, listing: DataFrame, source, max_files: int = 1,
                 **match) -> list[str]:
    """Land at most ``max_files`` pending trip files; nothing pending is a no-op."""
    store.ensure("taxis")
    return land_files(store, source, pending_keys(store, listing, max_files, **match))


# -- staging --------------------------------------------------------------
def pending_rows(landing: DataFrame, staged_files: list[str], zones: DataFrame) -> DataFrame:
    """Staged rows of landed files not in ``staged_files``.

    The fill value is the rounded mean over the whole landing table, staged files included.
    """
    todo = landing.where(~F.col("file_name").isin(staged_files))
    return staging.stage_trips(todo, zones, staging.fill_value(landing))


def record_staged(store: TableStore, keys: list[str]) -> list[str]:
    """Keep the months and row counts of newly staged files, so that later runs needn't read staged rows for
    them; returns the keys that have rows."""
    rows = store.read("stg_taxis_data").where(F.col("file_name").isin(keys)).groupBy("file_name", "month").agg(F.count("*").alias("rows"))
    store.replace_partitions("staged_files", rows)
    return [r.file_name for r in store.file_names("staged_files").where(F.col("file_name").isin(keys)).collect()]


def stage_pending(store: TableStore, run: int | None = None, zones: DataFrame | None = None) -> list[str]:
    """Stage every landed file that is not staged yet; returns the keys that now have staged rows.

    ``zones`` is the dimension to take names from, by default the stored one, in which null tokens
    are NULL.  The set of staged files is frozen (collected) before anything is written; the fill
    value covers the landing table as it is now and is logged with the run.  A file with no
    surviving rows writes no partition, so it stays pending and is scanned again next time.
    """
    store.ensure("stg_taxis_data")
    landed = store.read("landed_files")
    todo = [r.file_name for r in landed.where("rows > 0").select("file_name")
            .join(store.file_names("staged_files"), "file_name", "left_anti").collect()]
    if not todo:
        return []
    stats = staging.combined_stats(landed).first()
    rows = staging.stage_trips(store.read("taxis").where(F.col("file_name").isin(todo)),
                               store.read("zone_lookup") if zones is None else zones, F.lit(stats.fill).cast("long"))
    store.replace_partitions("stg_taxis_data", rows)
    staged = record_staged(store, todo)
    if run is not None and staged:
        log = store.spark.createDataFrame(
            [(run, ",".join(sorted(staged)), stats.rows, stats.counted,
              stats.mean_passengers, stats.fill)], store.spec("staging_runs").schema)
        store.append("staging_runs", log)
    return staged


# -- rankings and histories ----------------------------------------------
RANKINGS = {
    "popular_destination_zones": rankings.zone_ranking,
    "popular_destination_borough_rides": rankings.borough_ranking,
}
HISTORIES = {
    "history_table_zones_passengers": ("popular_destination_zones", rankings.zone_history),
    "history_table_borough_rides": ("popular_destination_borough_rides", rankings.borough_history),
}


def months_of(df: DataFrame) -> list:
    return [r.month for r in df.select("month").distinct().collect()]


def rank_months(store: TableStore, staged_files: list[str], mode: str = "replace",
                tables=tuple(RANKINGS)) -> list:
    """Re-rank after a staging run.

    ``replace``: rank the months of the newly staged files plus any staged
    month missing from a ranking, over all staged rows of those months, and
    replace exactly those month partitions.  ``append``: rank every staged
    month and append (earlier months pile up copies).
    """
    if mode not in RANK_MODES:
        raise ValueError(f"mode must be one of {RANK_MODES}")
    staged, files = store.read("stg_taxis_data"), store.read("staged_files")
    touched = set(months_of(files.where(F.col("file_name").isin(staged_files)))) if staged_files else set()
    done = []
    for table in tables:
        store.ensure(table)
        if mode == "append":
            if staged_files:
                store.append(table, RANKINGS[table](staged))
            continue
        missing = set(months_of(files.select("month").distinct()
                                .join(store.read(table).select("month").distinct(), "month", "left_anti")))
        months = sorted(touched | missing)
        if months:
            store_ranking(store, table, staged.where(F.col("month").isin(months)))
        done = sorted(set(done) | set(months))
    return done


def store_ranking(store: TableStore, table: str, staged: DataFrame) -> None:
    """Replace the ranking's months that ``staged`` covers.

    Rows are sorted by origin within a month, so that a lookup skips the row groups of other origins.
    """
    order = ["month", *ranking_columns(table)]
    store.replace_partitions(table, RANKINGS[table](staged).repartitionByRange(*order[:2]).sortWithinPartitions(*order))


def lookup_stored(store: TableStore, table: str, pickup: str, month) -> DataFrame:
    """One origin's stored ranking for one month, read from that month's partition alone."""
    ranking_columns(table)
    return lookup(store.read(table), table, pickup, month)


def rebuild_histories(store: TableStore) -> None:
    """Replace both history tables from the current rankings."""
    for table, (ranking, history) in HISTORIES.items():
        store.ensure(ranking)
        store.replace(table, history(store.read(ranking)))


# -- runs -----------------------------------------------------------------
def daily_run(store: TableStore, listing: DataFrame, source, zone_rows: DataFrame,
              run: int = 1, rank_mode: str | None = "replace", histories: bool = True,
              dimension: DataFrame | None = None) -> RunResult:
    """One daily run; see the module docstring for the order of steps.

    Zone names come from ``dimension``, by default the stored zone table.
    """
    result = RunResult(run)
    load_zones(store, zone_rows)
    result.staged += stage_pending(store, run, dimension)
    result.landed = ingest_trips(store, listing, source)
    result.staged += stage_pending(store, run, dimension)
    if rank_mode and (result.staged or rank_mode == "replace"):
        result.months = rank_months(store, result.staged, rank_mode)
        if histories:
            rebuild_histories(store)
    return result


def run_until_no_pending(store: TableStore, listing: DataFrame, source, zone_rows: DataFrame,
                         rank_mode: str | None = None, histories: bool = False,
                         dimension: DataFrame | None = None) -> list[RunResult]:
    """Repeat daily runs until one lands no file and stages no row.

    That comes at last after one run for each file: a landed file is recorded, with or without rows.
    """
    results = []
    for run in itertools.count(1):
        results.append(daily_run(store, listing, source, zone_rows, run, rank_mode, histories, dimension))
        if not results[-1].did_work:
            return results


def fill_values_by_run(listing: DataFrame, landing_rows: DataFrame, **match) -> DataFrame:
    """The fill value each daily run's staging uses, from an empty landing table.

    Run k lands the k-th key of the window (ascending key order), so the
    landing table after run k holds the files of runs 1..k; the fill is the
    rounded mean over those rows.  Per-file totals are aggregated first;
    the running sums then cover one row per run.
    """
    window = bucket.window_keys(listing, **match)
    per_file = (landing_rows.groupBy("file_name")
                .agg(F.count(F.lit(1)).alias("_rows"), F.count("passenger_count").alias("_counted"),
                     F.sum(F.col("passenger_count").cast("long")).alias("_total")))
    runs = window.join(per_file, "file_name")
    w = Window.orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    cum = runs.select(
        F.row_number().over(Window.orderBy("position")).cast("long").alias("run"), "file_name",
        F.sum("_rows").over(w).cast("long").alias("landing_rows"),
        F.sum("_counted").over(w).cast("long").alias("counted"),
        F.sum("_total").over(w).cast("long").alias("_total"))
    return cum.select("run", "file_name", "landing_rows", "counted",
                      (F.col("_total") / F.col("counted")).alias("mean_passengers"),
                      staging.rounded_mean(F.col("_total"), F.col("counted")).alias("fill"))


# -- SQL extension point ---------------------------------------------------
def run_sql(spark: SparkSession, statements: list[str], tables: dict[str, DataFrame],
            args: dict | None = None) -> DataFrame | None:
    """Run user SQL statements in order over named tables.

    Each table is exposed as a temporary view; statements refer to tables
    through named parameters (``IDENTIFIER(:trips)``), which are bound to
    the view names, and may use further ``:name`` parameters from ``args``.
    Returns the result of the last statement.
    """
    bound = dict(args or {})
    for name, df in tables.items():
        view = f"{name}"
        df.createOrReplaceTempView(view)
        bound[name] = view
    result = None
    for stmt in statements:
        used = {k: v for k, v in bound.items() if f":{k}" in stmt}
        result = spark.sql(stmt, args=used or None)
    return result


def store_tables(store: TableStore) -> dict[str, DataFrame]:
    """The store's tables by name, for ``run_sql``."""
    return {name: store.read(name) for name in ("zone_lookup", "taxis", "stg_taxis_data",
                                                 *RANKINGS, *HISTORIES)}


def table_counts(store: TableStore) -> DataFrame:
    """Row count per stored table (one small aggregate per table)."""
    parts = [store.read(n).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
             for n in store_tables(store)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
