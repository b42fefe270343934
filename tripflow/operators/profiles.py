"""Profiles of landed trips and of the zone dimension.

These explain why staging and ranking results look the way they do: rows
dropped by the month check, rows multiplied by repeated zone ids, trips
without a key, unknown locations, exact repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow import schemas
from tripflow.functions import dates, text
from tripflow.operators.joins import broadcast_if_small


def landed_files(landing: DataFrame) -> DataFrame:
    """Row count per landed file, exact repeats included."""
    return landing.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"))


def _pickup_date() -> Column:
    return dates.parse_pickup(F.col("tpep_pickup_datetime")).cast("date")


def _file_month() -> Column:
    return dates.file_month(F.col("file_name"))


def out_of_month_trips(landing: DataFrame) -> DataFrame:
    """Landed rows staging drops: NULL pickup, or pickup before/after the file month."""
    pickup = _pickup_date()
    fm = _file_month()
    reason = (F.when(F.col("tpep_pickup_datetime").isNull(), F.lit("null_pickup"))
              .when(pickup < fm, F.lit("earlier"))
              .when(pickup >= F.add_months(fm, 1), F.lit("later")))
    off = F.abs(dates.months_between_starts(pickup, fm))
    return (landing.select("file_name", reason.alias("reason"), off.alias("_off"))
            .where(F.col("reason").isNotNull())
            .groupBy("file_name", "reason")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.max("_off").cast("long").alias("months_off")))


def _zone_ids(zones: DataFrame) -> DataFrame:
    return broadcast_if_small(zones.select("locationid").distinct())


def unmatched_locations(landing: DataFrame, zones: DataFrame) -> DataFrame:
    """Location ids used by trips (per role) that have no zone row."""
    used = (landing.select(F.lit("pickup").alias("role"), F.col("pulocationid").alias("location_id"))
            .unionByName(landing.select(F.lit("dropoff").alias("role"),
                                        F.col("dolocationid").alias("location_id")))
            .where(F.col("location_id").isNotNull())
            .groupBy("role", "location_id").agg(F.count(F.lit(1)).alias("n_trips")))
    ids = _zone_ids(zones)
    return used.join(ids, used.location_id == ids.locationid, "left_anti")


def _null_trip_key() -> Column:
    """True when the trip key is NULL: one of its last six parts is missing."""
    parts = ["tpep_pickup_datetime", "tpep_dropoff_datetime", "pulocationid",
             "dolocationid", "trip_distance", "total_amount"]
    cond = F.lit(False)
    for p in parts:
        cond = cond | F.col(p).isNull()
    return cond


def row_hash(columns: list[str], seed: int = 0) -> Column:
    """A 64-bit hash of the columns' values, in which NULL differs from all values."""
    nulls = [F.col(name).isNull() for name in columns]
    return F.xxhash64(F.lit(seed), *nulls, *columns)


def trip_quality_by_file(landing: DataFrame, zones: DataFrame) -> DataFrame:
    """Per landed file: rows and the defects that change staging and ranking.

    Exact repeats (NULL equal to NULL) are the rows beyond a file's distinct ones, which are told apart
    by 128 bits of hash instead of their 20 columns.  All other counts are summed before any shuffle.
    """
    columns = schemas.LANDING_COLUMNS
    distinct = (landing.select("file_name", row_hash(columns).alias("_hash"), row_hash(columns, 1).alias("_hash_2")).distinct()
                .groupBy(F.col("file_name").alias("_file")).agg(F.count(F.lit(1)).alias("_distinct")))
    ids = _zone_ids(zones)
    pu = ids.select(F.col("locationid").alias("_pu_id"), F.lit(True).alias("_pu_known"))
    do = ids.select(F.col("locationid").alias("_do_id"), F.lit(True).alias("_do_known"))
    flagged = (landing
               .join(pu, F.col("pulocationid") == F.col("_pu_id"), "left")
               .join(do, F.col("dolocationid") == F.col("_do_id"), "left"))
    pickup = _pickup_date()
    fm = _file_month()
    counts = flagged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("vendorid").isNull()).alias("null_vendor"),
        F.count_if(F.col("passenger_count").isNull()).alias("null_passengers"),
        F.count_if(F.col("tpep_pickup_datetime").isNull()).alias("null_pickup"),
        F.count_if(F.col("total_amount").isNull()).alias("null_total"),
        F.count_if(F.col("passenger_count") == 0).alias("zero_passengers"),
        F.count_if(F.col("tpep_pickup_datetime").isNotNull()
                 & (F.trunc(pickup, "month") != fm)).alias("out_of_month"),
        F.count_if(F.col("total_amount") < 0).alias("negative_total"),
        F.count_if(F.col("pulocationid").isNotNull() & F.col("_pu_known").isNull()).alias("unknown_pickup_zone"),
        F.count_if(F.col("dolocationid").isNotNull() & F.col("_do_known").isNull()).alias("unknown_dropoff_zone"),
        F.count_if(_null_trip_key()).alias("null_trip_id"),
    )
    repeats = F.col("rows") - F.col("_distinct")
    return counts.join(distinct, F.col("file_name").eqNullSafe(F.col("_file"))).select(*counts.columns, repeats.alias("exact_repeats"))


def reconcile_stage_counts(landing: DataFrame, zones: DataFrame) -> DataFrame:
    """Per file: landed rows, rows passing the month check, and staged rows.

    Staged rows are the in-month rows weighted by how many zone rows match
    each end (at least one), which is what the staging joins produce.
    """
    mult = broadcast_if_small(zones.groupBy("locationid").agg(F.count(F.lit(1)).alias("_m")))
    pu = mult.select(F.col("locationid").alias("_pu_id"), F.col("_m").alias("_pu_m"))
    do = mult.select(F.col("locationid").alias("_do_id"), F.col("_m").alias("_do_m"))
    in_month = F.trunc(_pickup_date(), "month") == _file_month()
    flagged = (landing.select("file_name", "pulocationid", "dolocationid",
                              F.coalesce(in_month, F.lit(False)).alias("_in"))
               .join(pu, F.col("pulocationid") == F.col("_pu_id"), "left")
               .join(do, F.col("dolocationid") == F.col("_do_id"), "left"))
    staged_rows = F.coalesce(F.col("_pu_m"), F.lit(1)) * F.coalesce(F.col("_do_m"), F.lit(1))
    return flagged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("landing_rows"),
        F.sum(F.when(F.col("_in"), 1).otherwise(0)).cast("long").alias("in_month_rows"),
        F.sum(F.when(F.col("_in"), staged_rows).otherwise(0)).cast("long").alias("staged_rows"))


def repeated_trip_ids(landing: DataFrame) -> DataFrame:
    """Trip keys held by two or more rows: rows, distinct hashed tuples, files.

    Keys alone are counted first, as bytes; variants and files are then counted for repeated keys only.
    """
    hashed = ["vendorid", "passenger_count", "tpep_pickup_datetime", "tpep_dropoff_datetime",
              "pulocationid", "dolocationid", "trip_distance", "total_amount"]
    keyed = text.with_trip_key(landing.where(~_null_trip_key()).select(*hashed, "file_name"))
    # Never NULL, so that the join needs no filter that would compute the key a second time.
    key = F.coalesce(F.unhex("unique_id"), F.lit(b""))
    rows = keyed.select(key.alias("_key"), row_hash(hashed).alias("_variant"), "file_name")
    repeated = rows.groupBy("_key").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("_key")
    return (rows.join(repeated, "_key").groupBy("_key")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct("_variant").alias("n_variants"),
                 F.countDistinct("file_name").alias("n_files"))
            .select(F.lower(F.hex("_key")).alias("unique_id"), "n_rows", "n_variants", "n_files"))


def zone_dimension_issues(zones: DataFrame) -> DataFrame:
    """Issues per location id: repeated ids, shared names, NULLs, token text."""
    per_id = zones.groupBy("locationid").agg(F.count(F.lit(1)).alias("_rows"))
    names = (zones.where(F.col("zone").isNotNull()).select("zone", "locationid").distinct())
    shared_names = (names.groupBy("zone").agg(F.count(F.lit(1)).alias("_ids"))
                    .where(F.col("_ids") > 1).select("zone"))
    shared_ids = names.join(shared_names, "zone", "left_semi").select("locationid").distinct()
    repeated = per_id.where(F.col("_rows") > 1).select(
        F.lit("repeated_id").alias("issue"), "locationid", F.col("_rows").alias("n_rows"))
    shared = per_id.join(shared_ids, "locationid", "left_semi").select(
        F.lit("shared_name").alias("issue"), "locationid", F.col("_rows").alias("n_rows"))
    token = (text.is_null_token(F.col("zone")) | text.is_null_token(F.col("borough"))
             | text.is_null_token(F.col("service_zone")))
    row_issues = zones.select("locationid", F.explode(F.array(
        F.when(F.col("zone").isNull(), F.lit("null_zone")),
        F.when(F.col("borough").isNull(), F.lit("null_borough")),
        F.when(F.col("service_zone").isNull(), F.lit("null_service_zone")),
        F.when(F.coalesce(token, F.lit(False)), F.lit("token_text")),
    )).alias("issue")).where(F.col("issue").isNotNull())
    per_row = row_issues.groupBy("issue", "locationid").agg(F.count(F.lit(1)).alias("n_rows"))
    return repeated.unionByName(shared).unionByName(per_row)
