"""Lookup requests: demand per ranking and batch answers with a status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.operators.lookups import RANKING_TABLES
from tripflow.schemas import RANK_COLUMN

ANSWER_SCHEMA = "request_id long, status string, month string, pickup string, dropoff string, rank long"
ANSWER_COLUMNS = ["request_id", "status", "month", "pickup", "dropoff", "rank"]


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id; client retries are exact copies."""
    return requests.dropDuplicates(["request_id"])


def lookup_demand(requests: DataFrame) -> DataFrame:
    """Requests per (table, pickup, month) as written, with first and last arrival."""
    return (distinct_requests(requests)
            .groupBy("table_name", "pickup", "month")
            .agg(F.count(F.lit(1)).alias("n_requests"),
                 F.min("requested_at").alias("first_at"),
                 F.max("requested_at").alias("last_at")))


def month_of_request(month: Column) -> Column:
    """The requested month as a date when written exactly ``yyyy-MM-dd``, else NULL."""
    return F.when(month.rlike(r"^\d{4}-\d{2}-\d{2}$"),
                  F.try_to_date(month, "yyyy-MM-dd"))


def ranking_union(zone_ranking: DataFrame, borough_ranking: DataFrame) -> DataFrame:
    """Both rankings in one shape: table_name, pickup, month, dropoff, rank."""
    parts = []
    for table, frame in (("popular_destination_zones", zone_ranking),
                         ("popular_destination_borough_rides", borough_ranking)):
        origin, dest = RANKING_TABLES[table]
        parts.append(frame.select(
            F.lit(table).alias("_table"), F.col(origin).alias("_pickup"),
            F.col("month").alias("_month"), F.col(dest).alias("_dropoff"),
            F.col(RANK_COLUMN).alias("_rank")))
    return parts[0].unionByName(parts[1])


def answer_requests(requests: DataFrame, zone_ranking: DataFrame,
                    borough_ranking: DataFrame) -> DataFrame:
    """Answer each request once, with a status for those that cannot be answered.

    Status, first that applies: ``unknown_table``, ``missing_value``,
    ``bad_month``, ``no_rows``, else ``ok``.  An ``ok`` request yields one
    row per ranking row; any other yields one row with NULL answer fields.  Rankings read from a store
    are joined by whichever strategy their size allows.
    """
    req = distinct_requests(requests)
    req_month = month_of_request(F.col("month"))
    status = (F.when(~F.coalesce(F.col("table_name").isin(list(RANKING_TABLES)), F.lit(False)),
                     F.lit("unknown_table"))
              .when(F.col("pickup").isNull() | F.col("month").isNull(), F.lit("missing_value"))
              .when(req_month.isNull(), F.lit("bad_month")))
    checked = req.select("request_id", "table_name", "pickup",
                         req_month.cast("timestamp_ntz").alias("_req_month"),
                         status.alias("_status"))
    ranks = ranking_union(zone_ranking, borough_ranking)
    cond = ((F.col("_status").isNull()) & (F.col("table_name") == F.col("_table"))
            & (F.col("pickup") == F.col("_pickup")) & (F.col("_req_month") == F.col("_month")))
    joined = checked.join(ranks, cond, "left")
    final_status = F.coalesce(
        F.col("_status"), F.when(F.col("_rank").isNull(), F.lit("no_rows")).otherwise(F.lit("ok")))
    ok = final_status == "ok"
    return joined.select(
        "request_id", final_status.alias("status"),
        F.when(ok, F.date_format("_month", "yyyy-MM-dd")).alias("month"),
        "pickup",
        F.when(ok, F.col("_dropoff")).alias("dropoff"),
        F.when(ok, F.col("_rank")).alias("rank"))
