"""Reports over staged trips and rankings.

Every report aggregates before it shuffles (partial map-side aggregates)
and windows only over already-aggregated rows, so a hot pickup zone or
month never brings an unbounded group into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.operators import rankings as R
from tripflow.schemas import RANK_COLUMN


def zone_pair_passengers(staged: DataFrame) -> DataFrame:
    """Passengers and staged rows per month and zone pair (ranking input)."""
    return R.pair_totals(staged, *R.ZONES,
                         passengers=R.passengers_metric(),
                         trips=F.count(F.lit(1)))


def borough_pair_rides(staged: DataFrame) -> DataFrame:
    """Rides (rows with a trip key), rows and passengers per borough pair."""
    return R.pair_totals(staged, *R.BOROUGHS,
                         rides=R.rides_metric(staged),
                         trips=F.count(F.lit(1)),
                         passengers=R.passengers_metric())


def top_destinations(staged: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best-ranked dropoff zones per month and pickup zone, with passengers."""
    ranked = R.rank_by(R.pair_totals(staged, *R.ZONES, passengers=R.passengers_metric()),
                       *R.ZONES, "passengers")
    return ranked.where(F.col(RANK_COLUMN) <= k).select(
        "month", "pickup_zone", RANK_COLUMN, "dropoff_zone", "passengers")


def daily_zone_passengers(staged: DataFrame) -> DataFrame:
    """Rows and passengers per pickup day and pickup zone (rankable rows)."""
    return (R.rankable(staged).groupBy("day", "pickup_zone")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.sum("c_passenger_count").cast("long").alias("passengers")))


def origin_monthly_totals(staged: DataFrame) -> DataFrame:
    """Monthly passengers and distinct destinations per pickup zone, with the
    previous calendar month's passengers (NULL when that month has no row)."""
    monthly = (R.rankable(staged).groupBy("month", "pickup_zone")
               .agg(F.sum("c_passenger_count").cast("long").alias("passengers"),
                    F.countDistinct("dropoff_zone").cast("long").alias("destinations")))
    w = Window.partitionBy("pickup_zone").orderBy("month")
    prev_month = F.lag("month").over(w)
    is_previous = prev_month.cast("date") == F.add_months(F.col("month").cast("date"), -1)
    return monthly.select(
        "month", "pickup_zone", "passengers", "destinations",
        F.when(is_previous, F.lag("passengers").over(w)).alias("prev_passengers"))


def rank_one_streaks(ranking: DataFrame) -> DataFrame:
    """Maximal runs of consecutive months with the same rank-1 destination."""
    firsts = ranking.where(F.col(RANK_COLUMN) == 1).select("month", "pickup_zone", "dropoff_zone")
    month_index = F.year("month") * 12 + F.month("month")
    w = Window.partitionBy("pickup_zone", "dropoff_zone").orderBy("month")
    runs = firsts.withColumn("_run", month_index - F.row_number().over(w))
    return (runs.groupBy("pickup_zone", "dropoff_zone", "_run")
            .agg(F.min("month").alias("first_month"), F.max("month").alias("last_month"),
                 F.count(F.lit(1)).alias("months"))
            .select("pickup_zone", "first_month", "dropoff_zone", "last_month", "months"))


def current_rank_holders(ranking: DataFrame) -> DataFrame:
    """Per pickup zone and rank: latest holder, its month, and since when the
    rank has had that holder (the latest rank-change month)."""
    w = Window.partitionBy(RANK_COLUMN, "pickup_zone").orderBy("month")
    lag_d = F.lag("dropoff_zone").over(w)
    changed = (F.col("dropoff_zone") != F.col("_lag")) | F.col("_lag").isNull()
    flagged = ranking.withColumn("_lag", lag_d).withColumn("_changed", changed)
    return (flagged.groupBy("pickup_zone", RANK_COLUMN)
            .agg(F.max_by("dropoff_zone", "month").alias("dropoff_zone"),
                 F.max("month").alias("last_month"),
                 F.max(F.when(F.col("_changed"), F.col("month"))).alias("since_month")))


def ranking_ties(staged: DataFrame) -> DataFrame:
    """Passenger totals shared by two or more destinations of one origin and month."""
    ranked = R.rank_by(R.pair_totals(staged, *R.ZONES, passengers=R.passengers_metric()),
                       *R.ZONES, "passengers")
    return (ranked.groupBy("month", "pickup_zone", "passengers")
            .agg(F.count(F.lit(1)).alias("n_destinations"),
                 F.min(RANK_COLUMN).alias("first_rank"),
                 F.max(RANK_COLUMN).alias("last_rank"))
            .where(F.col("n_destinations") >= 2))


def approx_distinct_trips_per_origin(staged: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct trip keys per month and pickup zone.

    Uses mergeable HLL sketches (exact while a group is small, about 0.8%
    relative error at ``lg_k=14`` beyond), so partial sketches are built
    map-side and merged after the shuffle; repeats add nothing.
    """
    est = (R.rankable(staged).groupBy("month", "pickup_zone")
           .agg(F.hll_sketch_agg("unique_id", lg_k).alias("_sketch"),
                F.count("unique_id").alias("_keyed")))
    return est.where(F.col("_keyed") > 0).select(
        "month", "pickup_zone",
        F.hll_sketch_estimate("_sketch").cast("long").alias("approx_trips"))


def approx_trip_distance_quantiles(staged: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile distance per month and pickup borough.

    ``percentile_approx`` keeps a mergeable quantile summary per group with
    rank error at most ``n / accuracy``.
    """
    rows = R.rankable(staged).where(F.col("trip_distance").isNotNull())
    q = F.percentile_approx("trip_distance", [0.5, 0.9], accuracy)
    return (rows.groupBy("month", "pickup_borough")
            .agg(F.count(F.lit(1)).alias("n_trips"), q.alias("_q"))
            .select("month", "pickup_borough", "n_trips",
                    F.col("_q")[0].cast("float").alias("p50"),
                    F.col("_q")[1].cast("float").alias("p90")))


def destination_rank_moves(ranking: DataFrame) -> DataFrame:
    """Each destination's rank in a month and in the pickup zone's latest earlier ranked month.

    A NULL rank means that the destination vanished, a NULL previous rank that it is new.
    """
    by_zone = Window.partitionBy("pickup_zone").orderBy("month")
    months = (ranking.select("pickup_zone", "month").distinct()
              .withColumn("previous_month", F.lag("month").over(by_zone)).where("previous_month is not null"))
    none = F.lit(None).cast("long")
    now = ranking.join(months, ["pickup_zone", "month"]).withColumns({"rank": F.col(RANK_COLUMN), "previous_rank": none})
    before = (ranking.withColumnRenamed("month", "previous_month").join(months, ["pickup_zone", "previous_month"])
              .withColumns({"rank": none, "previous_rank": F.col(RANK_COLUMN)}))
    return (now.unionByName(before).groupBy("month", "pickup_zone", "dropoff_zone", "previous_month")
            .agg(F.max("rank").alias("rank"), F.max("previous_rank").alias("previous_rank")))


def zone_history_gaps(ranking: DataFrame) -> DataFrame:
    """Calendar months in which a pickup zone's rank has no holder between two months that have one."""
    by_rank = Window.partitionBy("pickup_zone", RANK_COLUMN).orderBy("month")
    held = ranking.select("pickup_zone", RANK_COLUMN, F.to_date("month").alias("held"), F.col("dropoff_zone").alias("dropoff_before"),
                          F.lead(F.to_date("month")).over(by_rank).alias("next_held"), F.lead("dropoff_zone").over(by_rank).alias("dropoff_after"))
    missing = F.sequence(F.add_months("held", 1), F.add_months("next_held", -1), F.expr("interval 1 month"))
    return (held.where(F.col("next_held") > F.add_months("held", 1)).withColumn("month", F.explode(missing))
            .select("pickup_zone", RANK_COLUMN, F.col("month").cast("timestamp_ntz").alias("month"), "dropoff_before", "dropoff_after"))
