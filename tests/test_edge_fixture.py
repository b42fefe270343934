"""A small hand-made bucket run through the daily steps, one file per run.

All rows here are made up for the test: six zones (id 99 absent, ids 1
and 12 share a name, id 265 has null-token text) and fifteen trips over
three monthly files, chosen to hit each edge of staging and ranking.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripflow import schemas
from tripflow.operators import lookups, rankings, staging
from tripflow.plans import incremental as inc
from tripflow.session import fresh_work_dir
from tripflow.sources.bucket import TableTripSource
from tripflow.sources.store import TableStore

AUG, SEP, OCT = (f"trip data/yellow_tripdata_2019-{m}.csv" for m in ("08", "09", "10"))

ZONES = [
    (1, "Queens", "Astoria", "Boro Zone"),
    (2, "Manhattan", "Midtown", "Yellow Zone"),
    (3, "Manhattan", "Hell's Kitchen", "Yellow Zone"),
    (12, "Queens", "Astoria", "Boro Zone"),
    (23, "Brooklyn", "Red Hook", "Boro Zone"),
    (265, "Unknown", "NA", "N/A"),
]

# file, vendor, pickup, dropoff, passengers, distance, pu, do, total
TRIPS = [
    (AUG, 1, "2019-08-01 00:00:00", "2019-08-01 00:10:00", 1, 5.0, 1, 2, 12.3),
    (AUG, 1, "2019-08-01 00:00:00", "2019-08-01 00:10:00", 1, 5.0, 1, 2, 12.3),
    (AUG, 2, "2019-08-31 23:59:59", "2019-09-01 00:20:00", 3, 0.5, 1, 23, 0.0),
    (AUG, 2, "2019-08-31 23:59:59", "2019-09-01 00:20:00", 3, 0.5, 12, 3, 0.0),
    (AUG, None, "2019-08-10 08:00:00", "2019-08-10 08:15:00", None, 2.25, 1, 265, 9.8),
    (AUG, 1, "2019-08-11 09:00:00", "2019-08-11 09:05:00", 1, 1.0, 1, 2, -4.8),
    (AUG, 1, "2019-07-31 23:59:59", "2019-08-01 00:09:00", 6, 1.0, 1, 2, 8.0),
    (SEP, 1, "2019-09-02 10:00:00", "2019-09-02 10:20:00", 2, 4.0, 1, 3, 20.0),
    (SEP, 1, "2019-09-03 10:00:00", None, 1, 2.0, 1, 99, 10.0),
    (SEP, 1, None, "2019-09-04 10:20:00", 1, 2.0, 1, 2, 10.0),
    (SEP, 2, "2019-09-05 10:00:00", "2019-09-05 10:20:00", None, 2.0, 1, 2, None),
    (OCT, 1, "2019-10-01 07:00:00", "2019-10-01 07:20:00", 1, 3.0, 1, 2, 15.0),
    (OCT, 1, "2019-10-02 07:00:00", "2019-10-02 07:20:00", 0, 3.0, 1, 2, 15.0),
    (OCT, 2, "2019-10-03 07:00:00", "2019-10-03 07:40:00", 4, 9.0, 1, 23, 31.0),
    (OCT, 2, "2019-10-04 07:00:00", "2019-10-04 07:40:00", 1, 9.0, 1, 265, 31.0),
]


def _trip_rows(spark):
    rows = [(v, pu_t, do_t, n, dist, 1, "N", pu, do, 1, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, total, 0.0,
             "nyc-tlc", f) for f, v, pu_t, do_t, n, dist, pu, do, total in TRIPS]
    return spark.createDataFrame(rows, schemas.LANDING)


def _zone_rows(spark):
    return spark.createDataFrame([z + ("nyc-tlc", "taxi+_zone_lookup") for z in ZONES], schemas.ZONES)


def _listing(spark):
    keys = [AUG, SEP, OCT, "trip data/green_tripdata_2019-08.csv", "trip data/yellow_notes_2019.txt"]
    return spark.createDataFrame([(k, 1, dt.datetime(2020, 1, 1), "0" * 32, "STANDARD") for k in keys],
                                 schemas.BUCKET_OBJECTS)


def _ranked(df, origin, dest):
    return [(r.month.strftime("%Y-%m"), r[origin], r[dest], r.rank_sum_passenger_count)
            for r in df.orderBy("month", origin, "rank_sum_passenger_count").collect()]


@pytest.fixture(scope="module")
def daily_store(spark):
    store = TableStore(spark, fresh_work_dir(spark, "edge"))
    results = inc.run_until_no_pending(store, _listing(spark), TableTripSource(_trip_rows(spark)),
                                       _zone_rows(spark), rank_mode="replace", histories=True)
    return store, results


def test_runs_land_one_file_each_then_stop(daily_store):
    store, results = daily_store
    assert [r.landed for r in results] == [[AUG], [SEP], [OCT], []]
    assert not results[-1].did_work
    assert store.read("taxis").count() == 15
    assert store.read("stg_taxis_data").count() == 13


def test_fill_follows_landing_growth(daily_store):
    store, _ = daily_store
    log = {r.run: r for r in store.read("staging_runs").collect()}
    assert (log[1].landing_rows, log[1].counted, log[1].fill) == (7, 6, 3)
    assert (log[2].landing_rows, log[2].counted, log[2].fill) == (11, 9, 2)
    staged = store.read("stg_taxis_data")
    a5 = staged.where(F.col("passenger_count").isNull() & (F.col("file_name") == AUG)).first()
    s4 = staged.where(F.col("passenger_count").isNull() & (F.col("file_name") == SEP)).first()
    assert int(a5.c_passenger_count) == 3 and int(s4.c_passenger_count) == 2


def test_zone_ranking_and_history(daily_store):
    store, _ = daily_store
    zr = store.read("popular_destination_zones")
    assert _ranked(zr.where(F.col("pickup_zone") == "Astoria"), "pickup_zone", "dropoff_zone") == [
        ("2019-08", "Astoria", "Hell's Kitchen", 1), ("2019-08", "Astoria", "Red Hook", 2),
        ("2019-08", "Astoria", "Unknown", 3), ("2019-08", "Astoria", "Midtown", 4),
        ("2019-09", "Astoria", "Hell's Kitchen", 1), ("2019-09", "Astoria", "Unknown", 2),
        ("2019-10", "Astoria", "Red Hook", 1), ("2019-10", "Astoria", "Midtown", 2),
        ("2019-10", "Astoria", "Unknown", 3)]
    zh = store.read("history_table_zones_passengers")
    assert zh.count() == 7
    changes = {(r.month.strftime("%Y-%m"), r.rank_sum_passenger_count, r.dropoff_zone, r.lag_d)
               for r in zh.where(F.col("lag_d").isNotNull()).collect()}
    assert changes == {("2019-09", 2, "Unknown", "Red Hook"), ("2019-10", 1, "Red Hook", "Hell's Kitchen"),
                       ("2019-10", 2, "Midtown", "Unknown")}


def test_borough_ranking_and_null_logic(daily_store):
    store, _ = daily_store
    br = store.read("popular_destination_borough_rides")
    assert _ranked(br, "pickup_borough", "dropoff_borough") == [
        ("2019-08", "Queens", "Manhattan", 1), ("2019-08", "Queens", "Brooklyn", 2),
        ("2019-08", "Queens", "Unknown", 3), ("2019-09", "Queens", "Manhattan", 1),
        ("2019-09", "Queens", None, 2), ("2019-10", "Queens", "Manhattan", 1),
        ("2019-10", "Queens", "Brooklyn", 2), ("2019-10", "Queens", "Unknown", 3)]
    bh = store.read("history_table_borough_rides")
    assert bh.count() == 4
    late = bh.where(F.col("month") > dt.datetime(2019, 8, 31)).collect()
    assert [(r.rank_sum_passenger_count, r.dropoff_borough, r.lag_d) for r in late] == [(2, "Brooklyn", None)]


def test_lookup_values_are_typed(daily_store):
    store, _ = daily_store
    zr = store.read("popular_destination_zones")
    got = lookups.lookup(zr, "popular_destination_zones", "Astoria", "2019-08-01").collect()
    assert [r.dropoff_zone for r in got] == ["Hell's Kitchen", "Red Hook", "Unknown", "Midtown"]
    assert got[0].month == "2019-08-01"
    assert lookups.lookup(zr, "popular_destination_zones", "Hell's Kitchen", "2019-08-01").count() == 0
    assert lookups.lookup(zr, "popular_destination_zones", "Astoria", "2019-08-15").count() == 0
    with pytest.raises(ValueError):
        lookups.lookup(zr, "popular_destination_zone", "Astoria", "2019-08-01")


def test_rerun_and_dimension_load_are_noops(spark, daily_store):
    store, _ = daily_store
    before = store.read("taxis").count()
    res = inc.daily_run(store, _listing(spark), TableTripSource(_trip_rows(spark)), _zone_rows(spark), 9)
    assert not res.did_work and store.read("taxis").count() == before
    edited = _zone_rows(spark).withColumn("zone", F.lit("Edited"))
    assert inc.load_zones(store, edited) is False
    assert store.read("zone_lookup").where(F.col("zone") == "Edited").count() == 0
    assert store.read("zone_lookup").count() == 6


def test_append_mode_piles_up_copies(spark):
    store = TableStore(spark, fresh_work_dir(spark, "edge-append"))
    inc.run_until_no_pending(store, _listing(spark), TableTripSource(_trip_rows(spark)), _zone_rows(spark),
                             rank_mode="append")
    assert store.read("popular_destination_zones").count() == 19
    assert store.read("popular_destination_borough_rides").count() == 16


def test_recovery_stages_before_landing(spark):
    store = TableStore(spark, fresh_work_dir(spark, "edge-recover"))
    listing, source, zones = _listing(spark), TableTripSource(_trip_rows(spark)), _zone_rows(spark)
    inc.load_zones(store, zones)
    inc.ingest_trips(store, listing, source)          # run 1 lands, then "fails" before staging
    res = inc.daily_run(store, listing, source, zones, 1, rank_mode=None)
    assert res.landed == [SEP] and sorted(res.staged) == [AUG, SEP]
    a5 = store.read("stg_taxis_data").where(F.col("passenger_count").isNull()
                                            & (F.col("file_name") == AUG)).first()
    assert int(a5.c_passenger_count) == 3


def test_staging_all_at_once_uses_one_fill(spark):
    staged = staging.stage_landing(_trip_rows(spark),
                                   inc.normalize_zone_rows(_zone_rows(spark)))
    assert staged.count() == 13
    filled = {int(r.c_passenger_count) for r in staged.where(F.col("passenger_count").isNull()).collect()}
    assert filled == {2}
    zr = rankings.zone_ranking(staged)
    aug = zr.where((F.col("pickup_zone") == "Astoria") & (F.col("month") == dt.datetime(2019, 8, 1)))
    assert [r.dropoff_zone for r in aug.orderBy("rank_sum_passenger_count").collect()] == [
        "Hell's Kitchen", "Red Hook", "Midtown", "Unknown"]
    assert rankings.zone_history(zr).count() == 8
