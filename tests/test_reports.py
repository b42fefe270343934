"""Reports, request answers and file profiles on a few made-up rows with hand-worked results."""

import datetime as dt

from test_edge_fixture import AUG, SEP, _trip_rows, _zone_rows
from tripflow import schemas
from tripflow.operators import profiles, rankings, reports, requests, staging
from tripflow.plans import incremental as inc

JAN, FEB, MAR, APR = (dt.datetime(2019, m, 1) for m in range(1, 5))
#: Month, pickup zone, dropoff zone, passengers, trip id, total, distance.
STAGED = [
    (JAN, "A", "X", 3, "1", 5.0, 1.0), (JAN, "A", "X", 1, "1", 5.0, 2.0), (JAN, "A", "Y", 4, "2", 0.0, 3.0), (JAN, "A", "Z", 1, None, 5.0, 4.0),
    (JAN, "A", "Z", 9, "3", -1.0, 99.0), (FEB, "A", "Y", 2, "4", 1.0, 5.0), (APR, "A", "Y", 2, "5", 1.0, None), (APR, "B", "X", 1, "6", 1.0, 7.0),
]


def staged(spark):
    rows = [(month, month, a, b, f"b{a}", f"b{b}", n, key, total, far) for month, a, b, n, key, total, far in STAGED]
    return spark.createDataFrame(rows, "month timestamp_ntz, day timestamp_ntz, pickup_zone string, dropoff_zone string, pickup_borough string, "
                                       "dropoff_borough string, c_passenger_count int, unique_id string, total_amount float, trip_distance float")


def found(df):
    return {tuple(row) for row in df.collect()}


def test_totals(spark):
    rows = staged(spark)
    assert (JAN, "A", "X", 4, 2) in found(reports.zone_pair_passengers(rows))
    assert (JAN, "bA", "bZ", 0, 1, 1) in found(reports.borough_pair_rides(rows))
    assert (JAN, "A", 4, 9) in found(reports.daily_zone_passengers(rows))
    assert found(reports.origin_monthly_totals(rows)) == {(JAN, "A", 9, 3, None), (FEB, "A", 2, 1, 9), (APR, "A", 2, 1, None), (APR, "B", 1, 1, None)}


def test_rankings_over_time(spark):
    rows = staged(spark)
    ranking = rankings.zone_ranking(rows)
    assert found(ranking) == {(JAN, "A", "X", 1), (JAN, "A", "Y", 2), (JAN, "A", "Z", 3), (FEB, "A", "Y", 1), (APR, "A", "Y", 1), (APR, "B", "X", 1)}
    assert found(reports.ranking_ties(rows)) == {(JAN, "A", 4, 2, 1, 2)}
    assert (JAN, "A", 3, "Z", 1) in found(reports.top_destinations(rows)) and reports.top_destinations(rows, 1).count() == 4
    assert found(reports.rank_one_streaks(ranking)) == {("A", JAN, "X", JAN, 1), ("A", FEB, "Y", FEB, 1), ("A", APR, "Y", APR, 1), ("B", APR, "X", APR, 1)}
    assert ("A", 1, "Y", APR, FEB) in found(reports.current_rank_holders(ranking))
    assert found(rankings.zone_history(ranking)) == {
        (JAN, "A", "X", 1, None), (JAN, "A", "Y", 2, None), (JAN, "A", "Z", 3, None), (FEB, "A", "Y", 1, "X"), (APR, "B", "X", 1, None)}
    assert found(reports.destination_rank_moves(ranking)) == {
        (FEB, "A", "X", JAN, None, 1), (FEB, "A", "Y", JAN, 1, 2), (FEB, "A", "Z", JAN, None, 3), (APR, "A", "Y", FEB, 1, 1)}
    assert found(reports.zone_history_gaps(ranking)) == {("A", 1, MAR, "Y", "Y")}


def test_sketches_are_exact_for_few_rows(spark):
    rows = staged(spark)
    assert found(reports.approx_distinct_trips_per_origin(rows)) == {(JAN, "A", 2), (FEB, "A", 1), (APR, "A", 1), (APR, "B", 1)}
    assert (JAN, "bA", 4, 2.0, 4.0) in found(reports.approx_trip_distance_quantiles(rows))


def test_each_request_status(spark):
    zones, boroughs = rankings.both_rankings(rankings.fine_totals(staged(spark)))
    at = dt.datetime(2020, 1, 1)
    asked = [(1, "popular_destination_zones", "A", "2019-02-01"), (2, "zones", "A", "2019-02-01"), (3, "popular_destination_zones", None, "2019-02-01"),
             (4, "popular_destination_zones", "A", "2019-02"), (5, "popular_destination_zones", "A", "2019-03-01"), (6, "popular_destination_borough_rides", "bB", "2019-04-01")]
    rows = spark.createDataFrame([(i, at, *rest) for i, *rest in asked + asked[:1]], schemas.LOOKUP_REQUESTS)
    assert found(requests.answer_requests(rows, zones, boroughs)) == {
        (1, "ok", "2019-02-01", "A", "Y", 1), (2, "unknown_table", None, "A", None, None), (3, "missing_value", None, None, None, None),
        (4, "bad_month", None, "A", None, None), (5, "no_rows", None, "A", None, None), (6, "ok", "2019-04-01", "bB", "bX", 1)}


def test_file_profile(spark):
    row = profiles.trip_quality_by_file(_trip_rows(spark), _zone_rows(spark)).where(f"file_name = '{AUG}'").first()
    assert (row.rows, row.null_vendor, row.null_passengers, row.out_of_month, row.negative_total, row.exact_repeats) == (7, 1, 1, 1, 1, 1)
    row = profiles.trip_quality_by_file(_trip_rows(spark), _zone_rows(spark).where("locationid <> 1")).where(f"file_name = '{SEP}'").first()
    assert (row.unknown_pickup_zone, row.unknown_dropoff_zone, row.null_pickup, row.null_trip_id) == (4, 1, 1, 3)


def test_verbatim_names_and_user_sql(spark):
    rows = staging.stage_landing(_trip_rows(spark), _zone_rows(spark))
    assert {(row.dropoff_zone, row.dropoff_service_zone) for row in rows.where("dolocationid = 265").collect()} == {("NA", "N/A")}
    total = inc.run_sql(spark, ["SELECT count(*) AS n FROM IDENTIFIER(:trips) WHERE total_amount > :low"], {"trips": rows}, {"low": 30}).first().n
    assert total == 2
