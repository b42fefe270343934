"""Plans that keep large jobs fast and small in memory."""

import re

from tripflow import schemas
from tripflow.functions.text import with_trip_key
from tripflow.operators.profiles import repeated_trip_ids, trip_quality_by_file
from tripflow.operators.reports import borough_pair_rides
from tripflow.operators.staging import stage_landing
from tripflow.sources.store import unsorted_writes
from tripflow.sources.uploads import checked_lines

#: Bytes of code beyond which the JVM interprets a method for good.
LONGEST_METHOD = 8000


def trips(spark):
    return spark.createDataFrame([], schemas.LANDING)


def plan(frame):
    return frame._jdf.queryExecution().optimizedPlan().toString()


def longest_method(frame):
    text = frame._sc._jvm.org.apache.spark.sql.execution.debug.package.codegenString(frame._jdf.queryExecution().executedPlan())
    return max(int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", text))


def test_trip_keys_are_made_by_code_that_the_jvm_compiles(spark, tmp_path):
    trips(spark).write.parquet(f"{tmp_path}/trips")
    assert longest_method(with_trip_key(spark.read.parquet(f"{tmp_path}/trips"))) < LONGEST_METHOD


def test_csv_lines_are_checked_by_code_that_the_jvm_compiles(spark, tmp_path):
    spark.createDataFrame([("a.csv", 1, "vendorid"), ("a.csv", 2, "1")], "file_name string, line_no long, line string").write.parquet(f"{tmp_path}/lines")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert longest_method(checked_lines(spark.read.parquet(f"{tmp_path}/lines"))) < LONGEST_METHOD
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_only_rows_of_repeated_keys_are_multiplied_for_distinct_counts(spark):
    text = plan(repeated_trip_ids(trips(spark).union(spark.read.schema(schemas.LANDING).json(spark.sparkContext.parallelize(['{"file_name": "a"}'])))))
    assert "Join Inner" in text and text.index("Expand") < text.index("Join Inner")


def test_trips_are_told_apart_by_hashes_not_by_all_columns(spark):
    rows = spark.read.schema(schemas.LANDING).json(spark.sparkContext.parallelize(['{"file_name": "a"}']))
    zones = spark.createDataFrame([(1,)], "locationid int")
    assert not re.search(r"Aggregate \[[^\]]*vendorid", plan(trip_quality_by_file(rows, zones)))


def test_rides_are_counted_without_making_their_keys(spark, tmp_path):
    parts = ('"file_name": "yellow_rides_2019-08.csv", "tpep_pickup_datetime": "2019-08-01 10:00:00", "tpep_dropoff_datetime": "2019-08-01 11:00:00", '
             '"pulocationid": 1, "total_amount": 5.0, "trip_distance": 2.5')
    rows = [f'{{{parts}, "dolocationid": 1}}', f"{{{parts}}}"]  # the second has no key
    spark.read.schema(schemas.LANDING).json(spark.sparkContext.parallelize(rows)).write.parquet(f"{tmp_path}/trips")
    zones = spark.createDataFrame([(1, "A", "Z", "S")], "locationid int, borough string, zone string, service_zone string")
    rides = borough_pair_rides(stage_landing(spark.read.parquet(f"{tmp_path}/trips"), zones))
    assert "md5" not in plan(rides)
    assert {(row.dropoff_borough, row.rides, row.trips) for row in rides.collect()} == {("A", 1, 1), (None, 0, 1)}


def test_a_file_is_written_without_sorting_its_rows(spark, tmp_path):
    spark.sql(f"CREATE TABLE parts (a INT, b INT) USING parquet PARTITIONED BY (b) LOCATION '{tmp_path}/parts'")
    try:
        insert = "EXPLAIN INSERT INTO parts SELECT cast(id AS INT), cast(id % 2 AS INT) FROM range(9)"
        assert "Sort" in spark.sql(insert).first()[0]
        with unsorted_writes(spark):
            assert "Sort" not in spark.sql(insert).first()[0]
        assert "Sort" in spark.sql(insert).first()[0]
    finally:
        spark.sql("DROP TABLE parts")
