"""Number rendering and trip keys."""

import math
import random
import struct

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions import text


def _float32(x: float) -> float:
    return struct.unpack("f", struct.pack("f", x))[0]


def test_general_text_matches_c(spark):
    rng = random.Random(7)
    values = [0.0, 5.0, 0.5, 12.3, 19072.14, 1000.125, 10000.25, 100000.5, 999999.5, 9999995.0,
              1e-5, 0.0001, 0.00012345, 1234567.0, 123456.0, 99999.95, -147.46, 2.25, -4.8,
              1e30, 3.4e38, 1e6, 999999.0, 0.1]
    values += [rng.uniform(-1e4, 1e5) for _ in range(500)]
    values += [10 ** rng.uniform(-8, 12) for _ in range(500)]
    values = [_float32(v) for v in values]
    schema = T.StructType([T.StructField("x", T.FloatType())])
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], schema)
    rows = text.with_general_text(df, {"g": F.col("x")}).collect()
    for r in rows:
        if r.x is None:
            assert r.g is None
        else:
            assert r.g == "%.6g" % r.x, (r.x, r.g)


def test_general_text_special_values(spark):
    schema = T.StructType([T.StructField("x", T.DoubleType())])
    df = spark.createDataFrame([(math.nan,), (math.inf,), (-math.inf,), (-0.0,)], schema)
    got = [r.g for r in text.with_general_text(df, {"g": F.col("x")}).collect()]
    assert got == ["NaN", "Infinity", "-Infinity", "-0"]


def _landing_row(vendor, pickup, dropoff, passengers, distance, pu, do, total):
    return (vendor, pickup, dropoff, passengers, distance, 1, "N", pu, do, 1,
            0.0, 0.0, 0.0, 0.0, 0.0, 0.0, total, 0.0, "nyc-tlc", "trip data/yellow_tripdata_2019-08.csv")


def test_trip_key_golden_values(spark):
    from tripflow import schemas
    rows = [
        _landing_row(1, "2019-08-01 00:00:00", "2019-08-01 00:10:00", 1, 5.0, 1, 2, 12.3),
        _landing_row(2, "2019-08-31 23:59:59", "2019-09-01 00:20:00", 3, 0.5, 1, 23, 0.0),
        _landing_row(None, "2019-08-10 08:00:00", "2019-08-10 08:15:00", None, 2.25, 1, 265, 9.8),
        _landing_row(1, "2019-09-03 10:00:00", None, 1, 2.0, 1, 99, 10.0),
    ]
    df = spark.createDataFrame(rows, schemas.LANDING)
    got = text.with_trip_key(df, hash_col="h").select("h", "unique_id").collect()
    assert got[0].h == "112019-08-01 00:00:002019-08-01 00:10:0012512.3"
    assert got[0].unique_id == "1260af77d9eda7111ab1d3982652a247"
    assert got[1].h == "232019-08-31 23:59:592019-09-01 00:20:001230.50"
    assert got[1].unique_id == "10991ed83c4532a19c795f8b278cdd0b"
    assert got[2].h == "no_vendoridno_vendorid2019-08-10 08:00:002019-08-10 08:15:0012652.259.8"
    assert got[2].unique_id == "bb48070990322dae6e02aee97457e3ea"
    assert got[3].h is None and got[3].unique_id is None


def test_null_tokens_are_exact(spark):
    df = spark.createDataFrame([("NA",), (" NA",), ("na",), ("",), ("N/A",), ("x",)], "v string")
    got = [r.v for r in df.select(text.null_tokens_to_null(F.col("v")).alias("v")).collect()]
    assert got == [None, " NA", "na", None, None, "x"]
