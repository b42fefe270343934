"""Declared schemas of the inputs and of the seven stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 columns of a trip file, in file order, with their landing types.
TRIP_COLUMNS = [
    ("vendorid", T.IntegerType()),
    ("tpep_pickup_datetime", T.StringType()),
    ("tpep_dropoff_datetime", T.StringType()),
    ("passenger_count", T.IntegerType()),
    ("trip_distance", T.FloatType()),
    ("ratecodeid", T.IntegerType()),
    ("store_and_fwd_flag", T.StringType()),
    ("pulocationid", T.IntegerType()),
    ("dolocationid", T.IntegerType()),
    ("payment_type", T.IntegerType()),
    ("fare_amount", T.FloatType()),
    ("extra", T.FloatType()),
    ("mta_tax", T.FloatType()),
    ("tip_amount", T.FloatType()),
    ("tolls_amount", T.FloatType()),
    ("improvement_surcharge", T.FloatType()),
    ("total_amount", T.FloatType()),
    ("congestion_surcharge", T.FloatType()),
]
TRIP_COLUMN_NAMES = [name for name, _ in TRIP_COLUMNS]
INTEGER_TRIP_COLUMNS = [n for n, t in TRIP_COLUMNS if isinstance(t, T.IntegerType)]
FLOAT_TRIP_COLUMNS = [n for n, t in TRIP_COLUMNS if isinstance(t, T.FloatType)]
TEXT_TRIP_COLUMNS = [n for n, t in TRIP_COLUMNS if isinstance(t, T.StringType)]

LINEAGE = [("bucket", T.StringType()), ("file_name", T.StringType())]


def _struct(fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Landing table ("taxis"): trip columns plus lineage.
LANDING = _struct(TRIP_COLUMNS + LINEAGE)
LANDING_COLUMNS = LANDING.fieldNames()

ZONE_FILE_COLUMNS = [
    ("locationid", T.IntegerType()),
    ("borough", T.StringType()),
    ("zone", T.StringType()),
    ("service_zone", T.StringType()),
]
ZONES = _struct(ZONE_FILE_COLUMNS + LINEAGE)

# Staged trips: key and dates, the 20 landing columns, zone names of both
# ends and the filled passenger count.
STAGED = _struct(
    [("unique_id", T.StringType()),
     ("month", T.TimestampNTZType()),
     ("day", T.TimestampNTZType())]
    + TRIP_COLUMNS + LINEAGE
    + [("pickup_borough", T.StringType()),
       ("pickup_zone", T.StringType()),
       ("pickup_service_zone", T.StringType()),
       ("dropoff_borough", T.StringType()),
       ("dropoff_zone", T.StringType()),
       ("dropoff_service_zone", T.StringType()),
       ("c_passenger_count", T.DecimalType(10, 0))])
STAGED_COLUMNS = STAGED.fieldNames()

RANK_COLUMN = "rank_sum_passenger_count"

ZONE_RANKING = _struct([
    ("month", T.TimestampNTZType()),
    ("pickup_zone", T.StringType()),
    ("dropoff_zone", T.StringType()),
    (RANK_COLUMN, T.LongType()),
])
BOROUGH_RANKING = _struct([
    ("month", T.TimestampNTZType()),
    ("pickup_borough", T.StringType()),
    ("dropoff_borough", T.StringType()),
    (RANK_COLUMN, T.LongType()),
])
ZONE_HISTORY = _struct([f for f in ((x.name, x.dataType) for x in ZONE_RANKING)]
                       + [("lag_d", T.StringType())])
BOROUGH_HISTORY = _struct([f for f in ((x.name, x.dataType) for x in BOROUGH_RANKING)]
                          + [("lag_d", T.StringType())])

BUCKET_OBJECTS = _struct([
    ("object_key", T.StringType()),
    ("size_bytes", T.LongType()),
    ("last_modified", T.TimestampNTZType()),
    ("etag", T.StringType()),
    ("storage_class", T.StringType()),
])

TRIP_FILE_LINES = _struct([
    ("file_name", T.StringType()),
    ("line_no", T.LongType()),
    ("line", T.StringType()),
])

LOOKUP_REQUESTS = _struct([
    ("request_id", T.LongType()),
    ("requested_at", T.TimestampNTZType()),
    ("table_name", T.StringType()),
    ("pickup", T.StringType()),
    ("month", T.StringType()),
])

# Schemas of the input tables read from a folder of Parquet files.
INPUT_SCHEMAS = {
    "trip_records": LANDING,
    "zone_lookup": ZONES,
    "bucket_objects": BUCKET_OBJECTS,
    "trip_file_lines": TRIP_FILE_LINES,
    "lookup_requests": LOOKUP_REQUESTS,
}
