"""File-stream landing: one file per trigger, restarts and replays land nothing twice."""

import datetime as dt

from test_edge_fixture import AUG, OCT, SEP, _trip_rows, _zone_rows
from tripflow import schemas
from tripflow.plans import incremental as inc
from tripflow.session import fresh_work_dir
from tripflow.sources.bucket import TableTripSource
from tripflow.sources.store import TableStore
from tripflow.streaming import files as file_stream
from tripflow.streaming import lookups as lookup_stream


def _record(spark, folder, key, day):
    row = (key, 1, dt.datetime(2020, 1, day), "0" * 32, "STANDARD")
    spark.createDataFrame([row], schemas.BUCKET_OBJECTS).coalesce(1).write.mode("append").parquet(folder)


def test_restart_and_replay(spark):
    work = fresh_work_dir(spark, "stream-test")
    # Every trip file is stored as several data files.
    _trip_rows(spark).repartition(5).write.parquet(f"{work}/trips")
    source = TableTripSource(spark.read.schema(schemas.LANDING).parquet(f"{work}/trips"))
    store = TableStore(spark, f"{work}/store")
    inc.load_zones(store, _zone_rows(spark))

    def drain():
        uploads = file_stream.upload_stream(spark, f"{work}/uploads")
        file_stream.start_trip_stream(uploads, store, source, f"{work}/checkpoint", stage=True, rank=True).awaitTermination()

    _record(spark, f"{work}/uploads", AUG, 1)
    drain()
    assert store.read("taxis").count() == 7
    _record(spark, f"{work}/uploads", SEP, 2)
    _record(spark, f"{work}/uploads", OCT, 3)
    _record(spark, f"{work}/uploads", AUG, 4)
    drain()
    drain()
    assert store.read("taxis").count() == 15
    assert store.read("stg_taxis_data").count() == 13
    # A replayed trigger for landed files changes nothing.
    replay = spark.createDataFrame([(AUG, 1, dt.datetime(2020, 1, 1), "", "")], schemas.BUCKET_OBJECTS)
    file_stream.upload_handler(store, source, stage=True, rank=True)(replay, 0)
    assert store.read("taxis").count() == 15
    assert store.read("stg_taxis_data").count() == 13
    assert store.read("popular_destination_zones").select("month").distinct().count() == 3


def test_lookup_stream_drops_retries(spark):
    work = fresh_work_dir(spark, "lookup-stream")
    zr = spark.createDataFrame([(dt.datetime(2019, 8, 1), "Astoria", "Midtown", 1)], schemas.ZONE_RANKING)
    br = spark.createDataFrame([], schemas.BOROUGH_RANKING)
    t0 = dt.datetime(2020, 1, 5, 10, 0, 0)
    req = [(1, t0, "popular_destination_zones", "Astoria", "2019-08-01"),
           (2, t0, "popular_destination_zone", "Astoria", "2019-08-01")]
    spark.createDataFrame(req, schemas.LOOKUP_REQUESTS).coalesce(1).write.parquet(f"{work}/req")
    q = lookup_stream.start_answer_stream(lookup_stream.request_stream(spark, f"{work}/req"), zr, br,
                                          f"{work}/answers", f"{work}/ckpt")
    q.awaitTermination()
    # The client retries request 1 in a later file; request 3 arrives five days late and is retried too.
    late = (3, t0 - dt.timedelta(days=5), "popular_destination_zones", "Astoria", "2019-08-01")
    spark.createDataFrame([req[0], late, late], schemas.LOOKUP_REQUESTS).coalesce(1).write.mode("append").parquet(f"{work}/req")
    q = lookup_stream.start_answer_stream(lookup_stream.request_stream(spark, f"{work}/req"), zr, br,
                                          f"{work}/answers", f"{work}/ckpt")
    q.awaitTermination()
    got = sorted((r.request_id, r.status, r.dropoff) for r in
                 lookup_stream.read_answers(spark, f"{work}/answers").collect())
    assert got == [(1, "ok", "Midtown"), (2, "unknown_table", None), (3, "ok", "Midtown")]
