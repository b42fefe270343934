"""Loads from CSV objects, as table rows and as files that arrive; all trips are made up for these tests."""

from pyspark.sql import functions as F

from tripflow.plans import csv_loads
from tripflow.sources.bucket import list_files
from tripflow.sources.store import TableStore
from tripflow.streaming.csv_files import csv_file_stream, start_csv_stream

HEADER = "VendorID,tpep_pickup_datetime,passenger_count,PULocationID,total_amount"
MAY, JUNE = "trip data/o'hill+1/yellow_rides_2019-05.csv", "trip data/o'hill+1/yellow_rides_2019-06.csv"
FILES = {
    MAY: f"{HEADER}\r\n1,2019-05-01 10:00:00,2,7,9.5\r\nx,2019-05-01 10:00:00,2,7,9.5\r\n2,2019-05-02 11:00:00,NA,8,1.00\r\n",
    JUNE: "total_amount,vendorid\n3,4\n3,4",
    "trip data/a/yellow_rides_2019-07.csv": f"{HEADER}\n",
    "trip data/a/yellow_rides_2019-08.csv": "vendorid,colour\n1,red\n",
    "trip data/a/green_rides_2019-05.csv": f"{HEADER}\n1,2019-05-01 10:00:00,2,7,9.5\n",
    "zone+index.csv": 'LocationID,Borough,Zone,service_zone\n1,North,"Mill, East",Core Zone\n2,,NA,N/A\n',
}
LANDED = {(MAY, 1, 2, 7, 9.5), (MAY, 2, None, 8, 1.0), (JUNE, 4, None, None, 3.0)}


def landed(store):
    rows = store.read("taxis").select("file_name", "vendorid", "passenger_count", "pulocationid", "total_amount").collect()
    assert len(rows) == 4
    return {tuple(row) for row in rows}


def write_files(folder, keys):
    for key in keys:
        path = folder / key
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(FILES[key].encode())


def test_objects_land_once_and_are_reported(spark, tmp_path):
    objects = spark.createDataFrame([(key, "b", text) for key, text in FILES.items()], "object_key string, bucket string, content string")
    store = TableStore(spark, str(tmp_path))
    assert len(csv_loads.land_objects(store, objects)) == 4 and csv_loads.land_objects(store, objects) == []
    assert landed(store) == LANDED
    report = {row.object_key: tuple(row)[1:] for row in csv_loads.load_report(store, objects).collect()}
    assert report[MAY] == ("landed", 3, 2, 1) and report[JUNE] == ("landed", 2, 2, 0)
    assert report["trip data/a/yellow_rides_2019-07.csv"][0] == "empty" and report["trip data/a/yellow_rides_2019-08.csv"][0] == "rejected"
    assert report["zone+index.csv"] == ("not_selected", None, None, None)
    assert [(row.line_no, row.reason) for row in store.read("rejected_lines").where(F.col("file_name") == MAY).collect()] == [(3, "bad_integer")]


def test_zones_keep_quoted_text_and_lose_null_tokens(spark, tmp_path):
    objects = spark.createDataFrame([("zone+index.csv", "b", FILES["zone+index.csv"])], "object_key string, bucket string, content string")
    store = TableStore(spark, str(tmp_path))
    for _ in range(2):
        csv_loads._load_zones(store, objects)
    assert sorted(tuple(row)[:4] for row in store.read("zone_lookup").collect()) == [(1, "North", "Mill, East", "Core Zone"), (2, None, None, None)]


def test_files_land_from_a_stream_that_restarts(spark, tmp_path):
    store = TableStore(spark, f"{tmp_path}/store")
    for part, checkpoint in ((list(FILES)[:2], "one"), (list(FILES)[2:], "one"), ([], "one"), ([], "replayed")):
        write_files(tmp_path / "bucket", part)
        start_csv_stream(csv_file_stream(spark, f"{tmp_path}/bucket", "b", 1), store, f"{tmp_path}/{checkpoint}").awaitTermination()
    assert landed(store) == LANDED


def test_files_are_listed_however_the_root_is_written(spark, tmp_path):
    write_files(tmp_path / "my bucket", FILES)
    root = f"{tmp_path}/my bucket"
    for way in (root, root + "/", f"file:{root}", f"file://{root}/"):
        found = {row.object_key: row.size_bytes for row in list_files(spark, way, "trip data").collect()}
        assert found == {key: len(text.encode()) for key, text in FILES.items() if key.startswith("trip data")}, way
    assert list_files(spark, root, "Trip").count() == 0


def test_many_small_files_arrive_in_one_trigger(spark, tmp_path):
    for i in range(120):
        (tmp_path / f"files-{i:03d}.csv").write_text(f"a,b\n{i},1\n")
    taken = []
    stream = csv_file_stream(spark, str(tmp_path), "b").writeStream.foreachBatch(lambda batch, _: taken.append(batch.count()))
    stream.option("checkpointLocation", f"{tmp_path}-progress").trigger(availableNow=True).start().awaitTermination()
    assert taken == [120]
