"""What readers find in the table store while tables are replaced; all rows are made up."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tripflow import schemas
from tripflow.plans import incremental as inc
from tripflow.plans.publish import publish, published_rows
from tripflow.sources.store import TableStore

TABLE = "history_table_zones_passengers"
MAY = dt.datetime(2019, 5, 1)


def history(spark, *names):
    return spark.createDataFrame([(MAY, name, "b", 1, None) for name in names], schemas.ZONE_HISTORY)


def test_a_failed_replacement_keeps_the_old_table(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert store.read(TABLE).count() == 0 and not store.exists(TABLE)
    store.replace(TABLE, history(spark, "old", "older"))
    before = store.read(TABLE)
    broken = history(spark, "new", "bad").withColumn("pickup_zone", F.when(F.col("pickup_zone") == "bad", F.raise_error(F.lit("made to fail"))).otherwise(F.col("pickup_zone")))
    with pytest.raises(PySparkException):
        store.replace(TABLE, broken)
    assert {row.pickup_zone for row in store.read(TABLE).collect()} == {"old", "older"}
    store.replace(TABLE, history(spark, "new"))
    assert [row.pickup_zone for row in store.read(TABLE).collect()] == ["new"] and before.count() == 2
    store.ensure(TABLE)
    assert store.read(TABLE).count() == 1


def test_sql_finds_partitions_and_versions_written_later(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    names = publish(store, "my-test-bucket")
    assert names["taxis"] == "`landing_my_test_bucket`.`taxis`" and spark.table(names["taxis"]).count() == 0
    ranked = spark.createDataFrame([(MAY, "a", "b", 1)], schemas.ZONE_RANKING)
    store.replace_partitions("popular_destination_zones", ranked)
    inc.rebuild_histories(store)
    found = {row.table_name: (row.partition, row.rows) for row in published_rows(spark, publish(store, "my-test-bucket")).collect()}
    assert found["popular_destination_zones"] == ("2019-05-01", 1) and found[TABLE] == (None, 1)
