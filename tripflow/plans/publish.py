"""The store's tables under names in Spark's catalogue, for users who read them in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.plans import daily
from tripflow.plans import incremental as inc
from tripflow.sources import tables
from tripflow.sources.store import TABLES, TableStore

PUBLISHED = ("zone_lookup", "taxis", "stg_taxis_data", *inc.RANKINGS, *inc.HISTORIES)


def namespaces(bucket: str) -> dict[str, str]:
    """The catalogue's namespace for each of the store's, named after the bucket."""
    final = bucket.replace("-", "_")
    return {"final": final, "landing": f"landing_{final}"}


def publish(store: TableStore, bucket: str) -> dict[str, str]:
    """Name all seven tables in the catalogue; returns their full names.

    Call it after each run: new partitions and new versions are found from then on.  The catalogue only
    holds names and places.  Replacing a name leaves all files as they are.
    """
    spark, names = store.spark, {}
    for space in namespaces(bucket).values():
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{space}`")
    for name in PUBLISHED:
        store.ensure(name)
        spec = TABLES[name]
        names[name] = f"`{namespaces(bucket)[spec.namespace]}`.`{name}`"
        columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in spec.schema)
        parts = f"PARTITIONED BY (`{spec.partition}`)" if spec.partition else ""
        spark.sql(f"DROP TABLE IF EXISTS {names[name]}")
        spark.sql(f"CREATE TABLE {names[name]} ({columns}) USING parquet {parts} LOCATION '{store.folder(name)}'")
        if spec.partition:
            spark.sql(f"ALTER TABLE {names[name]} RECOVER PARTITIONS")
    return names


def published_rows(spark: SparkSession, names: dict[str, str]) -> DataFrame:
    """Rows of each published table by partition, as SQL on its name finds them."""
    out = None
    for name, full in names.items():
        key = TABLES[name].partition
        value = "CAST(NULL AS STRING)" if not key else f"date_format({key}, 'yyyy-MM-dd')" if key == "month" else key
        space = full.split(".")[0].strip("`")
        rows = spark.sql(f"SELECT '{space}' AS namespace, '{name}' AS table_name, {value} AS partition, count(*) AS rows FROM {full}" + (f" GROUP BY {key}" if key else ""))
        out = rows if out is None else out.union(rows)
    return out


def publish_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Bring all seven tables up to date, naming them after each step, and count what SQL finds."""
    store = daily.new_store(spark, "publish")
    listing, source, zones = daily.inputs(spark, folder)
    bucket = tables.zone_lookup(spark, folder).select(F.min("bucket")).first()[0]
    inc.run_until_no_pending(store, listing, source, zones)
    publish(store, bucket)
    inc.rank_months(store, [])
    inc.rebuild_histories(store)
    return published_rows(spark, publish(store, bucket))
