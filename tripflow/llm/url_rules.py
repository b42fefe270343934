"""Allow and block URLs by a list of hosts and path prefixes.

A rule fits a URL of its host or of any subdomain whose path starts with the rule's path.  So every
URL stands for a few canonical strings, one for each parent host and each path length in use.  A
blocked Bloom filter of the listed strings discards almost all of them without a shuffle; an exact
hash join then removes what the filter let pass by chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.block_filter import block_filter, possible_rows

RULES = """
    SELECT * FROM VALUES
        ('com', '/', 'allow'),
        ('example.com', '/en/', 'block'),
        ('www.example.com', '/en/', 'allow'),
        ('net', '/es/', 'block'),
        ('net', '/fr/', 'block')
    AS rules(host, path, verdict)
"""


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and ``/``, ``?``, ``#`` or the end, with A-Z in lower
    case; empty for null and for text without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty where the host's rule says so."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url",
               otherwise: str = "allow") -> DataFrame:
    """Per row of ``pages``: its id, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  The longest fitting rule wins, then the one with
    the longer host, then the alphabetically last verdict.  URLs that no rule fits, null ones too, get
    a null rule and ``otherwise``.  Rows are kept as they are, repeated ones included; rules with a
    null are ignored.
    """
    listed = (rules.where("host is not null and path is not null and verdict is not null")
              .groupBy(F.concat("host", "path").alias("listed"), F.length("host").alias("host_length")).agg(F.max("verdict").alias("verdict")))
    lengths = [row[0] for row in rules.where("path is not null").select(F.length("path")).distinct().sort(F.length("path")).collect()]
    urls = pages.select(F.col(id_column), url_host(F.col(url_column)).alias("host"), url_path(F.col(url_column)).alias("path"))
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefix = F.explode(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"))
    names = (urls.select("host", "path").distinct().select("host", "path", prefix.alias("prefix")).where("length(path) >= prefix")
             .select("host", "path", "prefix", F.explode(parents).alias("parent"))
             .select("host", "path", F.concat("parent", F.expr("substring(path, 1, prefix)")).alias("listed"), F.length("parent").alias("host_length")))
    fitting = possible_rows(names, F.col("listed"), block_filter(F.col("listed"), listed)).join(listed, ["listed", "host_length"])
    best = fitting.groupBy("host", "path").agg(F.max(F.struct(F.length("listed").alias("size"), "host_length", "verdict", F.col("listed").alias("rule"))).alias("best"))
    return (urls.join(best, ["host", "path"], "left")
            .select(id_column, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict for the URL of every crawled page."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), spark.sql(RULES))
