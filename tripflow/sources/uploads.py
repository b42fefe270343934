"""Uploaded trip CSV files kept as raw lines: header checks, typing, parsing.

Input is one row per line (``file_name``, ``line_no``, ``line``), so the
work is spread over lines, not files: each data line is paired with its
file's header through a join on ``file_name`` (headers are one row per
file and are broadcast when their count allows), and fields are split with
built-in regular-expression functions.

CSV rules: line 1 is the header; a trailing carriage return is dropped;
empty lines are ignored; fields split on commas outside double quotes, and
surrounding quotes are removed.  Header names are trimmed and lower-cased
before they are matched to the 18 trip columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow import schemas
from tripflow.functions import text
from tripflow.operators.joins import broadcast_if_small

# A comma separates fields only when an even number of quotes follows it.
FIELD_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
INTEGER_PATTERN = r"^[+-]?\d+$"
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
PICKUP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"



def trip_names() -> Column:
    """The 18 trip column names as an array literal."""
    return F.array(*[F.lit(n) for n in schemas.TRIP_COLUMN_NAMES])


def split_fields(line: Column) -> Column:
    """Fields of a CSV line, surrounding quotes removed (``""`` unescaped).

    Only lines with a quote need the pattern that looks ahead from each comma to the end of the line.
    """
    quoted = F.transform(F.split(line, FIELD_SPLIT, -1), lambda f: F.when(
        f.rlike(r'^".*"$'),
        F.regexp_replace(F.regexp_replace(f, r'^"|"$', ""), '""', '"')).otherwise(f))
    return F.when(F.contains(line, F.lit('"')), quoted).otherwise(F.split(line, ",", -1))


def clean_lines(lines: DataFrame) -> DataFrame:
    """Lines without a trailing carriage return, empty lines dropped."""
    body = F.regexp_replace(F.col("line"), r"\r+$", "")
    return (lines.select("file_name", "line_no", body.alias("line"))
            .where((F.col("line") != "") | (F.col("line_no") == 1)))


def object_lines(objects: DataFrame) -> DataFrame:
    """The numbered lines of text objects (``object_key``, ``content``)."""
    return (objects.select(F.col("object_key").alias("file_name"), F.posexplode(F.split("content", "\n")).alias("pos", "line"))
            .select("file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "line"))


def zone_rows(objects: DataFrame) -> DataFrame:
    """Zone dimension rows of CSV objects, by column name; ``file_name`` is the key without ``.csv``.

    Text stays as written, null tokens included.
    """
    fields = data_lines(object_lines(objects))
    named = fields.select("file_name", *[field_of(n).cast(t).alias(n) for n, t in schemas.ZONE_FILE_COLUMNS])
    buckets = objects.select(F.col("object_key").alias("file_name"), "bucket")
    return (named.join(buckets, "file_name").withColumn("file_name", F.regexp_replace("file_name", r"\.csv$", ""))
            .select(*schemas.ZONES.fieldNames()))


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: normalized header names and their count."""
    first = clean_lines(lines).where(F.col("line_no") == 1)
    names = F.transform(split_fields(F.col("line")), lambda f: F.lower(F.trim(f)))
    return first.select("file_name", names.alias("header"),
                        F.size(names).cast("int").alias("n_columns"))


def trip_columns(header: DataFrame) -> DataFrame:
    """``headers`` with the place of each trip column (0 if absent) and whether there are other columns."""
    places = F.transform(trip_names(), lambda name: F.array_position(F.col("header"), name).cast("int"))
    return header.select("*", places.alias("places"), (F.size(F.array_except("header", trip_names())) > 0).alias("has_extra"))


def check_file_headers(lines: DataFrame) -> DataFrame:
    """Per file: header width, trip columns it lacks, names it adds, verdict."""
    h = headers(lines)
    missing = F.array_sort(F.array_except(trip_names(), F.col("header")))
    extra = F.array_sort(F.array_except(F.col("header"), trip_names()))
    verdict = (F.when(F.size(extra) > 0, F.lit("rejected"))
               .when(F.size(missing) > 0, F.lit("missing_filled"))
               .otherwise(F.lit("ok")))
    return h.select("file_name", "n_columns", missing.alias("missing"),
                    extra.alias("extra"), verdict.alias("verdict"))


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-empty data lines with their fields and what ``trip_columns`` says of their file."""
    h = broadcast_if_small(trip_columns(headers(lines)))
    body = clean_lines(lines).where(F.col("line_no") > 1)
    return (body.join(h, "file_name")
            .select("file_name", "line_no", "line", "header", "n_columns", "places", "has_extra",
                    split_fields(F.col("line")).alias("fields")))


def field_of(name: str) -> Column:
    """The raw field of trip column ``name`` (NULL when the header lacks it)."""
    pos = F.array_position(F.col("header"), F.lit(name))
    return F.when(pos > 0, F.get(F.col("fields"), (pos - 1).cast("int")))


def trip_values() -> Column:
    """A line's values in the order of the trip columns, null tokens and absent columns as NULL."""
    raw = F.transform("places", lambda place: F.when(place > 0, F.get("fields", place - 1)))
    return F.transform(raw, text.null_tokens_to_null)


def _value(name: str) -> Column:
    """A trip column's value in ``values``; numeric columns trimmed of blanks."""
    value = F.get("values", F.lit(schemas.TRIP_COLUMN_NAMES.index(name)))
    return value if name in schemas.TEXT_TRIP_COLUMNS else F.trim(value)


def _v(name: str) -> Column:
    return F.col(f"_v_{name}")


def rejection_reason() -> Column:
    """First reason a data line cannot be landed, or NULL when it can."""
    ints_ok = F.forall(F.array(*[_value(n) for n in schemas.INTEGER_TRIP_COLUMNS]),
                       lambda v: v.isNull() | (v.rlike(INTEGER_PATTERN) & v.try_cast("int").isNotNull()))
    floats_ok = F.forall(F.array(*[_value(n) for n in schemas.FLOAT_TRIP_COLUMNS]),
                         lambda v: v.isNull() | v.rlike(DECIMAL_PATTERN))
    pickup_ok = F.forall(F.array(F.trim(_value("tpep_pickup_datetime"))), lambda pickup: pickup.isNull() | (
        pickup.rlike(PICKUP_PATTERN)
        & F.try_to_timestamp(pickup, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()))
    return (F.when(F.col("has_extra"), F.lit("rejected_file"))
            .when(F.size("fields") != F.col("n_columns"), F.lit("field_count"))
            .when(~ints_ok, F.lit("bad_integer"))
            .when(~floats_ok, F.lit("bad_number"))
            .when(~pickup_ok, F.lit("bad_pickup")))


def checked_lines(lines: DataFrame) -> DataFrame:
    """Data lines with each trip column's value (``_v_<name>``) and ``reason``.

    Columns are found by their places, which are looked up once for each file.  Values and reason leave a
    generator of one row for each line: a filter on the reason then stays above it, and each line is split
    and checked once instead of once for every condition.
    """
    d = data_lines(lines).withColumn("values", trip_values())
    checked = F.struct(*[_value(n).alias(f"_v_{n}") for n in schemas.TRIP_COLUMN_NAMES], rejection_reason().alias("reason"))
    return d.select("file_name", "line_no", "line", F.inline(F.array(checked)))


def validate_trip_lines(lines: DataFrame) -> DataFrame:
    """Rejected data lines, each with the first reason that applies."""
    return checked_lines(lines).where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "reason")


def parse_trip_lines(lines: DataFrame) -> DataFrame:
    """Accepted data lines as typed landing rows, columns matched by header name."""
    ok = checked_lines(lines).where(F.col("reason").isNull())
    cols = [_v(n).cast(t).alias(n) for n, t in schemas.TRIP_COLUMNS]
    return ok.select(*cols, "file_name", "line_no")


def exploded_fields(lines: DataFrame) -> DataFrame:
    """(file, column, position, raw field) for data lines as wide as their header."""
    full = data_lines(lines).where(F.size("fields") == F.col("n_columns"))
    pairs = F.arrays_zip(F.col("header").alias("name"), F.col("fields").alias("value"))
    return full.select("file_name", F.posexplode(pairs).alias("_pos", "_pair")).select(
        "file_name", F.col("_pair.name").alias("column_name"),
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_pair.value").alias("value"))


def count_null_tokens(lines: DataFrame) -> DataFrame:
    """Per file and header column: fields the landing step turns into NULL."""
    return (exploded_fields(lines).where(text.is_null_token(F.col("value")))
            .groupBy("file_name", "column_name")
            .agg(F.count(F.lit(1)).alias("null_fields")))


def infer_landing_schema(lines: DataFrame) -> DataFrame:
    """Per file and header column: ``integer``, ``real`` or ``text``.

    Null tokens are NULL and other values are trimmed.  A column is integer
    when it has values, no NULL, and every value is a signed run of digits;
    real when every non-NULL value is a decimal number (or all are NULL);
    text otherwise.  The whole file is profiled, not a sample.
    """
    per_file_cols = (headers(lines)
                     .select("file_name", F.posexplode("header").alias("_pos", "column_name"))
                     .select("file_name", "column_name", (F.col("_pos") + 1).cast("int").alias("position")))
    v = F.trim(text.null_tokens_to_null(F.col("value")))
    stats = (exploded_fields(lines)
             .groupBy("file_name", "column_name", "position")
             .agg(F.count(F.lit(1)).alias("_n"),
                  F.count(v).alias("_values"),
                  F.count(F.when(v.rlike(INTEGER_PATTERN), 1)).alias("_ints"),
                  F.count(F.when(v.rlike(DECIMAL_PATTERN), 1)).alias("_decs")))
    joined = per_file_cols.join(stats, ["file_name", "column_name", "position"], "left")
    n, values = F.coalesce(F.col("_n"), F.lit(0)), F.coalesce(F.col("_values"), F.lit(0))
    kind = (F.when((values > 0) & (values == n) & (F.col("_ints") == values), F.lit("integer"))
            .when((values == 0) | (F.col("_decs") == values), F.lit("real"))
            .otherwise(F.lit("text")))
    return joined.select("file_name", "column_name", "position", kind.alias("inferred_type"))
