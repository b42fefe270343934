"""Text column expressions: null tokens, number rendering and the trip key.

All of these are built-in Spark expressions, so they stay inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Field values that the landing step reads as missing (the default NA
# strings of the pandas CSV reader), compared exactly and case-sensitively.
NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# Sentinel used in the trip key for a missing vendor or passenger count.
MISSING_PART = "no_vendorid"

# Without one of these a trip has no key.
REQUIRED_PARTS = ("tpep_pickup_datetime", "tpep_dropoff_datetime", "pulocationid", "dolocationid", "trip_distance", "total_amount")


def is_null_token(col: Column) -> Column:
    """True when the text equals one of NULL_TOKENS exactly."""
    return col.isin(NULL_TOKENS)


def null_tokens_to_null(col: Column) -> Column:
    """NULL for null tokens, the text verbatim otherwise."""
    return F.when(~is_null_token(col), col)


def _once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body reads it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _short_text(j: Column, p: int) -> Column:
    """``%.<p>g`` of a float from the shortest text that reads back as it, or NULL if it has to be rounded.

    A plain decimal of at most p significant digits in the fixed-notation range is already what %g
    prints (the binary value is within half a unit in the last place of it, far from any rounding
    midpoint of p digits); only a trailing ".0" has to go.
    """
    def short(parts: Column) -> Column:
        whole, part = F.ltrim(parts[0], F.lit("-")), parts[1]
        digits = F.when(whole == "0", F.when(part == "0", 0).otherwise(F.length(F.ltrim(part, F.lit("0"))))).otherwise(
            F.length(whole) + F.when(part == "0", 0).otherwise(F.length(part)))
        return F.when((F.size(parts) == 2) & (digits <= p), F.when(part == "0", parts[0]).otherwise(j))

    return F.when(F.contains(j, F.lit(".")) & ~F.contains(j, F.lit("E")), _once(F.split(j, r"\."), short))


def _rounded_text(d: Column, p: int) -> Column:
    """A finite double other than 0 as ``%.<p>g`` of its absolute value, from its 17 significant digits."""
    def rounded(s: Column) -> Column:
        digits = F.concat(F.substring(s, 1, 1), F.substring(s, 3, 16)).cast("decimal(17,0)")
        # Half to even in exact decimal arithmetic.
        return F.struct(F.bround(digits / F.lit(10 ** (17 - p)), 0).cast("long").cast("string").alias("r"),
                        F.substring_index(s, "e", -1).cast("int").alias("e"))

    def placed(x: Column) -> Column:
        # A carry (999999.5 -> 1000000) moves the exponent up by one.
        return F.struct(F.regexp_replace(F.substring(x["r"], 1, p), "0+$", "").alias("sig"), (x["e"] + F.length(x["r"]) - p).alias("exp"))

    def render(x: Column) -> Column:
        sig, exp = x["sig"], x["exp"]
        point_sig = F.concat(F.substring(sig, 1, 1), F.when(F.length(sig) > 1, F.concat(F.lit("."), F.substring(sig, 2, p))).otherwise(F.lit("")))
        sci = F.concat(point_sig, F.lit("e"), F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")), F.lpad(F.abs(exp).cast("string"), 2, "0"))
        # Fixed form: let a decimal with room for every case place the point.
        as_decimal = F.concat(point_sig, F.lit("e"), exp.cast("string")).cast(f"decimal({p + 10},{p + 4})").cast("string")
        return F.when((exp < -4) | (exp >= p), sci).otherwise(F.regexp_replace(as_decimal, r"\.?0+$", ""))

    return _once(F.format_string("%.16e", F.abs(d)), lambda s: _once(rounded(s), lambda x: _once(placed(x), render)))


def with_general_text(df: DataFrame, outputs: dict[str, Column],
                      precision: int = 6) -> DataFrame:
    """Add text columns rendering floats as C's ``printf("%.<precision>g")``.

    ``outputs`` maps each new column name to a numeric column.  Rounding is
    to ``precision`` significant digits, half to even on exact ties;
    trailing zeros and a trailing point are removed; scientific form is
    used when the decimal exponent is below -4 or at least ``precision``.
    The digits come from ``%.16e`` of the exact double value, which holds
    every digit of a single-precision value, so ties are seen exactly.
    NULL stays NULL.

    Most values are short decimals, whose shortest text is the result.  The
    rounding of the others is a function of its own (``_rounded_text``), not
    code in line: the code that Spark generates for a row would otherwise be
    too long for the JVM to compile, and each row would be interpreted.
    """
    p = precision
    base = df.columns
    tmp = {name: f"_gt{i}_" for i, name in enumerate(outputs)}

    def layer(frame: DataFrame, make) -> DataFrame:
        return frame.select("*", *[x for name, t in tmp.items() for x in make(name, t)])

    # 1. the exact double, and the shortest text that reads back as the input
    df = layer(df, lambda name, t: [outputs[name].cast("double").alias(t + "d"),
                                    outputs[name].cast("string").alias(t + "j")])

    # 2. the short text of the values that have one
    df = layer(df, lambda name, t: [_once(F.col(t + "j"), lambda j: _short_text(j, p)).alias(t + "short")])

    # 3. the other values
    def render(name: str, t: str) -> Column:
        d, short = F.col(t + "d"), F.col(t + "short")
        negative = (d < 0) | ((d == 0) & F.startswith(d.cast("string"), F.lit("-")))
        sign = F.when(negative, F.lit("-")).otherwise(F.lit(""))
        return (F.when(short.isNotNull(), short)
                .when(d.isNull(), F.lit(None).cast("string"))
                .when(F.isnan(d), F.lit("NaN"))
                .when(d == float("inf"), F.lit("Infinity"))
                .when(d == float("-inf"), F.lit("-Infinity"))
                .when(d == 0, F.concat(sign, F.lit("0")))
                .otherwise(F.concat(sign, _rounded_text(d, p))).alias(name))

    return df.select(*base, *[render(name, t) for name, t in tmp.items()])


def with_trip_key(df: DataFrame, id_col: str = "unique_id",
                  hash_col: str | None = None, prefix: str = "") -> DataFrame:
    """Add the trip key (and optionally its hash input) to landing rows.

    The hash input joins, with no separator: vendor and passenger count as
    decimal text (the sentinel when missing), both datetimes as written,
    both location ids, and distance and total as ``%.6g``.  ``concat``
    yields NULL when any of the last six parts is NULL.  The key is the
    lower-case hex MD5 of the input's UTF-8 bytes.
    """
    def c(name: str) -> Column:
        return F.col(prefix + name)

    base = df.columns
    df = with_general_text(df, {"_dist_txt": c("trip_distance"),
                                "_total_txt": c("total_amount")})
    hash_input = F.concat(
        F.coalesce(c("vendorid").cast("string"), F.lit(MISSING_PART)),
        F.coalesce(c("passenger_count").cast("string"), F.lit(MISSING_PART)),
        c("tpep_pickup_datetime"),
        c("tpep_dropoff_datetime"),
        c("pulocationid").cast("string"),
        c("dolocationid").cast("string"),
        F.col("_dist_txt"),
        F.col("_total_txt"),
    )
    df = df.select(*base, hash_input.alias("_hash_input"))
    out = [F.md5(F.col("_hash_input")).alias(id_col)]
    if hash_col:
        out.append(F.col("_hash_input").alias(hash_col))
    return df.select(*base, *out)
