"""Lines that repeat across documents, exactly or nearly, found with DataFrame functions alone.

A line's signature comes from its character shingles: those from the start of each word to the end of the
next, or, as a short line has too few words for that, the five characters from every place.  Lines of
middling length have both kinds and meet shorter and longer ones.  The shingles' hashes are sorted around a
circle.  From each of some fixed points the next few hashes make a band, which is what the smallest
values under a hash function of its own would be; lines that share a band are candidates.

Each line is first compared with two lines of each of its bands, picked by a different order in every
band, which joins most groups at a low cost.  What is left are bands that hold lines of several groups.
A small one is compared pair by pair.  The lines of a crowded one, such as that of a template with
filled-in words, get more and longer bands, which only more alike lines share, and so on until no crowd
is left or a turn adds no link.  A link needs a Jaccard similarity of all five-character shingles of at least ``percent``;
connected lines form a group, of which the first line in document order is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.block_filter import block_filter, possible_rows
from tripflow.llm.components import components
from tripflow.llm.tables import documents, written

#: Bands of a line at first, and hashes in each.  For lines in crowds, both grow turn by turn.
BANDS, BAND_SIZE = 8, 2
#: More lines of several groups in one band are a crowd.
CROWD = 32
#: Lines below MANY words have bands of all shingles, those from FEW on bands of words.
FEW, MANY = 16, 24
#: Smallest shingle hashes of a line, by which similarity is estimated before texts are compared.
SKETCH = 64
_EVERY = r"(?s)(?=(.{5}))"


def _no_hashes() -> Column:
    """An empty array that can't hold nulls: with one that can, Spark sorts hashes as objects, at several times the cost."""
    return F.slice(F.array(F.lit(0).cast("bigint")), 1, 0)


def _lines(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Every line that isn't blank, with its number and a 64-bit key of its trimmed text."""
    lines = docs.select(F.col(id_column).alias("doc"), F.xxhash64(text_column).alias("text_key"), F.posexplode(F.split(F.col(text_column), "\n")).alias("line_no", "line"))
    lines = lines.select("doc", "text_key", "line_no", F.btrim("line", F.lit(" \t\r\f\v")).alias("line"))
    return lines.where("line <> ''").withColumn("line_key", F.xxhash64("line"))


def _bands(rows: DataFrame, shingles: Column, kind: int, turn: int) -> DataFrame:
    """``rows`` with one more column, ``bands_<kind>``: for each fixed point on the circle of hashes, a key
    of the next few; none without shingles."""
    count, size = BANDS << turn, BAND_SIZE * (turn + 1) + kind
    points = [-(1 << 63) + (2 * i + 1) * (1 << 63) // count for i in range(count)]
    marks = F.array(*[F.lit(point).cast("bigint") for point in points])
    rows = rows.withColumn("shingles", F.array_distinct(shingles))
    rows = rows.withColumn("marked", F.sort_array(F.concat("shingles", marks))).withColumn("shingles", F.sort_array("shingles"))
    rows = rows.withColumn("shingles", F.concat("shingles", F.slice("shingles", 1, size)))

    def key(point: Column, i: Column) -> Column:
        return F.xxhash64(F.lit(turn), F.lit(kind), i, F.slice("shingles", F.array_position("marked", point).cast("int") - i, size))

    # Written out, the few bands of all lines are compiled; the many bands of a few lines would make a huge plan.
    keys = F.transform(marks, key) if turn else F.array(*[key(F.lit(point).cast("bigint"), F.lit(i)) for i, point in enumerate(points)])
    # Both arrays are named outside the function too, or Spark would sort them anew for every point.
    return rows.withColumn(f"bands_{kind}", F.when((F.size("shingles") > 0) & (F.size("marked") > count), keys).otherwise(_no_hashes())).drop("shingles", "marked")


def _signed(lines: DataFrame, turn: int = 0) -> DataFrame:
    """``lines`` with ``bands`` of the kinds that suit their lengths, without their text."""
    words = lines.withColumn("words", F.split("line", " "))
    pairs = F.zip_with("words", F.slice("words", 2, F.greatest(F.size("words") - 1, F.lit(0))), lambda word, after: F.xxhash64(word, after))
    every = F.transform(F.regexp_extract_all("line", F.lit(_EVERY), 1), lambda shingle: F.xxhash64(shingle))
    signed = _bands(words, F.when(F.size("words") >= FEW, pairs).otherwise(_no_hashes()), 0, turn)
    signed = _bands(signed, F.when(F.size("words") < MANY, every).otherwise(_no_hashes()), 1, turn)
    return signed.withColumn("bands", F.concat("bands_0", "bands_1")).drop("line", "words", "bands_0", "bands_1")


def _members(signed: DataFrame) -> DataFrame:
    """The distinct lines of every band that unlike lines share, with the ``first`` and ``last`` of it.

    The order within a band is that of the keys after an exclusive or with the band.
    """
    members = signed.select(F.explode("bands").alias("band"), "line_key")
    mixed = F.col("line_key").bitwiseXOR(F.col("band"))
    shared = written(members.groupBy("band").agg(F.min(mixed).alias("first"), F.max(mixed).alias("last")).where("first <> last"), "bands")
    return written(possible_rows(members, F.col("band"), block_filter(F.col("band"), shared)).distinct().join(shared, "band"), "members")


def _picked(members: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of line keys: each line with the first and last of every band it shares."""
    picked = F.explode(F.array("first", "last")).alias("picked")
    pairs = members.select("band", "line_key", picked).select("line_key", F.col("picked").bitwiseXOR(F.col("band")).alias("other"))
    return pairs.where("line_key <> other").select(F.least("line_key", "other").alias("a"), F.greatest("line_key", "other").alias("b")).distinct()


def _divided(members: DataFrame, roots: DataFrame) -> DataFrame:
    """The lines of bands that hold several groups, with their ``root`` and how many ``lines`` the band has.

    Bands of up to three lines are left out, as all of their pairs have been compared.
    """
    rooted = members.select("band", "line_key").join(roots, "line_key", "left").withColumn("root", F.coalesce("root", "line_key"))
    rooted = written(rooted, "members")
    divided = rooted.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("lines")).where("low <> high and lines > 3")
    return written(rooted.join(divided.select("band", "lines"), "band"), "members")


def _apart(rows: DataFrame) -> DataFrame:
    """All pairs ``a`` < ``b`` of lines that share a band and have different roots."""
    left, right = rows.select("band", "line_key", "root").toDF("band", "left", "left_root"), rows.select("band", "line_key", "root").toDF("band", "right", "right_root")
    pairs = left.join(right, "band").where("left_root < right_root")
    return pairs.select(F.least("left", "right").alias("a"), F.greatest("left", "right").alias("b")).distinct()


def _every(line: str) -> Column:
    """32-bit hashes of all distinct five-character shingles of a line, or of a shorter line itself."""
    hashes = F.transform(F.regexp_extract_all(line, F.lit(_EVERY), 1), lambda shingle: F.hash(shingle))
    return F.when(F.length(line) < 5, F.array(F.hash(line))).otherwise(F.array_distinct(hashes))


def _texts(lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """Each line of ``pairs`` once, with its text and its smallest shingle hashes as ``sketch``."""
    keys = pairs.select(F.explode(F.array("a", "b")).alias("line_key")).distinct()
    some = possible_rows(lines.select("line_key", "line"), F.col("line_key"), block_filter(F.col("line_key"), keys))
    some = some.join(keys, "line_key", "left_semi").dropDuplicates(["line_key"])
    return written(some.withColumn("sketch", F.slice(F.sort_array(_every("line")), 1, SKETCH)), "texts")


def _links(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs whose lines share enough of all their five-character shingles.

    The smallest hashes of both lines together are a fair sample of their shingles.  Pairs whose sample lies four
    standard errors below ``percent`` are left out first; of true pairs that is less than one in ten thousand.
    The others' lines travel as texts, a quarter of the size of their shingles' hashes.
    """
    share = percent / 100
    most_apart = SKETCH * (1 - share + 4 * (share * (1 - share) / SKETCH) ** 0.5)
    ends = pairs.select(F.explode(F.array("a", "b")).alias("line_key"))
    texts = possible_rows(texts, F.col("line_key"), block_filter(F.col("line_key"), ends))  # few lines have pairs in later turns
    sketches, lines = texts.select("line_key", "sketch"), texts.select("line_key", "line")
    both = pairs.join(sketches.toDF("a", "left"), "a").join(sketches.toDF("b", "right"), "b")
    sample = F.slice(F.sort_array(F.array_union("left", "right")), 1, SKETCH)
    likely = both.where(F.size(F.array_except(sample, F.array_intersect("left", "right"))) <= most_apart).select("a", "b")
    both = likely.join(lines.toDF("a", "left"), "a").join(lines.toDF("b", "right"), "b")
    # As rows of a generator, the sets are built once; from plain columns, Spark would build them anew wherever the filter names them.
    sets = both.select("a", "b", F.inline(F.array(F.struct(_every("left").alias("left"), _every("right").alias("right")))))
    alike = F.lit(100 + percent) * F.size(F.array_intersect("left", "right")) >= F.lit(percent) * (F.size("left") + F.size("right"))
    return written(sets.where(alike).select("a", "b"), "links")


def _unlinked(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """The ``pairs`` whose lines are not in one group yet."""
    ends = pairs.join(roots.toDF("a", "a_root"), "a", "left").join(roots.toDF("b", "b_root"), "b", "left")
    return ends.where(F.coalesce("a_root", "a") != F.coalesce("b_root", "b")).select("a", "b")


def _groups(lines: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """Columns ``line_key`` and ``root`` of all lines that have a link to another one."""
    members, turn = _members(signed), 0
    compared = written(_picked(members), "pairs")
    texts = _texts(lines, compared)  # all lines that share a band, so later turns need no others
    roots = components(_links(compared, texts, percent)).toDF("line_key", "root")
    while True:
        divided = _divided(members, roots)
        pairs = _apart(divided.where(F.col("lines") <= CROWD))
        crowd = written(texts.select("line_key", "line").join(divided.where(F.col("lines") > CROWD), "line_key", "left_semi"), "lines")
        crowded, turn = not crowd.isEmpty(), turn + 1
        if crowded:
            members = _members(written(_signed(crowd, turn), "lines"))
            pairs = pairs.union(_unlinked(_picked(members), roots)).distinct()
        pairs = written(pairs.join(compared, ["a", "b"], "left_anti"), "pairs")
        more = _links(pairs, texts, percent)
        if more.isEmpty():
            return roots
        roots = components(roots.toDF("a", "b").union(more)).toDF("line_key", "root")
        if not crowded:
            return roots
        compared = compared.union(pairs)


def _grouped(docs: DataFrame, id_column: str, text_column: str, percent: int) -> DataFrame:
    """Every line that isn't blank, by ``doc``, ``text_key`` and ``line_no``, with its ``line_group`` and ``kept``."""
    lines = _lines(docs, id_column, text_column)
    signed = written(_signed(lines), "lines")
    roots = _groups(lines, signed, percent)
    grouped = signed.drop("bands").join(roots, "line_key", "left").withColumn("line_group", F.coalesce("root", "line_key")).drop("line_key", "root")
    grouped = written(grouped, "lines")
    place = F.struct(F.col("doc").isNull().alias("last"), "doc", "text_key", "line_no")
    firsts = grouped.groupBy("line_group").agg(F.min(place).alias("first"), F.count("*").alias("lines")).where("lines > 1")
    return grouped.join(firsts, "line_group", "left").withColumn("kept", F.col("first").isNull() | F.col("first").eqNullSafe(place)).drop("first", "lines")


def line_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 80) -> DataFrame:
    """One row per line that isn't blank: document id, ``line_no`` from 0, ``line_group`` and ``kept``.

    Lines are equal if they differ only in white space around them.  The kept line of a group is that
    of the smallest id, then the smallest number.  Null and blank texts have no rows; documents
    without an id come last.  Rows that repeat both id and text count as one document, those that repeat only the id as several.
    """
    return _grouped(docs, id_column, text_column, percent).select(F.col("doc").alias(id_column), "line_no", "line_group", "kept")


def without_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 80) -> DataFrame:
    """``docs`` with only the kept line of each group in their texts; blank lines stay.

    Columns and rows are otherwise as they were.  A text that loses all its lines becomes empty.
    Documents without an id keep all their lines.
    """
    unused = "_" * max(map(len, docs.columns))  # longer than any column's name with what follows
    doc, key, lines = unused + "doc", unused + "key", unused + "lines"
    gone = (_grouped(docs, id_column, text_column, percent).where("not kept and doc is not null")
            .groupBy(F.col("doc").alias(doc), F.col("text_key").alias(key)).agg(F.collect_set("line_no").alias(lines)))
    kept = F.array_join(F.filter(F.split(F.col(text_column), "\n"), lambda _, i: ~F.array_contains(lines, i)), "\n")
    return (docs.join(gone, (F.col(id_column) == F.col(doc)) & (F.xxhash64(text_column) == F.col(key)), "left")
            .withColumn(text_column, F.when(F.col(lines).isNull(), F.col(text_column)).otherwise(kept)).select(*docs.columns))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every line of all documents, and which line of it is kept."""
    return line_groups(documents(spark, folder))
