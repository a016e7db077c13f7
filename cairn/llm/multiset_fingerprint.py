"""Fingerprints of documents that can be kept up to date paragraph by paragraph.

A fingerprint is a sum of wide vectors, one hashed from each paragraph, modulo powers of
two. It doesn't depend on the paragraphs' order, and adding or subtracting a
paragraph's vector inserts or deletes it without reading the rest.

Lanes of a vector: the paragraph count; four lanes of 32 bits that every paragraph
changes, which tell multisets apart; and levels of 16-bit cells, where a paragraph changes
one cell. Half of the paragraphs fall on the first level, a quarter on the second and so
on, so some level always has cells that two documents' differences left alone. Their
share gives the number of differing paragraphs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.llm.columns import let

#: So many that the sparsest level can tell even between the longest texts, of 2 GB.
LEVELS = 27
CELLS = 16
#: Equal cells that a level needs before its share of equal cells is used.
LEAST_EQUAL = 4

#: Paragraphs end at line breaks; long ones are cut at sentence ends.
PARAGRAPH_END = r"\n|(?<=[.!?]) "

_WIDE = 5


def paragraph_vector(text: Column) -> Column:
    """The text's fingerprint as an array of lanes; a null text counts as empty."""
    parts = F.split(F.coalesce(text, F.lit("")), PARAGRAPH_END)
    hashes = F.transform(parts, lambda p: F.struct(F.xxhash64(p).alias("a"), F.xxhash64(p, F.lit(1)).alias("b")))
    return let(hashes, lambda h: F.concat(_wide_lanes(h), let(F.transform(h, _place), _cells)))


def _wide_lanes(hashes: Column) -> Column:
    def total(lane):
        return F.aggregate(hashes, F.lit(0).cast("bigint"), lambda s, h: (s + lane(h)).bitwiseAND(0xFFFFFFFF))

    return F.array(F.size(hashes).cast("bigint"), *[total(lambda h, n=n, by=by: F.shiftrightunsigned(h[n], by).bitwiseAND(
        0xFFFFFFFF)) for n in ("a", "b") for by in (0, 32)])


def _place(h: Column) -> Column:
    """Level, cell in it and value, from the second hash: bits 0 to 25 choose the level by
    their lowest one, bits 26 to 29 the cell, bits 32 to 47 are the value."""
    low = h["b"].bitwiseAND((1 << LEVELS - 1) - 1)
    level = F.when(low == 0, LEVELS - 1).otherwise(F.bit_count(low.bitwiseXOR(low - 1)) - 1)
    return F.struct(level.alias("level"), F.shiftright(h["b"], 26).bitwiseAND(CELLS - 1).alias("cell"),
                    F.shiftright(h["b"], 32).bitwiseAND(0xFFFF).alias("value"))


def _cells(placed: Column) -> Column:
    def level_cells(own: Column) -> Column:
        return F.when(F.size(own) == 0, F.array_repeat(F.lit(0).cast("bigint"), CELLS)).otherwise(
            F.transform(F.sequence(F.lit(0), F.lit(CELLS - 1)), lambda cell: F.aggregate(
                own, F.lit(0).cast("bigint"),
                lambda s, p: F.when(p["cell"] == cell, (s + p["value"]).bitwiseAND(0xFFFF)).otherwise(s))))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(LEVELS - 1)), lambda level: let(
        F.filter(placed, lambda p: p["level"] == level), level_cells)))


def _combined(a: Column, b: Column, sign: int) -> Column:
    return F.transform(F.arrays_zip(a.alias("a"), b.alias("b")), lambda x, i: F.when(
        i < _WIDE, (x["a"] + sign * x["b"]).bitwiseAND(0xFFFFFFFF)).otherwise(
        (x["a"] + sign * x["b"]).bitwiseAND(0xFFFF)))


def insert_paragraphs(vector: Column, added: Column) -> Column:
    """Vector of a document after the paragraphs of ``added`` (a vector) come in anywhere."""
    return _combined(vector, added, 1)


def delete_paragraphs(vector: Column, removed: Column) -> Column:
    """Vector of a document after the paragraphs of ``removed`` (a vector) have gone."""
    return _combined(vector, removed, -1)


def fingerprint_text(vector: Column) -> Column:
    """The vector in hexadecimal: 8 digits for each wide lane, 4 for each cell."""
    return F.array_join(F.transform(vector, lambda x, i: F.lpad(F.hex(x), F.when(
        i < _WIDE, 8).otherwise(4), F.lit("0"))), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of paragraphs that two vectors have in common: 1 for equal
    fingerprints, 0 if nothing is shared."""
    return let(F.struct(a.alias("a"), b.alias("b")), lambda v: F.when(v["a"] == v["b"], 1.0).otherwise(
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), 1 - let(_equal_cells(v["a"], v["b"]), _differing)
                                       / (F.get(v["a"], F.lit(0)) + F.get(v["b"], F.lit(0)))))))


def _equal_cells(a: Column, b: Column) -> Column:
    """Equal cells of each level, sparsest level first."""
    return F.transform(F.sequence(F.lit(LEVELS - 1), F.lit(0)), lambda level: F.aggregate(
        F.sequence(F.lit(_WIDE), F.lit(_WIDE + CELLS - 1)), F.lit(0),
        lambda n, i: n + (F.get(a, level * CELLS + i) == F.get(b, level * CELLS + i)).cast("int")))


def _differing(equal: Column) -> Column:
    """Number of paragraphs in one document only: what the levels show from the sparsest on,
    as long as they can tell, times the share of paragraphs that fall on those levels."""
    shown = lambda n: -CELLS * F.log(n / F.lit(float(CELLS)))
    start = F.struct(F.lit(0.0).alias("found"), F.lit(float(1 << LEVELS)).alias("scale"), F.lit(True).alias("open"))
    last = F.aggregate(equal, start, lambda s, n: F.when(s["open"] & (n >= LEAST_EQUAL), F.struct(
        (s["found"] + shown(n)).alias("found"), (s["scale"] / 2).alias("scale"), F.lit(True).alias("open"))).otherwise(
        F.struct(s["found"].alias("found"), s["scale"].alias("scale"), F.lit(False).alias("open"))),
        lambda s: F.when(s["scale"] > (1 << LEVELS - 1), float("inf")).otherwise(s["found"] * s["scale"]))
    return last


def with_next_document(spark: SparkSession, rows: DataFrame, id_column: str, value_column: str,
                       next_column: str) -> DataFrame:
    """Add the value of the next row by ascending id; the last row gets the first one's.

    Rows are dealt by ranges of ids, as many as there are shuffle partitions. Only the
    first row of each range is looked up from another range.
    """
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    steps = [i / ranges for i in range(1, ranges)] or [0.5]
    cuts = rows.agg(F.percentile_approx(id_column, steps, 100 * ranges)).first()[0] or []
    cuts = F.array(*map(F.lit, sorted(set(cuts)))) if cuts else F.array(F.lit(0).cast("bigint"))
    dealt = rows.withColumn("_range", F.coalesce(
        F.size(F.filter(cuts, lambda cut: F.col(id_column) > cut)), F.lit(0)))
    order = [F.col(id_column).asc_nulls_first(), F.col(value_column)]
    inside = Window.partitionBy("_range").orderBy(*order)
    rows = dealt.select("*", F.lead(F.struct(F.col(value_column).alias("v"))).over(inside).alias("_next"),
                        F.row_number().over(inside).alias("_place"))
    firsts = rows.filter("_place = 1").select("_range", F.struct(F.col(value_column).alias("v")).alias("_first"))
    by_range = Window.orderBy("_range")
    everything = by_range.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    after = firsts.select("_range", F.coalesce(
        F.lead("_first").over(by_range), F.first("_first").over(everything)).alias("_after"))
    return rows.join(after, "_range").withColumn(
        next_column, F.coalesce("_next", "_after")["v"]).drop("_range", "_next", "_place", "_after")


def fingerprint_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint every text: id, text (null: empty), n_chars (code points), vector.

    Repeated rows, null ids and ties give one row each; other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    return documents.select(F.col(id_column), text.alias("text"), F.length(text).cast("bigint").alias("n_chars"),
                            paragraph_vector(text).alias("vector"))


def compare_with_edits(spark: SparkSession, documents: DataFrame, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """Fingerprint every text and an edit of it, whose second half comes from the next document.

    The edit replaces the last floor(n_chars / 2) code points by as many from the beginning
    of the next text by ascending id, or all if it is shorter; the first text follows the
    last. Returns id, n_chars, edited (the text), vector, edited_vector and next_vector.
    Null ids come first and equal ids go by text.
    """
    rows = fingerprint_documents(documents, id_column, text_column).select(
        F.col(id_column).alias("_id"), F.struct("text", "n_chars", "vector").alias("_own"))
    pairs = with_next_document(spark, rows, "_id", "_own", "_other")
    half = F.floor(F.col("_own.n_chars") / 2).cast("int")
    edited = F.concat(F.substring(F.col("_own.text"), F.lit(1), F.col("_own.n_chars").cast("int") - half),
                      F.substring(F.col("_other.text"), F.lit(1), half))
    return pairs.select(F.col("_id").alias(id_column), F.col("_own.n_chars"), edited.alias("edited"),
                        F.col("_own.vector").alias("vector"), paragraph_vector(edited).alias("edited_vector"),
                        F.col("_other.vector").alias("next_vector"))
