"""Parsing headerless comma-separated point lines into typed points and a quarantine.

Input rows are physical lines: file_path, line_no (1-based), line. One trailing
carriage return is removed and empty lines are dropped before indexing. The rest
are numbered 0, 1, 2, ... in (file_path, line_no) order without a global sort (see
``cairn.operators.running.gapless_index``). Fields are split on commas and trimmed;
the last field is the label and the others are coordinates; without labels
(``has_label=False``) every field is a coordinate. A line is valid when it
has at least two fields, every coordinate is a finite decimal number, and its
coordinate count equals the most frequent count among the file's otherwise valid
lines (ties: the larger count). Invalid lines get the first failing reason, in
order: blank, too_few_fields, empty_field, non_numeric, wrong_width.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cairn.functions.text import WHITESPACE_CLASS, strip_whitespace
from cairn.functions.vectors import finite
from cairn.operators.running import gapless_index

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. Words such as NaN, n/a or Infinity do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A field that is surely a finite decimal number. Longer numbers may be, too, but take a closer look.
_CLEAN_NUMBER = r"[+-]?(?:[0-9]{1,250}+(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]{1,2}+)?"

#: Lines of a file that one task numbers.
LINES_PER_BLOCK = 1 << 16


def _coords(fields: Column, has_label: bool = True) -> Column:
    return F.slice(fields, 1, F.size(fields) - 1) if has_label else fields


def _surely_valid(line: Column, has_label: bool) -> Column:
    """True for most valid lines, in one look at the line: clean numbers, and no white space
    anywhere. Other lines are judged field by field."""
    if has_label:
        return line.rlike(rf"\A(?:{_CLEAN_NUMBER},)++[^,{WHITESPACE_CLASS[1:]}*+\z")
    return line.rlike(rf"\A(?:{_CLEAN_NUMBER},)*+{_CLEAN_NUMBER}\z")


def _not_empty(lines: DataFrame) -> DataFrame:
    """The lines that aren't empty, without their trailing carriage return in ``_clean``."""
    line = F.col("line")
    clean = F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)
    return lines.withColumn("_clean", clean).where(F.col("_clean") != "")


def _block(lines_per_block: int) -> Column:
    return F.struct(F.col("file_path"), F.floor(F.col("line_no") / lines_per_block).alias("b"))


def _checked(lines: DataFrame, has_label: bool) -> DataFrame:
    """Adds fields, n_coords and ``pre_reason`` in place of ``_clean``."""
    split = F.split(F.col("_clean"), ",", -1)
    coords = _coords(F.col("fields"), has_label)
    reason = (
        F.when(F.col("_sure"), F.lit(None))
        .when(strip_whitespace(F.col("_clean")) == "", F.lit("blank"))
        .when(F.size("fields") < 1 + has_label, F.lit("too_few_fields"))
        .when(F.exists(coords, lambda f: f == ""), F.lit("empty_field"))
        .when(F.exists(coords, lambda f: ~f.rlike(DECIMAL_PATTERN)), F.lit("non_numeric"))
        .when(F.exists(coords, lambda f: ~finite(f.cast("double"))), F.lit("non_numeric"))
    )
    return (
        lines.withColumn("_sure", _surely_valid(F.col("_clean"), has_label))
        .withColumn("fields", F.when(F.col("_sure"), split).otherwise(F.transform(split, lambda f: strip_whitespace(f))))
        .withColumn("pre_reason", reason)
        .withColumn("n_coords", (F.size("fields") - int(has_label)).cast("int"))
        .drop("_clean", "_sure")
    )


def parse_lines(lines: DataFrame, lines_per_block: int = LINES_PER_BLOCK, has_label: bool = True) -> DataFrame:
    """Index non-empty lines and compute every check except the width test.

    Adds row_index, fields (trimmed), n_coords and ``pre_reason`` (the first failing
    reason before the width test, or null).
    """
    return _checked(gapless_index(_not_empty(lines), ["file_path", "line_no"], _block(lines_per_block)), has_label)


def _blocks(lines: DataFrame, has_label: bool, lines_per_block: int) -> DataFrame:
    """Per block of lines: their number ``_n`` and the file's ``width``, which is the most frequent
    coordinate count among lines passing the earlier tests; ties go to the larger count."""
    file = F.col("_blk.file_path")
    passed = F.when(F.col("pre_reason").isNull(), F.col("n_coords"))
    counted = _checked(lines, has_label).groupBy(_block(lines_per_block).alias("_blk"), passed.alias("_w")).agg(F.count(F.lit(1)).alias("_c"))
    in_file = counted.withColumn("_total", F.sum("_c").over(Window.partitionBy(file, "_w")))
    most = F.max(F.when(F.col("_w").isNotNull(), F.struct("_total", "_w"))).over(Window.partitionBy(file))
    return (
        in_file.withColumn("_most", F.when(file.isNotNull(), most))
        .groupBy("_blk").agg(F.sum("_c").alias("_n"), F.first("_most._w").alias("width"))
    )


def classify_lines(lines: DataFrame, has_label: bool = True, lines_per_block: int = LINES_PER_BLOCK) -> DataFrame:
    """All non-empty lines with row_index, fields, n_coords and ``reason`` (null when valid).

    One pass counts the lines of each block by width, a second one numbers and judges them; only
    the lines as they are get shuffled.
    """
    kept = _not_empty(lines)
    numbered = gapless_index(kept, ["file_path", "line_no"], _block(lines_per_block),
                             counts=_blocks(kept, has_label, lines_per_block))
    return (
        _checked(numbered, has_label)
        .withColumn("reason", F.coalesce(
            F.col("pre_reason"),
            F.when(F.col("n_coords") != F.col("width"), F.lit("wrong_width"))))
        .drop("pre_reason")
    )


def valid_points(classified: DataFrame, has_label: bool = True) -> DataFrame:
    """file_path, line_no, row_index, x, dims, label (null without labels) for the valid lines."""
    return classified.where(F.col("reason").isNull()).select(
        "file_path", "line_no", "row_index",
        _coords(F.col("fields"), has_label).cast("array<double>").alias("x"),
        F.col("n_coords").alias("dims"),
        (F.element_at(F.col("fields"), -1) if has_label else F.lit(None).cast("string")).alias("label"),
    )


def rejected_lines(classified: DataFrame) -> DataFrame:
    """file_path, line_no, row_index, reason, line (as stored) for the invalid lines."""
    return classified.where(F.col("reason").isNotNull()).select(
        "file_path", "line_no", "row_index", "reason", "line")


def folder_of(path: Column) -> Column:
    """The folder part of a path: everything before its last '/'."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)
