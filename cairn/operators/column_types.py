"""Column profiles and types of tables that arrive as text.

A column's type is the narrowest that can hold all of its values. That is a test on every value
by itself, so partial answers combine by logical and, in any order and on any number of tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.functions.vectors import finite
from cairn.operators.point_text import DECIMAL_PATTERN

TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?$"


def _whole_number(v: Column, kind: str) -> Column:
    return v.rlike("^[+-]?[0-9]+$") & v.try_cast(kind).isNotNull()


# Types from narrow to wide, each with the test that a value must pass.
TYPE_TESTS = {
    "int": lambda v: _whole_number(v, "int"),
    "bigint": lambda v: _whole_number(v, "bigint"),
    "double": lambda v: v.rlike(DECIMAL_PATTERN) & F.coalesce(finite(v.try_cast("double")), F.lit(False)),
    "timestamp": lambda v: v.rlike(TIMESTAMP_PATTERN) & v.try_cast("timestamp").isNotNull(),
}


def _values(df: DataFrame) -> DataFrame:
    """position, column, value of every field; an empty value is null."""
    fields = F.array(*[F.struct(F.lit(i).alias("position"), F.lit(name).alias("column"), F.col(f"`{name}`").alias("value"))
                       for i, name in enumerate(df.columns)])
    return df.select(F.explode(fields).alias("_f")).select("_f.position", "_f.column", F.when(F.col("_f.value") != "", F.col("_f.value")).alias("value"))


def _holding(value: Column) -> list[Column]:
    """For each type, whether it holds all values that aren't missing; null without such values."""
    return [F.bool_and(F.when(value.isNotNull(), test(value))).alias(f"_{kind}") for kind, test in TYPE_TESTS.items()]


def _narrowest() -> Column:
    kind = F.lit("string")
    for name in reversed(TYPE_TESTS):
        kind = F.when(F.col(f"_{name}"), F.lit(name)).otherwise(kind)
    return kind


def column_types(df: DataFrame) -> dict[str, str]:
    """The type of each text column, in one pass; 'string' for a column without values."""
    value = F.col("value")
    rows = _values(df).groupBy("column").agg(*_holding(value)).select("column", _narrowest().alias("type")).collect()
    found = {r["column"]: r["type"] for r in rows}
    return {name: found.get(name, "string") for name in df.columns}


def profile_columns(df: DataFrame) -> DataFrame:
    """position, column, type, n_rows, n_missing and n_distinct of each text column.

    Null and empty text are missing; any other text counts as it stands. Each distinct value is
    tested and counted once, after equal values have been added up within the tasks.
    """
    distinct = _values(df).groupBy("position", "column", "value").agg(F.count(F.lit(1)).alias("_n"))
    value = F.col("value")
    return distinct.groupBy("position", "column").agg(
        F.sum("_n").alias("n_rows"), F.coalesce(F.sum(F.when(value.isNull(), F.col("_n"))), F.lit(0)).alias("n_missing"),
        F.count("value").alias("n_distinct"), *_holding(value),
    ).select("position", "column", _narrowest().alias("type"), "n_rows", "n_missing", "n_distinct")
