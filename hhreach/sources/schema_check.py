"""Checks that the input tables carry every column the reports read."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hhreach.schemas import REQUIRED_COLUMNS

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


class InputSchemaError(ValueError):
    """An input table lacks a required column or holds it with a wrong type."""


def _find(df: DataFrame, column: str) -> T.StructField | None:
    for f in df.schema.fields:
        if f.name.lower() == column.lower():
            return f
    return None


def accepted(kind: str, dtype: T.DataType) -> bool:
    if kind == "text":
        return isinstance(dtype, T.StringType)
    if kind == "id":
        return isinstance(dtype, T.LongType)
    if kind == "date":
        return isinstance(dtype, T.DateType)
    if kind == "numeric":
        return isinstance(dtype, T.NumericType)
    if kind == "int_text":
        return isinstance(dtype, (T.StringType, *_INTEGRAL))
    raise ValueError(f"unknown column kind {kind!r}")


def schema_problems(tables: dict[str, DataFrame]) -> list[str]:
    """Human-readable problems: missing tables, missing columns, wrong types."""
    problems = []
    for table, df in tables.items():
        for column, kind in REQUIRED_COLUMNS[table]:
            field = _find(df, column)
            if field is None:
                problems.append(f"{table}.{column} is missing")
            elif not accepted(kind, field.dataType):
                problems.append(
                    f"{table}.{column} has type {field.dataType.simpleString()}, expected {kind}")
    return problems


def require_inputs(tables: dict[str, DataFrame]) -> None:
    """Raise ``InputSchemaError`` unless every required column is present and accepted."""
    problems = schema_problems(tables)
    if problems:
        raise InputSchemaError("; ".join(problems))


def input_schema_check(spark: SparkSession, tables: dict[str, DataFrame],
                       names: Iterable[str] | None = None) -> DataFrame:
    """One row per required (table, column): presence, type, acceptance and NULL counts.

    NULL counts of all columns of a table come from one aggregation, so each
    table is scanned once.
    """
    schema = ("table_name string, column_name string, present boolean, data_type string, "
              "accepted boolean, null_rows bigint, total_rows bigint")
    parts = []
    for table in names or tables.keys():
        df = tables[table]
        aggs = [F.count(F.lit(1)).alias("_total")]
        rows = []
        for i, (column, kind) in enumerate(REQUIRED_COLUMNS[table]):
            field = _find(df, column)
            if field is None:
                rows.append((column, False, None, False, None))
                continue
            aggs.append(F.count_if(F.col(f"`{field.name}`").isNull()).alias(f"_n{i}"))
            rows.append((column, True, field.dataType.simpleString().lower(),
                         accepted(kind, field.dataType), f"_n{i}"))
        counts = df.agg(*aggs)
        selects = []
        for column, present, dtype, ok, null_col in rows:
            selects.append(F.struct(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.lit(present).alias("present"),
                F.lit(dtype).cast("string").alias("data_type"),
                F.lit(ok).alias("accepted"),
                (F.col(null_col) if null_col else F.lit(None)).cast("long").alias("null_rows"),
                F.col("_total").cast("long").alias("total_rows"),
            ))
        parts.append(counts.select(F.explode(F.array(*selects)).alias("r")).select("r.*"))
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
