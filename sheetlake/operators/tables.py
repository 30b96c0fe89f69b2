"""Whole-table operators: schema binding, empty fallback, text casts, profile and preview."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, DateType, DoubleType, FloatType,
                               IntegralType, StructType, TimestampNTZType, TimestampType)

from sheetlake.functions.render import python_list_text, shortest_float_text


def q(name: str) -> Column:
    """A column by name, quoted so that spaces and dots in names work."""
    return F.col(f"`{name}`")


class SchemaWidthError(ValueError):
    """A table's width differs from the declared schema it is bound to."""


def bind_schema(df: DataFrame, schema: StructType, keep: tuple[str, ...] = ()) -> DataFrame:
    """Impose declared names and types by position, ignoring the current names.

    ``keep`` columns (such as file_id, row_no) pass through in front; the rest must
    be exactly as many as the schema's fields.
    """
    values = [c for c in df.columns if c not in keep]
    if len(values) != len(schema.fields):
        raise SchemaWidthError(f"table has {len(values)} columns, schema declares {len(schema.fields)}")
    return df.select(*[q(c) for c in keep],
                     *[q(c).cast(f.dataType).alias(f.name) for c, f in zip(values, schema.fields)])


def or_empty(df: DataFrame, schema: StructType) -> DataFrame:
    """``df`` when it has rows, otherwise an empty table of the declared schema (a one-row probe)."""
    if df.isEmpty():
        return df.sparkSession.createDataFrame([], schema)
    return df


def cast_all_string(df: DataFrame) -> DataFrame:
    """Every column cast to string, keeping names, order and nulls."""
    return df.select(*[q(c).cast("string").alias(c) for c in df.columns])


def stringify(df: DataFrame) -> DataFrame:
    """Every value rendered as a Python data frame turns it to text.

    Missing values become ``NaT`` in timestamp columns and ``nan`` elsewhere.
    A timestamp column prints dates only when every value is at midnight, and
    microseconds when some value has a fraction; both are decided over the whole
    table in one aggregate.
    """
    ts_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, (TimestampType, TimestampNTZType))]
    flags = {}
    if ts_cols:
        aggs = []
        for i, c in enumerate(ts_cols):
            aggs.append(F.count_if(F.date_trunc("day", q(c)) != q(c)).alias(f"t{i}"))
            aggs.append(F.count_if(F.date_trunc("second", q(c)) != q(c)).alias(f"f{i}"))
        row = df.agg(*aggs).first()
        flags = {c: (row[f"t{i}"] > 0, row[f"f{i}"] > 0) for i, c in enumerate(ts_cols)}
    out = []
    for f in df.schema.fields:
        c = q(f.name)
        t = f.dataType
        if f.name in flags:
            has_time, has_fraction = flags[f.name]
            fmt = "yyyy-MM-dd" if not has_time else (
                "yyyy-MM-dd HH:mm:ss.SSSSSS" if has_fraction else "yyyy-MM-dd HH:mm:ss")
            text, missing = F.date_format(c, fmt), F.lit("NaT")
        elif isinstance(t, DateType):
            text, missing = F.date_format(c, "yyyy-MM-dd"), F.lit("NaT")
        elif isinstance(t, IntegralType):
            text, missing = c.cast("string"), F.lit("nan")
        elif isinstance(t, (DoubleType, FloatType)):
            text, missing = shortest_float_text(c.cast("double")), F.lit("nan")
        elif isinstance(t, BooleanType):
            text, missing = F.when(c, F.lit("True")).otherwise(F.lit("False")), F.lit("nan")
        elif isinstance(t, ArrayType):
            text, missing = python_list_text(c), F.lit("nan")
        else:
            text, missing = c.cast("string"), F.lit("nan")
        out.append(F.when(c.isNull(), missing).otherwise(text).alias(f.name))
    return df.select(*out)


def profile(df: DataFrame) -> DataFrame:
    """One row per column: column_name, position, data_type, row_count, column_count."""
    fields = df.schema.fields
    counted = df.agg(F.count(F.lit(1)).alias("row_count"))
    entries = [F.struct(F.lit(f.name).alias("column_name"), F.lit(i).alias("position"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col("row_count"), F.lit(len(fields)).alias("column_count"))
               for i, f in enumerate(fields)]
    return counted.select(F.inline(F.array(*entries)))


def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in the given order (a top-k, not a sort of the whole table)."""
    ordered = df.orderBy(*[q(c).asc() for c in order_by]) if order_by else df
    return ordered.limit(n)
