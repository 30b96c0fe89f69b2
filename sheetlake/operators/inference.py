"""Column type inference over all rows, and rendering of inferred columns as text.

A column's type is decided from every cell of every workbook that is not
reader-missing, never per batch or per workbook:

* ``bigint``    all cells are whole numbers (optional minus, digits) and no cell is missing;
* ``double``    all cells are decimal numbers (optional minus, digits, optional point and digits),
                or the column has no present cell at all;
* ``timestamp`` all cells read ``YYYY-MM-DD 00:00:00``;
* ``boolean``   all cells are ``True`` or ``False``;
* ``string``    anything else.

Each cell is classified once (one short-circuit CASE); the decision is one
aggregate pass over the cells in long form that ORs the classes seen per column
into a bit mask (one small row per column reaches the driver); the rendering is
a second, map-only pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetlake.functions.cells import any_not_null, is_reader_missing
from sheetlake.functions.render import java_float_text, plain_int_text, python_float_text

BIGINT, DOUBLE, TIMESTAMP, BOOLEAN, STRING = "bigint", "double", "timestamp", "boolean", "string"

#: Whole numbers of more than 18 digits.
WIDE = "decimal(38,0)"

INT_PATTERN = r"^-?[0-9]+\z"
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]*)?\z"
MIDNIGHT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} 00:00:00\z"
BOOL_TEXTS = ("True", "False")

# Cell classes, tested in this order: missing, whole number, other decimal number,
# midnight timestamp, boolean text, anything else. Whole numbers are decimal numbers too.
MISSING, WHOLE, DECIMAL, MIDNIGHT, BOOL, OTHER = range(6)


def cell_class_bit(c: Column) -> Column:
    """``1 << class`` of one cell, computed with one short-circuit CASE."""
    return (F.when(is_reader_missing(c), F.lit(1 << MISSING))
            .when(c.rlike(DECIMAL_PATTERN),
                  F.when(c.contains("."), F.lit(1 << DECIMAL)).otherwise(F.lit(1 << WHOLE)))
            .when((F.length(c) == 19) & c.endswith(" 00:00:00") & c.rlike(MIDNIGHT_PATTERN)
                  & F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull(), F.lit(1 << MIDNIGHT))
            .when(c.isin(*BOOL_TEXTS), F.lit(1 << BOOL))
            .otherwise(F.lit(1 << OTHER)))


def long_cells(df: DataFrame, columns: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per cell: the ``keep`` columns, col_index (position in ``columns``) and cell.

    Aggregating cells in this long form generates the per-cell code once, instead
    of once per column, which keeps wide sheets inside compiled code.
    """
    entries = [F.struct(F.lit(i).alias("col_index"), F.col(f"`{c}`").alias("cell")) for i, c in enumerate(columns)]
    return df.select(*keep, F.inline(F.array(*entries)))


def class_masks(df: DataFrame, columns: list[str], by: tuple[str, ...] = ()) -> DataFrame:
    """Per ``by`` group and column index: the bit mask of cell classes seen and the present cells."""
    bit = cell_class_bit(F.col("cell"))
    return (long_cells(df, columns, by).groupBy(*by, "col_index")
            .agg(F.bit_or(bit).alias("mask"), F.count_if(bit != (1 << MISSING)).alias("non_missing")))


def decide_type(mask: int | None) -> str:
    """The type rule applied to the set of cell classes of one column."""
    seen = {k for k in range(6) if (mask or 0) >> k & 1}
    present = seen - {MISSING}
    if not present:
        return DOUBLE
    if present == {WHOLE} and MISSING not in seen:
        return BIGINT
    if present <= {WHOLE, DECIMAL}:
        return DOUBLE
    if present == {MIDNIGHT}:
        return TIMESTAMP
    if present == {BOOL}:
        return BOOLEAN
    return STRING


def type_of_mask(mask: Column) -> Column:
    """The same rule as a column expression over a class mask."""
    mask = F.coalesce(mask, F.lit(0))
    present = mask.bitwiseAND(F.lit(0b111110))
    has_missing = mask.bitwiseAND(F.lit(1 << MISSING)) != 0
    return (F.when(present == 0, F.lit(DOUBLE))
            .when((present == (1 << WHOLE)) & ~has_missing, F.lit(BIGINT))
            .when(present.bitwiseAND(F.lit(~((1 << WHOLE) | (1 << DECIMAL)) & 0b111110)) == 0, F.lit(DOUBLE))
            .when(present == (1 << MIDNIGHT), F.lit(TIMESTAMP))
            .when(present == (1 << BOOL), F.lit(BOOLEAN))
            .otherwise(F.lit(STRING)))


def sheet_masks(rows: DataFrame, columns: list[str]) -> DataFrame:
    """What one read of a sheet tells per workbook and column index: the last data row and the bit mask of cell classes.

    Blank rows count as missing cells if the last data row does not come before them.
    """
    data, row_no = F.col("_data"), F.col("row_no")
    cells = long_cells(rows.withColumn("_data", any_not_null(columns)), columns, ("file_id", "row_no", "_data"))
    seen = cells.groupBy("file_id", "col_index").agg(
        F.count_if(data).alias("data_rows"), F.max(F.when(data, row_no)).alias("_last_data_row"), F.min(F.when(~data, row_no)).alias("first_blank"),
        F.bit_or(F.when(data & row_no.isNotNull(), cell_class_bit(F.col("cell")))).alias("mask"))
    blank = F.when(F.col("first_blank") <= F.col("_last_data_row"), F.lit(1 << MISSING)).otherwise(F.lit(0))
    return seen.where("data_rows > 0").select("file_id", "col_index", "_last_data_row", F.coalesce("mask", F.lit(0)).bitwiseOR(blank).alias("mask"))


def infer_types(df: DataFrame, columns: list[str], masks: DataFrame | None = None) -> dict[str, str]:
    """One type per column, decided over every row of ``df`` (one small row per column reaches the driver).

    Jobs that have the ``sheet_masks`` of these rows pass them, and ``df`` is not read.
    """
    seen = class_masks(df, columns) if masks is None else masks.groupBy("col_index").agg(F.bit_or("mask").alias("mask"))
    masks = {r.col_index: r.mask for r in seen.collect()}
    return {name: decide_type(masks.get(i)) for i, name in enumerate(columns)}


def fitted_types(df: DataFrame, types: dict[str, str]) -> dict[str, str]:
    """``types`` with a wider type for whole numbers that don't fit 64 bits: 38 digits, or text beyond that."""
    whole = [name for name, kind in types.items() if kind == BIGINT]
    if not whole:
        return types
    longest = df.agg(*[F.max(F.length(F.regexp_replace(F.col(f"`{c}`"), "^-?0*", ""))).alias(f"c{i}") for i, c in enumerate(whole)]).first()
    wider = lambda digits: BIGINT if (digits or 0) <= 18 else WIDE if digits <= 38 else STRING
    return types | {c: wider(longest[i]) for i, c in enumerate(whole)}


def typed_value(col: Column, kind: str) -> Column:
    """The cell as a value of its inferred type (null when missing)."""
    present = ~is_reader_missing(col)
    if kind in (BIGINT, WIDE):
        return F.when(present, col.try_cast(WIDE).cast(kind))
    if kind == DOUBLE:
        return F.when(present, col.try_cast("double"))
    if kind == TIMESTAMP:
        return F.when(present, F.try_to_timestamp(col, F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz"))
    if kind == BOOLEAN:
        return F.when(present, col == "True")
    return F.when(present, col)


def render_sentinels(col: Column, kind: str) -> Column:
    """Text of an inferred cell as a Python data frame prints it; missing is ``NaT`` or ``nan``."""
    missing = is_reader_missing(col)
    if kind == BIGINT:
        text = plain_int_text(col)
    elif kind == DOUBLE:
        text = python_float_text(col)
    elif kind == TIMESTAMP:
        text = F.substring(col, 1, 10)
    else:
        text = col
    sentinel = F.lit("NaT") if kind == TIMESTAMP else F.lit("nan")
    return F.when(missing, sentinel).otherwise(text)


def render_cast(col: Column, kind: str) -> Column:
    """Text of an inferred cell after Spark's cast to string; missing is null."""
    missing = is_reader_missing(col)
    if kind == BIGINT:
        text = plain_int_text(col)
    elif kind == DOUBLE:
        text = java_float_text(col)
    elif kind == BOOLEAN:
        text = F.lower(col)
    else:
        text = col
    return F.when(~missing, text)


def render_text_nan(col: Column) -> Column:
    """Text mode: ``nan`` for a reader-missing cell, otherwise the cell text exactly."""
    return F.when(is_reader_missing(col), F.lit("nan")).otherwise(col)


def render_text_null(col: Column) -> Column:
    """Text mode with real nulls: null for a reader-missing cell, otherwise the cell text exactly."""
    return F.when(~is_reader_missing(col), col)
