"""Sheet scans: rows of one sheet as text, inferred column types, positional binding.

* :func:`scan_text` - every sheet row of a named sheet with its workbook and row
  number, reader-missing cells as null, other cells exactly as typed;
* :func:`scan_inferred` - the type each column gets over all rows of all workbooks;
* :func:`inference_report` - that type next to the type each workbook alone would give;
* :func:`bind_positional` - purchase-order rows bound to the declared schema by position;
* :func:`window_rows` - purchase-order rows of a landing window, or an empty table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sheetlake.functions import sqltext as Q
from sheetlake.functions.cells import any_not_null
from sheetlake.operators.inference import class_masks, decide_type, render_text_null, type_of_mask
from sheetlake.operators.tables import bind_schema, or_empty
from sheetlake.plans.ingest import PO_WIDTH, po_header_widths, po_rejected, po_sheet_rows, write_report
from sheetlake.session import work_dir
from sheetlake.sources.lake import Lake
from sheetlake.sources.sheets import (ACTUALS, BUDGET, CONTRACTS, PLANNED, PURCHASE_ORDERS, REGISTRY,
                                      SheetSpec)

PO_SCHEMA = StructType([StructField(n, StringType(), True) for n in PURCHASE_ORDERS.declared_columns])

INFERRED_SHEETS = (BUDGET, PLANNED, ACTUALS, REGISTRY)


def scan_text(lake: Lake, spec: SheetSpec) -> DataFrame:
    """file_id, row_no and the value columns of the sheet rows; reader-missing cells are null."""
    rows = lake.sheet_rows(spec)
    return rows.select("file_id", "row_no", *[render_text_null(F.col(c)).alias(c) for c in spec.value_columns])


def _names(columns: list[str]) -> Column:
    return F.element_at(F.array(*[F.lit(c) for c in columns]), F.col("col_index") + 1)


def scan_inferred(lake: Lake, spec: SheetSpec) -> DataFrame:
    """One row per value column, also for a sheet without rows: column_name, position, inferred_type, non_missing."""
    masks = class_masks(lake.sheet_rows(spec), spec.value_columns)
    columns = lake.spark.range(len(spec.value_columns)).select(F.col("id").cast("int").alias("col_index"))
    return columns.join(masks, "col_index", "left").select(
        _names(spec.value_columns).alias("column_name"), F.col("col_index").alias("position"),
        type_of_mask(F.col("mask")).alias("inferred_type"), F.coalesce("non_missing", F.lit(0)).alias("non_missing"))


def inference_report(lake: Lake, specs: tuple[SheetSpec, ...] = INFERRED_SHEETS) -> DataFrame:
    """Per sheet and column: the type over all workbooks, how many workbooks have rows, and how
    many of those would infer another type from their own cells alone.

    Cell classes are aggregated per workbook and column (map-side combine; one
    row per file and column); OR-ing those masks gives the overall types (one
    small row per column to the driver), and each file's own type is compared
    with that.
    """
    parts = []
    for spec in specs:
        cols = spec.value_columns
        per_file = class_masks(lake.sheet_rows(spec), cols, by=("file_id",)).cache()
        overall_masks = {r.col_index: r.mask for r in per_file.groupBy("col_index")
                         .agg(F.bit_or("mask").alias("mask")).collect()}
        overall = [decide_type(overall_masks.get(i)) for i in range(len(cols))]
        overall_col = F.element_at(F.array(*[F.lit(t) for t in overall]), F.col("col_index") + 1)
        counted = (per_file.groupBy("col_index")
                   .agg(F.count(F.lit(1)).alias("workbooks"),
                        F.count_if(type_of_mask(F.col("mask")) != overall_col).alias("disagreeing")))
        if overall_masks:
            parts.append(counted.select(F.lit(spec.sheet).alias("sheet_name"), _names(cols).alias("column_name"),
                                        overall_col.alias("inferred_type"), "workbooks", "disagreeing"))
        else:
            parts.append(lake.spark.createDataFrame(
                [(spec.sheet, c, "double", 0, 0) for c in cols],
                "sheet_name string, column_name string, inferred_type string, workbooks bigint, disagreeing bigint"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bind_positional(lake: Lake) -> DataFrame:
    """Purchase-order rows of accepted workbooks bound by position to PO, RC, FOLHA_DE_SERVICO, VALOR_PO."""
    rows = po_sheet_rows(lake).select("file_id", "row_no",
                                      *[render_text_null(F.col(c)).alias(c) for c in PURCHASE_ORDERS.value_columns])
    return bind_schema(rows, PO_SCHEMA, keep=("file_id", "row_no"))


def window_rows(lake: Lake, landed_from: str, landed_to: str) -> DataFrame:
    """Non-blank purchase-order rows of workbooks landed in [from, to), or an empty four-column table.

    Workbooks whose header is not four cells wide add no rows.
    """
    in_window = lake.workbooks.where((F.col("landed_at") >= F.lit(landed_from).cast("timestamp_ntz"))
                                     & (F.col("landed_at") < F.lit(landed_to).cast("timestamp_ntz"))
                                     & F.array_contains("sheet_names", PURCHASE_ORDERS.sheet)).select("file_id")
    accepted = po_header_widths(lake).where(F.col("header_width") == PO_WIDTH)
    in_window = in_window.join(accepted, "file_id", "left_semi")
    rows = (lake.table(PURCHASE_ORDERS.table).where(any_not_null(PURCHASE_ORDERS.value_columns))
            .join(in_window, "file_id", "left_semi"))
    bound = bind_schema(rows.select(*[render_text_null(F.col(c)).alias(c) for c in PURCHASE_ORDERS.value_columns]),
                        PO_SCHEMA)
    return or_empty(bound, PO_SCHEMA)


# --- entry points -------------------------------------------------------------------------

def sheet_scan_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the contracts sheet (exact name, trailing space) from every workbook, as text."""
    return scan_text(Lake(spark, tables_dir), CONTRACTS)


def sheet_scan_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type inferred for each column of the payments sheet over every row of every workbook."""
    return scan_inferred(Lake(spark, tables_dir), ACTUALS)


def column_type_inference_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inferred type per column of each inferred-type sheet and the workbooks that would disagree."""
    return inference_report(Lake(spark, tables_dir))


def bind_schema_positional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase-order rows bound by position; workbooks with another header width are written as a report."""
    lake = Lake(spark, tables_dir)
    write_report(po_rejected(lake), work_dir(spark, "datasets"), f"{PURCHASE_ORDERS.dataset}_rejected")
    return bind_positional(lake)


def rejected_purchase_order_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workbooks whose purchase-order header is not four cells wide, with the width."""
    return po_rejected(Lake(spark, tables_dir))


def empty_with_schema(spark: SparkSession, tables_dir: str, landed_from: str = "2023-01-01 00:00:00",
                      landed_to: str = "2023-01-02 00:00:00") -> DataFrame:
    """Purchase-order rows of workbooks landed in a window, or an empty four-column table."""
    return window_rows(Lake(spark, tables_dir), landed_from, landed_to)


# --- reference SQL (DuckDB) ---------------------------------------------------------------

def _null_text(c: str) -> str:
    return f"CASE WHEN {Q.missing(c)} THEN NULL ELSE {c} END"


# Contracts sheet rows with position, reader-missing cells as null.
CONTRACTS_SCAN_SQL = (
    "SELECT s.file_id, s.row_no, "
    + ", ".join(f'{_null_text("s." + c)} AS "{c}"' for c in CONTRACTS.value_columns)
    + f" FROM {Q.sheet_rows(CONTRACTS.table, CONTRACTS.sheet, CONTRACTS.value_columns)} s"
)

# Purchase-order rows of workbooks with a four-cell header, bound to the declared names.
PO_BOUND_SQL = (
    "SELECT p.file_id, p.row_no, "
    + ", ".join(f'{_null_text("p." + c)} AS "{n}"'
                for c, n in zip(PURCHASE_ORDERS.value_columns, PURCHASE_ORDERS.declared_columns))
    + f" FROM {Q.sheet_rows('po_rows', 'PO', PURCHASE_ORDERS.value_columns)} p "
    "WHERE (SELECT count(*) FROM sheet_headers h WHERE h.file_id = p.file_id AND h.sheet_name = 'PO') = 4"
)

# Non-blank purchase-order rows of workbooks landed on 2023-01-01.
PO_WINDOW_SQL = (
    "SELECT "
    + ", ".join(f'{_null_text("p." + c)} AS "{n}"'
                for c, n in zip(PURCHASE_ORDERS.value_columns, PURCHASE_ORDERS.declared_columns))
    + " FROM po_rows p JOIN workbooks w ON w.file_id = p.file_id "
    "WHERE w.landed_at >= TIMESTAMP '2023-01-01 00:00:00' AND w.landed_at < TIMESTAMP '2023-01-02 00:00:00' "
    "AND (SELECT count(*) FROM sheet_headers h WHERE h.file_id = p.file_id AND h.sheet_name = 'PO') = 4 "
    f"AND list_contains(w.sheet_names, 'PO') AND {Q.any_not_null(PURCHASE_ORDERS.value_columns, 'p')}"
)


def class_sql(v: str) -> str:
    """The cell class bit of :func:`sheetlake.operators.inference.cell_class_bit`, in SQL."""
    return (f"(CASE WHEN {Q.missing(v)} THEN 1 WHEN regexp_full_match({v}, '-?[0-9]+(\\.[0-9]*)?') THEN "
            f"(CASE WHEN contains({v}, '.') THEN 4 ELSE 2 END) "
            f"WHEN regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} 00:00:00') "
            f"AND TRY_CAST({v} AS TIMESTAMP) IS NOT NULL THEN 8 "
            f"WHEN {v} IN ('True', 'False') THEN 16 ELSE 32 END)")


def type_sql(mask: str) -> str:
    present = f"(coalesce({mask}, 0) & 62)"
    return (f"(CASE WHEN {present} = 0 THEN 'double' WHEN {present} = 2 AND (coalesce({mask}, 0) & 1) = 0 "
            f"THEN 'bigint' WHEN ({present} & ~6 & 62) = 0 THEN 'double' WHEN {present} = 8 THEN 'timestamp' "
            f"WHEN {present} = 16 THEN 'boolean' ELSE 'string' END)")


# Inferred type per column of the payments sheet.
ACTUALS_INFERRED_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({i} AS INTEGER) AS position, {type_sql('bit_or(' + class_sql('s.' + c) + ')')} "
    f"AS inferred_type, count(*) FILTER (WHERE NOT {Q.missing('s.' + c)}) AS non_missing "
    f"FROM {Q.sheet_rows('payment_rows', 'fRealizado', ACTUALS.value_columns)} s"
    for i, c in enumerate(ACTUALS.value_columns))


def _inference_report_sql(spec: SheetSpec) -> str:
    rows = Q.sheet_rows(spec.table, spec.sheet, spec.value_columns)
    per_file = ", ".join(f"bit_or({class_sql('s.' + c)}) AS k{i}" for i, c in enumerate(spec.value_columns))
    parts = []
    for i, c in enumerate(spec.value_columns):
        overall = type_sql(f"(SELECT bit_or(k{i}) FROM f)")
        parts.append(f"SELECT '{spec.sheet}' AS sheet_name, '{c}' AS column_name, {overall} AS inferred_type, "
                     f"count(*) AS workbooks, count(*) FILTER (WHERE {type_sql(f'k{i}')} <> {overall}) "
                     f"AS disagreeing FROM f")
    return (f"SELECT * FROM (WITH f AS (SELECT s.file_id, {per_file} FROM {rows} s GROUP BY s.file_id) "
            + " UNION ALL ".join(parts) + ")")


# Inferred type per column of the inferred-type sheets, and the workbooks that disagree.
INFERENCE_REPORT_SQL = " UNION ALL ".join(_inference_report_sql(spec) for spec in INFERRED_SHEETS)
