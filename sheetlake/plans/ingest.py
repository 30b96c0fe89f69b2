"""Landing jobs: one finance sheet (or all six) from every workbook into a text dataset.

Each job selects the sheet rows of its sheet, applies the sheet's read and
render rules, checks that some data row exists and then replaces its dataset
folder, leaving the sibling datasets alone:

* contracts, suppliers: text mode, ``nan`` for missing cells;
* purchase orders: text mode bound by position to ``PO, RC, FOLHA_DE_SERVICO,
  VALOR_PO``; workbooks whose ``PO`` header is not four cells wide are rejected;
  no rows gives an empty dataset instead of an error;
* budget: one type per column inferred over all rows, then Spark's cast to text;
* planned spend, actuals: inferred types rendered as a Python data frame prints
  them, with ``nan``/``NaT`` for missing cells;
* clean actuals (opt-in): text mode with real nulls, so ids read as in the other sheets.

The work is map-only apart from two small aggregates (last data row per file,
and one row of type counters), so a hot supplier or a huge workbook only means
more rows in the same parallel scan.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sheetlake.functions import sqltext as Q
from sheetlake.operators.guards import EmptySheetError, require_non_empty
from sheetlake.operators.inference import (infer_types, render_cast, render_sentinels,
                                           render_text_nan, render_text_null, sheet_masks)
from sheetlake.operators.sinks import write_dataset
from sheetlake.session import discard, materialize, work_dir
from sheetlake.sources.lake import Lake
from sheetlake.sources.sheets import (ACTUALS, BUDGET, CONTRACTS, FINANCE_PREFIX, FINANCE_SHEETS,
                                      INFERRED, PLANNED, PURCHASE_ORDERS, RENDER_CAST, RENDER_NAN,
                                      RENDER_SENTINELS, SUPPLIERS, SheetSpec)

log = logging.getLogger(__name__)

PO_WIDTH = 4


@dataclass
class IngestResult:
    dataset: str
    path: str | None
    rows_written: int | None
    status: str
    missing_sheet: DataFrame | None = None
    rejected: DataFrame | None = None
    types: dict[str, str] = field(default_factory=dict)
    error: str | None = None


def workbooks_lacking(lake: Lake, spec: SheetSpec) -> DataFrame:
    """Finance workbooks that do not list the spec's exact sheet name."""
    return (lake.workbooks.where(F.col("path").startswith(FINANCE_PREFIX)
                                 & ~F.array_contains("sheet_names", spec.sheet))
            .select("file_id", "path", "sheet_names"))


def po_header_widths(lake: Lake) -> DataFrame:
    """Header width of the ``PO`` sheet per workbook listing it (0 when no header cell was decoded)."""
    widths = (lake.table("sheet_headers").where(F.col("sheet_name") == PURCHASE_ORDERS.sheet)
              .groupBy("file_id").agg(F.count(F.lit(1)).alias("header_width")))
    return (lake.files_listing(PURCHASE_ORDERS.sheet)
            .join(widths, "file_id", "left")
            .select("file_id", F.coalesce("header_width", F.lit(0)).alias("header_width")))


def po_rejected(lake: Lake) -> DataFrame:
    """Workbooks whose ``PO`` sheet is not four columns wide, with their header width."""
    return po_header_widths(lake).where(F.col("header_width") != PO_WIDTH)


def landed_last_rows(lake: Lake, spec: SheetSpec, masks: DataFrame | None = None) -> DataFrame:
    """The last data row of each workbook that a landing of the sheet takes rows from."""
    last = lake.last_data_rows(spec, masks=masks)
    if spec is PURCHASE_ORDERS:
        last = last.join(po_header_widths(lake).where(F.col("header_width") == PO_WIDTH), "file_id", "left_semi")
    return last


def po_sheet_rows(lake: Lake) -> DataFrame:
    """Sheet rows of ``PO`` from workbooks whose header is exactly four cells wide."""
    return lake.sheet_rows(PURCHASE_ORDERS, last=landed_last_rows(lake, PURCHASE_ORDERS))


def rendered_rows(lake: Lake, spec: SheetSpec, last: DataFrame, clean: bool = False, masks: DataFrame | None = None) -> tuple[DataFrame, dict[str, str]]:
    """(rendered rows, inferred types) for one sheet; nothing is executed but inference."""
    rows = lake.sheet_rows(spec, last=last)
    # the clean landing also repairs the purchase-order names that the declared schema shadows
    names = spec.value_columns if clean else spec.output_columns
    types: dict[str, str] = {}
    if clean:
        exprs = [render_text_null(F.col(c)).alias(n) for c, n in zip(spec.value_columns, names)]
    elif spec.render == RENDER_NAN:
        exprs = [render_text_nan(F.col(c)).alias(n) for c, n in zip(spec.value_columns, names)]
    else:
        landed = None if masks is None else masks.join(F.broadcast(last.select("file_id")), "file_id", "left_semi")
        types = infer_types(rows, spec.value_columns, landed)
        render = render_cast if spec.render == RENDER_CAST else render_sentinels
        exprs = [render(F.col(c), types[c]).alias(n) for c, n in zip(spec.value_columns, names)]
    return rows.select(*exprs), types


def write_report(report: DataFrame, base: str, name: str) -> DataFrame:
    """Write a report on workbooks to ``<base>/reports/<name>`` and return what was written."""
    result = write_dataset(report, f"{base}/reports", name)
    if result.rows_written:
        log.warning("%s workbooks in report %s", result.rows_written, result.target)
    return report.sparkSession.read.schema(report.schema).parquet(result.target)


def ingest(lake: Lake, spec: SheetSpec, base: str, clean: bool = False) -> IngestResult:
    """Land one sheet into ``<base>/<dataset>``; raise :class:`EmptySheetError` before writing it when
    the sheet has no data row (the purchase-order sheet writes an empty dataset instead).

    Workbooks that lack the sheet, and rejected purchase-order workbooks, are written as reports first.
    The sheet is read twice: for the last data row of each workbook, which also tells whether there is any,
    together with its types, if they are inferred, and to be written.
    """
    missing = write_report(workbooks_lacking(lake, spec), base, f"{spec.dataset}_lacking_sheet")
    rejected = write_report(po_rejected(lake), base, f"{spec.dataset}_rejected") if spec is PURCHASE_ORDERS else None
    inferred = spec.read_mode == INFERRED and not clean
    masks = materialize(sheet_masks(lake.table(spec.table), spec.value_columns), "sheet-masks") if inferred else None
    last = materialize(landed_last_rows(lake, spec, masks), "last-rows")
    if spec.empty_raises:
        require_non_empty(last, spec.sheet)
    rendered, types = rendered_rows(lake, spec, last, clean=clean, masks=masks)
    if not spec.empty_raises and last.isEmpty():
        log.warning("sheet %r has no data row; writing an empty dataset", spec.sheet)
        schema = StructType([StructField(n, StringType(), True) for n in rendered.columns])
        rendered = lake.spark.createDataFrame([], schema)
    result = write_dataset(rendered, base, spec.dataset)
    discard(last)
    if inferred:
        discard(masks)
    return IngestResult(
        dataset=spec.dataset, path=result.target, rows_written=result.rows_written, status="written",
        missing_sheet=missing,
        rejected=rejected,
        types=types,
    )


def ingest_all(lake: Lake, base: str, specs: tuple[SheetSpec, ...] = FINANCE_SHEETS) -> list[IngestResult]:
    """Land every finance sheet under one base folder; a failing guard only fails its own dataset."""
    workbooks = lake.workbooks.cache()
    lake = lake.with_tables(workbooks=workbooks)
    results = []
    try:
        for spec in specs:
            try:
                results.append(ingest(lake, spec, base))
            except EmptySheetError as err:
                log.error("dataset %s not written: %s", spec.dataset, err)
                results.append(IngestResult(spec.dataset, None, None, "failed", error=str(err)))
    finally:
        workbooks.unpersist()
    return results


def ingest_report(spark: SparkSession, results: list[IngestResult]) -> DataFrame:
    """One row per dataset: dataset, rows_written (null when failed), status."""
    schema = "dataset string, rows_written bigint, status string"
    return spark.createDataFrame([(r.dataset, r.rows_written, r.status) for r in results], schema)


# --- entry points over a folder of decoded tables ----------------------------------------

def _land(spark: SparkSession, tables_dir: str, spec: SheetSpec, clean: bool = False) -> DataFrame:
    lake = Lake(spark, tables_dir)
    result = ingest(lake, spec, work_dir(spark, "datasets"), clean=clean)
    return spark.read.parquet(result.path)


def ingest_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the contracts sheet (text mode) and return the written dataset."""
    return _land(spark, tables_dir, CONTRACTS)


def ingest_suppliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the suppliers sheet (text mode) and return the written dataset."""
    return _land(spark, tables_dir, SUPPLIERS)


def ingest_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the budget sheet (inferred types, cast to text) and return the written dataset."""
    return _land(spark, tables_dir, BUDGET)


def ingest_planned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the planned-spend sheet (inferred types with sentinels) and return the written dataset."""
    return _land(spark, tables_dir, PLANNED)


def ingest_purchase_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the purchase-order sheet by position and return the written dataset."""
    return _land(spark, tables_dir, PURCHASE_ORDERS)


def ingest_actuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the actual-payments sheet (inferred types with sentinels) and return the written dataset."""
    return _land(spark, tables_dir, ACTUALS)


def clean_ingest_actuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the actual-payments sheet in text mode with real nulls and return the written dataset."""
    return _land(spark, tables_dir, ACTUALS, clean=True)


def ingest_all_finance_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land all six finance sheets under one folder and report rows written per dataset."""
    results = ingest_all(Lake(spark, tables_dir), work_dir(spark, "datasets"))
    return ingest_report(spark, results)


# --- reference SQL (DuckDB) for the landed datasets ---------------------------------------

def _sql_text_mode(spec: SheetSpec, nulls: bool = False, rows: str | None = None) -> str:
    source = rows or Q.sheet_rows(spec.table, spec.sheet, spec.value_columns)
    cols = []
    for c, n in zip(spec.value_columns, spec.output_columns):
        missing_value = "NULL" if nulls else "'nan'"
        cols.append(f'CASE WHEN {Q.missing(f"s.{c}")} THEN {missing_value} ELSE s.{c} END AS "{n}"')
    return f"SELECT {', '.join(cols)} FROM {source} s"


def _sql_java_double(p: str) -> str:
    """Spark's text of a double from its shortest repr ``p`` (DuckDB's double-to-text)."""
    body = f"ltrim({p}, '-')"
    sign = f"(CASE WHEN {p} LIKE '-%' THEN '-' ELSE '' END)"
    sci_digits = f"replace(split_part({body}, 'e', 1), '.', '')"
    sci_exp = f"CAST(split_part({body}, 'e', 2) AS INTEGER)"
    int_part = f"split_part({body}, '.', 1)"
    frac_part = f"split_part({body}, '.', 2)"
    big_digits = f"rtrim({int_part} || {frac_part}, '0')"
    small_digits = f"ltrim({frac_part}, '0')"
    small_exp = f"(-(length({frac_part}) - length(ltrim({frac_part}, '0')) + 1))"
    digits = (f"(CASE WHEN {body} LIKE '%e%' THEN rtrim({sci_digits}, '0') "
              f"WHEN {int_part} <> '0' THEN {big_digits} ELSE {small_digits} END)")
    exp = (f"(CASE WHEN {body} LIKE '%e%' THEN {sci_exp} "
           f"WHEN {int_part} <> '0' THEN length({int_part}) - 1 ELSE {small_exp} END)")
    java = (f"{sign} || substr({digits}, 1, 1) || '.' || coalesce(nullif(substr({digits}, 2), ''), '0')"
            f" || 'E' || CAST({exp} AS VARCHAR)")
    x = f"abs(CAST({p} AS DOUBLE))"
    return f"(CASE WHEN {x} >= 1e7 OR ({x} < 1e-3 AND {x} > 0) THEN {java} ELSE {p} END)"


def _sql_inferred(spec: SheetSpec, sentinels: bool) -> str:
    source = Q.sheet_rows(spec.table, spec.sheet, spec.value_columns)
    counters, kinds, cols = [], [], []
    for i, c in enumerate(spec.value_columns):
        v = f"s.{c}"
        present = f"NOT {Q.missing(v)}"
        counters += [
            f"count(*) FILTER (WHERE {present}) AS n{i}",
            f"count(*) FILTER (WHERE {Q.missing(v)}) AS m{i}",
            f"count(*) FILTER (WHERE {present} AND NOT regexp_full_match({v}, '-?[0-9]+')) AS i{i}",
            rf"count(*) FILTER (WHERE {present} AND NOT regexp_full_match({v}, '-?[0-9]+(\.[0-9]*)?')) AS d{i}",
            f"count(*) FILTER (WHERE {present} AND NOT (regexp_full_match({v}, "
            f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} 00:00:00') AND TRY_CAST({v} AS TIMESTAMP) IS NOT NULL)) AS t{i}",
            f"count(*) FILTER (WHERE {present} AND {v} NOT IN ('True', 'False')) AS b{i}",
        ]
        kinds.append(f"CASE WHEN n{i} = 0 THEN 'double' WHEN i{i} = 0 AND m{i} = 0 THEN 'bigint' "
                     f"WHEN d{i} = 0 THEN 'double' WHEN t{i} = 0 THEN 'timestamp' "
                     f"WHEN b{i} = 0 THEN 'boolean' ELSE 'string' END AS k{i}")
        int_text = f"CAST(TRY_CAST({v} AS HUGEINT) AS VARCHAR)"
        py_float = f"CAST(TRY_CAST({v} AS DOUBLE) AS VARCHAR)"
        if sentinels:
            missing_value = f"CASE WHEN k{i} = 'timestamp' THEN 'NaT' ELSE 'nan' END"
            ts_text, bool_text, float_text = f"substr({v}, 1, 10)", v, py_float
        else:
            missing_value = "NULL"
            ts_text, bool_text, float_text = v, f"lower({v})", _sql_java_double(py_float)
        cols.append(
            f"CASE WHEN {Q.missing(v)} THEN {missing_value} WHEN k{i} = 'bigint' THEN {int_text} "
            f"WHEN k{i} = 'double' THEN {float_text} WHEN k{i} = 'timestamp' THEN {ts_text} "
            f"WHEN k{i} = 'boolean' THEN {bool_text} ELSE {v} END AS \"{c}\"")
    return (f"WITH s AS (SELECT * FROM {source}), "
            f"c AS (SELECT {', '.join(counters)} FROM s s), "
            f"k AS (SELECT {', '.join(kinds)} FROM c) "
            f"SELECT {', '.join(cols)} FROM s s CROSS JOIN k")


_PO_ACCEPTED_ROWS = (
    f"(SELECT p.* FROM {Q.sheet_rows('po_rows', 'PO', PURCHASE_ORDERS.value_columns)} p "
    f"WHERE (SELECT count(*) FROM sheet_headers h WHERE h.file_id = p.file_id AND h.sheet_name = 'PO') "
    f"= {PO_WIDTH})"
)

# Contracts landed in text mode: one row per sheet row, 'nan' for missing cells.
CONTRACTS_LANDED_SQL = _sql_text_mode(CONTRACTS)
# Suppliers landed in text mode.
SUPPLIERS_LANDED_SQL = _sql_text_mode(SUPPLIERS)
# Purchase orders bound by position, from workbooks with a four-cell PO header.
PURCHASE_ORDERS_LANDED_SQL = _sql_text_mode(PURCHASE_ORDERS, rows=_PO_ACCEPTED_ROWS)
# Payments landed in text mode with real nulls.
ACTUALS_CLEAN_LANDED_SQL = _sql_text_mode(ACTUALS, nulls=True)
# Budget with inferred types cast to text.
BUDGET_LANDED_SQL = _sql_inferred(BUDGET, sentinels=False)
# Planned spend with inferred types and nan/NaT sentinels.
PLANNED_LANDED_SQL = _sql_inferred(PLANNED, sentinels=True)
# Payments with inferred types and nan/NaT sentinels.
ACTUALS_LANDED_SQL = _sql_inferred(ACTUALS, sentinels=True)


def _landed_count_sql(spec: SheetSpec) -> str:
    rows = _PO_ACCEPTED_ROWS if spec is PURCHASE_ORDERS else Q.sheet_rows(spec.table, spec.sheet, spec.value_columns)
    data = Q.any_not_null(spec.value_columns, "s")
    if not spec.empty_raises:
        return f"SELECT '{spec.dataset}' AS dataset, count(*) AS rows_written, 'written' AS status FROM {rows} s"
    return (f"SELECT '{spec.dataset}' AS dataset, CASE WHEN count(*) FILTER (WHERE {data}) > 0 THEN count(*) END "
            f"AS rows_written, CASE WHEN count(*) FILTER (WHERE {data}) > 0 THEN 'written' ELSE 'failed' END "
            f"AS status FROM {rows} s")


# Rows each finance dataset holds after landing all six sheets.
ALL_SHEETS_REPORT_SQL = " UNION ALL ".join(_landed_count_sql(spec) for spec in FINANCE_SHEETS)
