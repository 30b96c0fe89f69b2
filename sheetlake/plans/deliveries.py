"""Workbooks sent again: the budget lines of each workbook's current delivery.

A finance workbook may be corrected and sent again, with its whole budget sheet. The
new sheet replaces the earlier one: lines that were dropped must go, changed ones
must not appear twice. Budget lines are kept as text, so that a delivery never
changes how the lines of other workbooks read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetlake.functions import sqltext as Q
from sheetlake.functions.cells import amount, any_not_null, int_of, is_blank, namekey
from sheetlake.operators.deliveries import DeliveryStore
from sheetlake.operators.inference import render_text_null
from sheetlake.session import work_dir
from sheetlake.sources.lake import Lake
from sheetlake.sources.sheets import BUDGET

DELIVERED_COLUMNS = ["original_file_id", "file_id", "row_no", *BUDGET.value_columns]


def budget_store(spark: SparkSession, path: str) -> DeliveryStore:
    """Budget lines by workbook; the delivery that landed last is current."""
    return DeliveryStore(spark, path, unit="original_file_id", delivery="file_id", order="landed_at")


def first_deliveries(lake: Lake) -> tuple[DataFrame, DataFrame]:
    """The workbooks that list the budget sheet as deliveries, and its sheet rows."""
    listing = lake.workbooks.where(F.array_contains("sheet_names", BUDGET.sheet))
    return (listing.select(F.col("file_id").alias("original_file_id"), "file_id", "landed_at"),
            _lines(lake.sheet_rows(BUDGET).withColumn("original_file_id", F.col("file_id"))))


def later_deliveries(lake: Lake) -> tuple[DataFrame, DataFrame]:
    """The workbooks that were sent again, and the budget sheet rows they hold now."""
    sent = lake.table("redelivered_workbooks").select("original_file_id", "file_id", "landed_at")
    again = lake.with_tables(budget_rows=lake.table("redelivered_budget_rows"))
    return sent, _lines(again.sheet_rows(BUDGET, listed_only=False).join(sent.select("file_id", "original_file_id"), "file_id"))


def _lines(rows: DataFrame) -> DataFrame:
    return rows.select("original_file_id", "file_id", "row_no", *[render_text_null(F.col(c)).alias(c) for c in BUDGET.value_columns])


def line_changes(lake: Lake) -> DataFrame:
    """Every change of a budget line's status or amount from one workbook that holds it to the next, late and corrected ones included."""
    columns = ["file_id", "row_no", "id_orcamento", "status", "valor_orcado"]
    again = lake.table("redelivered_budget_rows").where(any_not_null(BUDGET.value_columns))
    landed = lake.workbooks.select("file_id", "landed_at").unionByName(lake.table("redelivered_workbooks").select("file_id", "landed_at"))
    rows = lake.data_rows(BUDGET).select(*columns).unionByName(again.select(*columns)).withColumn("id_orcamento", int_of("id_orcamento"))
    last = rows.where("id_orcamento is not null").groupBy("id_orcamento", "file_id").agg(F.max_by(F.struct("status", "valor_orcado"), "row_no").alias("v"))
    typed = last.select("id_orcamento", "file_id", F.when(~is_blank("v.status"), F.col("v.status")).alias("cell"), amount("v.valor_orcado").alias("valor_orcado"))
    spellings = typed.select("cell").distinct().withColumn("status", namekey("cell"))
    versions = typed.join(spellings, "cell", "left").join(landed, "file_id")
    order = Window.partitionBy("id_orcamento").orderBy("landed_at", "file_id")
    compared = versions.select("id_orcamento", "file_id", "landed_at", F.lag("file_id").over(order).alias("previous_file_id"),
                               "status", F.lag("status").over(order).alias("previous_status"),
                               "valor_orcado", F.lag("valor_orcado").over(order).alias("previous_valor_orcado"))
    return compared.where("previous_file_id is not null and not (status <=> previous_status and valor_orcado <=> previous_valor_orcado)")


# --- entry points -------------------------------------------------------------------------

def apply_workbook_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the budget lines of every workbook, apply those sent again, and return the dataset."""
    lake = Lake(spark, tables_dir)
    store = budget_store(spark, f"{work_dir(spark, 'stores')}/budget_lines")
    store.apply(*first_deliveries(lake))
    store.apply(*later_deliveries(lake))
    return store.read().select(*DELIVERED_COLUMNS)


def budget_line_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes of budget lines between deliveries, with the workbook that brought them."""
    return line_changes(Lake(spark, tables_dir))


# --- reference SQL (DuckDB) ---------------------------------------------------------------

# Budget sheet rows of each workbook's delivery that landed last.
CURRENT_BUDGET_LINES_SQL = (
    "WITH d AS (SELECT file_id AS original_file_id, file_id, landed_at FROM workbooks "
    f"WHERE list_contains(sheet_names, '{BUDGET.sheet}') "
    "UNION ALL SELECT original_file_id, file_id, landed_at FROM redelivered_workbooks), "
    "c AS (SELECT original_file_id, max((landed_at, file_id)) AS latest FROM d GROUP BY 1), "
    "r AS (SELECT * FROM budget_rows UNION ALL BY NAME SELECT * FROM redelivered_budget_rows), "
    f"l AS (SELECT file_id, max(row_no) AS last_row FROM r WHERE {Q.any_not_null(BUDGET.value_columns, 'r')} GROUP BY 1) "
    "SELECT d.original_file_id, r.file_id, r.row_no, "
    + ", ".join(f'CASE WHEN NOT {Q.missing("r." + c)} THEN r."{c}" END AS "{c}"' for c in BUDGET.value_columns)
    + " FROM r JOIN l ON l.file_id = r.file_id AND r.row_no <= l.last_row JOIN d ON d.file_id = r.file_id "
    "JOIN c ON c.original_file_id = d.original_file_id AND c.latest = (d.landed_at, d.file_id)"
)

# Budget lines whose status or amount differs from the workbook before.
BUDGET_LINE_CHANGES_SQL = (
    f"WITH r AS (SELECT * FROM {Q.data_rows(BUDGET.table, BUDGET.sheet, BUDGET.value_columns)} "
    f"UNION ALL BY NAME SELECT * FROM redelivered_budget_rows r WHERE {Q.any_not_null(BUDGET.value_columns, 'r')}), "
    "w AS (SELECT file_id, landed_at FROM workbooks UNION ALL SELECT file_id, landed_at FROM redelivered_workbooks), "
    f"n AS (SELECT {Q.int_of('r.id_orcamento')} AS id_orcamento, r.file_id, w.landed_at, "
    f"CASE WHEN NOT {Q.blank('r.status')} THEN {Q.namekey('r.status')} END AS status, {Q.amount('r.valor_orcado')} AS valor_orcado, "
    f"row_number() OVER (PARTITION BY {Q.int_of('r.id_orcamento')}, r.file_id ORDER BY r.row_no DESC) AS nth FROM r JOIN w ON w.file_id = r.file_id), "
    "l AS (SELECT id_orcamento, file_id, landed_at, lag(file_id) OVER o AS previous_file_id, status, lag(status) OVER o AS previous_status, "
    "valor_orcado, lag(valor_orcado) OVER o AS previous_valor_orcado FROM n WHERE nth = 1 AND id_orcamento IS NOT NULL "
    "WINDOW o AS (PARTITION BY id_orcamento ORDER BY landed_at, file_id)) "
    "SELECT * FROM l WHERE previous_file_id IS NOT NULL "
    "AND (status IS DISTINCT FROM previous_status OR valor_orcado IS DISTINCT FROM previous_valor_orcado)"
)
