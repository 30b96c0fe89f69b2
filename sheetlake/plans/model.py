"""The reporting model: one current row per supplier, budget line, contract item, planned item and order, and payments linked to them.

A key appears in many workbooks; its row in the workbook that landed last is the
current one, chosen inside an aggregation. Dimensions hold a key once, so looking
one up neither adds nor loses payments. A key that many payments share is split by
adaptive execution where a dimension is too large to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.functions import sqltext as Q
from sheetlake.functions.cells import amount, int_of, is_blank, month, namekey, taxid, trimmed_or_null
from sheetlake.operators.sinks import write_dataset
from sheetlake.plans.payments import CURRENT_PAYMENTS_SQL, PAYMENT_KEY, current_payments, payment_versions
from sheetlake.plans.suppliers import UNIFIED_SUPPLIERS_SQL, unified_suppliers
from sheetlake.session import work_dir
from sheetlake.sources.lake import Lake
from sheetlake.sources.sheets import ACTUALS, BUDGET, CONTRACTS, PLANNED, PURCHASE_ORDERS, SheetSpec


def item_key() -> dict[str, Column]:
    """The key of a contract item in the contracts sheet."""
    return {"id_contrato": trimmed_or_null("id_contrato_elaw"), "id_item_contrato": int_of("id_item_contrato")}


def current_rows(lake: Lake, spec: SheetSpec, key: dict[str, Column], values: dict[str, Column]) -> DataFrame:
    """One row per key of a sheet: the values of its row in the workbook that landed last, then by file id and row number.

    Blank rows and rows without a full key are left out.
    """
    rows = lake.data_rows(spec).select("file_id", "row_no", *[c.alias(n) for n, c in key.items()],
                                       F.struct(*[c.alias(n) for n, c in values.items()]).alias("v"))
    rows = rows.dropna(subset=list(key)).join(lake.workbooks.select("file_id", "landed_at"), "file_id")
    return (rows.groupBy(*key).agg(F.max_by("v", F.struct("landed_at", "file_id", "row_no")).alias("v"))
            .select(*key, *[f"v.{n}" for n in values]))


def dimensions(lake: Lake) -> dict[str, DataFrame]:
    """The five dimension tables by name, each with unique keys."""
    return {
        "dim_fornecedor": unified_suppliers(lake),
        "dim_orcamento": current_rows(
            lake, BUDGET, {"id_orcamento": int_of("id_orcamento")},
            {"id_conta": int_of("id_conta"), "budget_status": F.when(~is_blank("status"), F.col("status")), "valor_orcado": amount("valor_orcado")}
        ).withColumn("budget_status", namekey("budget_status")),
        "dim_item_contrato": current_rows(
            lake, CONTRACTS, item_key(), {"item_contrato": trimmed_or_null("item_contrato"), "item_value": amount("valor_total_sem_imposto")}),
        "dim_item_planejado": current_rows(
            lake, PLANNED, {"id_item_planejado": trimmed_or_null("id_item_planejado")},
            {"item_planejado": trimmed_or_null("item_planejado"), "planned_price": amount("preco")}),
        "dim_pedido": current_rows(lake, PURCHASE_ORDERS, {"po": trimmed_or_null("po")}, {"po_value": amount("valor_po")}),
    }


def payment_facts(lake: Lake, tables: dict[str, DataFrame]) -> DataFrame:
    """Every payment row once, with what its keys name in the dimensions and whether a later workbook restates it."""
    payments = lake.data_rows(ACTUALS).select(
        "file_id", "row_no", int_of("id_conta").alias("id_conta"),
        F.when(~is_blank("id_ref_fornecedor"), taxid("id_ref_fornecedor")).alias("tax_id"), month("data_competencia").alias("month"),
        amount("valor_pago").alias("valor_pago"), int_of("id_orcamento").alias("id_orcamento"), trimmed_or_null("id_contrato").alias("id_contrato"),
        int_of("id_item_contrato").alias("id_item_contrato"), trimmed_or_null("id_item_planejado").alias("id_item_planejado"),
        trimmed_or_null("po").alias("po"), int_of("nf").alias("nf")).dropDuplicates(["file_id", "row_no"])
    kept = current_payments(payment_versions(lake)[0]).select(*PAYMENT_KEY, F.struct("file_id", "row_no").alias("kept"))
    lookups = [
        (tables["dim_fornecedor"].select("tax_id", F.col("name").alias("supplier_name")), ["tax_id"]),
        (tables["dim_orcamento"].select("id_orcamento", "budget_status", "valor_orcado"), ["id_orcamento"]),
        (tables["dim_item_contrato"].select("id_contrato", "id_item_contrato", "item_value"), ["id_contrato", "id_item_contrato"]),
        (tables["dim_item_planejado"].select("id_item_planejado", "planned_price"), ["id_item_planejado"]),
        (tables["dim_pedido"], ["po"]), (kept, PAYMENT_KEY)]
    for table, key in lookups:
        payments = payments.join(table, key, "left")
    superseded = F.coalesce(F.col("kept") != F.struct("file_id", "row_no"), F.lit(False))
    return payments.select("file_id", "row_no", "id_conta", "tax_id", "month", "valor_pago", superseded.alias("superseded"), "supplier_name",
                           "budget_status", "valor_orcado", "item_value", "planned_price", "po_value")


def write_model(lake: Lake, base: str) -> dict[str, int]:
    """Write the dimensions, then the payments linked to them, under ``base``; returns the rows of each table.

    The payments are looked up in the dimensions as written, so the tables agree.
    """
    rows, tables = {}, {}
    for name, table in dimensions(lake).items():
        written = write_dataset(table, base, name)
        rows[name], tables[name] = written.rows_written, lake.spark.read.parquet(written.target)
    return rows | {"fato_pagamento": write_dataset(payment_facts(lake, tables), base, "fato_pagamento").rows_written}


# --- entry points -------------------------------------------------------------------------

def finance_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the reporting model and return its payments."""
    base = work_dir(spark, "model")
    write_model(Lake(spark, tables_dir), base)
    return spark.read.parquet(f"{base}/fato_pagamento")


# --- reference SQL (DuckDB) ---------------------------------------------------------------

def _text(c: str) -> str:
    return f"(CASE WHEN NOT {Q.blank(c)} THEN {Q.trimmed(c)} END)"


def current_sql(spec: SheetSpec, key: dict[str, str], values: dict[str, str]) -> str:
    """One row per full key of a sheet, from the workbook that landed last."""
    keys = ", ".join(f"{sql} AS {name}" for name, sql in key.items())
    return (f"(SELECT {', '.join(key)}, {', '.join(values)} FROM (SELECT {keys}, "
            + ", ".join(f"{sql} AS {name}" for name, sql in values.items())
            + f", row_number() OVER (PARTITION BY {', '.join(key.values())} ORDER BY w.landed_at DESC, r.file_id DESC, r.row_no DESC) AS nth "
            f"FROM {Q.data_rows(spec.table, spec.sheet, spec.value_columns)} r JOIN workbooks w ON w.file_id = r.file_id) "
            f"WHERE nth = 1 AND {' AND '.join(f'{k} IS NOT NULL' for k in key)})")


# Payments with what their keys name in the other sheets.
PAYMENT_FACTS_SQL = (
    "WITH p AS (SELECT DISTINCT r.file_id, r.row_no, " + Q.int_of("r.id_conta") + " AS id_conta, "
    f"CASE WHEN NOT {Q.blank('r.id_ref_fornecedor')} THEN {Q.taxid('r.id_ref_fornecedor')} END AS tax_id, {Q.month('r.data_competencia')} AS month, "
    f"{Q.amount('r.valor_pago')} AS valor_pago, {Q.int_of('r.id_orcamento')} AS b, {_text('r.id_contrato')} AS c, {Q.int_of('r.id_item_contrato')} AS i, "
    f"{_text('r.id_item_planejado')} AS pl, {_text('r.po')} AS po, {Q.int_of('r.nf')} AS nf "
    f"FROM {Q.data_rows(ACTUALS.table, ACTUALS.sheet, ACTUALS.value_columns)} r) "
    "SELECT p.file_id, p.row_no, p.id_conta, p.tax_id, p.month, p.valor_pago, "
    "k.file_id IS NOT NULL AND (k.file_id, k.row_no) <> (p.file_id, p.row_no) AS superseded, s.name AS supplier_name, b.budget_status, b.valor_orcado, "
    "i.item_value, pl.planned_price, o.po_value FROM p "
    f"LEFT JOIN ({UNIFIED_SUPPLIERS_SQL}) s ON s.tax_id = p.tax_id "
    "LEFT JOIN " + current_sql(BUDGET, {"id": Q.int_of("r.id_orcamento")}, {
        "budget_status": f"CASE WHEN NOT {Q.blank('r.status')} THEN {Q.namekey('r.status')} END", "valor_orcado": Q.amount("r.valor_orcado")}) + " b ON b.id = p.b "
    "LEFT JOIN " + current_sql(CONTRACTS, {"id": _text("r.id_contrato_elaw"), "item": Q.int_of("r.id_item_contrato")}, {
        "item_value": Q.amount("r.valor_total_sem_imposto")}) + " i ON i.id = p.c AND i.item = p.i "
    "LEFT JOIN " + current_sql(PLANNED, {"id": _text("r.id_item_planejado")}, {"planned_price": Q.amount("r.preco")}) + " pl ON pl.id = p.pl "
    "LEFT JOIN " + current_sql(PURCHASE_ORDERS, {"id": _text("r.po")}, {"po_value": Q.amount("r.valor_po")}) + " o ON o.id = p.po "
    f"LEFT JOIN ({CURRENT_PAYMENTS_SQL}) k ON k.id_contrato = p.c AND k.id_item_contrato = p.i AND k.nf = p.nf"
)
