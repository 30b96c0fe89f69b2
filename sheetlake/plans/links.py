"""References that rows leave out or write in several ways: which supplier a row means, and which budget line.

A reference is restored only where what the row cites leads to exactly one answer.
That is one aggregation per kind of citation (the least and the greatest answer are
the same), whose single row per citation is then looked up, so frequent citations
never multiply rows. Names are normalised once per distinct spelling.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.functions import sqltext as Q
from sheetlake.functions.cells import amount, int_of, is_blank, namekey, taxid, trimmed_or_null
from sheetlake.plans.suppliers import UNIFIED_SUPPLIERS_SQL, unified_suppliers
from sheetlake.session import materialize
from sheetlake.sources.lake import Lake
from sheetlake.sources.sheets import ACTUALS, BUDGET, CONTRACTS, PLANNED


def only_answer(rows: DataFrame, key: dict[str, Column], answer: Column, name: str) -> DataFrame:
    """The answer of each full key that has exactly one distinct answer; null ones are ignored."""
    found = rows.select(*[c.alias(k) for k, c in key.items()], answer.alias(name)).dropna()
    return (found.groupBy(*key).agg(F.min(name).alias(name), F.max(name).alias("_last"))
            .where(F.col(name) == F.col("_last")).drop("_last"))


def supplier_references(lake: Lake, suppliers: DataFrame) -> DataFrame:
    """The unified supplier that each planned item, contract item and payment means, and what shows it.

    A written tax id decides, even one that no supplier has. Otherwise a planned
    item's supplier number does, then the name, if it belongs to one supplier only.
    """
    none = F.lit(None).cast("string")
    columns = {PLANNED: (none, F.col("id_fornecedor")), CONTRACTS: (F.col("cnpj_fornecedor"), none), ACTUALS: (F.col("id_ref_fornecedor"), none)}
    mentions = reduce(DataFrame.unionByName, [
        lake.data_rows(spec).select(F.lit(spec.sheet).alias("sheet_name"), "file_id", "row_no", "fornecedor", int_of(number).alias("number"),
                                    F.when(~is_blank(tax), taxid(tax)).alias("written")) for spec, (tax, number) in columns.items()])
    mentions = mentions.dropDuplicates(["sheet_name", "file_id", "row_no"])
    by_number = only_answer(suppliers, {"number": F.col("id_fornecedor")}, F.col("tax_id"), "by_number")
    by_name = only_answer(suppliers, {"name": F.col("name")}, F.col("tax_id"), "by_name")
    spellings = mentions.where(~is_blank("fornecedor")).select("fornecedor").distinct().withColumn("name", namekey("fornecedor"))
    found = (mentions.join(by_number, "number", "left").join(spellings.join(by_name, "name").drop("name"), "fornecedor", "left"))
    basis = (F.when(F.col("written").isNotNull(), "tax_id").when(F.col("by_number").isNotNull(), "supplier_id")
             .when(F.col("by_name").isNotNull(), "name").otherwise("none"))
    resolved = found.select("sheet_name", "file_id", "row_no", basis.alias("basis"), F.coalesce("written", "by_number", "by_name").alias("tax_id"))
    return resolved.join(suppliers.select("tax_id", F.col("name").alias("supplier_name")), "tax_id", "left").select(
        "sheet_name", "file_id", "row_no", "basis", "tax_id", "supplier_name")


def restored_budget_lines(lake: Lake) -> DataFrame:
    """Payments that cite no known budget line, with the one that their planned item, contract item or order leads to."""
    line = int_of("id_orcamento").alias("id_orcamento")
    known = materialize(lake.data_rows(BUDGET).select(line).dropna().distinct(), "budget-lines")
    citing = lambda spec: lake.data_rows(spec).withColumn("id_orcamento", line).join(known, "id_orcamento", "left_semi")
    planned, answer = citing(PLANNED), F.col("id_orcamento")
    item = {"id_contrato": trimmed_or_null("id_contrato_elaw"), "id_item_contrato": int_of("id_item_contrato")}
    links = {"planned_item": only_answer(planned, {"id_item_planejado": trimmed_or_null("id_item_planejado")}, answer, "planned_item"),
             "contract_item": only_answer(citing(CONTRACTS), item, answer, "contract_item"),
             "order": only_answer(planned, {"po": trimmed_or_null("po")}, answer, "order")}
    lost = (lake.data_rows(ACTUALS).select(
        "file_id", "row_no", line, trimmed_or_null("id_item_planejado").alias("id_item_planejado"), trimmed_or_null("id_contrato").alias("id_contrato"),
        int_of("id_item_contrato").alias("id_item_contrato"), trimmed_or_null("po").alias("po"), amount("valor_pago").alias("valor_pago"))
        .join(known, "id_orcamento", "left_anti").withColumnRenamed("id_orcamento", "cited_id").dropDuplicates(["file_id", "row_no"]))
    for name, link in links.items():
        lost = lost.join(link, [c for c in link.columns if c != name], "left")
    source = F.coalesce(*[F.when(F.col(name).isNotNull(), F.lit(name)) for name in links])
    return lost.select("file_id", "row_no", "cited_id", F.coalesce(*links).alias("id_orcamento"), source.alias("source"), "valor_pago")


# --- entry points -------------------------------------------------------------------------

def resolve_supplier_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The supplier of every planned item, contract item and payment."""
    lake = Lake(spark, tables_dir)
    return supplier_references(lake, materialize(unified_suppliers(lake), "suppliers"))


def restore_payment_budget_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Budget lines of payments that cite none or an unknown one."""
    return restored_budget_lines(Lake(spark, tables_dir))


# --- reference SQL (DuckDB) ---------------------------------------------------------------

def _text(c: str) -> str:
    return f"(CASE WHEN NOT {Q.blank(c)} THEN {Q.trimmed(c)} END)"


def _rows(spec) -> str:
    return Q.data_rows(spec.table, spec.sheet, spec.value_columns)


def _mention(spec, tax: str, number: str) -> str:
    return (f"SELECT DISTINCT '{spec.sheet}' AS sheet_name, file_id, row_no, CASE WHEN NOT {Q.blank(tax)} THEN {Q.taxid(tax)} END AS written, "
            f"{Q.int_of(number)} AS number, CASE WHEN NOT {Q.blank('fornecedor')} THEN {Q.namekey('fornecedor')} END AS name FROM {_rows(spec)}")


# Each mention's supplier by tax id, else by number, else by name.
SUPPLIER_REFERENCES_SQL = (
    f"WITH s AS MATERIALIZED ({UNIFIED_SUPPLIERS_SQL}), m AS ("
    + " UNION ALL ".join([_mention(PLANNED, "CAST(NULL AS VARCHAR)", "id_fornecedor"), _mention(CONTRACTS, "cnpj_fornecedor", "CAST(NULL AS VARCHAR)"),
                          _mention(ACTUALS, "id_ref_fornecedor", "CAST(NULL AS VARCHAR)")])
    + "), i AS (SELECT id_fornecedor, min(tax_id) AS t FROM s GROUP BY 1 HAVING count(*) = 1), "
    "n AS (SELECT name, min(tax_id) AS t FROM s GROUP BY 1 HAVING count(*) = 1), "
    "r AS (SELECT m.*, i.t AS by_number, n.t AS by_name FROM m LEFT JOIN i ON i.id_fornecedor = m.number LEFT JOIN n ON n.name = m.name) "
    "SELECT r.sheet_name, r.file_id, r.row_no, CASE WHEN written IS NOT NULL THEN 'tax_id' WHEN by_number IS NOT NULL THEN 'supplier_id' "
    "WHEN by_name IS NOT NULL THEN 'name' ELSE 'none' END AS basis, coalesce(written, by_number, by_name) AS tax_id, s.name AS supplier_name "
    "FROM r LEFT JOIN s ON s.tax_id = coalesce(written, by_number, by_name)"
)


def _leads_to(spec, keys: dict[str, str]) -> str:
    return (f"(SELECT {', '.join(f'{sql} AS {name}' for name, sql in keys.items())}, min({Q.int_of('id_orcamento')}) AS line FROM {_rows(spec)} "
            f"WHERE {Q.int_of('id_orcamento')} IN (FROM known) GROUP BY {', '.join(keys.values())} HAVING count(DISTINCT {Q.int_of('id_orcamento')}) = 1)")


# The first citation that leads to one known line.
RESTORED_BUDGET_LINES_SQL = (
    f"WITH known AS MATERIALIZED (SELECT DISTINCT {Q.int_of('id_orcamento')} AS id FROM {_rows(BUDGET)} WHERE {Q.int_of('id_orcamento')} IS NOT NULL), "
    f"p AS (SELECT DISTINCT file_id, row_no, {Q.int_of('id_orcamento')} AS cited_id, {_text('id_item_planejado')} AS pl, {_text('id_contrato')} AS c, "
    f"{Q.int_of('id_item_contrato')} AS i, {_text('po')} AS po, {Q.amount('valor_pago')} AS valor_pago FROM {_rows(ACTUALS)}) "
    "SELECT p.file_id, p.row_no, p.cited_id, coalesce(a.line, b.line, o.line) AS id_orcamento, CASE WHEN a.line IS NOT NULL THEN 'planned_item' "
    "WHEN b.line IS NOT NULL THEN 'contract_item' WHEN o.line IS NOT NULL THEN 'order' END AS source, p.valor_pago FROM p "
    f"LEFT JOIN {_leads_to(PLANNED, {'k': _text('id_item_planejado')})} a ON a.k = p.pl "
    f"LEFT JOIN {_leads_to(CONTRACTS, {'k': _text('id_contrato_elaw'), 'i': Q.int_of('id_item_contrato')})} b ON b.k = p.c AND b.i = p.i "
    f"LEFT JOIN {_leads_to(PLANNED, {'k': _text('po')})} o ON o.k = p.po "
    "WHERE p.cited_id IS NULL OR p.cited_id NOT IN (FROM known)"
)
