"""Unit prices of contract items against what other suppliers charge for the same item.

A supplier's benchmark is the exact median over everybody else, so it differs from
supplier to supplier. Comparing every pair of items would grow with the square of a
popular item; instead each item's distinct prices are counted and numbered once, and
a supplier's own prices only shift the place at which its median is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetlake.functions import sqltext as Q
from sheetlake.functions.cells import amount, int_of, is_blank, namekey, taxid
from sheetlake.plans.model import current_rows, current_sql, item_key
from sheetlake.sources.lake import Lake
from sheetlake.sources.sheets import CONTRACTS

SAME_ITEM = ["item", "unit"]


def peer_medians(prices: DataFrame) -> DataFrame:
    """Per ``item``, ``unit`` and ``tax_id``: number and median of the ``preco_unit`` of other tax ids, if there are any."""
    own = prices.groupBy(*SAME_ITEM, "tax_id", "preco_unit").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy(*SAME_ITEM)
    below = group.orderBy("preco_unit")
    counted = own.groupBy(*SAME_ITEM, "preco_unit").agg(F.sum("n").alias("all")).select(
        *SAME_ITEM, "preco_unit", (F.sum("all").over(below) - F.col("all")).alias("lower"), F.sum("all").over(group).alias("total"))

    supplier = Window.partitionBy(*SAME_ITEM, "tax_id")
    placed = (own.join(counted, [*SAME_ITEM, "preco_unit"])
              .withColumn("peers", F.col("total") - F.sum("n").over(supplier))
              .withColumn("lower_peers", F.col("lower") - F.sum("n").over(supplier.orderBy("preco_unit")) + F.col("n")).where("peers > 0"))
    # The r-th price among peers comes after r - 1 of theirs and all own prices that have fewer than r peers below.
    place = lambda r: F.expr(r) + F.sum(F.when(F.col("lower_peers") < F.expr(r), F.col("n")).otherwise(0))
    middle = placed.groupBy(*SAME_ITEM, "tax_id", "peers").agg(
        F.array(place("(peers + 1) div 2"), place("peers div 2 + 1")).alias("places"))

    asked = middle.select(*SAME_ITEM, F.explode("places").alias("place"), F.lit(None).cast("decimal(18,2)").alias("preco_unit"), "tax_id", "peers")
    known = counted.select(*SAME_ITEM, (F.col("lower") + 1).alias("place"), "preco_unit", F.lit(None).cast("string").alias("tax_id"),
                           F.lit(None).cast("long").alias("peers"))
    upto = group.orderBy("place", F.col("preco_unit").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    read = known.union(asked.select(known.columns)).withColumn("price", F.last("preco_unit", ignorenulls=True).over(upto))
    return read.where("tax_id is not null").groupBy(*SAME_ITEM, "tax_id", "peers").agg(
        (F.sum("price") / 2).cast("decimal(20,3)").alias("benchmark"))


def price_benchmark(lake: Lake) -> DataFrame:
    """Per contract item: its unit price, the median of other suppliers for the same item and unit, and the excess paid.

    Items without a name, unit, tax id or price are left out. Without peers the
    benchmark is null; the excess is null too without a quantity.
    """
    filled = lambda c: F.when(~is_blank(c), F.col(c))
    items = current_rows(lake, CONTRACTS, item_key(), {
        "item": filled("item_contrato"), "unit": filled("unidade_medida"), "tax_id": taxid(filled("cnpj_fornecedor")),
        "preco_unit": amount(filled("preco_unit")), "quantity": int_of("qtd_item")})
    items = items.dropna(subset=[*SAME_ITEM, "tax_id", "preco_unit"]).withColumns({c: namekey(c) for c in SAME_ITEM})
    known = items.join(peer_medians(items), [*SAME_ITEM, "tax_id"], "left")
    over = F.greatest(F.col("preco_unit") - F.col("benchmark"), F.lit(0))
    excess = F.when(F.col("benchmark").isNotNull(), over * F.col("quantity"))
    return known.select("id_contrato", "id_item_contrato", *SAME_ITEM, "tax_id", "preco_unit", F.coalesce("peers", F.lit(0)).cast("long").alias("peers"),
                        "benchmark", excess.cast("decimal(38,3)").alias("excess"))


# --- entry point --------------------------------------------------------------------------

def unit_price_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract items priced above what other suppliers charge, with the amount at stake."""
    return price_benchmark(Lake(spark, tables_dir))


# --- reference SQL (DuckDB) ---------------------------------------------------------------

def _filled(c: str, value: str) -> str:
    return f"(CASE WHEN NOT {Q.blank(c)} THEN {value} END)"


# Every item compared with every peer.
PRICE_BENCHMARK_SQL = (
    "WITH i AS (SELECT * FROM " + current_sql(
        CONTRACTS, {"id": _filled("r.id_contrato_elaw", Q.trimmed("r.id_contrato_elaw")), "no": Q.int_of("r.id_item_contrato")},
        {"item": _filled("r.item_contrato", Q.namekey("r.item_contrato")), "unit": _filled("r.unidade_medida", Q.namekey("r.unidade_medida")),
         "tax_id": _filled("r.cnpj_fornecedor", Q.taxid("r.cnpj_fornecedor")), "price": _filled("r.preco_unit", Q.amount("r.preco_unit")),
         "quantity": Q.int_of("r.qtd_item")})
    + " WHERE item IS NOT NULL AND unit IS NOT NULL AND tax_id IS NOT NULL AND price IS NOT NULL), "
    "b AS (SELECT a.id, a.no, count(*) AS peers, CAST(median(CAST(p.price * 100 AS BIGINT)) / 100 AS DECIMAL(20,3)) AS benchmark "
    "FROM i a JOIN i p ON p.item = a.item AND p.unit = a.unit AND p.tax_id <> a.tax_id GROUP BY a.id, a.no) "
    "SELECT id AS id_contrato, no AS id_item_contrato, item, unit, tax_id, price AS preco_unit, coalesce(peers, 0) AS peers, benchmark, "
    "CAST(CASE WHEN price > benchmark THEN (price - benchmark) * quantity WHEN benchmark IS NOT NULL AND quantity IS NOT NULL THEN 0 END AS DECIMAL(38,3)) AS excess "
    "FROM i LEFT JOIN b USING (id, no)"
)
