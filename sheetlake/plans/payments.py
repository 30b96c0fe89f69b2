"""Payments: typed rows, quarantine, duplicate invoices, current versions and payment timing.

The payments sheet (``fRealizado``) is the largest sheet and the one most reused
across workbooks: re-deliveries change amounts, some rows come twice whole, and
one supplier carries a large share of all rows. Every report here aggregates
with map-side combine (the hot supplier only grows a counter) and picks
"latest" rows with ``max_by`` inside an aggregation rather than a window, so no
key's rows ever have to sit in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetlake.functions import sqltext as Q
from sheetlake.functions.cells import amount, day, flag, int_of, is_blank, month, taxid, trimmed_or_null
from sheetlake.operators.sinks import write_dataset
from sheetlake.operators.stores import KeyedStore
from sheetlake.session import work_dir
from sheetlake.sources.lake import Lake
from sheetlake.sources.sheets import ACTUALS

LATE_LAG_HOURS = 168
STALE_MONTHS = 2
LATE_DELAY_DAYS = 60


def without_blank_tax_ids(rows: DataFrame) -> DataFrame:
    """Payment rows with null for a blank tax id cell; some missing-value tokens hold digits, as ``1.#IND``."""
    return rows.withColumn("id_ref_fornecedor", F.when(~is_blank("id_ref_fornecedor"), F.col("id_ref_fornecedor")))


def typed_payments(lake: Lake, rows: DataFrame | None = None) -> DataFrame:
    """Non-blank payment sheet rows as typed columns (ids, tax id, amounts, dates, flag, keys)."""
    rows = rows if rows is not None else lake.data_rows(ACTUALS)
    return rows.select(
        "file_id", "row_no",
        int_of("id_conta").alias("id_conta"), int_of("id_item_contrato").alias("id_item_contrato"),
        int_of("id_orcamento").alias("id_orcamento"), int_of("nf").alias("nf"),
        taxid("id_ref_fornecedor").alias("tax_id"),
        amount("valor_pago").alias("valor_pago"), amount("rateio", 4).alias("rateio"),
        day("data_competencia").alias("data_competencia"), day("data_pagamento_real").alias("data_pagamento_real"),
        flag("e_despesa_antecipada").alias("prepaid"),
        trimmed_or_null("id_contrato").alias("id_contrato"), trimmed_or_null("fornecedor").alias("fornecedor"),
        trimmed_or_null("po").alias("po"))


def quarantine_reasons() -> Column:
    """Sorted reasons a raw payment row cannot be loaded (empty when it can)."""
    paid = amount("valor_pago")
    reasons = F.array(
        F.when(~is_blank("valor_pago") & paid.isNull(), F.lit("bad_amount")),
        F.when((~is_blank("data_competencia") & day("data_competencia").isNull())
               | (~is_blank("data_pagamento_real") & day("data_pagamento_real").isNull()), F.lit("bad_date")),
        F.when((~is_blank("id_orcamento") & int_of("id_orcamento").isNull())
               | (~is_blank("id_conta") & int_of("id_conta").isNull()), F.lit("bad_id")),
        F.when(is_blank("id_orcamento"), F.lit("no_budget_id")),
        F.when(paid.isNotNull() & is_blank("data_pagamento_real"), F.lit("paid_without_date")),
    )
    return F.array_sort(F.array_distinct(F.filter(reasons, lambda r: r.isNotNull())))


@dataclass
class QuarantineResult:
    clean_path: str
    quarantine_path: str
    clean_rows: int
    quarantined_rows: int


def split_quarantine(lake: Lake, base: str) -> QuarantineResult:
    """Write loadable payments (typed) and rejected ones (whole, with reasons) to two datasets."""
    tagged = lake.data_rows(ACTUALS).withColumn("reasons", quarantine_reasons())
    clean = write_dataset(typed_payments(lake, tagged.where(F.size("reasons") == 0)), base, "fRealizado_typed")
    bad = write_dataset(tagged.where(F.size("reasons") > 0), base, "fRealizado_quarantine")
    return QuarantineResult(clean.target, bad.target, clean.rows_written, bad.rows_written)


def duplicate_invoices(lake: Lake) -> DataFrame:
    """Invoices (tax id, nf, amount) booked at two or more sheet positions."""
    keyed = (typed_payments(lake).where(F.col("tax_id").isNotNull() & F.col("nf").isNotNull()
                                        & F.col("valor_pago").isNotNull()))
    key = ["tax_id", "nf", "valor_pago"]
    per_position = keyed.groupBy(*key, "file_id", "row_no").agg(F.count(F.lit(1)).alias("n"))
    per_file = per_position.groupBy(*key, "file_id").agg(F.count(F.lit(1)).alias("positions"),
                                                         F.sum("n").alias("rows"))
    return (per_file.groupBy(*key)
            .agg(F.sum("positions").cast("bigint").alias("positions"), F.sum("rows").cast("bigint").alias("rows"),
                 F.count(F.lit(1)).alias("workbooks"))
            .where(F.col("positions") >= 2))


PAYMENT_KEY = ["id_contrato", "id_item_contrato", "nf"]
VERSION_VALUES = ["valor_pago", "data_competencia", "data_pagamento_real"]


def payment_versions(lake: Lake) -> tuple[DataFrame, DataFrame]:
    """(versions with a full key, rows lacking a key part): one row per key and sheet position."""
    typed = typed_payments(lake).join(
        lake.workbooks.select("file_id", "landed_at"), "file_id")
    full = F.col("id_contrato").isNotNull() & F.col("id_item_contrato").isNotNull() & F.col("nf").isNotNull()
    versions = (typed.where(full)
                .groupBy(*PAYMENT_KEY, "file_id", "row_no")
                .agg(F.first("landed_at").alias("landed_at"),
                     *[F.first(c).alias(c) for c in VERSION_VALUES]))
    return versions, typed.where(~full).select("file_id", "row_no", *PAYMENT_KEY)


def current_payments(versions: DataFrame) -> DataFrame:
    """One row per payment key: the version of the latest workbook (then file, then row) wins."""
    order = F.struct("landed_at", "file_id", "row_no")
    winner = F.struct("file_id", "row_no", *VERSION_VALUES)
    return (versions.groupBy(*PAYMENT_KEY)
            .agg(F.max_by(winner, order).alias("w"), F.count(F.lit(1)).alias("versions"))
            .select(*PAYMENT_KEY, "w.file_id", "w.row_no", *[f"w.{c}" for c in VERSION_VALUES], "versions"))


def _one_per_position(versions: DataFrame) -> DataFrame:
    return (versions.groupBy(*PAYMENT_KEY, "file_id", "row_no")
            .agg(*[F.first(c).alias(c) for c in ["landed_at", *VERSION_VALUES]]))


class PaymentStore:
    """A persistent current-payments table, merged by payment key.

    The store keeps every (key, sheet position) version it has seen; a merge
    writes only the incoming rows, and a position seen again collapses into its
    earlier copy, so replaying a workbook changes nothing. The current table is
    the winner per key.
    """

    COLUMNS = [*PAYMENT_KEY, "file_id", "row_no", "landed_at", *VERSION_VALUES]

    def __init__(self, spark: SparkSession, path: str):
        self.store = KeyedStore(spark, path, _one_per_position)

    def merge(self, incoming: DataFrame) -> None:
        self.store.merge(incoming.select(*self.COLUMNS))

    def current(self) -> DataFrame:
        if not self.store.exists():
            raise FileNotFoundError(f"no payment store at {self.store.path}")
        return current_payments(self.store.read())


def merge_payments(lake: Lake, store: PaymentStore, reports_dir: str) -> PaymentStore:
    """Merge the lake's payments; rows without a full key go to the dataset ``payments_without_key``."""
    versions, incomplete = payment_versions(lake)
    store.merge(versions)
    write_dataset(incomplete, reports_dir, "payments_without_key")
    return store


def cumulative_by_contract(lake: Lake) -> DataFrame:
    """Per contract and month with payments: paid, running total and month index."""
    monthly = (lake.data_rows(ACTUALS)
               .select(trimmed_or_null("id_contrato").alias("id_contrato"), month("data_competencia").alias("month"),
                       amount("valor_pago").alias("amount"))
               .where(F.col("id_contrato").isNotNull() & F.col("month").isNotNull() & F.col("amount").isNotNull())
               .groupBy("id_contrato", "month").agg(F.sum("amount").cast("decimal(38,2)").alias("paid")))
    w = Window.partitionBy("id_contrato").orderBy("month")
    return monthly.select(
        "id_contrato", "month", "paid",
        F.sum("paid").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .cast("decimal(38,2)").alias("cumulative_paid"),
        F.row_number().over(w).alias("month_index"))


def delay_by_supplier(lake: Lake) -> DataFrame:
    """Per tax id: payments, average/max/min days from accounting month start to payment, late count."""
    rows = (lake.data_rows(ACTUALS)
            .select(taxid("id_ref_fornecedor").alias("tax_id"),
                    F.datediff(day("data_pagamento_real"), month("data_competencia")).alias("delay"))
            .where(F.col("tax_id").isNotNull() & F.col("delay").isNotNull()))
    return rows.groupBy("tax_id").agg(
        F.count(F.lit(1)).alias("payments"), F.avg("delay").alias("avg_delay"),
        F.max("delay").alias("max_delay"), F.min("delay").alias("min_delay"),
        F.count_if(F.col("delay") > LATE_DELAY_DAYS).alias("late_payments"))


def late_arrivals(lake: Lake) -> DataFrame:
    """Per workbook: landing lag in hours, late flag, file month, stale and undated payment rows."""
    per_month = (lake.data_rows(ACTUALS).select("file_id", month("data_competencia").alias("month"))
                 .groupBy("file_id", "month").agg(F.count(F.lit(1)).alias("n")))
    wb = lake.workbooks.select(
        "file_id",
        F.floor(F.timestamp_diff("SECOND", F.col("modified_at"), F.col("landed_at")) / 3600)
        .cast("bigint").alias("lag_hours"),
        F.trunc(F.col("modified_at").cast("date"), "month").alias("file_month"))
    counts = (per_month.join(wb.select("file_id", "file_month"), "file_id")
              .groupBy("file_id").agg(
                  F.sum(F.when(F.col("month") < F.add_months("file_month", -STALE_MONTHS), F.col("n"))
                        .otherwise(0)).cast("bigint").alias("stale_rows"),
                  F.sum(F.when(F.col("month").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("undated_rows")))
    return (wb.join(counts, "file_id", "left")
            .select("file_id", "lag_hours", (F.col("lag_hours") > LATE_LAG_HOURS).alias("late"), "file_month",
                    F.coalesce("stale_rows", F.lit(0)).cast("bigint").alias("stale_rows"),
                    F.coalesce("undated_rows", F.lit(0)).cast("bigint").alias("undated_rows")))


# --- entry points -------------------------------------------------------------------------

def typed_actuals_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed payments, one row per non-blank payments sheet row."""
    lake = Lake(spark, tables_dir)
    return typed_payments(lake, without_blank_tax_ids(lake.data_rows(ACTUALS)))


def quarantine_bad_payment_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split payments into a typed dataset and a quarantine dataset; return the quarantined rows."""
    result = split_quarantine(Lake(spark, tables_dir), work_dir(spark, "datasets"))
    return spark.read.parquet(result.quarantine_path).select("file_id", "row_no", "reasons")


def duplicate_payment_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices apparently booked more than once."""
    return duplicate_invoices(Lake(spark, tables_dir))


def latest_payment_version_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every payment version into a store and return the current table."""
    lake = Lake(spark, tables_dir)
    store = PaymentStore(spark, f"{work_dir(spark, 'stores')}/current_payments")
    return merge_payments(lake, store, work_dir(spark, "datasets")).current()


def cumulative_paid_by_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid amount per contract and month with a running total."""
    return cumulative_by_contract(Lake(spark, tables_dir))


def payment_delay_by_supplier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from accounting month start to payment, per supplier."""
    return delay_by_supplier(Lake(spark, tables_dir))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workbooks that landed late and the payment rows they carry for closed months."""
    return late_arrivals(Lake(spark, tables_dir))


# --- reference SQL (DuckDB) ---------------------------------------------------------------

_PAY = Q.data_rows("payment_rows", "fRealizado", ACTUALS.value_columns)


def _trim_or_null(c: str) -> str:
    return f"(CASE WHEN {Q.blank(c)} THEN NULL ELSE {Q.trimmed(c)} END)"


_TAX_ID = Q.taxid("id_ref_fornecedor")


def _typed_sql(tax_id: str) -> str:
    return (
        f"SELECT file_id, row_no, {Q.int_of('id_conta')} AS id_conta, {Q.int_of('id_item_contrato')} AS id_item_contrato, "
        f"{Q.int_of('id_orcamento')} AS id_orcamento, {Q.int_of('nf')} AS nf, "
        f"{tax_id} AS tax_id, "
        f"{Q.amount('valor_pago')} AS valor_pago, {Q.amount('rateio', 4)} AS rateio, "
        f"{Q.day('data_competencia')} AS data_competencia, {Q.day('data_pagamento_real')} AS data_pagamento_real, "
        f"{Q.flag('e_despesa_antecipada')} AS prepaid, {_trim_or_null('id_contrato')} AS id_contrato, "
        f"{_trim_or_null('fornecedor')} AS fornecedor, {_trim_or_null('po')} AS po FROM {_PAY} p"
    )


# Typed payments.
TYPED_PAYMENTS_SQL = _typed_sql(f"CASE WHEN NOT {Q.blank('id_ref_fornecedor')} THEN {_TAX_ID} END")

# Quarantined payment rows with sorted reasons.
QUARANTINE_SQL = (
    "SELECT file_id, row_no, reasons FROM (SELECT file_id, row_no, list_sort(list_filter(["
    f"CASE WHEN NOT {Q.blank('valor_pago')} AND {Q.amount('valor_pago')} IS NULL THEN 'bad_amount' END, "
    f"CASE WHEN (NOT {Q.blank('data_competencia')} AND {Q.day('data_competencia')} IS NULL) OR "
    f"(NOT {Q.blank('data_pagamento_real')} AND {Q.day('data_pagamento_real')} IS NULL) THEN 'bad_date' END, "
    f"CASE WHEN (NOT {Q.blank('id_orcamento')} AND {Q.int_of('id_orcamento')} IS NULL) OR "
    f"(NOT {Q.blank('id_conta')} AND {Q.int_of('id_conta')} IS NULL) THEN 'bad_id' END, "
    f"CASE WHEN {Q.blank('id_orcamento')} THEN 'no_budget_id' END, "
    f"CASE WHEN {Q.amount('valor_pago')} IS NOT NULL AND {Q.blank('data_pagamento_real')} "
    "THEN 'paid_without_date' END], lambda x: x IS NOT NULL)) AS reasons "
    f"FROM {_PAY} p) WHERE len(reasons) > 0"
)

# Invoices booked at two or more positions.
DUPLICATE_INVOICES_SQL = (
    "SELECT tax_id, nf, valor_pago, count(DISTINCT (file_id, row_no)) AS positions, count(*) AS rows, "
    f"count(DISTINCT file_id) AS workbooks FROM ({_typed_sql(_TAX_ID)}) t "
    "WHERE tax_id IS NOT NULL AND nf IS NOT NULL AND valor_pago IS NOT NULL "
    "GROUP BY tax_id, nf, valor_pago HAVING count(DISTINCT (file_id, row_no)) >= 2"
)

# Current version per payment key.
CURRENT_PAYMENTS_SQL = (
    "SELECT id_contrato, id_item_contrato, nf, "
    "arg_max_null(file_id, (landed_at, file_id, row_no)) AS file_id, arg_max_null(row_no, (landed_at, file_id, row_no)) AS row_no, "
    "arg_max_null(valor_pago, (landed_at, file_id, row_no)) AS valor_pago, "
    "arg_max_null(data_competencia, (landed_at, file_id, row_no)) AS data_competencia, "
    "arg_max_null(data_pagamento_real, (landed_at, file_id, row_no)) AS data_pagamento_real, "
    "count(DISTINCT (file_id, row_no)) AS versions "
    f"FROM ({_typed_sql(_TAX_ID)}) t JOIN workbooks w USING (file_id) "
    "WHERE id_contrato IS NOT NULL AND id_item_contrato IS NOT NULL AND nf IS NOT NULL "
    "GROUP BY id_contrato, id_item_contrato, nf"
)

# Paid per contract and month with a running total.
CUMULATIVE_PAID_SQL = (
    "SELECT id_contrato, month, paid, CAST(sum(paid) OVER (PARTITION BY id_contrato ORDER BY month) AS DECIMAL(38,2)) "
    "AS cumulative_paid, CAST(row_number() OVER (PARTITION BY id_contrato ORDER BY month) AS INTEGER) AS month_index "
    f"FROM (SELECT {_trim_or_null('id_contrato')} AS id_contrato, {Q.month('data_competencia')} AS month, "
    f"CAST(sum({Q.amount('valor_pago')}) AS DECIMAL(38,2)) AS paid FROM {_PAY} p "
    f"WHERE {_trim_or_null('id_contrato')} IS NOT NULL AND {Q.month('data_competencia')} IS NOT NULL "
    f"AND {Q.amount('valor_pago')} IS NOT NULL GROUP BY 1, 2)"
)

# Payment delay per supplier.
PAYMENT_DELAY_SQL = (
    "SELECT tax_id, count(*) AS payments, avg(delay) AS avg_delay, max(delay) AS max_delay, min(delay) AS min_delay, "
    f"count(*) FILTER (WHERE delay > {LATE_DELAY_DAYS}) AS late_payments FROM ("
    f"SELECT {Q.taxid('id_ref_fornecedor')} AS tax_id, "
    f"CAST({Q.day('data_pagamento_real')} - {Q.month('data_competencia')} AS INTEGER) AS delay FROM {_PAY} p) "
    "WHERE tax_id IS NOT NULL AND delay IS NOT NULL GROUP BY tax_id"
)

# Late workbooks and their stale payment rows.
LATE_ARRIVALS_SQL = (
    "SELECT w.file_id, CAST(floor(date_diff('second', w.modified_at, w.landed_at) / 3600) AS BIGINT) AS lag_hours, "
    f"floor(date_diff('second', w.modified_at, w.landed_at) / 3600) > {LATE_LAG_HOURS} AS late, "
    "CAST(date_trunc('month', w.modified_at) AS DATE) AS file_month, "
    f"count(p.m) FILTER (WHERE p.m < CAST(date_trunc('month', w.modified_at) AS DATE) - INTERVAL {STALE_MONTHS} MONTH) "
    "AS stale_rows, count(p.file_id) FILTER (WHERE p.m IS NULL) AS undated_rows "
    f"FROM workbooks w LEFT JOIN (SELECT file_id, {Q.month('data_competencia')} AS m FROM {_PAY} p) p "
    "ON p.file_id = w.file_id GROUP BY w.file_id, w.modified_at, w.landed_at"
)
