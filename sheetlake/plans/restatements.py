"""What was known when: how later workbooks restated the payments of each accounting month.

Workbooks are ordered by when they landed, so a payment's state at the end of a
calendar month is the winner among the versions of the last month that brought any.
Each payment contributes only its changes from one such state to the next; totals are
running sums of changes and no state is repeated for months in which nothing happened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetlake.functions import sqltext as Q
from sheetlake.functions.cells import amount, int_of, month, trimmed_or_null
from sheetlake.plans.payments import PAYMENT_KEY
from sheetlake.sources.lake import Lake
from sheetlake.sources.sheets import ACTUALS


def restated_months(lake: Lake) -> DataFrame:
    """Per accounting month and calendar month that changed it: payments and total known then, and what was added and corrected.

    A payment that moves to another accounting month corrects both. Payments without
    an accounting month are a group of their own, and a missing amount counts as 0.
    """
    landed = lake.workbooks.select("file_id", "landed_at", F.trunc(F.col("landed_at").cast("date"), "month").alias("known_month"))
    state = F.struct(month("data_competencia").alias("month"), F.coalesce(amount("valor_pago"), F.lit(0)).cast("decimal(18,2)").alias("amount"))
    versions = lake.data_rows(ACTUALS).select(
        "file_id", "row_no", trimmed_or_null("id_contrato").alias("id_contrato"), int_of("id_item_contrato").alias("id_item_contrato"),
        int_of("nf").alias("nf"), state.alias("state")).dropna(subset=PAYMENT_KEY).join(landed, "file_id")
    states = versions.groupBy(*PAYMENT_KEY, "known_month").agg(F.max_by("state", F.struct("landed_at", "file_id", "row_no")).alias("new"))
    states = states.withColumn("old", F.lag("new").over(Window.partitionBy(*PAYMENT_KEY).orderBy("known_month")))

    change = lambda at, payments, paid, added: F.struct(
        F.col(at).alias("month"), F.lit(payments).alias("payments"), paid.cast("decimal(19,2)").alias("paid"), added.cast("decimal(19,2)").alias("added"))
    none, new, old = F.lit(0), F.col("new.amount"), F.col("old.amount")
    changes = (F.when(F.col("old").isNull(), F.array(change("new.month", 1, new, new)))
               .when(~F.col("new.month").eqNullSafe(F.col("old.month")), F.array(change("new.month", 1, new, none), change("old.month", -1, -old, none)))
               .when(new != old, F.array(change("new.month", 0, new - old, none))))
    monthly = states.select("known_month", F.inline(changes)).groupBy("month", "known_month").agg(
        *[F.sum(c).alias(c) for c in ("payments", "paid", "added")])
    so_far = Window.partitionBy("month").orderBy("known_month")
    money = lambda c: c.cast("decimal(38,2)")
    return monthly.select("month", "known_month", F.sum("payments").over(so_far).alias("payments"), money(F.sum("paid").over(so_far)).alias("paid"),
                          money(F.col("added")).alias("added"), money(F.col("paid") - F.col("added")).alias("corrected"))


# --- entry point --------------------------------------------------------------------------

def paid_restatements_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid totals of each accounting month as they were known at the end of every month that changed them."""
    return restated_months(Lake(spark, tables_dir))


# --- reference SQL (DuckDB) ---------------------------------------------------------------

# Every payment's state written out for every calendar month, then compared with the month before.
RESTATED_MONTHS_SQL = (
    f"WITH v AS (SELECT CASE WHEN NOT {Q.blank('r.id_contrato')} THEN {Q.trimmed('r.id_contrato')} END AS c, {Q.int_of('r.id_item_contrato')} AS i, "
    f"{Q.int_of('r.nf')} AS nf, {Q.month('r.data_competencia')} AS m, coalesce({Q.amount('r.valor_pago')}, 0) AS a, (w.landed_at, r.file_id, r.row_no) AS o, "
    "CAST(date_trunc('month', w.landed_at) AS DATE) AS k "
    f"FROM {Q.data_rows(ACTUALS.table, ACTUALS.sheet, ACTUALS.value_columns)} r JOIN workbooks w ON w.file_id = r.file_id), "
    "s AS (SELECT t.k, c, i, nf, arg_max_null(m, o) AS m, arg_max(a, o) AS a FROM (SELECT DISTINCT k FROM v) t JOIN v ON v.k <= t.k "
    "WHERE c IS NOT NULL AND i IS NOT NULL AND nf IS NOT NULL GROUP BY ALL), "
    "p AS (SELECT *, lag(a) OVER h AS a0, lag(m) OVER h AS m0 FROM s WINDOW h AS (PARTITION BY c, i, nf ORDER BY k)), "
    "t AS (SELECT m, k FROM p WHERE a0 IS NULL OR a <> a0 OR m IS DISTINCT FROM m0 "
    "UNION SELECT m0, k FROM p WHERE a0 IS NOT NULL AND m IS DISTINCT FROM m0), "
    "n AS (SELECT m, k, count(*) AS payments, sum(a) AS paid, sum(CASE WHEN a0 IS NULL THEN a ELSE 0 END) AS added FROM p GROUP BY m, k), "
    "b AS (SELECT m0 AS m, k, sum(a0) AS before FROM p WHERE a0 IS NOT NULL GROUP BY m0, k) "
    "SELECT t.m AS month, t.k AS known_month, coalesce(payments, 0) AS payments, CAST(coalesce(paid, 0) AS DECIMAL(38,2)) AS paid, "
    "CAST(coalesce(added, 0) AS DECIMAL(38,2)) AS added, CAST(coalesce(paid, 0) - coalesce(added, 0) - coalesce(before, 0) AS DECIMAL(38,2)) AS corrected "
    "FROM t LEFT JOIN n ON n.m IS NOT DISTINCT FROM t.m AND n.k = t.k LEFT JOIN b ON b.m IS NOT DISTINCT FROM t.m AND b.k = t.k"
)
