"""Contract items over time: prepaid amounts spread over the months they cover, and months left unpaid.

Months are counted as whole numbers (12 a year), and a long period is never written
out month by month before it has been aggregated: a payment adds only the months in
which an account's rate changes, and the months between two changes appear in the
result alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetlake.functions import sqltext as Q
from sheetlake.functions.cells import amount, flag, int_of, month, trimmed_or_null
from sheetlake.plans.model import current_rows, current_sql, item_key
from sheetlake.sources.lake import Lake
from sheetlake.sources.sheets import ACTUALS, CONTRACTS


def month_number(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def month_start(number: Column) -> Column:
    return F.make_date(F.floor(number / 12).cast("int"), F.pmod(number, F.lit(12)).cast("int") + 1, F.lit(1))


def prepaid_recognition(lake: Lake) -> DataFrame:
    """Per account and month: prepaid amounts paid, the part recognised as expense, and the balance left.

    An amount is spread from its accounting month to the last month of its contract
    item, in equal parts cut to cents; the last month takes the rest. Without a
    usable end the accounting month takes all. Accounts end at a balance of 0.
    """
    items = current_rows(lake, CONTRACTS, item_key(), {"ends": month_number(month("data_fim_item"))})
    paid = lake.data_rows(ACTUALS).where(flag("e_despesa_antecipada")).select(
        int_of("id_conta").alias("id_conta"), month_number(month("data_competencia")).alias("month"),
        (amount("valor_pago") * 100).cast("bigint").alias("cents"), trimmed_or_null("id_contrato").alias("id_contrato"),
        int_of("id_item_contrato").alias("id_item_contrato")).where("month is not null and cents is not null")
    spread = paid.join(items, ["id_contrato", "id_item_contrato"], "left").withColumn("ends", F.greatest("month", "ends"))
    part = F.expr("cents div (ends - month + 1)")
    rest = F.col("cents") - part * (F.col("ends") - F.col("month"))
    change = lambda at, by, covers, cents: F.struct(at.alias("month"), by.alias("rate"), F.lit(covers).alias("covers"), cents.alias("paid"))
    none = F.lit(0).cast("bigint")
    changes = spread.select("id_conta", F.inline(F.array(
        change(F.col("month"), part, 1, F.col("cents")), change(F.col("ends"), rest - part, 0, none), change(F.col("ends") + 1, -rest, -1, none))))
    wide = lambda c: F.sum(F.col(c).cast("decimal(38,0)")).alias(c)
    changes = changes.groupBy("id_conta", "month").agg(wide("rate"), F.sum("covers").alias("covers"), wide("paid"))

    ordered = Window.partitionBy("id_conta").orderBy("month")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, 0)
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    total = lambda c, window: F.coalesce(F.sum(c).over(window), F.lit(0)).cast("decimal(38,0)")
    runs = (changes.withColumn("until", F.lead("month").over(ordered)).withColumn("recognised", total("rate", so_far))
            .withColumn("open", F.sum("covers").over(so_far)).withColumn("of_run", F.col("recognised") * (F.col("until") - F.col("month")))
            .withColumn("balance", total("paid", so_far) - total("of_run", before)).where("open > 0"))
    months = runs.withColumn("at", F.explode(F.sequence("month", F.col("until") - 1)))
    money = lambda cents: (cents / 100).cast("decimal(38,2)")
    return months.select("id_conta", month_start(F.col("at")).alias("month"),
                         money(F.when(F.col("at") == F.col("month"), F.col("paid")).otherwise(0)).alias("paid"), money(F.col("recognised")).alias("recognised"),
                         money(F.col("balance") - F.col("recognised") * (F.col("at") - F.col("month") + 1)).alias("balance"))


def payment_gaps(lake: Lake) -> DataFrame:
    """Per contract item: each unbroken run of unpaid months within its period, and whether a payment follows it.

    An item never paid is one gap. Items without readable dates, or whose end is
    before their start, are left out.
    """
    items = current_rows(lake, CONTRACTS, item_key(), {"starts": month_number(month("data_inicio_item")), "ends": month_number(month("data_fim_item"))})
    paid = lake.data_rows(ACTUALS).where(amount("valor_pago").isNotNull()).select(
        trimmed_or_null("id_contrato").alias("id_contrato"), int_of("id_item_contrato").alias("id_item_contrato"),
        month_number(month("data_competencia")).alias("paid")).dropna()
    months = paid.groupBy("id_contrato", "id_item_contrato").agg(F.collect_set("paid").alias("paid"))
    known = items.where("starts <= ends").join(months, ["id_contrato", "id_item_contrato"], "left")
    inside = F.filter(F.coalesce("paid", F.array().cast("array<int>")), lambda m: m.between(F.col("starts"), F.col("ends")))
    marks = known.select("id_contrato", "id_item_contrato", "ends", F.array_sort(F.concat(F.array(F.col("starts") - 1, F.col("ends") + 1), inside)).alias("marks"))
    pairs = F.arrays_zip(F.slice("marks", F.lit(1), F.size("marks") - 1).alias("a"), F.slice("marks", F.lit(2), F.size("marks") - 1).alias("b"))
    return marks.select("id_contrato", "id_item_contrato", "ends", F.inline(pairs)).where("b - a > 1").select(
        "id_contrato", "id_item_contrato", month_start(F.col("a") + 1).alias("gap_start"), month_start(F.col("b") - 1).alias("gap_end"),
        (F.col("b") - F.col("a") - 1).alias("months"), (F.col("b") <= F.col("ends")).alias("paid_after"))


# --- entry points -------------------------------------------------------------------------

def prepaid_expense_recognition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly expense and remaining balance of prepaid amounts, by account."""
    return prepaid_recognition(Lake(spark, tables_dir))


def contract_payment_schedule_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months of contract items that nobody paid."""
    return payment_gaps(Lake(spark, tables_dir))


# --- reference SQL (DuckDB) ---------------------------------------------------------------

_PAID = Q.data_rows(ACTUALS.table, ACTUALS.sheet, ACTUALS.value_columns)
_ITEM = {"id": f"(CASE WHEN NOT {Q.blank('r.id_contrato_elaw')} THEN {Q.trimmed('r.id_contrato_elaw')} END)", "item": Q.int_of("r.id_item_contrato")}
_CONTRACT = f"(CASE WHEN NOT {Q.blank('r.id_contrato')} THEN {Q.trimmed('r.id_contrato')} END)"

# Each prepaid amount written out month by month, then summed.
PREPAID_RECOGNITION_SQL = (
    f"WITH p AS (SELECT {Q.int_of('r.id_conta')} AS id_conta, {Q.month('r.data_competencia')} AS m, {Q.amount('r.valor_pago')} AS a, "
    f"{_CONTRACT} AS c, {Q.int_of('r.id_item_contrato')} AS i FROM {_PAID} r WHERE lower({Q.trimmed('r.e_despesa_antecipada')}) = 'true'), "
    "q AS (SELECT id_conta, m, CAST(a * 100 AS BIGINT) AS cents, CAST(greatest(m, coalesce(x.ends, m)) AS DATE) AS e FROM p LEFT JOIN "
    + current_sql(CONTRACTS, _ITEM, {"ends": Q.month("r.data_fim_item")}) + " x ON x.id = p.c AND x.item = p.i WHERE m IS NOT NULL AND a IS NOT NULL), "
    "n AS (SELECT *, date_diff('month', m, e) + 1 AS n FROM q), "
    "s AS (SELECT id_conta, CAST(m + to_months(CAST(k AS INTEGER)) AS DATE) AS month, CASE WHEN k = 0 THEN cents ELSE 0 END AS paid, "
    "CASE WHEN k < n - 1 THEN cents // n ELSE cents - (n - 1) * (cents // n) END AS part FROM (SELECT *, unnest(range(n)) AS k FROM n)), "
    "g AS (SELECT id_conta, month, sum(paid) AS paid, sum(part) AS part FROM s GROUP BY 1, 2) "
    "SELECT id_conta, month, CAST(paid / 100 AS DECIMAL(38,2)) AS paid, CAST(part / 100 AS DECIMAL(38,2)) AS recognised, "
    "CAST(sum(paid - part) OVER (PARTITION BY id_conta ORDER BY month) / 100 AS DECIMAL(38,2)) AS balance FROM g"
)

# Every month of every item written out, unpaid ones numbered into runs.
PAYMENT_GAPS_SQL = (
    "WITH i AS (SELECT * FROM " + current_sql(CONTRACTS, _ITEM, {"s": Q.month("r.data_inicio_item"), "e": Q.month("r.data_fim_item")}) + " WHERE s <= e), "
    f"p AS (SELECT DISTINCT {_CONTRACT} AS c, {Q.int_of('r.id_item_contrato')} AS i, {Q.month('r.data_competencia')} AS m FROM {_PAID} r "
    f"WHERE {Q.amount('r.valor_pago')} IS NOT NULL), "
    "m AS (SELECT id, item, CAST(unnest(range(s, e + INTERVAL 1 DAY, INTERVAL 1 MONTH)) AS DATE) AS month FROM i), "
    "u AS (SELECT m.*, p.m IS NOT NULL AS paid FROM m LEFT JOIN p ON p.c = m.id AND p.i = m.item AND p.m = m.month), "
    "r AS (SELECT *, sum(CAST(paid AS INTEGER)) OVER (PARTITION BY id, item ORDER BY month) AS run, "
    "sum(CAST(paid AS INTEGER)) OVER (PARTITION BY id, item) AS payments FROM u) "
    "SELECT id AS id_contrato, item AS id_item_contrato, min(month) AS gap_start, max(month) AS gap_end, CAST(count(*) AS INTEGER) AS months, "
    "any_value(run < payments) AS paid_after FROM r WHERE NOT paid GROUP BY id, item, run"
)
