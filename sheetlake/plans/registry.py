"""Registry workbooks: current party table, version history and duplicate ids.

Registry workbooks (``Sheet1``) are full snapshots of the party registry that
land over time. The current table keeps, per party id, the row of the most
recently landed workbook (then file id, then row). History opens a new version
whenever the compared values change from one snapshot to the next.

Winners are chosen with ``max_by`` inside an aggregation (map-side combine, no
per-key sort); the history's windows run per party over one row per workbook,
after collapsing each workbook to its snapshot row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetlake.functions import sqltext as Q
from sheetlake.functions.cells import amount, flag, int_of, namekey, trimmed_or_null
from sheetlake.operators.deliveries import DeliveryStore
from sheetlake.session import discard, materialize, work_dir
from sheetlake.sources.lake import Lake
from sheetlake.sources.sheets import REGISTRY

PARTY_VALUES = ["razao_social", "saldo", "segmento", "ativo"]
CURRENT_COLUMNS = ["id", *PARTY_VALUES, "file_id", "landed_at"]


def typed_parties(lake: Lake, rows: DataFrame | None = None) -> DataFrame:
    """Non-blank registry rows with a party id: id, typed values, file_id, row_no, landed_at."""
    rows = rows if rows is not None else lake.data_rows(REGISTRY)
    landed = lake.workbooks.select("file_id", "landed_at")
    return (rows.select("file_id", "row_no", int_of("id").alias("id"),
                        trimmed_or_null("razao_social").alias("razao_social"), amount("saldo").alias("saldo"),
                        trimmed_or_null("segmento").alias("segmento"), flag("ativo").alias("ativo"))
            .where(F.col("id").isNotNull())
            .join(landed, "file_id"))


def latest_per_party(typed: DataFrame) -> DataFrame:
    """One row per id: the values of the latest (landed_at, file_id, row_no)."""
    order = F.struct("landed_at", "file_id", "row_no")
    winner = F.struct(*PARTY_VALUES, "file_id", "row_no", "landed_at")
    return (typed.groupBy("id").agg(F.max_by(winner, order).alias("w"))
            .select("id", *[f"w.{c}" for c in PARTY_VALUES], "w.file_id", "w.row_no", "w.landed_at"))


COMPARED = ["name_key", "saldo", "segmento", "ativo"]


def party_snapshots(typed: DataFrame) -> DataFrame:
    """One row per party and workbook: the values of its last row there."""
    snapshots = (typed.groupBy("id", "file_id")
                 .agg(F.max_by(F.struct(*PARTY_VALUES, "landed_at"), F.col("row_no")).alias("s"))
                 .select("id", "file_id", "s.*"))
    names = (snapshots.select("razao_social").distinct()
             .select("razao_social", namekey("razao_social").alias("name_key")))
    return snapshots.join(names, "razao_social", "left")


def versions_of(snapshots: DataFrame) -> DataFrame:
    """One row per party version: first snapshot's values, validity interval, snapshot count."""
    w = Window.partitionBy("id").orderBy("landed_at", "file_id")
    changed: Column = F.lit(False)
    for c in COMPARED:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    starts = snapshots.withColumn("start", (F.row_number().over(w) == 1) | changed)
    versions = starts.withColumn(
        "version", F.sum(F.col("start").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    grouped = (versions.groupBy("id", "version")
               .agg(F.min_by(F.struct(*PARTY_VALUES, "landed_at"), F.struct("landed_at", "file_id")).alias("f"),
                    F.count(F.lit(1)).alias("snapshots")))
    vw = Window.partitionBy("id").orderBy("version")
    return grouped.select(
        "id", *[f"f.{c}" for c in PARTY_VALUES], F.col("f.landed_at").alias("valid_from"),
        F.lead("f.landed_at").over(vw).alias("valid_to"), "snapshots",
        F.lead("version").over(vw).isNull().alias("is_current"))


def change_log(lake: Lake) -> DataFrame:
    """The version history of every party, worked out from all workbooks at once."""
    return versions_of(party_snapshots(typed_parties(lake)))


def duplicate_ids(lake: Lake) -> DataFrame:
    """(file_id, id) listed in two or more rows of one registry workbook, and whether they differ."""
    rows = lake.data_rows(REGISTRY).select("file_id", int_of("id").alias("id"), *PARTY_VALUES) \
        .where(F.col("id").isNotNull())
    values = F.struct(*PARTY_VALUES)
    grouped = rows.groupBy("file_id", "id").agg(
        F.count(F.lit(1)).alias("rows"), F.min(values).alias("lo"), F.max(values).alias("hi"))
    differs: Column = F.lit(False)
    for c in PARTY_VALUES:
        differs = differs | ~F.col(f"lo.{c}").eqNullSafe(F.col(f"hi.{c}"))
    return grouped.where(F.col("rows") >= 2).select("file_id", "id", "rows", differs.alias("conflicting"))


# --- entry points -------------------------------------------------------------------------


def registry_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parties listed more than once within one registry workbook."""
    return duplicate_ids(Lake(spark, tables_dir))


# --- reference SQL (DuckDB) ---------------------------------------------------------------

_REG = Q.data_rows("registry_rows", "Sheet1", REGISTRY.value_columns)


def _tnull(c: str) -> str:
    return f"(CASE WHEN {Q.blank(c)} THEN NULL ELSE {Q.trimmed(c)} END)"


_TYPED_PARTIES = (
    f"SELECT r.file_id, r.row_no, {Q.int_of('r.id')} AS id, {_tnull('r.razao_social')} AS razao_social, "
    f"{Q.amount('r.saldo')} AS saldo, {_tnull('r.segmento')} AS segmento, {Q.flag('r.ativo')} AS ativo, w.landed_at "
    f"FROM {_REG} r JOIN workbooks w ON w.file_id = r.file_id WHERE {Q.int_of('r.id')} IS NOT NULL"
)

# Latest row per party.
REGISTRY_LATEST_SQL = (
    "SELECT id, " + ", ".join(f"arg_max_null({c}, (landed_at, file_id, row_no)) AS {c}"
                              for c in [*PARTY_VALUES, "file_id", "landed_at"])
    + f" FROM ({_TYPED_PARTIES}) t GROUP BY id"
)

# Registry ids repeated within one workbook.
REGISTRY_DUPLICATES_SQL = (
    f"SELECT file_id, {Q.int_of('id')} AS id, count(*) AS rows, "
    "count(DISTINCT (razao_social, saldo, segmento, ativo)) > 1 AS conflicting "
    f"FROM {_REG} r WHERE {Q.int_of('id')} IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2"
)

# Version history per party.
REGISTRY_CHANGE_LOG_SQL = (
    "WITH t AS (" + _TYPED_PARTIES + "), "
    "s AS (SELECT id, file_id, arg_max_null(razao_social, row_no) AS razao_social, arg_max_null(saldo, row_no) AS saldo, "
    "arg_max_null(segmento, row_no) AS segmento, arg_max_null(ativo, row_no) AS ativo, any_value(landed_at) AS landed_at "
    "FROM t GROUP BY id, file_id), "
    f"k AS (SELECT *, {Q.namekey('razao_social')} AS nk FROM s), "
    "c AS (SELECT *, CASE WHEN row_number() OVER w = 1 OR "
    "(nk IS DISTINCT FROM lag(nk) OVER w) OR (saldo IS DISTINCT FROM lag(saldo) OVER w) OR "
    "(segmento IS DISTINCT FROM lag(segmento) OVER w) OR (ativo IS DISTINCT FROM lag(ativo) OVER w) "
    "THEN 1 ELSE 0 END AS st FROM k WINDOW w AS (PARTITION BY id ORDER BY landed_at, file_id)), "
    "v AS (SELECT *, sum(st) OVER (PARTITION BY id ORDER BY landed_at, file_id ROWS UNBOUNDED PRECEDING) AS ver FROM c), "
    "g AS (SELECT id, ver, arg_min_null(razao_social, (landed_at, file_id)) AS razao_social, "
    "arg_min_null(saldo, (landed_at, file_id)) AS saldo, arg_min_null(segmento, (landed_at, file_id)) AS segmento, "
    "arg_min_null(ativo, (landed_at, file_id)) AS ativo, min(landed_at) AS valid_from, count(*) AS snapshots "
    "FROM v GROUP BY id, ver) "
    "SELECT id, razao_social, saldo, segmento, ativo, valid_from, "
    "lead(valid_from) OVER (PARTITION BY id ORDER BY ver) AS valid_to, snapshots, "
    "lead(ver) OVER (PARTITION BY id ORDER BY ver) IS NULL AS is_current FROM g"
)
