"""Header reports: the column name each header cell lands under, and header drift.

Workbooks drift: a header changes case, loses an accent, gains a trailing space
or a comment column. These reports show, per workbook and sheet, how each header
cell is named and which mapped headers are missing, before a load silently lands
a column under the wrong name or drops it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.operators.naming import matches_key, named_headers, reader_names, sequential_lookup
from sheetlake.sources.lake import Lake
from sheetlake.sources.sheets import (ACTUALS, BUDGET, CONTRACTS, PLANNED, SEQUENTIAL, SUPPLIERS,
                                      SheetSpec)

EXACT_SHEETS = (CONTRACTS, SUPPLIERS)
SEQUENTIAL_SHEETS = (BUDGET, PLANNED, ACTUALS)
DRIFT_SHEETS = EXACT_SHEETS + SEQUENTIAL_SHEETS


def header_names(lake: Lake, specs: tuple[SheetSpec, ...]) -> DataFrame:
    """file_id, sheet_name, position, header, column_name for the header cells of the sheets."""
    return named_headers(lake.table("sheet_headers"), specs)


def header_drift(lake: Lake, specs: tuple[SheetSpec, ...] = DRIFT_SHEETS) -> DataFrame:
    """One row per issue: ``unmapped`` header cells and ``absent`` map keys, per workbook and sheet."""
    headers = lake.table("sheet_headers").where(F.col("sheet_name").isin(*[s.sheet for s in specs]))
    listed = (lake.workbooks.select("file_id", F.explode("sheet_names").alias("sheet_name"))
              .where(F.col("sheet_name").isin(*[s.sheet for s in specs])).distinct())
    cells = reader_names(headers.join(listed, ["file_id", "sheet_name"], "left_semi"))
    matched = None
    for spec in specs:
        test = matches_key(F.col("reader_name"), spec)
        matched = (F.when(F.col("sheet_name") == spec.sheet, test) if matched is None
                   else matched.when(F.col("sheet_name") == spec.sheet, test))
    cells = cells.withColumn("matched", matched)
    unmapped = cells.where(~F.col("matched")).select(
        "file_id", "sheet_name", F.lit("unmapped").alias("issue"), "position",
        F.when(F.col("header") != "", F.col("header")).alias("header"))

    key_rows = []
    for spec in specs:
        for key, _ in spec.header_map:
            match_key = key.lower() if spec.rename == SEQUENTIAL else key
            key_rows.append((spec.sheet, key, match_key))
    keys = lake.spark.createDataFrame(key_rows, "sheet_name string, key string, match_key string")
    seq_sheets = [s.sheet for s in specs if s.rename == SEQUENTIAL]
    found = cells.where("matched").select(
        "file_id", "sheet_name",
        F.when(F.col("sheet_name").isin(*seq_sheets), F.lower("reader_name"))
        .otherwise(F.col("reader_name")).alias("match_key")).distinct()
    expected = listed.join(F.broadcast(keys), "sheet_name")
    absent = expected.join(found, ["file_id", "sheet_name", "match_key"], "left_anti").select(
        "file_id", "sheet_name", F.lit("absent").alias("issue"), F.lit(None).cast("int").alias("position"),
        F.col("key").alias("header"))
    return unmapped.unionByName(absent)


# --- entry points -------------------------------------------------------------------------

def rename_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column name of each header cell of the contracts and suppliers sheets (exact map)."""
    return header_names(Lake(spark, tables_dir), EXACT_SHEETS)


def rename_sequential(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column name of each header cell of the budget, planned and payments sheets (case-insensitive map)."""
    return header_names(Lake(spark, tables_dir), SEQUENTIAL_SHEETS)


def header_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unmapped header cells and absent mapped headers per workbook and finance sheet."""
    return header_drift(Lake(spark, tables_dir))


# --- reference SQL (DuckDB) ---------------------------------------------------------------

def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _reader_names_sql(specs: tuple[SheetSpec, ...], listed_only: bool = False) -> str:
    sheets = ", ".join(_q(s.sheet) for s in specs)
    k = "(row_number() OVER (PARTITION BY h.file_id, h.sheet_name, h.header ORDER BY h.position) - 1)"
    listed = (" AND EXISTS (SELECT 1 FROM workbooks w WHERE w.file_id = h.file_id "
              "AND list_contains(w.sheet_names, h.sheet_name))") if listed_only else ""
    return (f"SELECT h.file_id, h.sheet_name, h.position, h.header, CASE WHEN h.header IS NULL OR h.header = '' "
            f"THEN 'Unnamed: ' || h.position WHEN {k} = 0 THEN h.header ELSE h.header || '.' || {k} END AS rn "
            f"FROM sheet_headers h WHERE h.sheet_name IN ({sheets}){listed}")


def _mapped_sql(spec: SheetSpec) -> str:
    if spec.rename == SEQUENTIAL:
        lookup = sequential_lookup(spec.header_map)
        cases = " ".join(f"WHEN {_q(k)} THEN {_q(v)}" for k, v in lookup.items())
        return f"(CASE lower(rn) {cases} ELSE rn END)"
    cases = " ".join(f"WHEN {_q(k)} THEN {_q(v)}" for k, v in spec.header_map)
    return f"(CASE rn {cases} ELSE rn END)"


def _names_sql(specs: tuple[SheetSpec, ...]) -> str:
    mapped = " ".join(f"WHEN {_q(s.sheet)} THEN {_mapped_sql(s)}" for s in specs)
    return (f"SELECT file_id, sheet_name, position, CASE WHEN header = '' THEN NULL ELSE header END AS header, "
            f"CASE sheet_name {mapped} END AS column_name FROM ({_reader_names_sql(specs)})")


# Column names of the contracts and suppliers header cells.
EXACT_NAMES_SQL = _names_sql(EXACT_SHEETS)
# Column names of the budget, planned and payments header cells.
SEQUENTIAL_NAMES_SQL = _names_sql(SEQUENTIAL_SHEETS)


def _fold(spec: SheetSpec, expr: str) -> str:
    return f"lower({expr})" if spec.rename == SEQUENTIAL else expr


def _drift_sql(spec: SheetSpec) -> str:
    keys = ", ".join(_q(k.lower() if spec.rename == SEQUENTIAL else k) for k, _ in spec.header_map)
    cells = f"(SELECT * FROM ({_reader_names_sql((spec,), listed_only=True)}))"
    listed = (f"(SELECT file_id FROM workbooks WHERE list_contains(sheet_names, {_q(spec.sheet)}))")
    key_rows = " UNION ALL ".join(f"SELECT {_q(k)} AS k, {_q(k.lower() if spec.rename == SEQUENTIAL else k)} AS mk"
                                  for k, _ in spec.header_map)
    return (
        f"SELECT file_id, sheet_name, 'unmapped' AS issue, position, CASE WHEN header = '' THEN NULL ELSE header END "
        f"AS header FROM {cells} c WHERE {_fold(spec, 'rn')} NOT IN ({keys}) UNION ALL "
        f"SELECT l.file_id, {_q(spec.sheet)}, 'absent', CAST(NULL AS INTEGER), k.k FROM {listed} l "
        f"CROSS JOIN ({key_rows}) k WHERE NOT EXISTS (SELECT 1 FROM {cells} c WHERE c.file_id = l.file_id "
        f"AND {_fold(spec, 'c.rn')} = k.mk)"
    )


# Header drift of the five renamed finance sheets.
HEADER_DRIFT_SQL = " UNION ALL ".join(_drift_sql(spec) for spec in DRIFT_SHEETS)
