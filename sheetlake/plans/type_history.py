"""Column types over time: which workbook made a column read as numbers, dates or text.

The type of a column follows from the kinds of cells seen so far, and each workbook
only adds kinds. So what a workbook adds, a few bits per column, is kept, and a new
workbook costs one read of its own rows. A column's type can change as often as
there are kinds: the history needs the first workbook of each kind and no more.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetlake.functions import sqltext as Q
from sheetlake.operators.deliveries import DeliveryStore
from sheetlake.operators.inference import class_masks, type_of_mask
from sheetlake.plans.scans import INFERRED_SHEETS, class_sql, type_sql
from sheetlake.session import work_dir
from sheetlake.sources.lake import Lake
from sheetlake.sources.sheets import SheetSpec

KINDS = 6


class TypeHistory:
    """The kinds of cells that each workbook adds to each column, kept between runs."""

    def __init__(self, spark: SparkSession, path: str, specs: tuple[SheetSpec, ...] = INFERRED_SHEETS):
        self.spark, self.specs = spark, specs
        self.kinds = DeliveryStore(spark, path, unit="file_id", delivery="file_id", order="landed_at")

    def add(self, lake: Lake) -> None:
        """Read the workbooks that no earlier run has read, and keep what they add."""
        known = self.kinds.record()
        new = lake.workbooks.select("file_id", "landed_at")
        if known is not None:
            new = new.join(known, "file_id", "left_anti")
        low, high = new.agg(F.min("file_id"), F.max("file_id")).first()
        if low is None:
            return
        own = lambda rows: rows.where(F.col("file_id").between(low, high)).join(F.broadcast(new.select("file_id")), "file_id", "left_semi")
        part = lake.with_tables(**{spec.table: own(lake.table(spec.table)) for spec in self.specs})
        masks = [class_masks(part.sheet_rows(spec), spec.value_columns, by=("file_id",)).select(
            "file_id", F.lit(spec.sheet).alias("sheet_name"), F.get(F.array(*map(F.lit, spec.value_columns)), "col_index").alias("column_name"), "mask")
            for spec in self.specs]
        self.kinds.apply(new, reduce(DataFrame.unionByName, masks).join(new, "file_id"))

    def read(self) -> DataFrame:
        """One row per column and workbook after which its type is another: that type and the one before."""
        column = ["sheet_name", "column_name"]
        kinds = self.kinds.read().withColumn("kind", F.explode(F.array(*[F.lit(1 << k) for k in range(KINDS)]))).where("mask & kind <> 0")
        first = kinds.groupBy(*column, "kind").agg(F.min(F.struct("landed_at", "file_id")).alias("at"))
        steps = first.groupBy(*column, "at").agg(F.bit_or("kind").alias("kinds"))
        order = Window.partitionBy(*column).orderBy("at")
        typed = steps.withColumn("inferred_type", type_of_mask(F.bit_or("kinds").over(order.rowsBetween(Window.unboundedPreceding, 0))))
        changes = typed.withColumn("previous_type", F.lag("inferred_type").over(order)).where("not (inferred_type <=> previous_type)")
        return changes.select(*column, "at.file_id", "at.landed_at", "inferred_type", "previous_type")


# --- entry points -------------------------------------------------------------------------

def column_type_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add every workbook to the kept history of column types and return it."""
    history = TypeHistory(spark, f"{work_dir(spark, 'stores')}/column_types")
    history.add(Lake(spark, tables_dir))
    return history.read()


# --- reference SQL (DuckDB) ---------------------------------------------------------------

def _history_sql(spec: SheetSpec, column: str) -> str:
    return (f"SELECT '{spec.sheet}' AS sheet_name, '{column}' AS column_name, file_id, landed_at, {type_sql('seen')} AS inferred_type FROM ("
            "SELECT file_id, landed_at, bit_or(mask) OVER (ORDER BY landed_at, file_id ROWS UNBOUNDED PRECEDING) AS seen FROM ("
            f"SELECT w.file_id, w.landed_at, bit_or({class_sql('s.' + column)}) AS mask FROM {Q.sheet_rows(spec.table, spec.sheet, spec.value_columns)} s "
            "JOIN workbooks w ON w.file_id = s.file_id GROUP BY 1, 2))")


# The type after each workbook, where it differs from the one before.
COLUMN_TYPE_HISTORY_SQL = (
    "SELECT * FROM (SELECT *, lag(inferred_type) OVER (PARTITION BY sheet_name, column_name ORDER BY landed_at, file_id) AS previous_type FROM ("
    + " UNION ALL ".join(_history_sql(spec, c) for spec in INFERRED_SHEETS for c in spec.value_columns)
    + ")) WHERE inferred_type IS DISTINCT FROM previous_type"
)
