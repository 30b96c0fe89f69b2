"""Access to the decoded workbook tables, and selection of sheet rows.

The landing folder is described by a set of Parquet tables:

* ``workbooks``: one row per landed file (id, path, times, sheet names);
* ``sheet_headers``: one row per header cell of each sheet of each workbook;
* one table per sheet kind (``contract_rows``, ``payment_rows``...) holding every
  decoded sheet row as text, placed by ``file_id`` and ``row_no``.

*Sheet rows* of a sheet are the rows of its table whose workbook lists that exact
sheet name, minus trailing blank rows (all value columns null, with no data row
after them in that file). Inner blank rows and repeated rows stay.

Per-file side tables hold a few bytes per workbook and are broadcast, so the wide
sheet rows are never shuffled to meet them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.functions.cells import any_not_null
from sheetlake.sources.sheets import SheetSpec

TABLES = ("workbooks", "sheet_headers", "supplier_rows", "budget_rows", "planned_rows",
          "po_rows", "contract_rows", "payment_rows", "registry_rows")


class Lake:
    """The decoded tables of one landing folder."""

    def __init__(self, spark: SparkSession, base: str, tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.base = base.rstrip("/") if base else base
        self._tables: dict[str, DataFrame] = dict(tables or {})

    @classmethod
    def from_frames(cls, spark: SparkSession, **tables: DataFrame) -> "Lake":
        """A lake over DataFrames built elsewhere (tests, streaming micro-batches)."""
        return cls(spark, "", tables=tables)

    def with_tables(self, **tables: DataFrame) -> "Lake":
        return Lake(self.spark, self.base, self._tables | tables)

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self.spark.read.parquet(f"{self.base}/{name}.parquet")
        return self._tables[name]

    def raw(self, name: str) -> DataFrame:
        return self.table(name)

    @property
    def workbooks(self) -> DataFrame:
        return self.table("workbooks")

    def files_listing(self, sheet: str) -> DataFrame:
        """file_id of workbooks whose sheet_names hold the exact sheet name."""
        return self.workbooks.where(F.array_contains("sheet_names", sheet)).select("file_id")

    def last_data_rows(self, spec: SheetSpec, listed_only: bool = True, masks: DataFrame | None = None) -> DataFrame:
        """The last data row of each workbook that has any in the spec's sheet.

        Jobs that have the sheet's ``sheet_masks`` pass them, and the sheet is not read again.
        """
        last = (self.data_rows(spec, listed_only=False).groupBy("file_id")
                .agg(F.max("row_no").alias("_last_data_row"))) if masks is None \
            else masks.where("col_index = 0").select("file_id", "_last_data_row")
        return last.join(F.broadcast(self.files_listing(spec.sheet)), "file_id", "left_semi") if listed_only else last

    def sheet_rows(self, spec: SheetSpec, listed_only: bool = True, last: DataFrame | None = None) -> DataFrame:
        """Sheet rows of the spec's sheet: file_id, row_no and the value columns.

        Rows of workbooks that do not list the exact sheet name are left out
        (unless ``listed_only`` is false) and trailing blank rows are dropped.
        Jobs that read a sheet more than once pass its ``last_data_rows``.
        """
        last = self.last_data_rows(spec, listed_only) if last is None else last
        return (self.table(spec.table).join(F.broadcast(last), "file_id")
                .where(F.col("row_no") <= F.col("_last_data_row"))
                .drop("_last_data_row"))

    def data_rows(self, spec: SheetSpec, listed_only: bool = True) -> DataFrame:
        """Sheet rows that are not blank rows (some value column holds a value)."""
        rows = self.table(spec.table)
        data = rows.where(any_not_null(spec.value_columns))
        if listed_only:
            data = data.join(F.broadcast(self.files_listing(spec.sheet)), "file_id", "left_semi")
        return data
