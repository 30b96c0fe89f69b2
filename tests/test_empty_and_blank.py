"""What sheets without rows, blank cells and odd headers give, on tables made up for the test."""

from __future__ import annotations
from sheetlake.plans.scans import window_rows
from sheetlake.sources.lake import Lake
from sheetlake.sources.sheets import ALL_SHEETS, PURCHASE_ORDERS


def _lake(spark, headers=(), **rows) -> Lake:
    """Two workbooks that list every sheet, with the given rows of (file_id, row_no, cells by name)."""
    books = spark.createDataFrame([(i, f"landing/x/{i}.xlsx", [s.sheet for s in ALL_SHEETS], "2024-01-01") for i in (1, 2)],
                                  "file_id long, path string, sheet_names array<string>, landed string").selectExpr("*", "cast(landed as timestamp_ntz) landed_at")
    tables = {}
    for spec in ALL_SHEETS:
        own = [(f, r, *[cells.get(c) for c in spec.value_columns]) for f, r, cells in rows.get(spec.table, [])]
        tables[spec.table] = spark.createDataFrame(own, "file_id long, row_no int, " + ", ".join(f"{c} string" for c in spec.value_columns))
    return Lake.from_frames(spark, workbooks=books, sheet_headers=spark.createDataFrame(
        [(f, "PO", i, "x") for f, width in headers for i in range(width)], "file_id long, sheet_name string, position int, header string"), **tables)


def test_orders_of_another_width_are_left_out(spark):
    lake = _lake(spark, headers=[(1, 4), (2, 5)], po_rows=[(1, 2, {"po": "A", "rc": "nan"}), (2, 2, {"po": "B"}), (1, 3, {})])
    got = window_rows(lake, "2024-01-01", "2024-01-02")
    assert [tuple(r) for r in got.collect()] == [("A", None, None, None)] and got.columns == list(PURCHASE_ORDERS.declared_columns)
    assert window_rows(lake, "2099-01-01", "2099-01-02").schema == got.schema
