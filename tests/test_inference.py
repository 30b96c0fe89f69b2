"""Type inference and the three renderings of inferred columns, on rows built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from sheetlake.operators.inference import (infer_types, render_cast, render_sentinels, render_text_nan, sheet_masks,
                                           render_text_null)
from sheetlake.sources.lake import Lake
from sheetlake.sources.sheets import BUDGET

ROWS = [
    # whole, fraction-or-missing, dates, booleans, text, all missing, ids padded
    ("100", "100", "2025-01-01 00:00:00", "True", "a", None, "00123"),
    ("7", None, "2025-02-01 00:00:00", "False", "NaT", "NA", "00045"),
    ("-3", "12345678.9", None, "True", " b ", "", "9"),
]
COLS = ["whole", "fraction", "dates", "flags", "text", "empty", "ids"]


def test_types(spark):
    df = spark.createDataFrame(ROWS, ", ".join(f"{c} string" for c in COLS))
    assert infer_types(df, COLS) == {
        "whole": "bigint", "fraction": "double", "dates": "timestamp", "flags": "boolean",
        "text": "string", "empty": "double", "ids": "bigint"}


def test_inference_ignores_row_order(spark):
    df = spark.createDataFrame(list(reversed(ROWS)), ", ".join(f"{c} string" for c in COLS)).repartition(3)
    assert infer_types(df, COLS)["fraction"] == "double"


def _render(spark, fn):
    df = spark.createDataFrame(ROWS, ", ".join(f"{c} string" for c in COLS))
    types = infer_types(df, COLS)
    return [tuple(r) for r in df.select(*[fn(F.col(c), types[c]).alias(c) for c in COLS]).collect()]


def test_sentinel_rendering(spark):
    assert _render(spark, render_sentinels) == [
        ("100", "100.0", "2025-01-01", "True", "a", "nan", "123"),
        ("7", "nan", "2025-02-01", "False", "NaT", "nan", "45"),
        ("-3", "12345678.9", "NaT", "True", " b ", "nan", "9"),
    ]


def test_cast_rendering(spark):
    assert _render(spark, render_cast) == [
        ("100", "100.0", "2025-01-01 00:00:00", "true", "a", None, "123"),
        ("7", None, "2025-02-01 00:00:00", "false", "NaT", None, "45"),
        ("-3", "1.23456789E7", None, "true", " b ", None, "9"),
    ]


def test_text_renderings(spark):
    df = spark.createDataFrame([("NA",), ("null",), ("x",), (None,), ("na",)], "v string")
    assert [r[0] for r in df.select(render_text_nan(F.col("v"))).collect()] == ["nan", "nan", "x", "nan", "na"]
    assert [r[0] for r in df.select(render_text_null(F.col("v"))).collect()] == [None, None, "x", None, "na"]


def test_one_read_of_a_sheet_gives_its_last_rows_and_types(spark):
    """Rows made up for the test: blank ones before and after data, repeated row numbers, none, and no workbook."""
    cells = [(1, 1, "1", "a"), (1, 2, "2", None), (1, 3, None, None), (2, 1, "3", "b"), (2, None, "x", "x"), (3, None, "x", "c"), (4, 1, None, None), (None, 1, "x", "x")]
    blank = [(5, 1, None, None), (5, 2, "4", "d")]
    repeated = [(6, 1, "4", "d"), (6, 1, None, None)]
    books = spark.createDataFrame([(i, [BUDGET.sheet]) for i in range(1, 7)], "file_id long, sheet_names array<string>")
    for rows in (cells, cells + blank, cells + repeated):
        names = ", ".join(f"{c} string" for c in BUDGET.value_columns)
        table = spark.createDataFrame([r + (None,) * (len(BUDGET.value_columns) - 2) for r in rows], f"file_id long, row_no int, {names}")
        lake, masks = Lake.from_frames(spark, workbooks=books, budget_rows=table), sheet_masks(table, BUDGET.value_columns)
        assert sorted(lake.last_data_rows(BUDGET, masks=masks).collect()) == sorted(lake.last_data_rows(BUDGET).collect())
        listed = masks.where("file_id is not null")
        types = infer_types(table, BUDGET.value_columns, listed)
        assert types == infer_types(lake.sheet_rows(BUDGET), BUDGET.value_columns)
        assert types["id_orcamento"] == ("bigint" if rows is cells else "double")
