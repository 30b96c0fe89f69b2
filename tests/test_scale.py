"""Work that must not grow faster than the tables: wide rows stay in place, and a backlog is read once."""

from __future__ import annotations

import pytest
from sheetlake.plans.scans import inference_report
from sheetlake.plans.type_history import TypeHistory
from sheetlake.sources.lake import Lake
from sheetlake.sources.sheets import ACTUALS


@pytest.fixture()
def no_small_tables(spark):
    """A session that takes no table for small by its size, as with large tables."""
    names = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {name: spark.conf.get(name) for name in names}
    for name in names:
        spark.conf.set(name, "-1")
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def sorted_by_workbook(df) -> int:
    """Joins that shuffle and sort rows by their workbook."""
    return df._jdf.queryExecution().executedPlan().toString().count("SortMergeJoin [file_id")


def test_sheet_rows_are_not_shuffled(spark, tiny, no_small_tables):
    assert sorted_by_workbook(Lake(spark, tiny).sheet_rows(ACTUALS)) == 0


@pytest.mark.parametrize("report", [ inference_report])
def test_column_reports_do_not_shuffle_rows(spark, tiny, no_small_tables, report):
    assert sorted_by_workbook(report(Lake(spark, tiny))) == 0


def test_type_history_does_not_shuffle_rows(spark, tiny, scratch, monkeypatch, no_small_tables):
    history, added = TypeHistory(spark, f"{scratch}/types"), []
    monkeypatch.setattr(history.kinds, "apply", lambda new, rows: added.append(rows.drop("landed_at")))
    history.add(Lake(spark, tiny))
    assert added[0]._jdf.queryExecution().executedPlan().toString().count("SortMergeJoin [file_id") <= 1  # with the landing times
