"""The kept history of column types: any order of workbooks, each read once, same types as one full scan."""

from __future__ import annotations

import pytest

from sheetlake.plans.scans import inference_report
from sheetlake.plans.type_history import TypeHistory
from sheetlake.sources.lake import Lake


@pytest.mark.parametrize("table_set", ["tiny", "odd"])
def test_history_does_not_depend_on_the_order_of_runs(spark, request, scratch, table_set):
    lake = Lake(spark, request.getfixturevalue(table_set))
    only = lambda condition: lake.with_tables(workbooks=lake.workbooks.where(condition))
    histories = []
    for name, runs in {"once": ["true"], "parts": ["file_id % 3 = 1", "file_id % 3 <> 2", "true", "true"]}.items():
        history = TypeHistory(spark, f"{scratch}/{name}")
        for condition in runs:
            history.add(only(condition))
        histories.append({tuple(r) for r in history.read().collect()})
        assert history.kinds.record().count() == lake.workbooks.count()
    assert histories[0] == histories[1]
    last = {}
    for sheet, column, file_id, landed_at, kind, _ in histories[0]:
        last[sheet, column] = max(last.get((sheet, column), (landed_at, file_id, kind)), (landed_at, file_id, kind))
    report = {(r.sheet_name, r.column_name): r.inferred_type for r in inference_report(lake).where("workbooks > 0").collect()}
    assert {k: v[2] for k, v in last.items()} == report
