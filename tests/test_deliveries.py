"""Units delivered again: order and repeats don't matter, dropped rows vanish, nothing written before is touched."""

from __future__ import annotations

import itertools
import os

import pytest

from sheetlake.operators.deliveries import DeliveryStore
from sheetlake.plans.deliveries import budget_store, first_deliveries, later_deliveries
from sheetlake.sources.lake import Lake

DELIVERIES = {10: (1, 10, 100), 11: (1, 11, 300), 12: (1, 12, 200), 20: (2, 20, 150), 21: (2, 21, 150), 30: (3, 30, 50)}
ROWS = [(1, 10, "a"), (1, 10, "b"), (1, 10, "b"), (1, 11, "a2"), (1, 12, "c"), (2, 20, "x"), (3, 30, "y"), (3, 30, None)]
CURRENT = [(1, 11, "a2"), (3, 30, "y"), (3, 30, None)]  # unit 2 was emptied by its delivery 21


def _apply(spark, store, ids):
    deliveries = spark.createDataFrame([DELIVERIES[i] for i in ids], "unit long, delivery long, landed int")
    return store.apply(deliveries, spark.createDataFrame(ROWS, "unit long, delivery long, line string"))


def _rows(store):
    return sorted((tuple(r) for r in store.read().select("unit", "delivery", "line").collect()), key=repr)


@pytest.mark.parametrize("batches", [[[10, 11, 12, 20, 21, 30]], [[11], [10], [21, 12], [20, 30]], [[20], [30, 10], [12, 21], [11]]])
def test_order_of_deliveries_does_not_matter(spark, scratch, batches):
    store = DeliveryStore(spark, f"{scratch}/store", "unit", "delivery", "landed")
    for ids in batches:
        _apply(spark, store, ids)
    assert _rows(store) == CURRENT
    for ids in itertools.chain(batches, [[]]):
        assert _apply(spark, store, ids) is None
    assert _rows(store) == CURRENT == _rows(store.compact_to(f"{scratch}/compacted"))


def test_a_failed_delivery_changes_nothing(spark, scratch):
    store = DeliveryStore(spark, f"{scratch}/store", "unit", "delivery", "landed")
    with pytest.raises(FileNotFoundError):
        store.read()
    _apply(spark, store, [10])
    before = _rows(store)
    failing = spark.range(5000).selectExpr("1L as unit", "11L as delivery", "if(id < 4000, 'new', raise_error('sheet unreadable')) as line")
    with pytest.raises(Exception, match="sheet unreadable"):
        store.apply(spark.createDataFrame([DELIVERIES[11]], "unit long, delivery long, landed int"), failing)
    assert _rows(store) == before
    assert _apply(spark, store, [11]).rows_written == 1
    assert [r[2] for r in _rows(store)] == ["a2"]


def test_corrected_workbooks_in_any_order(spark, tiny, scratch):
    lake = Lake(spark, tiny)
    first, later = first_deliveries(lake), later_deliveries(lake)
    one, two = budget_store(spark, f"{scratch}/one"), budget_store(spark, f"{scratch}/two")
    for store, order in ((one, [first, later]), (two, [later, first, later])):
        for deliveries, rows in order:
            store.apply(deliveries, rows)
    lines = lambda store: sorted((tuple(r) for r in store.read().select("file_id", "row_no", "id_orcamento", "status").collect()), key=repr)
    assert lines(one) == lines(two)
    untouched = lambda rows: rows.join(later[0].select("original_file_id"), "original_file_id", "left_anti").count()
    assert untouched(one.read()) == untouched(first[1])
    assert os.path.isdir(f"{scratch}/one/deliveries")
