"""Reports without reference SQL, checked against plain-Python versions over collected rows."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest

from sheetlake.functions.cells import READER_MISSING_TOKENS
from sheetlake.plans import  headers, scans
from sheetlake.sources.sheets import (ACTUALS, BUDGET, CONTRACTS, PLANNED, REGISTRY, SEQUENTIAL,
                                      SUPPLIERS)

MISSING = set(READER_MISSING_TOKENS) | {""}


def _rows(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet").collect()


def _sheet_rows(spark, folder, spec):
    listed = {r.file_id for r in _rows(spark, folder, "workbooks") if spec.sheet in (r.sheet_names or [])}
    rows = [r for r in _rows(spark, folder, spec.table) if r.file_id in listed]
    last = defaultdict(lambda: -1)
    for r in rows:
        if any(r[c] is not None for c in spec.value_columns):
            last[r.file_id] = max(last[r.file_id], r.row_no)
    return [r for r in rows if r.row_no <= last[r.file_id]]


def _infer(values):
    present = [v for v in values if v is not None and v not in MISSING]
    if not present:
        return "double"
    if all(re.fullmatch(r"-?[0-9]+", v) for v in present) and len(present) == len(values):
        return "bigint"
    if all(re.fullmatch(r"-?[0-9]+(\.[0-9]*)?", v) for v in present):
        return "double"
    if all(re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} 00:00:00", v) for v in present):
        return "timestamp"
    if all(v in ("True", "False") for v in present):
        return "boolean"
    return "string"


@pytest.mark.parametrize("table_set", ["tiny", "odd"])
def test_sheet_scan_inferred(spark, request, table_set):
    folder = request.getfixturevalue(table_set)
    rows = _sheet_rows(spark, folder, ACTUALS)
    got = {r.column_name: (r.position, r.inferred_type, r.non_missing)
           for r in scans.sheet_scan_inferred(spark, folder).collect()}
    for i, c in enumerate(ACTUALS.value_columns):
        values = [r[c] for r in rows]
        assert got[c] == (i, _infer(values), sum(1 for v in values if v is not None and v not in MISSING))


@pytest.mark.parametrize("table_set", ["tiny", "odd"])
def test_column_type_inference_report(spark, request, table_set):
    folder = request.getfixturevalue(table_set)
    got = {(r.sheet_name, r.column_name): (r.inferred_type, r.workbooks, r.disagreeing)
           for r in scans.column_type_inference_report(spark, folder).collect()}
    for spec in (BUDGET, PLANNED, ACTUALS, REGISTRY):
        rows = _sheet_rows(spark, folder, spec)
        files = sorted({r.file_id for r in rows})
        for c in spec.value_columns:
            overall = _infer([r[c] for r in rows])
            disagree = sum(1 for f in files if _infer([r[c] for r in rows if r.file_id == f]) != overall)
            assert got[(spec.sheet, c)] == (overall, len(files), disagree)


def _reader_names(cells):
    seen, out = Counter(), []
    for h in cells:
        if h is None or h == "":
            out.append(None)
        else:
            out.append(h if seen[h] == 0 else f"{h}.{seen[h]}")
            seen[h] += 1
    return [n if n is not None else f"Unnamed: {i}" for i, n in enumerate(out)]


def _rename(names, spec):
    if spec.rename == SEQUENTIAL:
        for key, value in spec.header_map:
            names = [value if n.lower() == key.lower() else n for n in names]
        return names
    mapping = dict(spec.header_map)
    return [mapping.get(n, n) for n in names]


@pytest.mark.parametrize("table_set", ["tiny", "odd"])
def test_renames_follow_the_reader_and_the_map(spark, request, table_set):
    folder = request.getfixturevalue(table_set)
    got = {(r.file_id, r.sheet_name, r.position): r.column_name
           for r in headers.rename_exact(spark, folder).union(headers.rename_sequential(spark, folder)).collect()}
    cells = defaultdict(dict)
    for r in _rows(spark, folder, "sheet_headers"):
        cells[(r.file_id, r.sheet_name)][r.position] = r.header
    expected = {}
    for spec in (CONTRACTS, SUPPLIERS, BUDGET, PLANNED, ACTUALS):
        for (fid, sheet), by_pos in cells.items():
            if sheet != spec.sheet:
                continue
            positions = sorted(by_pos)
            names = _rename(_reader_names([by_pos[p] for p in positions]), spec)
            expected.update({(fid, sheet, p): n for p, n in zip(positions, names)})
    assert got == expected


@pytest.mark.parametrize("table_set", ["tiny", "odd"])
def test_header_drift(spark, request, table_set):
    folder = request.getfixturevalue(table_set)
    got = Counter(tuple(r) for r in headers.header_drift_report(spark, folder).collect())
    listed = {(w.file_id, s) for w in _rows(spark, folder, "workbooks") for s in (w.sheet_names or [])}
    cells = defaultdict(dict)
    for r in _rows(spark, folder, "sheet_headers"):
        cells[(r.file_id, r.sheet_name)][r.position] = r.header
    expected = Counter()
    for spec in (CONTRACTS, SUPPLIERS, BUDGET, PLANNED, ACTUALS):
        fold = (lambda s: s.lower()) if spec.rename == SEQUENTIAL else (lambda s: s)
        keys = [k for k, _ in spec.header_map]
        for fid, sheet in sorted(listed):
            if sheet != spec.sheet:
                continue
            by_pos = cells.get((fid, sheet), {})
            positions = sorted(by_pos)
            names = _reader_names([by_pos[p] for p in positions])
            matched = set()
            for p, n in zip(positions, names):
                if fold(n) in {fold(k) for k in keys}:
                    matched.add(fold(n))
                else:
                    raw = by_pos[p]
                    expected[(fid, sheet, "unmapped", p, raw if raw != "" else None)] += 1
            for k in keys:
                if fold(k) not in matched:
                    expected[(fid, sheet, "absent", None, k)] += 1
    assert got == expected
