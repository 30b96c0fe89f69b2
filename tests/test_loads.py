"""Load guards, full replacement and failure paths of the sinks, on tables built here."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from sheetlake.operators.sinks import  write_dataset
from sheetlake.operators.tables import SchemaWidthError, bind_schema
from sheetlake.plans.ingest import ingest, ingest_all
from sheetlake.plans.scans import PO_SCHEMA
from sheetlake.sources.lake import Lake
from sheetlake.sources.sheets import CONTRACTS, FINANCE_SHEETS, PURCHASE_ORDERS, SUPPLIERS

FIN = "landing/financeiro/2024/01/"


def _workbooks(spark, rows):
    return spark.createDataFrame(
        [(fid, FIN + name, name, "Matriz", 1, None, None, sheets) for fid, name, sheets in rows],
        "file_id bigint, path string, file_name string, business_unit string, size_bytes bigint, "
        "modified_at timestamp_ntz, landed_at timestamp_ntz, sheet_names array<string>")


def _sheet(spark, spec, rows):
    cols = ", ".join(f"{c} string" for c in spec.value_columns)
    return spark.createDataFrame(rows, f"file_id bigint, row_no int, {cols}")


def _supplier_lake(spark, rows, sheets=("Fornecedores",)):
    wb = _workbooks(spark, [(1, "a.xlsx", list(sheets)), (2, "b.xlsx", list(sheets))])
    return Lake.from_frames(spark, workbooks=wb, supplier_rows=_sheet(spark, SUPPLIERS, rows))


def test_blank_rows_trailing_dropped_inner_kept(spark, scratch):
    blank = (None,) * 6
    rows = [(1, 2, "10", "Alfa", "1", None, "X", "SP"), (1, 3, *blank), (1, 4, "11", "Beta", "2", None, "Y", "RJ"),
            (1, 5, *blank), (1, 6, *blank), (2, 2, "10", "Alfa", "1", None, "X", "SP"), (2, 3, *blank)]
    result = ingest(_supplier_lake(spark, rows), SUPPLIERS, scratch)
    landed = spark.read.parquet(result.path)
    assert result.rows_written == landed.count() == 4
    assert landed.where(F.col("id_fornecedor") == "nan").count() == 1


def test_rerun_gives_same_dataset_and_siblings_untouched(spark, scratch):
    rows = [(1, 2, "10", "Alfa", "1", None, "X", "SP"), (2, 2, "10", "Alfa", "1", None, "X", "SP")]
    lake = _supplier_lake(spark, rows)
    sibling = write_dataset(spark.createDataFrame([("x",)], "a string"), scratch, "PO")
    before = sorted(os.listdir(sibling.target))
    one = sorted(map(tuple, spark.read.parquet(ingest(lake, SUPPLIERS, scratch).path).collect()))
    two = sorted(map(tuple, spark.read.parquet(ingest(lake, SUPPLIERS, scratch).path).collect()))
    assert one == two and len(one) == 2
    assert sorted(os.listdir(sibling.target)) == before


def test_purchase_orders_empty_writes_four_string_columns(spark, scratch):
    wb = _workbooks(spark, [(1, "a.xlsx", ["PO"])])
    headers = spark.createDataFrame([(1, "PO", i, h) for i, h in enumerate(["PO", "RC", "FOLHA DE SERVIÇO", "VALOR PO"])],
                                    "file_id bigint, sheet_name string, position int, header string")
    lake = Lake.from_frames(spark, workbooks=wb, sheet_headers=headers,
                            po_rows=_sheet(spark, PURCHASE_ORDERS, [(1, 2, None, None, None, None)]))
    result = ingest(lake, PURCHASE_ORDERS, scratch)
    landed = spark.read.parquet(result.path)
    assert landed.count() == 0
    assert [(f.name, f.dataType.simpleString()) for f in landed.schema.fields] == [
        ("po", "string"), ("rc", "string"), ("FOLHA_DE_SERVICO", "string"), ("VALOR_PO", "string")]


def test_purchase_orders_of_other_width_are_rejected(spark, scratch):
    wb = _workbooks(spark, [(1, "a.xlsx", ["PO"]), (2, "b.xlsx", ["PO"])])
    headers = spark.createDataFrame(
        [(1, "PO", i, h) for i, h in enumerate(["RC", "PO", "X", "Y"])]
        + [(2, "PO", i, h) for i, h in enumerate(["PO", "RC", "FS", "VALOR", "Comentário"])],
        "file_id bigint, sheet_name string, position int, header string")
    rows = [(1, 2, "PO-1", "RC-1", None, "1.234,50"), (2, 2, "PO-2", "RC-2", "FS-2", "10")]
    lake = Lake.from_frames(spark, workbooks=wb, sheet_headers=headers,
                            po_rows=_sheet(spark, PURCHASE_ORDERS, rows))
    result = ingest(lake, PURCHASE_ORDERS, scratch)
    assert [tuple(r) for r in spark.read.parquet(result.path).collect()] == [("PO-1", "RC-1", "nan", "1.234,50")]
    assert [tuple(r) for r in result.rejected.collect()] == [(2, 5)]


def test_bind_schema_rejects_other_widths(spark):
    df = spark.createDataFrame([("a", "b", "c")], "x string, y string, z string")
    with pytest.raises(SchemaWidthError):
        bind_schema(df, PO_SCHEMA)


def test_ingest_all_isolates_a_failing_dataset(spark, scratch):
    wb = _workbooks(spark, [(1, "a.xlsx", [s.sheet for s in FINANCE_SHEETS])])
    empty = {spec.table: _sheet(spark, spec, []) for spec in FINANCE_SHEETS}
    empty["supplier_rows"] = _sheet(spark, SUPPLIERS, [(1, 2, "10", "Alfa", "1", None, "X", "SP")])
    headers = spark.createDataFrame([], "file_id bigint, sheet_name string, position int, header string")
    lake = Lake.from_frames(spark, workbooks=wb, sheet_headers=headers, **empty)
    results = {r.dataset: r for r in ingest_all(lake, scratch)}
    assert results["Fornecedores"].status == "written" and results["Fornecedores"].rows_written == 1
    assert results["dContratos"].status == "failed" and results["dContratos"].rows_written is None
    assert results["PO"].status == "written" and results["PO"].rows_written == 0


def test_clean_purchase_orders_get_their_mapped_names(spark, scratch):
    wb = _workbooks(spark, [(1, "a.xlsx", ["PO"])])
    headers = spark.createDataFrame([(1, "PO", i, h) for i, h in enumerate(["PO", "RC", "FOLHA DE SERVIÇO", "VALOR PO"])],
                                    "file_id bigint, sheet_name string, position int, header string")
    lake = Lake.from_frames(spark, workbooks=wb, sheet_headers=headers,
                            po_rows=_sheet(spark, PURCHASE_ORDERS, [(1, 2, "PO-1", "NA", None, "10")]))
    landed = spark.read.parquet(ingest(lake, PURCHASE_ORDERS, scratch, clean=True).path)
    assert landed.columns == ["po", "rc", "folha_servico", "valor_po"]
    assert [tuple(r) for r in landed.collect()] == [("PO-1", None, None, "10")]


def test_landing_does_not_depend_on_how_rows_are_split(spark, scratch, odd):
    from sheetlake.sources.sheets import ACTUALS
    base = Lake(spark, odd)
    one = ingest(base, ACTUALS, os.path.join(scratch, "one"))
    spread_lake = base.with_tables(payment_rows=base.table("payment_rows").repartition(7))
    two = ingest(spread_lake, ACTUALS, os.path.join(scratch, "two"))
    left = sorted(map(tuple, spark.read.parquet(one.path).collect()), key=repr)
    right = sorted(map(tuple, spark.read.parquet(two.path).collect()), key=repr)
    assert left == right and one.rows_written == two.rows_written


def test_landing_writes_reports_on_workbooks(spark, scratch):
    wb = _workbooks(spark, [(1, "a.xlsx", ["PO"]), (2, "b.xlsx", ["PO"]), (3, "c.xlsx", ["PO "])])
    headers = spark.createDataFrame([(f, "PO", i, "x") for f, width in ((1, 4), (2, 5)) for i in range(width)],
                                    "file_id bigint, sheet_name string, position int, header string")
    lake = Lake.from_frames(spark, workbooks=wb, sheet_headers=headers,
                            po_rows=_sheet(spark, PURCHASE_ORDERS, [(1, 2, "PO-1", None, None, "10")]))
    ingest(lake, PURCHASE_ORDERS, scratch)
    reports = f"{scratch}/reports/{PURCHASE_ORDERS.dataset}"
    assert [r.file_id for r in spark.read.parquet(f"{reports}_lacking_sheet").collect()] == [3]
    assert [tuple(r) for r in spark.read.parquet(f"{reports}_rejected").collect()] == [(2, 5)]
