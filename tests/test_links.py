"""Restored references and real folders, worked out by hand on rows and files made up for the test."""

from __future__ import annotations

import os

import pytest

from sheetlake.operators.folders import reconcile_folder
from sheetlake.plans.links import restored_budget_lines, supplier_references
from sheetlake.sources.lake import Lake
from sheetlake.sources.sheets import ACTUALS, BUDGET, CONTRACTS, PLANNED


def _lake(spark, **rows) -> Lake:
    specs = (BUDGET, PLANNED, CONTRACTS, ACTUALS)
    tables = {spec.table: spark.createDataFrame([(1, i + 2, *[cells.get(c) for c in spec.value_columns]) for i, cells in enumerate(rows.get(spec.table, []))],
                                                "file_id long, row_no int, " + ", ".join(f"{c} string" for c in spec.value_columns)) for spec in specs}
    return Lake.from_frames(spark, workbooks=spark.createDataFrame([(1, [s.sheet for s in specs])], "file_id long, sheet_names array<string>"), **tables)


def test_budget_lines_come_from_the_first_citation_with_one_answer(spark):
    planned = [{"id_item_planejado": "P1", "id_orcamento": "1.0", "po": "O1"}, {"id_item_planejado": "P1", "id_orcamento": "99", "po": "O2"},
               {"id_item_planejado": "P2", "id_orcamento": "1", "po": "O3"}, {"id_item_planejado": "P2", "id_orcamento": "2", "po": "O3"}]
    contracts = [{"id_contrato_elaw": "C", "id_item_contrato": "5", "id_orcamento": "2"}]
    payments = [{"id_orcamento": "1"}, {"id_item_planejado": " P1", "id_orcamento": "99"}, {"id_item_planejado": "P2", "id_contrato": "C", "id_item_contrato": "5.0"},
                {"po": "O1", "id_item_planejado": "nan"}, {"po": "O3", "valor_pago": "2,5"}]
    lake = _lake(spark, budget_rows=[{"id_orcamento": "1"}, {"id_orcamento": "2"}], planned_rows=planned, contract_rows=contracts, payment_rows=payments)
    got = {r.row_no: (r.cited_id, r.id_orcamento, r.source) for r in restored_budget_lines(lake).collect()}
    assert got == {3: (99, 1, "planned_item"), 4: (None, 2, "contract_item"), 5: (None, 1, "order"), 6: (None, None, None)}


def test_a_supplier_is_known_by_tax_id_then_number_then_name(spark):
    suppliers = spark.createDataFrame([("01", "ALFA", 1), ("02", "BETA", 2), ("03", "BETA", 3), ("04", "GAMA", 3)], "tax_id string, name string, id_fornecedor long")
    lake = _lake(spark, planned_rows=[{"id_fornecedor": "2.0", "fornecedor": "alfa"}, {"id_fornecedor": "3", "fornecedor": " Gama"}, {"id_fornecedor": "3", "fornecedor": "beta"}],
                 payment_rows=[{"id_ref_fornecedor": "77", "fornecedor": "alfa"}, {"id_ref_fornecedor": "nan", "fornecedor": "al fa"}])
    got = {(r.sheet_name, r.row_no): (r.basis, r.tax_id and r.tax_id[-2:], r.supplier_name) for r in supplier_references(lake, suppliers).collect()}
    assert got == {("fPLanejado", 2): ("supplier_id", "02", "BETA"), ("fPLanejado", 3): ("name", "04", "GAMA"), ("fPLanejado", 4): ("none", None, None),
                   ("fRealizado", 2): ("tax_id", "77", None), ("fRealizado", 3): ("none", None, None)}


def test_real_folders(spark, scratch):
    for name in ("2024-01/1.xlsx", "2024-01/3.xlsx", "2024-02/9.xlsx"):
        os.makedirs(os.path.dirname(f"{scratch}/{name}"), exist_ok=True)
        open(f"{scratch}/{name}", "w").close()
    os.makedirs(f"{scratch}/2024-03")
    expected = spark.createDataFrame([("2024-01", 1), ("2024-01", 2), ("2024-03", 4), ("2030-01", 5)], "folder string, file_id long")
    got = {r.folder: (r.files, r.clean, r.missing, r.unlisted) for r in reconcile_folder(spark, scratch, expected).collect()}
    assert got == {"2024-01": (2, False, [2], [3]), "2024-02": (1, False, [], [9]), "2024-03": (0, True, [4], [])}
    with pytest.raises(Exception, match="does not exist"):
        reconcile_folder(spark, f"{scratch}/missing", expected)
    os.makedirs(f"{scratch}/2024-03/none")
    assert reconcile_folder(spark, f"{scratch}/2024-03", expected).collect()[0].clean
