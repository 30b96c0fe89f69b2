"""Prepaid amounts and unpaid months of contract items, worked out by hand, and the reporting model's tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sheetlake.plans.model import write_model
from sheetlake.plans.schedules import payment_gaps, prepaid_recognition
from sheetlake.sources.lake import Lake
from sheetlake.sources.sheets import ACTUALS, CONTRACTS


def _lake(spark, contracts, payments) -> Lake:
    books = spark.createDataFrame([(i, [CONTRACTS.sheet, ACTUALS.sheet], f"2024-01-0{i}") for i in (1, 2)],
                                  "file_id long, sheet_names array<string>, landed string").selectExpr("*", "cast(landed as timestamp_ntz) landed_at")
    table = lambda spec, rows: spark.createDataFrame([(f, i + 2, *[cells.get(c) for c in spec.value_columns]) for i, (f, cells) in enumerate(rows)],
                                                     "file_id long, row_no int, " + ", ".join(f"{c} string" for c in spec.value_columns))
    return Lake.from_frames(spark, workbooks=books, contract_rows=table(CONTRACTS, contracts), payment_rows=table(ACTUALS, payments))


def _item(name, start, end):
    return {"id_contrato_elaw": name, "id_item_contrato": "1.0", "data_inicio_item": start, "data_fim_item": end}


def _payment(contract, month, amount, account="7", prepaid="TRUE "):
    return {"id_contrato": contract, "id_item_contrato": "1", "data_competencia": month, "valor_pago": amount, "id_conta": account, "e_despesa_antecipada": prepaid}


CONTRACT_ROWS = [(1, _item("A", "2023-01-01", "2023-01-31")), (2, _item("A", "2024-01-15", "2024-06-30")), (1, _item("B", "2024-01-01", "2024-03-01")),
                 (1, _item("C", "2024-01-01", "2024-01-31")), (1, _item("D", "2024-05-01", "2024-01-01")), (1, _item("E", "2024-01-01", "9999-12-31"))]


def test_gaps_between_paid_months(spark):
    paid = [("A", "2024-02-01"), ("A", "2024-05-10"), ("A", "2024-05-11"), ("A", "2030-01-01"), ("C", "2024-01-01"), ("E", "2024-02-01")]
    lake = _lake(spark, CONTRACT_ROWS, [(1, _payment(c, m, "1")) for c, m in paid] + [(1, _payment("B", "2024-02-01", "n/a"))])
    got = [(r[0], str(r[2])[:7], str(r[3])[:7], r[4], r[5]) for r in payment_gaps(lake).orderBy("id_contrato", "gap_start").collect()]
    assert got == [("A", "2024-01", "2024-01", 1, True), ("A", "2024-03", "2024-04", 2, True), ("A", "2024-06", "2024-06", 1, False),
                   ("B", "2024-01", "2024-03", 3, False), ("E", "2024-01", "2024-01", 1, True), ("E", "2024-03", "9999-12", 95710, False)]


def test_prepaid_amounts_are_spread_to_the_cent(spark):
    lake = _lake(spark, CONTRACT_ROWS, [
        (1, _payment("A", "2024-04-01", "100.00")), (1, _payment("A", "2024-06-01", "-0.05")), (1, _payment("none", "2024-09-01", "7")),
        (1, _payment("A", "2024-04-01", "50", prepaid="False")), (1, _payment("D", "2024-04-01", "1", account=None)), (1, _payment("A", None, "9"))])
    got = [(r.id_conta, r.month, r.paid, r.recognised, r.balance) for r in prepaid_recognition(lake).orderBy("id_conta", "month").collect()]
    row = lambda account, month, *cents: (account, dt.date(2024, month, 1), *[Decimal(c) / 100 for c in cents])
    assert got == [row(None, 4, 100, 100, 0), row(7, 4, 10000, 3333, 6667), row(7, 5, 0, 3333, 3334), row(7, 6, -5, 3329, 0), row(7, 9, 700, 700, 0)]


@pytest.mark.parametrize("table_set", ["tiny", "odd"])
def test_model_keys_are_unique_and_no_payment_is_lost(spark, request, scratch, table_set):
    lake = Lake(spark, request.getfixturevalue(table_set))
    rows = write_model(lake, scratch)
    keys = {"dim_fornecedor": ["tax_id"], "dim_orcamento": ["id_orcamento"], "dim_item_contrato": ["id_contrato", "id_item_contrato"],
            "dim_item_planejado": ["id_item_planejado"], "dim_pedido": ["po"], "fato_pagamento": ["file_id", "row_no"]}
    for name, key in keys.items():
        table = spark.read.parquet(f"{scratch}/{name}")
        assert rows[name] == table.count() == table.dropna(subset=key).select(key).distinct().count() > 0
    assert rows["fato_pagamento"] == lake.data_rows(ACTUALS).select("file_id", "row_no").distinct().count()
    balances = prepaid_recognition(lake).groupBy("id_conta").agg(F.max_by("balance", "month").alias("left"))
    assert balances.where("left <> 0").isEmpty()
