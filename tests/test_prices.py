"""Benchmarks of unit prices and restated months, worked out by hand on small sheets."""

from __future__ import annotations

import random
import statistics
from decimal import Decimal

from pyspark.sql import functions as F

from sheetlake.plans.payments import CURRENT_PAYMENTS_SQL
from sheetlake.plans.prices import peer_medians, price_benchmark
from sheetlake.plans.restatements import restated_months
from sheetlake.sources.lake import Lake
from sheetlake.sources.sheets import ACTUALS, CONTRACTS
from sheetlake.testing import duckdb_rows, spark_rows


def _lake(spark, contracts=(), payments=()) -> Lake:
    books = spark.createDataFrame([(i, [CONTRACTS.sheet, ACTUALS.sheet], f"2024-0{i}-10") for i in (1, 2, 3)],
                                  "file_id long, sheet_names array<string>, landed string").selectExpr("*", "cast(landed as timestamp_ntz) landed_at")
    table = lambda spec, rows: spark.createDataFrame([(f, i + 2, *[cells.get(c) for c in spec.value_columns]) for i, (f, cells) in enumerate(rows)],
                                                     "file_id long, row_no int, " + ", ".join(f"{c} string" for c in spec.value_columns))
    return Lake.from_frames(spark, workbooks=books, contract_rows=table(CONTRACTS, contracts), payment_rows=table(ACTUALS, payments))


def _item(contract, name, supplier, price, quantity="10", unit="UN"):
    return {"id_contrato_elaw": contract, "id_item_contrato": "1", "item_contrato": name, "unidade_medida": unit, "cnpj_fornecedor": supplier,
            "preco_unit": price, "qtd_item": quantity}


def test_own_prices_stay_out_of_the_benchmark(spark):
    rows = [_item("A", "Café  moído", "1", "10.00"), _item("B", " CAFÉ moído", "2", "4.00"), _item("C", "café MOÍDO", "3", "4.01", None),
            _item("D", "cafe moido", "4", "99"), _item("E", "café moído", "1", "900"), _item("F", "café moído", "5", "-"), _item("G", "café moído", "6", "1", unit="kg")]
    got = {r.id_contrato: (r.peers, r.benchmark, r.excess) for r in price_benchmark(_lake(spark, [(1, r) for r in rows])).collect()}
    d = Decimal
    assert got == {"A": (2, d("4.005"), d("59.950")), "E": (2, d("4.005"), d("8959.950")), "B": (3, d("10"), d(0)), "C": (3, d("10"), None),
                   "D": (0, None, None), "G": (0, None, None)}


def test_medians_equal_a_plain_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    rows = [(rng.choice("ab"), "u", str(min(rng.randrange(9), 4)), Decimal(rng.randrange(100, 112)) / 100) for _ in range(300)]
    rows += [("c", "u", "1", Decimal(1)), ("d", "u", "1", Decimal(1)), ("d", "u", "2", Decimal(3))]
    got = {(r.item, r.tax_id): (r.peers, r.benchmark) for r in peer_medians(
        spark.createDataFrame(rows, "item string, unit string, tax_id string, preco_unit decimal(18,2)")).collect()}
    expected = {}
    for item, _, supplier, _ in rows:
        peers = [p for i, _, s, p in rows if i == item and s != supplier]
        if peers:
            expected[item, supplier] = len(peers), statistics.median(peers)
    assert got == expected


def test_months_are_restated_by_later_workbooks(spark):
    pay = lambda nf, month, paid: {"id_contrato": "A", "id_item_contrato": "1", "nf": nf, "data_competencia": month, "valor_pago": paid}
    rows = [(1, pay("1", "2024-01-05", "10")), (1, pay("2", "2024-01-06", "5")), (1, pay(None, "2024-01-06", "77")), (2, pay("1", "2024-01-05", "10.00")),
            (3, pay("1", "2024-01-05", "12")), (3, pay("2", "2023-12-01", "6")), (3, pay("3", "2024-01-01", None)), (2, pay("4", None, "1"))]
    got = [(str(r.month)[:7], r.known_month.month, r.payments, *map(int, (r.paid, r.added, r.corrected)))
           for r in restated_months(_lake(spark, payments=rows)).orderBy("month", "known_month").collect()]
    assert got == [("None", 2, 1, 1, 1, 0), ("2023-12", 3, 1, 6, 0, 6), ("2024-01", 1, 2, 15, 15, 0), ("2024-01", 3, 2, 12, 0, -3)]


def test_last_totals_are_those_of_current_payments(spark, odd):
    last = restated_months(Lake(spark, odd)).groupBy("month").agg(F.max_by("paid", "known_month").alias("paid"), F.max_by("payments", "known_month").alias("n"))
    _, now = duckdb_rows("SELECT CAST(date_trunc('month', data_competencia) AS DATE) AS month, coalesce(sum(valor_pago), 0) AS paid, count(*) AS n "
                         f"FROM ({CURRENT_PAYMENTS_SQL}) GROUP BY 1", odd)
    assert spark_rows(last.where("n > 0").select("month", "paid", "n")) == now
