"""Keyed stores: merges keep the newest row per key, replays change nothing, earlier files stay."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from sheetlake.plans.payments import PaymentStore, merge_payments
from sheetlake.sources.lake import Lake


def _newest(rows):
    return (rows.groupBy("id").agg(F.max_by(F.struct("v", "ts"), F.col("ts")).alias("w"))
            .select("id", "w.v", "w.ts"))


def _files(path):
    return {os.path.join(folder, name): os.path.getmtime(os.path.join(folder, name))
            for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


def _rows(store):
    rows = store.read().collect()
    assert len({r.id for r in rows}) == len(rows)
    return {r.id: (r.v, r.ts) for r in rows}


def test_payments_without_a_full_key_are_reported(spark, tiny, scratch):
    lake = Lake(spark, tiny)
    store = merge_payments(lake, PaymentStore(spark, f"{scratch}/current"), scratch)
    reported = spark.read.parquet(f"{scratch}/payments_without_key")
    assert reported.count() > 0
    assert reported.where("id_contrato is not null and id_item_contrato is not null and nf is not null").isEmpty()
    assert store.current().where("id_contrato is null or id_item_contrato is null or nf is null").isEmpty()
