"""Held-out accuracy of toxicity scores, and their behaviour on odd rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from sheetlake.llm.toxicity import fit_toxicity, score_toxicity

#: Mild stand-ins for insults, invented for the test.
RUDE = ["zwurple", "grobnak", "flimdork", "snivvler"]


def test_held_out_accuracy(spark):
    rng = random.Random(6)
    rows = []
    for i in range(2400):
        words = ["".join(rng.choice("abcdefghijklm") for _ in range(rng.randint(2, 7))) for _ in range(rng.randint(5, 120))]
        toxic = int(rng.random() < 0.2)
        if toxic:
            for _ in range(1 + len(words) // 30):
                words.insert(rng.randrange(len(words)), rng.choice(RUDE) + rng.choice(["", "s", "ish"]))
        rows.append((i, " ".join(words), toxic, "kept"))
    rows += [(9000, None, None, None), (9001, "", None, None), (None, "w " * 9000, None, None), (9000, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, toxicity string")
    model = fit_toxicity(docs, docs.select("doc_id", "toxic").where("doc_id % 4 <> 2"))
    scored = score_toxicity(docs, model)
    assert scored.count() == len(rows) and scored.where("toxicity is null or toxicity < 0 or toxicity > 1").count() == 0
    wrong = scored.where("doc_id % 4 = 2 and toxic is not null").agg(F.avg((F.col("toxic") != (F.col("toxicity") >= 0.3).cast("int")).cast("int"))).first()[0]
    assert wrong < 0.03


def test_without_labels_every_score_is_zero(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    model = fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r.toxicity for r in score_toxicity(docs, model).collect()] == [0.0, 0.0]
