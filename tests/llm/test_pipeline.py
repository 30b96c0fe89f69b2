"""Each stage of the training-data pipeline on odd rows: nulls, repeated rows, rows without ids, long texts, no rows."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, text_length int"
LONG = " ".join(f"w{i}" for i in range(60000))
PASSAGE = " ".join(f"p{i}" for i in range(30))
TEXTS = [(1, "one two three four five six"), (1, "one two three four five six"), (2, "ONE two three four five six"), (3, None), (4, None), (5, ""),
         (6, LONG), (7, LONG + " more"), (8, "alone in the world"), (9, PASSAGE + " first"), (10, "then " + PASSAGE), (11, PASSAGE), (None, "no id here"),
         (None, "no id here"), (None, "one two three four five six"), (None, "no id there"), (None, None)]


@pytest.fixture()
def docs(spark):
    rows = [(i, t, None, "ab"[(i or 0) % 2] if i != 8 else None, None if t is None else len(t), 1) for i, t in TEXTS]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def found(df) -> Counter:
    assert df.columns == pipeline.COLUMNS
    return Counter((r.doc_id, r.text) for r in df.collect())


def test_toxic_documents_go(spark, scratch, docs):
    """The rude words and their labels are made up for the test."""
    texts = [(100 + i, f"some plain words number {i % 7} {i % 11}" + (" you grobnak flimdork grobnak" if i % 3 == 0 else "")) for i in range(900)]
    more = spark.createDataFrame([(i, t, None, None, 1, 1) for i, t in texts], SCHEMA)
    spark.createDataFrame([(i, int(i % 3 == 1)) for i, _ in texts] + [(5, None)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    kept = found(pipeline.drop_toxic(spark, docs.unionByName(more), scratch))
    assert {i for i, _ in kept if i and i >= 100} == {i for i, _ in texts if i % 3 != 1}
    assert sum(kept.values()) == len(TEXTS) + 600
    assert not found(pipeline.drop_toxic(spark, docs.limit(0), scratch))


def test_one_of_each_group_stays(spark, scratch, docs):
    kept = found(pipeline.keep_one_of_similar(spark, docs, scratch))
    assert set(kept.values()) == {1}
    assert set(kept) == {(i, t) for i, t in TEXTS if i not in (2, 7, 10, 11)} - {(None, "one two three four five six")}
    assert not found(pipeline.keep_one_of_similar(spark, docs.limit(0), scratch))


def test_repeated_passages_are_cut(spark, scratch, docs):
    kept = found(pipeline.cut_repeated_passages(spark, docs, scratch))
    assert kept[(6, LONG)] == kept[(7, "more")] == kept[(9, PASSAGE + " first")] == kept[(10, "then")] == 1
    assert kept[(1, TEXTS[0][1])] == kept[(None, "no id here")] == 2 and kept[(3, None)] == kept[(5, "")] == 1
    assert 11 not in {i for i, _ in kept}
    assert not found(pipeline.cut_repeated_passages(spark, docs.limit(0), scratch))


def test_sources_are_mixed(spark, scratch, docs):
    taken = found(pipeline.mix_sources(spark, docs, scratch))
    assert set(taken) <= set(TEXTS) and max(taken.values()) <= 6 and taken[(8, "alone in the world")] == 3
    assert not found(pipeline.mix_sources(spark, docs.limit(0), scratch))


def test_every_document_is_encoded(spark, scratch, docs):
    rows = pipeline.encode(spark, docs, scratch).collect()
    assert Counter(r.doc_id for r in rows) == Counter(i for i, _ in TEXTS)
    assert all((r.n_tokens == 0) == (not dict(TEXTS)[r.doc_id]) for r in rows if r.doc_id)
    assert pipeline.encode(spark, docs.limit(0), scratch).count() == 0
