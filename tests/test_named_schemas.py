"""Tables in a named schema: names, replacement in the session's catalog and in a database, failed loads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sheetlake.operators.sinks import TableName, publish_table, rename_sql


def test_names_and_renames():
    name = TableName.parse("dbo.parties")
    assert (name.schema, name.table, str(name)) == ("dbo", "parties", "dbo.parties")
    assert str(TableName.parse("parties")) == "parties" and str(name.beside("_new")) == "dbo.parties_new"
    renames = {"jdbc:sqlserver://x": "EXEC sp_rename 'dbo.parties_new', 'parties'", "jdbc:mysql://x": "RENAME TABLE dbo.parties_new TO dbo.parties",
               "jdbc:derby:x": "RENAME TABLE dbo.parties_new TO parties", "jdbc:postgresql://x": "ALTER TABLE dbo.parties_new RENAME TO parties"}
    assert {url: rename_sql(url, name.beside("_new"), name) for url in renames} == renames


def _failing(spark):
    return spark.range(0, 5000, numPartitions=4).select("id", F.when(F.col("id") < 4000, "new").otherwise(F.raise_error(F.lit("load interrupted"))).alias("name"))


def test_catalog_table_is_replaced_whole_or_not_at_all(spark, scratch):
    content = lambda: [tuple(r) for r in spark.table("published.parties").collect()]
    rows = lambda *r: spark.createDataFrame(r, "id long, name string")
    assert publish_table(rows((1, "old")), "published.parties", scratch).rows_written == 1
    publish_table(rows((1, "older"), (2, "b")).coalesce(1), "published.parties", scratch)
    assert sorted(content()) == [(1, "older"), (2, "b")]
    with pytest.raises(Exception, match="load interrupted"):
        publish_table(_failing(spark), "published.parties", scratch)
    assert sorted(content()) == [(1, "older"), (2, "b")]
    publish_table(rows((3, "c")).withColumn("more", F.lit(1.5)), "published.parties", scratch)
    assert content() == [(3, "c", 1.5)]
    assert "published.parties" not in [t.name for t in spark.catalog.listTables()]
