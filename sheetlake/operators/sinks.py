"""Sinks: full replacement of a Parquet dataset, a catalog table or a relational table.

Every sink counts the rows it writes with an observation on the written plan,
so the reported number is what the write itself saw, not a second count.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


@dataclass
class WriteResult:
    target: str
    rows_written: int


def _observed(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(f"{name}-{uuid.uuid4().hex[:8]}")
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def write_dataset(df: DataFrame, base: str, name: str) -> WriteResult:
    """Replace ``<base>/<name>`` with ``df`` as unpartitioned Parquet; sibling folders are untouched."""
    path = f"{base.rstrip('/')}/{name}"
    observed, obs = _observed(df, name)
    observed.write.mode("overwrite").parquet(path)
    rows = obs.get.get("rows", 0) if obs.get else 0
    log.info("wrote %s rows to %s", rows, path)
    return WriteResult(path, int(rows))


def append_dataset(df: DataFrame, path: str) -> WriteResult:
    """Append ``df`` to a Parquet dataset."""
    observed, obs = _observed(df, "append")
    observed.write.mode("append").parquet(path)
    return WriteResult(path, int(obs.get.get("rows", 0) if obs.get else 0))


# --- tables in a named schema ------------------------------------------------------------

@dataclass(frozen=True)
class TableName:
    """A table, and the schema it lies in, if any."""

    table: str
    schema: str | None = None

    @classmethod
    def parse(cls, name: str) -> TableName:
        """``dbo.parties`` is the table ``parties`` in the schema ``dbo``."""
        schema, _, table = name.rpartition(".")
        return cls(table, schema or None)

    def beside(self, suffix: str) -> TableName:
        """A table in the same schema."""
        return TableName(f"{self.table}{suffix}", self.schema)

    def __str__(self) -> str:
        return f"{self.schema}.{self.table}" if self.schema else self.table


def publish_table(df: DataFrame, name: str, base: str) -> WriteResult:
    """Make ``df`` the whole content of a table of the session's catalog, in the schema that ``name`` gives.

    The rows go to a new folder under ``base`` first. Then the table is pointed at
    it, so a failed load leaves the table as it was and readers never see a part.
    """
    spark, target = df.sparkSession, TableName.parse(name)
    written = write_dataset(df, base, f"{target.table}-{uuid.uuid4().hex[:12]}")
    if target.schema:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{target.schema}`")
    quoted = ".".join(f"`{part}`" for part in (target.schema, target.table) if part)
    columns = lambda schema: [(f.name, f.dataType) for f in schema]
    if spark.catalog.tableExists(quoted) and columns(spark.table(quoted).schema) == columns(df.schema):
        spark.sql(f"ALTER TABLE {quoted} SET LOCATION '{written.target}'")
        spark.catalog.refreshTable(quoted)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {quoted}")
        spark.catalog.createTable(quoted, path=written.target, source="parquet", schema=df.schema)
    log.info("table %s now holds %s rows", name, written.rows_written)
    return WriteResult(name, written.rows_written)


# --- relational tables -------------------------------------------------------------------

def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _connect(spark: SparkSession, url: str, properties: dict[str, str]):
    jvm = _jvm(spark)
    if properties.get("driver"):
        jvm.java.lang.Class.forName(properties["driver"])
    props = jvm.java.util.Properties()
    for key, value in properties.items():
        if key != "driver":
            props.setProperty(key, value)
    return jvm.java.sql.DriverManager.getConnection(url, props)


def _spellings(name: str | None) -> list[str | None]:
    """A name as databases may keep it; None matches any."""
    return [None] if name is None else list(dict.fromkeys([name, name.upper(), name.lower()]))


def _any_row(rs) -> bool:
    try:
        return rs.next()
    finally:
        rs.close()


def _table_exists(conn, name: TableName) -> bool:
    meta = conn.getMetaData()
    return any(_any_row(meta.getTables(None, schema, table, None)) for schema in _spellings(name.schema) for table in _spellings(name.table))


def _create_schema(conn, schema: str) -> None:
    meta = conn.getMetaData()
    if not any(_any_row(meta.getSchemas(None, spelling)) for spelling in _spellings(schema)):
        _execute(conn, f"CREATE SCHEMA {schema}")


def rename_sql(url: str, source: TableName, target: TableName) -> str:
    """The statement that gives ``source`` the name ``target``, in the same schema."""
    if url.startswith("jdbc:derby:"):
        return f"RENAME TABLE {source} TO {target.table}"
    if url.startswith("jdbc:sqlserver:"):
        return f"EXEC sp_rename '{source}', '{target.table}'"
    if url.startswith(("jdbc:mysql:", "jdbc:mariadb:")):
        return f"RENAME TABLE {source} TO {target}"
    return f"ALTER TABLE {source} RENAME TO {target.table}"


def _execute(conn, sql: str) -> None:
    stmt = conn.createStatement()
    try:
        stmt.execute(sql)
    finally:
        stmt.close()


def drop_table_if_exists(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> None:
    conn = _connect(spark, url, properties)
    try:
        if _table_exists(conn, TableName.parse(table)):
            _execute(conn, f"DROP TABLE {table}")
    finally:
        conn.close()


def _loaded(table: str, obs: Observation) -> WriteResult:
    rows = int(obs.get.get("rows", 0) if obs.get else 0)
    log.info("wrote %s rows to table %s", rows, table)
    return WriteResult(table, rows)


def replace_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                  atomic: bool = False, batch_size: int = 10_000, num_partitions: int | None = None) -> WriteResult:
    """Drop ``table`` if it exists, recreate it from ``df``'s column types and insert every row.

    ``table`` may name a schema, as in ``dbo.parties``; it is created if the database
    lacks it. No index or row-number column is added. With ``atomic`` the rows go to a
    staging table first (written in parallel by the executors); the old table
    is then dropped and the staging table renamed in one transaction, so a
    failed load leaves the old table as it was and readers never see partial
    content. Without it, Spark's overwrite drops and recreates the table.
    """
    properties = dict(properties or {})
    options = {"batchsize": str(batch_size)}
    if num_partitions:
        options["numPartitions"] = str(num_partitions)
    spark, target = df.sparkSession, TableName.parse(table)
    observed, obs = _observed(df, table)
    if target.schema:
        conn = _connect(spark, url, properties)
        try:
            _create_schema(conn, target.schema)
        finally:
            conn.close()
    if not atomic:
        writer = observed.write.mode("overwrite").options(**options)
        writer.jdbc(url, table, properties=properties)
        return _loaded(table, obs)

    staging = target.beside(f"_stg_{uuid.uuid4().hex[:10]}")
    try:
        observed.write.mode("errorifexists").options(**options).jdbc(url, str(staging), properties=properties)
    except Exception:
        drop_table_if_exists(spark, url, str(staging), properties)
        raise
    conn = _connect(spark, url, properties)
    try:
        conn.setAutoCommit(False)
        if _table_exists(conn, target):
            _execute(conn, f"DROP TABLE {table}")
        _execute(conn, rename_sql(url, staging, target))
        conn.commit()
    except Exception:
        conn.rollback()
        conn.close()
        drop_table_if_exists(spark, url, str(staging), properties)
        raise
    conn.close()
    return _loaded(table, obs)


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a relational table back (predicate pushdown off, which embedded Derby needs for text)."""
    props = dict(properties or {})
    return (spark.read.format("jdbc").option("url", url).option("dbtable", table)
            .option("pushDownPredicate", "false").options(**props).load())
