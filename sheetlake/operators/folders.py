"""Folder audits over a table of file paths: inventory, purge plan and residue check.

A folder is described by the relative paths of the files under it (for the
landing folder, ``workbooks.path``). An *entry* of a base folder is the path
segment right after ``<base>/``; it is a ``DIR`` when some path continues below
it and a ``FILE`` otherwise. Everything is one grouping of the path table, so
millions of files are listed by the executors, not by a loop on the driver.
"""

from __future__ import annotations

import logging
import warnings
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


class FolderNotFoundError(FileNotFoundError):
    """No path lies under the base folder."""


def inventory(paths: DataFrame, base: str, strict: bool = False, path_col: str = "path") -> DataFrame:
    """Top-level entries under ``base``: entry (relative name), kind (``DIR`` or ``FILE``).

    A base with no path under it gives no rows and a warning, or raises
    :class:`FolderNotFoundError` when ``strict``.
    """
    prefix = base.rstrip("/") + "/"
    rest = F.substring(F.col(path_col), len(prefix) + 1, 1 << 20)
    under = paths.where(F.col(path_col).startswith(prefix)).select(rest.alias("rest"))
    entries = (under.select(F.substring_index("rest", "/", 1).alias("entry"),
                            F.col("rest").contains("/").alias("is_dir"))
               .where(F.col("entry") != "")
               .groupBy("entry").agg(F.max("is_dir").alias("is_dir"))
               .select("entry", F.when(F.col("is_dir"), F.lit("DIR")).otherwise(F.lit("FILE")).alias("kind")))
    if entries.isEmpty():
        if strict:
            raise FolderNotFoundError(f"cannot list {base!r}: no path lies under it")
        warnings.warn(f"cannot list {base!r}: no path lies under it", stacklevel=2)
    return entries


def purge_plan(inventory_df: DataFrame) -> DataFrame:
    """Entries a cleanup would remove: every directory, never a loose file."""
    plan = inventory_df.where(F.col("kind") == "DIR").select("entry")
    if plan.isEmpty():
        log.info("nothing to remove")
    return plan


def residue(inventory_df: DataFrame) -> DataFrame:
    """One row: clean (no entry left), leftover_count and leftovers sorted by code point."""
    return inventory_df.agg(
        (F.count(F.lit(1)) == 0).alias("clean"),
        F.count(F.lit(1)).alias("leftover_count"),
        F.sort_array(F.collect_list(F.col("entry").cast("binary"))).alias("_sorted"),
    ).select("clean", "leftover_count",
             F.transform("_sorted", lambda b: b.cast("string")).alias("leftovers"))


# --- real folders --------------------------------------------------------------------------

def subfolders(spark: SparkSession, base: str) -> DataFrame:
    """The folders right under a real folder, empty ones included; raises if it can't be listed."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(base)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    return spark.createDataFrame([(status.getPath().getName(),) for status in found if status.isDirectory()], "folder string")


def reconcile_folder(spark: SparkSession, base: str, expected: DataFrame) -> DataFrame:
    """What lies in each subfolder of a real folder against the files expected there.

    ``expected`` holds folder and file_id; files are named by their id. Returns
    folder, files, clean (it holds nothing), and the ids missing and unlisted,
    ascending. Spark lists the files, and their names pass through the driver, as
    when a folder is read; files without content count. A folder that can't be listed
    raises an error and never counts as clean.
    """
    folders = subfolders(spark, base)
    names = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(base).inputFiles()
    paths = spark.createDataFrame([(unquote(name),) for name in names], "path string")
    parts = F.split("path", "/")
    found = paths.select(F.element_at(parts, -2).alias("folder"), F.regexp_extract(F.element_at(parts, -1), r"^([0-9]+)\.", 1).try_cast("bigint").alias("file_id"),
                         F.lit(True).alias("found"))
    wanted = expected.select("folder", "file_id").distinct().withColumn("wanted", F.lit(True))
    both = found.join(wanted, ["folder", "file_id"], "full")
    only = lambda present, absent: F.array_sort(F.collect_list(F.when(F.col(absent).isNull() & F.col(present), F.col("file_id"))))
    counted = both.groupBy("folder").agg(F.count("found").alias("files"), only("wanted", "found").alias("missing"), only("found", "wanted").alias("unlisted"))
    nothing = F.array().cast("array<bigint>")
    return folders.join(counted, "folder", "left").select(
        "folder", F.coalesce("files", F.lit(0)).alias("files"), (F.coalesce("files", F.lit(0)) == 0).alias("clean"),
        F.coalesce("missing", nothing).alias("missing"), F.coalesce("unlisted", nothing).alias("unlisted"))
