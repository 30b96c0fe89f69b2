"""Session settings and shared work folders.

Jobs that write (datasets, streaming checkpoints, staging tables) place their
output under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``.
On a cluster that setting must name a shared file system; only a local-mode
session without it gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit the jobs of this package: adaptive execution re-plans joins
# at run time (small sides become broadcasts, skewed partitions are split) and
# coalesces the many small shuffle partitions that the per-file audits produce.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def build_session(master: str | None = None, app_name: str = "sheetlake",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    Reads ``spark.checkpoint.dir`` (or a directory set on the context). A
    local-mode session without one gets a new temporary folder; any other
    session must be configured.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running sheetlake jobs")
    folder = tempfile.mkdtemp(prefix="sheetlake-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder ``<checkpoint dir>/sheetlake/<name>-<id>`` for one run."""
    path = f"{checkpoint_dir(spark)}/sheetlake/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its (possibly distributed) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def materialize(df, name: str):
    """Write ``df`` as Parquet to a fresh folder under the checkpoint folder and read it back.

    This cuts the lineage (and any reference to the files ``df`` was read from)
    like a checkpoint, but computes ``df`` once and stores it columnar. The copy
    survives lost executors; ``discard`` removes it when nothing needs it any more.
    """
    path = work_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    copy = df.sparkSession.read.schema(df.schema).parquet(path)
    copy.materialized_at = path
    return copy


def discard(copy) -> None:
    """Remove a copy that ``materialize`` made in this run."""
    path = copy.__dict__.pop("materialized_at", None)
    if path:
        jvm = copy.sparkSession.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(copy.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
