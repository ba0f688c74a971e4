"""Session settings and the shared work folder.

Every job in this library is a lazy DataFrame plan; the session only needs a
few settings for the results to be well defined:

* times are read and printed in UTC, because the log formats carry no zone;
* adaptive execution is on, so shuffle partition counts, skewed joins and
  broadcast conversions are decided from runtime statistics;
* generated methods larger than HotSpot's JIT limit (8000 bytes of bytecode)
  are not used: the wide parsing projections would otherwise run as
  never-compiled bytecode, about twice as slow as Spark's interpreted path;
* streaming state (deduplication keys, running totals) lives in RocksDB, off
  the JVM heap, with changelog checkpoints, so state can outgrow memory;
* outputs, stream checkpoints and lineage cuts live under the folder named by
  ``spark.checkpoint.dir``, which on a cluster is a shared file system.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "quarry",
                  shuffle_partitions: int | None = None,
                  work_dir: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    ``work_dir`` becomes ``spark.checkpoint.dir`` when given.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if work_dir:
        builder = builder.config(CHECKPOINT_KEY, work_dir)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.codegen.hugeMethodLimit", "8000")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> None:
    """Runtime settings every job relies on, applied to whatever session runs it.

    Times in the inputs are UTC, so the session zone is pinned; generated
    methods beyond HotSpot's JIT limit are not used (see :func:`build_session`).
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for outputs and checkpoints.

    It is read from ``spark.checkpoint.dir`` (a static setting, given when the
    session is built) or from a checkpoint folder already set on the context.
    Only a local session with neither gets a fresh folder of its own; a cluster
    must name a shared one, because a machine-local folder would be lost with
    its executor.
    """
    sc = spark.sparkContext
    value = sc.getConf().get(CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if not value:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_KEY} to a shared folder (HDFS, S3, ...) for this cluster"
            )
        value = tempfile.mkdtemp(prefix="quarry-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(value)
    return value


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A folder for one run of one job, unique so reruns never collide."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/quarry/{name}/{uuid.uuid4().hex}"
