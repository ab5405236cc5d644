"""Spark session helpers: UTC, ANSI, adaptive execution, and a shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def build_session(app: str = "matchflow", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the operators assume: UTC clock, ANSI mode, AQE with skew handling."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str | None:
    """The cluster-wide folder named by ``spark.checkpoint.dir``, or None when it is unset."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    checkpoint = spark.sparkContext.getCheckpointDir()
    return checkpoint or None


def ensure_shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    On a cluster it must be configured (``spark.checkpoint.dir``). Only a local-mode session with no
    setting gets a fresh folder of its own, since there every task runs on this machine.
    """
    root = shared_dir(spark)
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their tables")
    root = tempfile.mkdtemp(prefix="matchflow-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh path below the shared folder for one run's tables."""
    root = ensure_shared_dir(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def keep(rows: DataFrame) -> DataFrame:
    """Rows that several steps need, kept in memory, then on disk, until ``unpersist``.

    They are kept in as many partitions as their size asks for. By default Spark keeps one for each shuffle partition,
    and every later step then starts that many tasks, however few rows there are.
    """
    rows.sparkSession.conf.set("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true")
    return rows.persist(StorageLevel.MEMORY_AND_DISK)


def at_once(spark: SparkSession, *steps: Callable[[], object]) -> None:
    """Run steps that do not need each other at the same time, and return when all have ended.

    A small write keeps few cores busy and waits for planning and commits; others can use the cluster meanwhile. The first
    error is raised after the other steps have ended.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    for step in running:
        step.result()
