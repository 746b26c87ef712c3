"""Session setup and the shared work folder.

All jobs read zone-less timestamps as UTC, so the session time zone is pinned
to UTC before any table is read. Multi-step jobs hand their intermediate
results over through files under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), which also serves to cut long lineages.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "tidemark", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the library expects (UTC, AQE, no UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone: stored timestamps are UTC wall-clock times."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must point at shared storage and is never
    replaced. When it is unset on a local master (tests, a laptop), a fresh
    local folder is created and registered once.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc = spark.sparkContext
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="tidemark-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
        sc.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder below the shared checkpoint root for a job's outputs."""
    return "/".join([checkpoint_root(spark), "tidemark", *parts])


def fresh_work_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder below the shared checkpoint root."""
    return work_dir(spark, *parts, uuid.uuid4().hex)


def landed(frame: DataFrame, *parts: str) -> DataFrame:
    """``frame``, written to a new folder below the shared checkpoint root and read again.

    A lost executor then costs no earlier step. Spark removes the shuffle files behind
    the written rows at once, so a job of many steps needs no more disk than its largest one.
    """
    spark = frame.sparkSession
    path = fresh_work_dir(spark, *parts)
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession, *parts: str) -> Iterator[tuple[str, ...]]:
    """The parts of a new folder's path, for steps that nothing reads once the block ends; then the folder goes."""
    own = (*parts, uuid.uuid4().hex)
    try:
        yield own
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(work_dir(spark, *own))
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def stable_token(text: str) -> str:
    """A short stable name for a path, used to key work folders by input."""
    import hashlib

    return hashlib.sha1(os.path.abspath(text).encode()).hexdigest()[:12]
