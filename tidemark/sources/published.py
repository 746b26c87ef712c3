"""Lasting datasets that runs replace partition by partition.

A dataset is a folder with

- ``data/run=<name>/<column>=<value>/...``: what each run wrote, never overwritten;
- ``log/``: one row for each finished run, and one for each partition value it wrote.

The newest finished run that wrote a value of the first partition column holds its
current rows. What a stopped run has written counts for nothing, since its log
entry is missing, and readers never see a partition half replaced.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession, functions as F
from pyspark.sql.types import StructType

from tidemark.sources.sinks import land, read_or_empty

LOG_SCHEMA = "run string, written_at bigint, source string, columns string, finished boolean, value string"


def publish(frame: DataFrame, place: str, by: Sequence[str], source: str = "") -> DataFrame:
    """Replace the values of ``by[0]`` that ``frame`` holds, leave all others, and return the rows written.

    Files are partitioned by all of ``by``. ``source`` says what the rows were made
    from, so that a later run can tell whether they still hold.
    """
    run = uuid.uuid4().hex
    written = land(frame, f"{place}/data/run={run}", by)
    values = written.select(F.lit(False).alias("finished"), F.col(by[0]).cast("string").alias("value")).distinct()
    (frame.sparkSession.range(1).select(F.lit(True).alias("finished"), F.lit(None).cast("string").alias("value"))
     .unionByName(values)
     .select(F.lit(run).alias("run"), F.lit(time.time_ns()).alias("written_at"), F.lit(source).alias("source"),
             F.lit(frame.schema.json()).alias("columns"), "finished", "value")
     .coalesce(1).write.mode("append").parquet(f"{place}/log"))
    return written


def last_run(spark: SparkSession, place: str) -> Row | None:
    """The log entry of the newest finished run, None before the first."""
    return (read_or_empty(spark, f"{place}/log", LOG_SCHEMA).where("finished")
            .orderBy(F.col("written_at").desc()).limit(1).first())


def rows_of(spark: SparkSession, place: str, run: Row) -> DataFrame:
    """What one finished run wrote."""
    schema = StructType.fromJson(json.loads(run.columns))
    return spark.read.schema(schema).parquet(f"{place}/data/run={run.run}").select(*schema.names)


def published(spark: SparkSession, place: str, column: str) -> DataFrame | None:
    """The current rows of every value of ``column``, the first one that the dataset is partitioned by.

    None before the first finished run. The log has a row for each partition, not for each row of data.
    """
    newest = last_run(spark, place)
    if newest is None:
        return None
    schema = StructType.fromJson(json.loads(newest.columns))
    current = (read_or_empty(spark, f"{place}/log", LOG_SCHEMA).where("NOT finished")
               .groupBy("value").agg(F.max_by("run", "written_at").alias("run")))
    rows = spark.read.schema(StructType([*schema]).add("run", "string")).parquet(f"{place}/data")
    return rows.join(current, (rows.run == current.run) & rows[column].cast("string").eqNullSafe(current.value),
                     "left_semi").select(*schema.names)


def stored_version(table: DataFrame) -> str:
    """A text that changes whenever files of a stored table do; reads no column."""
    files = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    found = files.agg(F.count(F.lit(1)).alias("n"),
                      F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)")).alias("digest")).first()
    return f"{found.n} files {found.digest}"
