"""Sinks: partitioned Parquet, versioned tables, keyed JSON summaries, CSV.

Writes that replace data use dynamic partition overwrite, so a rerun replaces
exactly the partitions it produces and leaves the others alone. Keyed tables
are written as a new version folder and then recorded in an append-only log,
so a job never overwrites the data it is reading and a stop before the log
entry leaves the previous version current.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def partitioned_parquet_sink(df: DataFrame, path: str, by: Sequence[str],
                             mode: str = "dynamic", gather: bool = True) -> None:
    """Write ``df`` partitioned by ``by``.

    mode "dynamic" replaces only the partitions present in ``df``;
    "append" adds files; "overwrite" replaces the whole dataset. ``gather``
    brings the rows of a partition value together first, and splits large ones:
    few files per folder. Without it no row is shuffled, but each task may write
    a file for every value, so use that where values are few.
    """
    writer = (df.hint("rebalance", *map(F.col, by)) if gather else df).write.partitionBy(*by)
    if mode == "dynamic":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    elif mode == "overwrite":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "static")
    else:
        writer = writer.mode(mode)
    writer.parquet(path)


def land(df: DataFrame, path: str, by: Sequence[str], gather: bool = True) -> DataFrame:
    """Write ``df`` by ``by`` to the new folder ``path`` and read it back.

    The known schema is used for reading, so an empty result is an empty table
    and text that looks like a number stays text.
    """
    partitioned_parquet_sink(df, path, by, mode="errorifexists", gather=gather)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet dataset at ``path``, or an empty one of ``schema`` when
    nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def table_sink(df: DataFrame, name: str, managed: bool = False) -> None:
    """Name an intermediate result: a temporary view, or a managed table."""
    if managed:
        df.write.mode("overwrite").saveAsTable(name)
    else:
        df.createOrReplaceTempView(name)


def csv_sink(df: DataFrame, path: str, by: Sequence[str] = ()) -> None:
    """Headerless CSV, optionally one folder per partition value."""
    writer = df.write.mode("overwrite").option("header", "false")
    if by:
        writer = writer.partitionBy(*by).option("partitionOverwriteMode", "dynamic")
    writer.csv(path)


def keyed_json(df: DataFrame, group: Sequence[str], key: str, fields: Sequence[str],
               out: str = "value") -> DataFrame:
    """One JSON object per ``group`` value, of the form {key: {field: value}}.

    The entries of one group are gathered into one value, so use it for
    summaries whose groups are bounded (for example one entry per listed
    symbol and day).
    """
    entry = F.struct(F.col(key).alias("key"),
                     F.struct(*[F.col(f) for f in fields]).alias("value"))
    return (df.groupBy(*group)
              .agg(F.to_json(F.map_from_entries(F.array_sort(F.collect_list(entry))))
                   .alias(out)))


def keyed_json_sink(df: DataFrame, path: str, by: str, value: str = "value") -> None:
    """Write one text file per ``by`` value holding that row's JSON text."""
    (df.select(by, value).repartition(by).write
       .mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(by).text(path))


# Versioned keyed tables ---------------------------------------------------
#
# Layout: <table_dir>/data/<version>/ holds each version's Parquet files and
# <table_dir>/log/ is an append-only log of committed versions. A version is
# logged only after its data write has committed, so a stop mid-write leaves
# the previous version current. Nothing is ever deleted or overwritten.


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """Folder of the newest committed version of a versioned table, or None."""
    try:
        log = spark.read.schema("version string, committed_at timestamp").json(
            f"{table_dir}/log")
        row = log.agg(F.max("version").alias("v")).first()
    except Exception as exc:  # no log yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return f"{table_dir}/data/{row['v']}" if row and row["v"] else None


def read_versioned(spark: SparkSession, table_dir: str) -> DataFrame | None:
    path = current_version(spark, table_dir)
    return spark.read.parquet(path) if path else None


def write_versioned(spark: SparkSession, df: DataFrame, table_dir: str,
                    by: Sequence[str] = ()) -> str:
    """Write ``df`` as a new version of the table and make it current."""
    name = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    target = f"{table_dir}/data/{name}"
    writer = df.write.mode("errorifexists")
    if by:
        writer = writer.partitionBy(*by)
    writer.parquet(target)
    entry = spark.createDataFrame([(name,)], "version string").select(
        "version", F.current_timestamp().alias("committed_at"))
    entry.coalesce(1).write.mode("append").json(f"{table_dir}/log")
    return target
