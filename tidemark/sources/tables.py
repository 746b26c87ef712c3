"""Reading named Parquet tables from a folder.

A table folder holds one ``<name>.parquet`` dataset per table. Reads are lazy;
column pruning and filter pushdown reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import use_utc


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table, read as UTC."""
    use_utc(spark)
    return spark.read.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, schema, files_per_batch: int = 1):
    """A stored table read as a stream of its files, with a declared schema.

    A table stored as a folder is watched as that folder; a table stored as a
    single file is picked out of its folder by name.
    """
    use_utc(spark)
    path = table_path(root, name)
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(root)
    return reader.parquet(path)


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, root).companies``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
