"""File and database scans.

All scans are single distributed reads: a directory tree is read with one
``spark.read`` call (recursive lookup and a file-name glob), never with a
driver-side loop over files; file names and modification times come from the
``_metadata`` column. Spark skips files and folders whose names start with
'_' or '.'.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.dates import as_timestamp_literal


def text_scan(spark: SparkSession, root: str, glob: str = "*.txt") -> DataFrame:
    """(path, line) for every line of every matching file below ``root``, on
    any Hadoop file system (local, HDFS, object stores)."""
    df = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob).text(root)
    return df.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))


def recent_file_scan(spark: SparkSession, root: str, glob: str,
                     since: str | dt.datetime | Column) -> DataFrame:
    """(path, modified_at, line) of matching files modified at or after ``since``."""
    df = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob).text(root)
    since_col = since if isinstance(since, Column) else as_timestamp_literal(since)
    out = df.select(F.col("_metadata.file_path").alias("path"),
                    F.col("_metadata.file_modification_time").cast("timestamp_ntz")
                     .alias("modified_at"),
                    F.col("value").alias("line"))
    return out.where(F.col("modified_at") >= since_col)


def csv_scan_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header and inferred types (exploration only: inference reads
    the data an extra time; production reads pass a schema)."""
    return spark.read.option("header", "true").option("inferSchema", "true").csv(path)


def csv_scan_positional(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Headerless CSV whose columns are given by position in ``schema``."""
    return spark.read.schema(schema).option("header", "false").csv(path)


def csv_scan_by_filename(spark: SparkSession, root: str, day: str | dt.date,
                         schema: StructType | str) -> DataFrame:
    """One day's ``<ticker>_<yyyymmdd>.csv`` files (headerless, ``schema``)
    with the ticker taken from each file's name."""
    stamp = day.strftime("%Y%m%d") if isinstance(day, dt.date) else str(day).replace("-", "")
    df = (spark.read.schema(schema).option("header", "false")
               .option("recursiveFileLookup", "true")
               .option("pathGlobFilter", f"*_{stamp}.csv").csv(root))
    return df.withColumn("ticker", F.regexp_extract(F.col("_metadata.file_name"),
                                                    r"^(.*)_[0-9]{8}\.csv$", 1))


def parquet_scan(spark: SparkSession, path: str, schema: StructType | str | None = None
                 ) -> DataFrame:
    """A Parquet dataset, optionally read through a narrower declared schema
    (only the declared columns are read)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def partition_scan(spark: SparkSession, root: str, column: str, value,
                   keep_column: bool = True) -> DataFrame:
    """One partition of a partitioned dataset; the filter on the partition
    column prunes the other folders at planning time."""
    df = spark.read.parquet(root).where(F.col(column) == F.lit(value))
    return df if keep_column else df.drop(column)


def jdbc_scan(spark: SparkSession, url: str, table_or_query: str,
              properties: dict[str, str] | None = None, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """A database table or query as a DataFrame; with a numeric
    ``partition_column`` and bounds the read runs as parallel range queries."""
    reader = spark.read.format("jdbc").option("url", url)
    if table_or_query.lstrip().lower().startswith("select"):
        reader = reader.option("query", table_or_query)
    else:
        reader = reader.option("dbtable", table_or_query)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                        .option("lowerBound", str(lower)).option("upperBound", str(upper))
                        .option("numPartitions", str(num_partitions or 8)))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def jdbc_stage_sink(df: DataFrame, url: str, table: str,
                    properties: dict[str, str] | None = None, truncate: bool = True) -> None:
    """Replace the rows of a staging table (truncating keeps its definition)."""
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", table)
                .option("truncate", "true" if truncate else "false").mode("overwrite"))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def _strip_tags(text: Column) -> Column:
    no_tags = F.regexp_replace(text, r"(?s)<[^>]*>", "")
    decoded = F.regexp_replace(F.regexp_replace(no_tags, "&amp;", "&"), "&nbsp;", " ")
    return F.trim(F.regexp_replace(decoded, r"\s+", " "))


def html_table_rows(pages: DataFrame, table_index: int, html: str = "html",
                    key: str = "page_id") -> DataFrame:
    """Rows of the ``table_index``-th table (from 0) of each page:
    (key, table_no, row_no, is_header, cells), cells as text without markup.
    Header rows are those made of <th> cells."""
    tables = F.regexp_extract_all(F.col(html), F.lit(r"(?is)(<table.*?</table>)"), 1)
    table = F.get(tables, table_index)
    rows = pages.select(key, F.posexplode(F.regexp_extract_all(
        table, F.lit(r"(?is)(<tr.*?</tr>)"), 1)).alias("row_no", "tr"))
    cells = F.regexp_extract_all(F.col("tr"), F.lit(r"(?is)<t[hd][^>]*>(.*?)</t[hd]>"), 1)
    return rows.select(
        key, F.lit(table_index).alias("table_no"), F.col("row_no").cast("bigint"),
        F.col("tr").rlike(r"(?i)<th[\s>]").alias("is_header"),
        F.transform(cells, _strip_tags).alias("cells"))
