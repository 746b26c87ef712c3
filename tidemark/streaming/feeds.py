"""Tick feed files as a stream: each file below the landing folder is loaded once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from tidemark.plans.ticks import TICK_COLUMNS, parse_tick_lines
from tidemark.session import use_utc


def arriving_lines(spark: SparkSession, landing_root: str, files_per_batch: int = 1000) -> DataFrame:
    """``path`` (relative to the root) and ``line`` of all .txt files that lie or arrive below ``landing_root``.

    Files are told apart by their paths, whatever their age.
    """
    lines = (spark.readStream.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.txt")
             .option("maxFilesPerTrigger", files_per_batch).option("maxFileAge", "36500d").text(landing_root))
    # Paths are reported as URIs; the root's last folders are the same in both forms.
    root = landing_root.split("://")[-1].removeprefix("file:").strip("/")
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    start = F.instr(path, f"/{root}/") + len(root) + 2
    return lines.select(F.substring(path, start, F.length(path)).alias("path"), F.col("value").alias("line"))


def load_arrived_files(spark: SparkSession, landing_root: str, table: str) -> DataFrame:
    """Load the feed files that have arrived since the last call, and return all rows loaded so far.

    Rows are written to ``table``/rows by rec_type; bad lines (type B) keep their file and reason. The stream's
    checkpoint beside them remembers the files. A stopped load continues with the same files, and
    the sink's log hides what it had half written, so no file is lost or loaded twice.
    """
    use_utc(spark)
    parsed = parse_tick_lines(arriving_lines(spark, landing_root), keep=("path",)).select("path", *TICK_COLUMNS)
    rows = f"{table}/rows"
    query = (parsed.writeStream.format("parquet").option("path", rows).partitionBy("rec_type")
             .option("checkpointLocation", f"{table}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    schema = StructType([f for f in parsed.schema if f.name != "rec_type"] + [parsed.schema["rec_type"]])
    return spark.read.schema(schema).parquet(rows).select(*parsed.columns)
