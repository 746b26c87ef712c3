"""Minute price bars from downloaded files, one file per ticker and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidemark.functions.dates import parse_date
from tidemark.session import fresh_work_dir, landed, use_utc
from tidemark.sources.sinks import keyed_json_sink, land
from tidemark.sources.tables import read_table

BAR_COLUMNS = ["ticker", "bar_time", "trade_dt", "open", "high", "low", "close", "adj_close", "volume"]
_TIME = r"^\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?([+-]\d\d:\d\d|Z)$"


def parse_minute_bars(lines: DataFrame) -> DataFrame:
    """Typed bars from ``path, line``, a row per line.

    The file name gives ticker and day, ``TICKER_YYYYMMDD.csv``. A line has seven fields: time with
    its offset from UTC, five prices and the volume; empty numbers are null. ``bad``
    marks lines that can't be read as such.
    """
    def field(k: int) -> Column:
        return F.trim(F.get("_fields", F.lit(k)))

    def number(k: int, pattern: str, kind: str) -> tuple[Column, Column]:
        value = F.when(field(k).rlike(pattern), field(k).try_cast(kind))
        return value, (field(k) != "") & value.isNull()

    name = r"(?:^|/)([^/]+)_([0-9]{8})\.csv$"
    day = F.regexp_extract("path", name, 2)
    prices = [number(k, r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$", "double") for k in range(1, 6)]
    volume = number(6, r"^[+-]?[0-9]+$", "bigint")
    typed = lines.select("path", "line", F.split("line", ",", -1).alias("_fields")).select(
        "path", "line", F.regexp_extract("path", name, 1).alias("ticker"),
        F.when(field(0).rlike(_TIME), field(0).try_cast("timestamp")).cast("timestamp_ntz").alias("bar_time"),
        parse_date(F.concat_ws("-", F.substring(day, 1, 4), F.substring(day, 5, 2), F.substring(day, 7, 2)))
        .alias("trade_dt"),
        *[value.alias(c) for c, (value, _) in zip(BAR_COLUMNS[3:], [*prices, volume])],
        ((F.size("_fields") != 7) | F.array_contains(F.array(*[bad for _, bad in [*prices, volume]]), True))
        .alias("_bad"))
    return typed.withColumn("bad", F.coalesce("_bad", F.lit(True)) | F.col("bar_time").isNull()
                            | F.col("trade_dt").isNull()).drop("_bad")


def complete_bars(bars: DataFrame) -> DataFrame:
    """One bar per ticker and instant: that with the most volume, since bars grow until their minute ends."""
    order = ["volume", "close", "high", "low", "open", "adj_close", "trade_dt"]
    return (bars.where(~F.col("bad")).groupBy("ticker", "bar_time").agg(F.max(F.struct(*order)).alias("bar"))
            .select("ticker", "bar_time", "bar.*").select(*BAR_COLUMNS))


def publish_days(bars: DataFrame, path: str) -> None:
    """Write one JSON object per trade day to ``path``: ``{ticker: {Low, High, Volume}}``."""
    days = bars.groupBy("trade_dt", "ticker").agg(
        F.min("low").alias("Low"), F.max("high").alias("High"), F.sum("volume").alias("Volume"))
    entry = F.struct(F.col("ticker").alias("key"), F.struct("Low", "High", "Volume").alias("value"))
    keyed_json_sink(days.groupBy("trade_dt").agg(
        F.to_json(F.map_from_entries(F.array_sort(F.collect_list(entry)))).alias("value")), path, "trade_dt")


def minute_bar_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the landed minute bar files into one table.

    Below ``out`` (default: a new folder of this run) lie ``bars`` by trade day,
    ``bad_lines`` with their paths and ``days``, the summary of each day.
    """
    use_utc(spark)
    out = out or fresh_work_dir(spark, "minute_bars")
    parsed = landed(parse_minute_bars(read_table(spark, root, "minute_bar_lines")), "minute_bars", "parsed")
    parsed.where("bad").select("path", "line").write.mode("overwrite").parquet(f"{out}/bad_lines")
    bars = land(complete_bars(parsed), fresh_work_dir(spark, "minute_bars", "table"), ["trade_dt"])
    publish_days(bars, f"{out}/days")
    return bars


MINUTE_BAR_LOAD_SQL = r"""
WITH fields AS (
  SELECT regexp_extract(path, '(?:^|/)([^/]+)_([0-9]{8})\.csv$', 1) AS ticker,
         try_strptime(regexp_extract(path, '(?:^|/)([^/]+)_([0-9]{8})\.csv$', 2), '%Y%m%d')::DATE AS trade_dt,
         list_transform(string_split(line, ','), lambda x: trim(x)) AS f
  FROM minute_bar_lines
), typed AS (
  SELECT ticker, trade_dt, f, try_cast(f[1] AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS bar_time,
         try_cast(nullif(f[2], '') AS DOUBLE) AS open, try_cast(nullif(f[3], '') AS DOUBLE) AS high,
         try_cast(nullif(f[4], '') AS DOUBLE) AS low, try_cast(nullif(f[5], '') AS DOUBLE) AS close,
         try_cast(nullif(f[6], '') AS DOUBLE) AS adj_close, try_cast(nullif(f[7], '') AS BIGINT) AS volume
  FROM fields
  WHERE len(f) = 7 AND trade_dt IS NOT NULL AND regexp_matches(f[1], '([+-][0-9]{2}:[0-9]{2}|Z)$')
    AND len(list_filter(f[2:6], lambda x: x <> '' AND NOT regexp_full_match(x, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))) = 0
    AND (f[7] = '' OR regexp_full_match(f[7], '[+-]?[0-9]+'))
)
SELECT ticker, bar_time, trade_dt, open, high, low, close, adj_close, volume
FROM typed WHERE bar_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker, bar_time ORDER BY volume DESC NULLS LAST, close DESC NULLS LAST,
  high DESC NULLS LAST, low DESC NULLS LAST, open DESC NULLS LAST, adj_close DESC NULLS LAST, trade_dt DESC) = 1
"""
