"""Trades and quotes: landed feed lines to the enriched quote report.

Flow of the daily job:

1. ``parse_tick_lines``: every landed line (CSV or JSON) becomes one typed row
   tagged T (trade), Q (quote) or B (bad, with the raw line and a reason).
   Rows out equal rows in.
2. ``correct_end_of_day``: per event key the latest arrival wins, so late
   corrections replace earlier prints and repeats collapse.
3. ``moving_average_trades``: trailing 30-minute mean trade price per symbol
   and day, on any exchange.
4. ``prior_day_close``: last trade per symbol and exchange, moved to the next
   calendar day.
5. ``enrich_quotes``: each quote gets the latest trade at or before it (and
   that trade's moving average) plus bid and ask moves from the prior close.

Every step is a DataFrame expression (no Python workers). Each step of the
daily job reads the previous step's files, so a lost executor costs no earlier
step. Corrections and reports are published by trade date in lasting folders; a
run that stopped before its report goes on from its corrections.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.dates import parse_date, parse_timestamp_fraction, to_micros
from tidemark.functions.numeric import PRICE_TYPE, parse_decimal, parse_int
from tidemark.functions.text import is_one_json_value
from tidemark.operators.temporal import (asof_join, latest_per_key, time_moving_avg,
                                         trailing_mean)
from tidemark.session import fresh_work_dir, landed, stable_token, work_dir
from tidemark.sources.files import text_scan
from tidemark.sources.published import last_run, publish, rows_of, stored_version
from tidemark.sources.sinks import keyed_json, keyed_json_sink, land
from tidemark.sources.tables import read_table

EVENT_KEY = ["trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb"]

TICK_COLUMNS = ["trade_dt", "rec_type", "symbol", "exchange", "event_tm", "event_seq_nb",
                "arrival_tm", "trade_pr", "trade_size", "bid_pr", "bid_size", "ask_pr",
                "ask_size", "raw_line", "error"]

CORRECTED_COLUMNS = TICK_COLUMNS[:-2]

REPORT_COLUMNS = ["trade_dt", "symbol", "event_tm", "event_seq_nb", "exchange", "bid_pr",
                  "bid_size", "ask_pr", "ask_size", "last_trade_pr", "last_mov_avg_pr",
                  "bid_pr_mv", "ask_pr_mv"]

# JSON feed record. Prices are declared as decimals so that JSON numbers are
# read exactly, as CSV text is.
JSON_TICK_SCHEMA = T.StructType([
    T.StructField("trade_dt", T.StringType()),
    T.StructField("file_tm", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("event_tm", T.StringType()),
    T.StructField("event_seq_nb", T.IntegerType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("price", T.DecimalType(30, 15)),
    T.StructField("size", T.IntegerType()),
    T.StructField("bid_pr", T.DecimalType(30, 15)),
    T.StructField("bid_size", T.IntegerType()),
    T.StructField("ask_pr", T.DecimalType(30, 15)),
    T.StructField("ask_size", T.IntegerType()),
    T.StructField("_corrupt", T.StringType()),
])

def _present(text: Column) -> Column:
    return F.when(text != F.lit(""), text)


def is_json_line(path: Column, line: Column) -> Column:
    """Format of a landed line: by its landing folder, else by its first character."""
    folder = F.regexp_extract(path, r"/(csv|json)/", 1)
    return (F.when(folder == F.lit("json"), F.lit(True))
             .when(folder == F.lit("csv"), F.lit(False))
             .otherwise(F.ltrim(line).startswith("{")))


def parse_tick_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed tick rows from landed ``(path, line)`` rows, one row per line.

    CSV lines are split on commas (no quoting, fields trimmed of spaces, the
    third field is the tag, extra fields ignored); JSON lines are decoded
    with one fixed schema. A line is a T or Q row only if every field its
    tag requires is present and parses (timestamps need a 1-6 digit
    fraction; prices are exact decimals). Everything else is a B row with
    ``raw_line`` and the first failed check in ``error``. ``keep`` names
    input columns to carry along (such as ``path``).

    The work is staged in successive projections so that the split and the
    JSON decode run once per line and every step stays in generated code.
    """
    is_json = F.col("_json")
    # 1. decode once: the field array for CSV, the struct for JSON
    s1 = lines.select(
        *keep, "line",
        is_json_line(F.col("path"), F.col("line")).alias("_json"),
    ).select(
        *keep, "line", "_json",
        F.when(~is_json, F.split(F.col("line"), ",", -1)).alias("_f"),
        F.when(is_json, F.from_json(F.col("line"), JSON_TICK_SCHEMA,
                                    {"mode": "PERMISSIVE",
                                     "columnNameOfCorruptRecord": "_corrupt"})).alias("_j"),
    )

    def csv(i: int) -> Column:
        return F.trim(F.get(F.col("_f"), i))

    def pick(json_field: str, csv_value: Column) -> Column:
        return F.when(is_json, F.col("_j")[json_field]).otherwise(csv_value)

    # 2. one raw value per logical field, whatever the format
    s2 = s1.select(
        *keep, "line", "_json",
        F.when(is_json, F.lit(None).cast("int")).otherwise(F.size(F.col("_f"))).alias("_n"),
        (F.col("_json") & (~is_one_json_value(F.col("line")) | F.col("_j").isNull()
                           | (F.col("_j._corrupt").isNotNull()
                              & F.col("_j.event_type").isNull()))).alias("_broken"),
        pick("event_type", csv(2)).alias("_tag"),
        pick("trade_dt", csv(0)).alias("_s_dt"),
        pick("file_tm", csv(1)).alias("_s_arr"),
        pick("symbol", csv(3)).alias("_s_sym"),
        pick("event_tm", csv(4)).alias("_s_etm"),
        pick("event_seq_nb", parse_int(csv(5))).alias("_seq"),
        pick("exchange", csv(6)).alias("_s_exch"),
        pick("price", parse_decimal(csv(7), PRICE_TYPE)).alias("_px"),
        pick("size", parse_int(csv(8))).alias("_sz"),
        pick("bid_pr", parse_decimal(csv(7), PRICE_TYPE)).alias("_bid"),
        pick("bid_size", parse_int(csv(8))).alias("_bsz"),
        pick("ask_pr", parse_decimal(csv(9), PRICE_TYPE)).alias("_ask"),
        pick("ask_size", parse_int(csv(10))).alias("_asz"),
    )
    tag = F.col("_tag")
    is_t = tag == F.lit("T")
    is_q = tag == F.lit("Q")
    n = F.col("_n")
    # 3. typed values
    s3 = s2.select(
        *keep, "line", "_json", "_broken", "_n", "_tag",
        parse_date(F.col("_s_dt")).alias("trade_dt"),
        parse_timestamp_fraction(F.col("_s_arr")).alias("arrival_tm"),
        _present(F.col("_s_sym")).alias("symbol"),
        parse_timestamp_fraction(F.col("_s_etm")).alias("event_tm"),
        F.col("_seq").alias("event_seq_nb"),
        _present(F.col("_s_exch")).alias("exchange"),
        F.when(is_t, F.col("_px")).alias("trade_pr"),
        F.when(is_t, F.col("_sz")).alias("trade_size"),
        F.when(is_q, F.col("_bid")).alias("bid_pr"),
        F.when(is_q, F.col("_bsz")).alias("bid_size"),
        F.when(is_q, F.col("_ask")).alias("ask_pr"),
        F.when(is_q, F.col("_asz")).alias("ask_size"),
    )
    c = F.col
    checks = [
        (F.trim(c("line")) == F.lit(""), "blank line"),
        (c("_broken"), "broken json"),
        (n < 3, "too few fields"),
        (tag.isNull() | ~tag.isin("T", "Q"), "unknown record type"),
        ((is_t & (n < 9)) | (is_q & (n < 11)), "too few fields"),
        (c("trade_dt").isNull(), "bad trade_dt"),
        (c("arrival_tm").isNull(), "bad arrival_tm"),
        (c("symbol").isNull(), "missing symbol"),
        (c("event_tm").isNull(), "bad event_tm"),
        (c("event_seq_nb").isNull(), "bad event_seq_nb"),
        (c("exchange").isNull(), "missing exchange"),
        (is_t & c("trade_pr").isNull(), "bad trade_pr"),
        (is_t & c("trade_size").isNull(), "bad trade_size"),
        (is_q & c("bid_pr").isNull(), "bad bid_pr"),
        (is_q & c("bid_size").isNull(), "bad bid_size"),
        (is_q & c("ask_pr").isNull(), "bad ask_pr"),
        (is_q & c("ask_size").isNull(), "bad ask_size"),
    ]
    s4 = s3.withColumn("error", F.coalesce(*[F.when(bad, F.lit(why)) for bad, why in checks]))
    ok = F.col("error").isNull()

    def v(name: str) -> Column:
        return F.when(ok, F.col(name)).alias(name)

    # 4. valid rows keep typed values; bad rows keep only the raw line and reason
    return s4.select(
        *keep,
        v("trade_dt"),
        F.when(ok, tag).otherwise(F.lit("B")).alias("rec_type"),
        v("symbol"), v("exchange"), v("event_tm"), v("event_seq_nb"), v("arrival_tm"),
        v("trade_pr"), v("trade_size"), v("bid_pr"), v("bid_size"), v("ask_pr"), v("ask_size"),
        F.when(~ok, F.col("line")).alias("raw_line"),
        F.col("error"),
    )


def count_lines_per_file(lines: DataFrame) -> DataFrame:
    """Per landed file: lines read, and the trades, quotes and bad lines made."""
    parsed = parse_tick_lines(lines, keep=("path",))
    rt = F.col("rec_type")
    return parsed.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(rt == "T").alias("trades"),
        F.count_if(rt == "Q").alias("quotes"),
        F.count_if(rt == "B").alias("bad"),
    )


def correct_end_of_day(ticks: DataFrame) -> DataFrame:
    """Latest arrival per (rec_type, event key); B rows are dropped.

    Rows tied on arrival are repeats; if they differ, the greatest trade
    price, then bid, then ask wins, so the result is deterministic.
    """
    valid = ticks.where(F.col("rec_type").isin("T", "Q"))
    latest = latest_per_key(
        valid, ["rec_type", *EVENT_KEY],
        [F.col("arrival_tm").desc(), F.col("trade_pr").desc_nulls_last(),
         F.col("bid_pr").desc_nulls_last(), F.col("ask_pr").desc_nulls_last()])
    return latest.select(*CORRECTED_COLUMNS)


# Rows one window task should sort at most; hotter symbol-days are split
# into time buckets just small enough to stay under it.
ROWS_PER_TASK = 4_000_000
_DAY_US = 86_400_000_000
_MIN_BUCKET_US = 60_000_000


def hottest_group(df: DataFrame, by: list[str], time: str = "event_tm") -> tuple[int, int]:
    """Row count and time span (microseconds) of the largest ``by`` group,
    from one small aggregate job (one row per group, then the top one)."""
    us = to_micros(F.col(time))
    groups = df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"),
                                 (F.max(us) - F.min(us)).alias("span"))
    top = groups.orderBy(F.col("n").desc()).limit(1).first()
    return (int(top["n"]), int(top["span"] or 0)) if top else (0, 0)


def bucket_for(rows: int, span_us: int = _DAY_US,
               rows_per_task: int = ROWS_PER_TASK) -> int | None:
    """Time bucket (microseconds) that splits a group of ``rows`` rows over
    ``span_us`` into pieces of about ``rows_per_task``; None when no split
    is needed."""
    if rows <= rows_per_task:
        return None
    pieces = -(-rows // rows_per_task)
    return max(_MIN_BUCKET_US, max(span_us, _MIN_BUCKET_US) // pieces)


def report_bucket_minutes(trades: DataFrame, quotes: DataFrame,
                          trade_date: str | None = None) -> float | None:
    """Bucket length for one quote report run, sized once from the hottest
    symbol-day of trades and quotes together."""
    keys = ["trade_dt", "symbol"]
    rows = trades.select(*keys, "event_tm").unionByName(quotes.select(*keys, "event_tm"))
    if trade_date is not None:
        rows = rows.where(F.col("trade_dt") == F.lit(str(trade_date)).cast("date"))
    bucket_us = bucket_for(*hottest_group(rows, keys))
    return None if bucket_us is None else bucket_us / 60_000_000


def _bucket_us(bucket_minutes: float | str | None, sample: DataFrame) -> int | None:
    if bucket_minutes == "auto":
        return bucket_for(*hottest_group(sample, ["trade_dt", "symbol"]))
    if bucket_minutes:
        return int(round(float(bucket_minutes) * 60 * 1_000_000))
    return None


def moving_average_trades(trades: DataFrame, span_minutes: float = 30,
                          bucket_minutes: float | str | None = "auto") -> DataFrame:
    """Mean trade price per (trade_dt, symbol) over [event_tm - span, event_tm].

    Trades of every exchange count and ties at the same instant are included.
    ``bucket_minutes`` splits each symbol-day into time buckets so a hot
    symbol runs in several tasks: "auto" sizes them from the hottest
    symbol-day (no split when it is small), a number fixes them, None keeps
    one group. Buckets at least as long as the span copy the preceding span
    in; shorter buckets use distributed prefix sums. All give equal results.
    """
    span_us = int(round(span_minutes * 60 * 1_000_000))
    t = trades.select("trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb", "trade_pr")
    bucket_us = _bucket_us(bucket_minutes, t)
    if bucket_us is not None and bucket_us < span_us:
        return trailing_mean(t, ["trade_dt", "symbol"], "event_tm", "trade_pr", span_us,
                             bucket_us, out="mov_avg_pr")
    return time_moving_avg(t, ["trade_dt", "symbol"], "event_tm", "trade_pr",
                           span_us, out="mov_avg_pr", bucket_us=bucket_us)


def trading_days(trades: DataFrame) -> DataFrame:
    """Each day with at least one trade and the next such day (null for the
    last). One row per trading day, so the ordering window is small."""
    days = trades.select("trade_dt").distinct()
    return days.withColumn("next_dt", F.lead("trade_dt").over(Window.orderBy("trade_dt")))


def prior_day_close(trades: DataFrame, next_day: str = "calendar") -> DataFrame:
    """Last trade price per (day, symbol, exchange), keyed by the next day.

    ``next_day`` "calendar" moves a close to the following calendar day (a
    Friday close lands on Saturday); "trading" moves it to the next day that
    has any trade, and drops the closes of the last trading day.

    An aggregate rather than a window: each task reduces its rows to one per
    group before the shuffle, so a hot symbol costs no more than any other.
    """
    closes = (trades.groupBy("trade_dt", "symbol", "exchange")
                    .agg(F.max_by(F.col("trade_pr"),
                                  F.struct(F.col("event_tm"), F.col("event_seq_nb")))
                         .alias("close_pr")))
    if next_day == "calendar":
        return closes.select(F.date_add(F.col("trade_dt"), 1).alias("trade_dt"),
                             "symbol", "exchange", "close_pr")
    if next_day != "trading":
        raise ValueError("next_day must be 'calendar' or 'trading'")
    # The calendar table holds one row per trading day, which bounds the broadcast.
    calendar = F.broadcast(trading_days(trades).where(F.col("next_dt").isNotNull()))
    return closes.join(calendar, on="trade_dt", how="inner").select(
        F.col("next_dt").alias("trade_dt"), "symbol", "exchange", "close_pr")


def enrich_quotes(trades: DataFrame, quotes: DataFrame, trade_date: dt.date | str | None = None,
                  span_minutes: float = 30, bucket_minutes: float | str | None = "auto",
                  moving_averages: DataFrame | None = None,
                  close_day: str = "calendar", tasks: int | None = None) -> DataFrame:
    """The quote report: each corrected quote with the last trade at or before it
    (same day and symbol, any exchange), that trade's moving average, and bid
    and ask minus the prior day's close on the quote's exchange.

    The as-of join reads the trade side twice (the merged stream and a
    per-bucket summary); pass ``moving_averages`` read from storage (as the
    jobs do) so the trailing-average window is not computed twice.
    ``close_day`` chooses the prior close: the previous calendar day
    ("calendar") or the previous day with trades ("trading"). If trades and quotes
    are dealt by trade_dt and symbol over a number of ``tasks``, closes come to them.
    """
    if trade_date is not None:
        day = F.lit(str(trade_date)).cast("date")
        if close_day == "calendar":
            closes = prior_day_close(trades.where(F.col("trade_dt") == F.date_sub(day, 1)))
        else:
            closes = prior_day_close(trades.where(F.col("trade_dt") <= day), close_day)
            closes = closes.where(F.col("trade_dt") == day)
        trades = trades.where(F.col("trade_dt") == day)
        quotes = quotes.where(F.col("trade_dt") == day)
    else:
        closes = prior_day_close(trades, close_day)
    ma = moving_averages
    if ma is None:
        ma = moving_average_trades(trades, span_minutes, bucket_minutes)
    elif trade_date is not None:
        ma = ma.where(F.col("trade_dt") == day)
    q = quotes.select("trade_dt", "symbol", "event_tm", "event_seq_nb", "exchange",
                      "bid_pr", "bid_size", "ask_pr", "ask_size")
    keys = ["trade_dt", "symbol"]
    bucket_us = _bucket_us(bucket_minutes, trades.select(*keys, "event_tm")
                           .unionByName(q.select(*keys, "event_tm")))
    joined = asof_join(q, ma, by=["trade_dt", "symbol"], time="event_tm",
                       values=["trade_pr", "mov_avg_pr"],
                       tiebreak=["event_seq_nb", "exchange"], bucket_us=bucket_us,
                       prefix="last_")
    # One row per symbol-day, so that quotes stay where the as-of join has put them.
    if tasks:
        closes = closes.repartition(tasks, *keys)
    by_exchange = closes.where(F.col("exchange").isNotNull()).groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("exchange", "close_pr"))).alias("closes"))
    out = joined.join(by_exchange, on=keys, how="left").withColumn("close_pr", F.col("closes")[F.col("exchange")])
    return out.select(
        "trade_dt", "symbol", "event_tm", "event_seq_nb", "exchange",
        "bid_pr", "bid_size", "ask_pr", "ask_size",
        F.col("last_trade_pr"),
        F.col("last_mov_avg_pr"),
        (F.col("bid_pr") - F.col("close_pr")).alias("bid_pr_mv"),
        (F.col("ask_pr") - F.col("close_pr")).alias("ask_pr_mv"),
    )


def summarize_daily_bars(trades: DataFrame) -> DataFrame:
    """Per (trade_dt, symbol): lowest and highest trade price and total size."""
    return trades.groupBy("trade_dt", "symbol").agg(
        F.min("trade_pr").alias("low"),
        F.max("trade_pr").alias("high"),
        F.sum(F.col("trade_size").cast("bigint")).alias("volume"),
    )


def daily_summary_json(summary: DataFrame) -> DataFrame:
    """One JSON object per trade_dt: {symbol: {Low, High, Volume}}."""
    shaped = summary.select("trade_dt", "symbol", F.col("low").alias("Low"),
                            F.col("high").alias("High"), F.col("volume").alias("Volume"))
    return keyed_json(shaped, ["trade_dt"], "symbol", ["Low", "High", "Volume"])


# Jobs over a table folder ----------------------------------------------------


def _tick_dir(spark: SparkSession, root: str, *parts: str) -> str:
    """A new folder for what one run lands, so that runs never see each other's rows."""
    return fresh_work_dir(spark, "ticks", stable_token(root), *parts)


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tick_lines").select("path", "line")


def _landed_typed(spark: SparkSession, root: str, job: str) -> DataFrame:
    """Parse the landed lines once, land them by rec_type, and read back the
    T and Q partitions (partition pruning skips B).

    Downstream steps read typed Parquet instead of re-parsing: a filter on
    the parsed record type would otherwise be pushed into the scan with the
    whole parse inlined.
    """
    path = _tick_dir(spark, root, job, "landed")
    return land_ticks(parse_tick_lines(_lines(spark, root)), path).where(
        F.col("rec_type").isin("T", "Q"))


def _corrected(spark: SparkSession, root: str, job: str) -> DataFrame:
    """Corrected trades and quotes; each job lands its parse in its own folder
    so jobs over the same tables can run at the same time."""
    return correct_end_of_day(_landed_typed(spark, root, job))


def land_ticks(ticks: DataFrame, path: str) -> DataFrame:
    """Land typed rows by rec_type (T, Q, B) in a new folder and read them back."""
    return land(ticks.select(*TICK_COLUMNS), path, ["rec_type"], gather=False)


def land_corrections(corrected: DataFrame, path: str) -> DataFrame:
    """Land corrected trades and quotes by rec_type and trade_dt in a new
    folder and read them back."""
    return land(corrected.select(*CORRECTED_COLUMNS), path, ["rec_type", "trade_dt"])


MA_COLUMNS = ["trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb", "trade_pr",
              "mov_avg_pr"]


def land_moving_averages(spark: SparkSession, trades: DataFrame, path: str,
                         trade_date: str | None = None,
                         bucket_minutes: float | str | None = "auto") -> DataFrame:
    """Land the trailing averages by trade_dt and read them back."""
    if trade_date is not None:
        trades = trades.where(F.col("trade_dt") == F.lit(str(trade_date)).cast("date"))
    return land(
        moving_average_trades(trades, bucket_minutes=bucket_minutes).select(*MA_COLUMNS), path,
        ["trade_dt"])


def land_report(report: DataFrame, path: str) -> DataFrame:
    """Land a report by trade_dt from the tasks that made it, and read it back."""
    return land(report.select(*REPORT_COLUMNS), path, ["trade_dt"], gather=False)


def _tasks_for(ticks: DataFrame) -> int:
    """Tasks that share stored rows: two for each core if there is enough to do, more only for large tables."""
    rows = ticks.count()
    return max(min(2 * ticks.sparkSession.sparkContext.defaultParallelism, rows // 20_000 + 1), rows // 500_000 + 1)


def report_of_ticks(ticks: DataFrame, scratch: str, today: Column | None = None) -> DataFrame:
    """The quote report over stored T and Q rows that aren't corrected yet.

    ``today`` tells the rows of the dates to report from those of days before them,
    of which only the closes count. Rows are dealt by day and symbol once; they are
    corrected, averaged and joined where they lie. If a symbol-day is too large for
    one task, rows are split by time. That reads corrections and averages several
    times, so both are landed in ``scratch`` then.
    """
    today = F.lit(True) if today is None else today
    is_trade = F.col("rec_type") == "T"
    bucket = report_bucket_minutes(ticks.where(is_trade), ticks.where(today & ~is_trade))
    tasks = _tasks_for(ticks) if bucket is None else None
    if tasks:
        fixed = correct_end_of_day(ticks.repartition(tasks, "trade_dt", "symbol"))
        averages = moving_average_trades(fixed.where(today & is_trade), bucket_minutes=None)
    else:
        fixed = land_corrections(correct_end_of_day(ticks), f"{scratch}/corrected")
        averages = land_moving_averages(ticks.sparkSession, fixed.where(today & is_trade), f"{scratch}/averages",
                                        bucket_minutes=bucket)
    return enrich_quotes(fixed.where(is_trade), fixed.where(today & ~is_trade), bucket_minutes=bucket,
                         moving_averages=averages, tasks=tasks).select(*REPORT_COLUMNS)


def land_feed_files(spark: SparkSession, landing_root: str, out: str,
                    glob: str = "*.txt") -> DataFrame:
    """Read every landed feed file below ``landing_root`` in one distributed
    scan (CSV or JSON told apart by each file's folder), land the typed rows
    by rec_type in the new folder ``out``, and return them."""
    return land_ticks(parse_tick_lines(text_scan(spark, landing_root, glob)), out)


def tick_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Parse every landed line and land T, Q and B rows by rec_type."""
    return land_ticks(parse_tick_lines(_lines(spark, root)),
                      _tick_dir(spark, root, "ingest", "landed"))


def tick_line_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: lines against trades, quotes and bad lines."""
    return count_lines_per_file(_lines(spark, root))


def published_dir(spark: SparkSession, root: str, job: str, what: str) -> str:
    """The lasting folder with the ``corrected`` ticks or the ``report`` that ``job`` publishes."""
    return work_dir(spark, "ticks", stable_token(root), job, what)


def tick_eod_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Corrected trades and quotes; published by trade date, other dates stay as they are."""
    return publish(_corrected(spark, root, "eod"), published_dir(spark, root, "eod", "corrected"),
                   ["trade_dt", "rec_type"])


def trade_moving_avg(spark: SparkSession, root: str, span_minutes: float = 30) -> DataFrame:
    """30-minute trailing mean price of each corrected trade. Buckets are
    sized from the landed trade rows (an upper bound of the corrected ones),
    so sizing is a plain scan rather than a second pass over corrections."""
    landed = _landed_typed(spark, root, "moving_avg").where(F.col("rec_type") == "T")
    bucket_us = bucket_for(*hottest_group(landed, ["trade_dt", "symbol"]))
    bucket = None if bucket_us is None else bucket_us / 60_000_000
    trades = correct_end_of_day(landed)
    return moving_average_trades(trades, span_minutes, bucket).select(*MA_COLUMNS)


def prior_close(spark: SparkSession, root: str) -> DataFrame:
    """Each day's closing trade per symbol and exchange, keyed by the next day."""
    trades = _corrected(spark, root, "prior_close").where(F.col("rec_type") == "T")
    return prior_day_close(trades)


def prior_close_trading_day(spark: SparkSession, root: str) -> DataFrame:
    """Each day's closing trade per symbol and exchange, keyed by the next
    day that has trades (weekends and holidays are skipped)."""
    trades = _corrected(spark, root, "prior_close_trading").where(F.col("rec_type") == "T")
    return prior_day_close(trades, "trading")


def _report_from(spark: SparkSession, root: str, job: str, fixed: DataFrame,
                 trade_date: str | None = None) -> DataFrame:
    """The quote report over stored corrections; the trailing averages are landed on the way."""
    trades = fixed.where(F.col("rec_type") == "T")
    quotes = fixed.where(F.col("rec_type") == "Q")
    bucket = report_bucket_minutes(trades, quotes, trade_date)
    ma = land_moving_averages(spark, trades, _tick_dir(spark, root, job, "moving_avg"), trade_date, bucket)
    return enrich_quotes(trades, quotes, trade_date, bucket_minutes=bucket,
                         moving_averages=ma).select(*REPORT_COLUMNS)


def _publish_report(spark: SparkSession, root: str, job: str, trade_date: str | None) -> DataFrame:
    """Publish corrections, then the report over them, both by trade date.

    After a stop between the two, the next run over the same lines starts from the
    published corrections. One day's report needs that day and the closes before it.
    """
    corrected, report = (published_dir(spark, root, job, what) for what in ("corrected", "report"))
    source = f"{stored_version(read_table(spark, root, 'tick_lines'))} {trade_date}"
    done, reported = last_run(spark, corrected), last_run(spark, report)
    if done and done.source == source and (reported is None or reported.written_at < done.written_at):
        fixed = rows_of(spark, corrected, done)
    else:
        ticks = _landed_typed(spark, root, job)
        if trade_date is not None:
            day = F.lit(str(trade_date)).cast("date")
            ticks = ticks.where(F.col("trade_dt").between(F.date_sub(day, 1), day))
        fixed = publish(correct_end_of_day(ticks), corrected, ["trade_dt", "rec_type"], source)
    return publish(_report_from(spark, root, job, fixed, trade_date), report, ["trade_dt"], source)


def quote_report(spark: SparkSession, root: str, trade_date: str | None = None) -> DataFrame:
    """Corrected quotes enriched with last trade, its average and moves from
    the prior close; the report is published by trade_dt."""
    return _publish_report(spark, root, "quote_report", trade_date)


def restated_quotes(first: DataFrame, final: DataFrame) -> DataFrame:
    """Quotes of ``final`` that ``first`` lacks (``late``) or has with other values.

    Averages differ only beyond rounding; null differs from any value.
    """
    values = ["bid_pr", "ask_pr", "last_trade_pr", "last_mov_avg_pr", "bid_pr_mv", "ask_pr_mv"]
    before = first.select(*EVENT_KEY, F.lit(True).alias("_known"), *[F.col(c).alias(f"first_{c}") for c in values])
    both = final.select(*EVENT_KEY, *[F.col(c).alias(f"final_{c}") for c in values]).join(before, EVENT_KEY, "left")
    changed = F.lit(False)
    for c in values:
        old, new = F.col(f"first_{c}"), F.col(f"final_{c}")
        if c == "last_mov_avg_pr":
            near = F.abs(old - new) <= 1e-9 * F.greatest(F.abs(old), F.abs(new))
            changed |= (old.isNull() != new.isNull()) | F.coalesce(~near, F.lit(False))
        else:
            changed |= ~old.eqNullSafe(new)
    late = F.col("_known").isNull()
    return both.where(late | changed).select(*EVENT_KEY, late.alias("late"),
                                             *[f"{when}_{c}" for when in ("first", "final") for c in values])


def quote_report_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Report rows that ticks arriving after their trade date have added or changed."""
    ticks = _landed_typed(spark, root, "restatement")
    in_time = F.col("arrival_tm") < F.date_add("trade_dt", 1).cast("timestamp_ntz")

    def report(job: str, known: DataFrame) -> DataFrame:
        return landed(report_of_ticks(known, _tick_dir(spark, root, job)), "ticks", stable_token(root), job, "report")

    return restated_quotes(report("restatement_first", ticks.where(in_time)), report("restatement_final", ticks))


def daily_summary_dir(spark: SparkSession, root: str) -> str:
    """Folder where ``daily_bar_summary`` publishes one JSON object per day."""
    return work_dir(spark, "ticks", stable_token(root), "daily_summary")


def daily_bar_summary(spark: SparkSession, root: str) -> DataFrame:
    """Low, high and volume per day and symbol; one keyed JSON object per day
    is published alongside."""
    trades = _corrected(spark, root, "daily_bars").where(F.col("rec_type") == "T")
    summary = land(summarize_daily_bars(trades), _tick_dir(spark, root, "daily_bars", "summary"), ["trade_dt"])
    keyed_json_sink(daily_summary_json(summary), daily_summary_dir(spark, root), "trade_dt")
    return summary


def tick_daily_run(spark: SparkSession, root: str, trade_date: str | None = None) -> DataFrame:
    """The whole daily job, each step reading the files the previous one wrote:
    land typed lines, publish corrections, land trailing averages, publish the
    report, return the report."""
    return _publish_report(spark, root, "run", trade_date)
