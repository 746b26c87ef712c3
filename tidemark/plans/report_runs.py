"""The published quote report, kept up to date by one run for each day of arrivals.

Late ticks change reports of earlier days. A run therefore publishes again every
trade date that the day's arrivals can have changed, and leaves the others alone.
A lasting folder holds

- ``report/run=<name>/trade_dt=<date>/``: what each run wrote, never overwritten;
- ``log/``: one file for each finished run, with control totals by trade date.

The newest finished run that wrote a trade date holds its current report. What a
stopped run has written counts for nothing, since its log entry is missing.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import time
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidemark.plans import ticks as tick_jobs
from tidemark.session import fresh_work_dir, landed, stable_token, work_dir
from tidemark.sources.sinks import land, read_or_empty
from tidemark.sources.tables import read_table

LOG_SCHEMA = ("run_dt date, known string, written_at bigint, run string, trade_dt date, quotes bigint, "
              "last_trade_total decimal(38,15), bid_move_total decimal(38,15)")
REPORT_SCHEMA = ("trade_dt date, symbol string, event_tm timestamp_ntz, event_seq_nb int, exchange string, "
                 "bid_pr decimal(30,15), bid_size int, ask_pr decimal(30,15), ask_size int, "
                 "last_trade_pr decimal(30,15), last_mov_avg_pr double, bid_pr_mv decimal(31,15), "
                 "ask_pr_mv decimal(31,15)")
ONE_DAY = dt.timedelta(days=1)
#: So many trade dates are written by the tasks that made their reports, a file for each date and task.
FEW_DATES = 10


class Run(NamedTuple):
    """One day of arrivals: a digest of all ticks known by its end, and the trade dates to publish."""

    run_dt: dt.date
    known: str
    trade_dates: list[dt.date]


def arrival_runs(ticks: DataFrame) -> list[Run]:
    """The runs that typed T and Q rows call for, in date order.

    Trades also change the next day's report, where their closes are used. Only one
    row for each pair of arrival and trade date comes to the driver.
    """
    days = (ticks.groupBy(F.col("arrival_tm").cast("date").alias("run_dt"), "trade_dt")
            .agg(F.count_if(F.col("rec_type") == "T").alias("trades"), F.count(F.lit(1)).alias("rows"),
                 F.sum(F.xxhash64(*tick_jobs.CORRECTED_COLUMNS).cast("decimal(38,0)")).alias("digest"))
            .orderBy("run_dt", "trade_dt").collect())
    runs, known = [], ""
    for run_dt in sorted({day.run_dt for day in days}):
        arrived = [day for day in days if day.run_dt == run_dt]
        known = hashlib.sha256(repr((known, [tuple(day) for day in arrived])).encode()).hexdigest()
        dates = {day.trade_dt for day in arrived} | {day.trade_dt + ONE_DAY for day in arrived if day.trades}
        runs.append(Run(run_dt, known, sorted(dates)))
    return runs


def write_run(ticks: DataFrame, run: Run, place: str) -> None:
    """Write the reports of one run, then its log entry.

    Reads the trade dates to publish and the trades of the days before them.
    """
    spark = ticks.sparkSession
    today = F.col("trade_dt").isin(run.trade_dates)
    day_before = F.col("trade_dt").isin([day - ONE_DAY for day in run.trade_dates])
    known = ticks.where((today | (day_before & (F.col("rec_type") == "T")))
                        & (F.col("arrival_tm").cast("date") <= F.lit(run.run_dt)))
    name = uuid.uuid4().hex
    report = tick_jobs.report_of_ticks(known, fresh_work_dir(spark, "report_runs"), today)
    if len(run.trade_dates) > FEW_DATES:
        report = report.hint("rebalance", "trade_dt")
    report = tick_jobs.land_report(report, f"{place}/report/run={name}")
    totals = report.groupBy("trade_dt").agg(
        F.count(F.lit(1)).alias("quotes"), F.sum("last_trade_pr").cast("decimal(38,15)").alias("last_trade_total"),
        F.sum("bid_pr_mv").cast("decimal(38,15)").alias("bid_move_total"))
    # The row without a trade date marks the run as finished, even if no date had quotes.
    (spark.range(1).select(F.lit(None).cast("date").alias("trade_dt")).unionByName(totals, allowMissingColumns=True)
     .withColumns({"run_dt": F.lit(run.run_dt), "known": F.lit(run.known),
                   "written_at": F.lit(time.time_ns()), "run": F.lit(name)})
     .coalesce(1).write.mode("append").parquet(f"{place}/log"))


def publish_runs(ticks: DataFrame, place: str) -> DataFrame:
    """Do every run that ``ticks`` call for and ``place`` doesn't hold; return the log of all of them.

    ``ticks`` are stored T and Q rows, best partitioned by trade date. After a stop,
    the first unfinished run comes next. Without new ticks nothing is written. If
    ticks of a finished day were added or changed, that run and all later ones are
    done again, since each knew those ticks.
    """
    spark = ticks.sparkSession
    if not ticks.inputFiles():  # Every run reads them several times.
        ticks = landed(ticks, "report_runs", "ticks")
    runs = arrival_runs(ticks)
    log = _current_log(spark, place)
    finished = {(row.run_dt, row.known) for row in log.select("run_dt", "known").distinct().collect()}
    behind = next((i for i, run in enumerate(runs) if (run.run_dt, run.known) not in finished), len(runs))
    for run in runs[behind:]:
        write_run(ticks, run, place)
    wanted = spark.createDataFrame([(run.run_dt, run.known) for run in runs], "run_dt date, known string")
    return (_current_log(spark, place).join(wanted, ["run_dt", "known"], "left_semi").where("trade_dt IS NOT NULL")
            .select("run_dt", "trade_dt", "quotes", "last_trade_total", "bid_move_total"))


def _current_log(spark: SparkSession, place: str) -> DataFrame:
    """Log rows but for those of runs done again, or followed by an earlier day's run done again.

    The log has a few rows for each day, so that one task can order it.
    """
    since = Window.orderBy(F.col("written_at").desc()).rangeBetween(Window.unboundedPreceding, -1)
    return (read_or_empty(spark, f"{place}/log", LOG_SCHEMA)
            .withColumn("redone_from", F.min("run_dt").over(since))
            .where(F.col("redone_from").isNull() | (F.col("redone_from") > F.col("run_dt"))))


def published_report(spark: SparkSession, place: str) -> DataFrame:
    """The current report of every trade date; only the files that hold it are listed and read."""
    current = (_current_log(spark, place).where("trade_dt IS NOT NULL")
               .groupBy("trade_dt").agg(F.max_by("run", "run_dt").alias("run")).collect())
    if not current:
        return spark.createDataFrame([], REPORT_SCHEMA)
    return (spark.read.schema(REPORT_SCHEMA).option("basePath", f"{place}/report")
            .parquet(*[f"{place}/report/run={row.run}/trade_dt={row.trade_dt}" for row in current])
            .select(*tick_jobs.REPORT_COLUMNS))


def report_place(spark: SparkSession, root: str) -> str:
    """The lasting folder of the report over the tables in ``root``."""
    return work_dir(spark, "ticks", stable_token(root), "published_report")


def quote_report_publish_runs(spark: SparkSession, root: str) -> DataFrame:
    """Bring the published quote report up to date; control totals by run and trade date."""
    typed = land(tick_jobs.parse_tick_lines(read_table(spark, root, "tick_lines").select("path", "line"))
                 .select(*tick_jobs.TICK_COLUMNS), fresh_work_dir(spark, "report_runs"), ["rec_type", "trade_dt"])
    return publish_runs(typed.where(F.col("rec_type").isin("T", "Q")), report_place(spark, root))
