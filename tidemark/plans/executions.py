"""Trades beside the best bid and ask that stood on any exchange when they were made."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.operators.temporal import asof_join
from tidemark.plans import ticks as tick_jobs
from tidemark.plans.ticks_sql import PARSED_TICKS_CTE
from tidemark.session import fresh_work_dir
from tidemark.sources.tables import read_table

TRADE = ["trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb", "trade_pr", "trade_size"]

TRADE_EXECUTION_QUALITY_SQL = "WITH " + PARSED_TICKS_CTE + """,
made AS (SELECT * FROM corrected WHERE rec_type = 'T'),
standing AS (
  SELECT t.trade_dt, t.symbol, t.exchange, t.event_tm, t.event_seq_nb, q.exchange AS venue,
    arg_max(q.bid_pr, (q.event_tm, q.event_seq_nb)) AS bid_pr,
    arg_max(q.ask_pr, (q.event_tm, q.event_seq_nb)) AS ask_pr
  FROM made t JOIN corrected q ON q.rec_type = 'Q' AND q.trade_dt = t.trade_dt AND q.symbol = t.symbol
    AND q.event_tm < t.event_tm
  GROUP BY ALL
),
best AS (
  SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, count(*) AS n, max(bid_pr) AS bid, min(ask_pr) AS ask
  FROM standing GROUP BY ALL
)
SELECT t.trade_dt, t.symbol, t.exchange, t.event_tm, t.event_seq_nb, t.trade_pr, t.trade_size,
  CAST(coalesce(n, 0) AS INTEGER) AS quoting_exchanges, bid AS best_bid_pr, ask AS best_ask_pr,
  CASE WHEN n > 0 THEN greatest(t.trade_pr - ask, bid - t.trade_pr, 0) END AS outside_pr
FROM made t LEFT JOIN best USING (trade_dt, symbol, exchange, event_tm, event_seq_nb)
"""


def execution_quality(trades: DataFrame, quotes: DataFrame, bucket_us: int | None = None) -> DataFrame:
    """Each trade with the best standing quotes of its symbol, and how far outside them it was made.

    An exchange's quote stands from just after its time until that exchange quotes
    again or the trade date ends. Every trade is looked up once for each exchange
    that quotes its symbol on that date, which are few. ``bucket_us`` splits hot
    symbols by time.
    """
    group = ["trade_dt", "symbol", "venue"]
    standing = quotes.select("trade_dt", "symbol", F.col("exchange").alias("venue"), F.col("event_tm").alias("at"),
                             "event_seq_nb", "bid_pr", "ask_pr", F.lit(1).alias("quote"))
    asked = (trades.select(*TRADE).join(standing.select(*group).distinct(), ["trade_dt", "symbol"], "left")
             .withColumn("at", F.col("event_tm") - F.expr("INTERVAL '0.000001' SECOND")))
    found = asof_join(asked, standing, group, "at", ["quote", "bid_pr", "ask_pr"], ["event_seq_nb"], bucket_us,
                      prefix="standing_")
    best = found.groupBy(*TRADE).agg(F.count("standing_quote").cast("int").alias("quoting_exchanges"),
                                     F.max("standing_bid_pr").alias("best_bid_pr"),
                                     F.min("standing_ask_pr").alias("best_ask_pr"))
    outside = F.greatest(F.col("trade_pr") - F.col("best_ask_pr"), F.col("best_bid_pr") - F.col("trade_pr"),
                         F.lit(0).cast("decimal(31,15)"))
    return best.withColumn("outside_pr", F.when(F.col("quoting_exchanges") > 0, outside))


def trade_execution_quality(spark: SparkSession, root: str) -> DataFrame:
    """Execution quality of all corrected trades of a feed."""
    folder = fresh_work_dir(spark, "executions")
    typed = tick_jobs.land_ticks(
        tick_jobs.parse_tick_lines(read_table(spark, root, "tick_lines").select("path", "line")), f"{folder}/typed")
    fixed = tick_jobs.land_corrections(tick_jobs.correct_end_of_day(typed), f"{folder}/corrected")
    trades, quotes = fixed.where("rec_type = 'T'"), fixed.where("rec_type = 'Q'")
    rows = trades.select("trade_dt", "symbol", "event_tm").unionByName(quotes.select("trade_dt", "symbol", "event_tm"))
    return execution_quality(trades, quotes, tick_jobs.bucket_for(*tick_jobs.hottest_group(rows, ["trade_dt", "symbol"])))
