"""The tick tape with what was last known: each trade and quote beside the newest trade price, bid and ask."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.operators.temporal import forward_fill
from tidemark.plans import ticks as tick_jobs
from tidemark.plans.ticks_sql import PARSED_TICKS_CTE
from tidemark.session import fresh_work_dir
from tidemark.sources.tables import read_table

PRICES = ["trade_pr", "bid_pr", "ask_pr"]
#: Ten minutes; one task fills one exchange's ticks of a symbol in that time.
BUCKET_US = 600_000_000

FILLED_TICK_TAPE_SQL = "WITH " + PARSED_TICKS_CTE + """
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, rec_type,
  last_value(trade_pr IGNORE NULLS) OVER so_far AS last_trade_pr,
  last_value(bid_pr IGNORE NULLS) OVER so_far AS last_bid_pr,
  last_value(ask_pr IGNORE NULLS) OVER so_far AS last_ask_pr
FROM corrected
WINDOW so_far AS (PARTITION BY trade_dt, symbol, exchange ORDER BY event_tm, event_seq_nb, rec_type
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def fill_tape(ticks: DataFrame, bucket_us: int | None = BUCKET_US) -> DataFrame:
    """Each stored, corrected tick with the last trade price, bid and ask of its symbol and exchange that day.

    A tick's own prices count. Ticks of one instant are ordered by sequence number,
    quotes before trades. A price is null until the day's first one.
    """
    filled = forward_fill(ticks, ["trade_dt", "symbol", "exchange"], "event_tm", PRICES,
                          ["event_seq_nb", "rec_type"], bucket_us)
    return filled.select("trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb", "rec_type",
                         *[F.col(c).alias(f"last_{c}") for c in PRICES])


def filled_tick_tape(spark: SparkSession, root: str) -> DataFrame:
    """The filled tape of all corrected ticks of a feed."""
    folder = fresh_work_dir(spark, "tape")
    typed = tick_jobs.land_ticks(
        tick_jobs.parse_tick_lines(read_table(spark, root, "tick_lines").select("path", "line")), f"{folder}/typed")
    return fill_tape(tick_jobs.land_corrections(tick_jobs.correct_end_of_day(typed), f"{folder}/corrected"))
