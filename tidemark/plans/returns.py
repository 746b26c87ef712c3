"""What portfolios and dividend trades would have returned, from stored prices and dividends."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tidemark.functions.numeric import four_price_mean, simple_return
from tidemark.plans.investing import dividend_holding_returns
from tidemark.session import landed
from tidemark.sources.tables import read_table

#: Days between two ex-dates after which all returns of the earlier one are known: 42 after it, 42 before the later.
KNOWN_AFTER = 84


def choose_windows(returns: DataFrame, min_events: int = 1) -> DataFrame:
    """For each dividend, the buy and sell days that did best for earlier dividends of its ticker.

    ``returns`` has a row per dividend and window. Only dividends more than :data:`KNOWN_AFTER` days earlier
    count. Running sums per ticker and window replace a join of each dividend with all earlier ones.
    """
    excess = F.col("ticker_return") - F.col("index_return")
    excess = F.when(F.abs(excess) < float("inf"), excess)
    past = (Window.partitionBy("ticker", "buy_days", "sell_days").orderBy("_day")
            .rangeBetween(Window.unboundedPreceding, -KNOWN_AFTER - 1))
    tried = returns.select(
        "ticker", "freq_type", "ex_div_date", "buy_days", "sell_days", "ticker_return", "index_return",
        excess.alias("excess"), F.unix_date(F.col("ex_div_date").cast("date")).alias("_day")).select(
        "*", F.count("excess").over(past).alias("past_events"), F.avg("excess").over(past).alias("past_excess"))
    best = F.struct(F.round("past_excess", 9), F.col("buy_days") - F.col("sell_days"), "buy_days")
    columns = ["buy_days", "sell_days", "past_events", "past_excess", "ticker_return", "index_return", "excess"]
    return (tried.where(F.col("past_events") >= max(min_events, 1)).groupBy("ticker", "freq_type", "ex_div_date")
            .agg(F.max_by(F.struct(*columns), best).alias("chosen"))
            .select("ticker", "freq_type", "ex_div_date", "chosen.*"))


def dividend_capture_backtest(spark: SparkSession, root: str, min_events: int = 1) -> DataFrame:
    """Choose each dividend's buy and sell days by earlier dividends, and show what they returned."""
    return choose_windows(landed(dividend_holding_returns(spark, root), "returns", "pairs"), min_events)


def total_returns(companies: DataFrame, dividends: DataFrame, prices: DataFrame, start: dt.date | str | None = None,
                  end: dt.date | str | None = None, tickers: Sequence[str] | None = None,
                  benchmark: int | None = None) -> DataFrame:
    """Return of each company, dividends included, and of equal money in all of them (null ``company_id``).

    A company is bought on its first and sold on its last day in the range with a usable price.
    """
    if benchmark is None:
        benchmark = companies.where("is_index").agg(F.min("company_id")).scalar()
    else:
        benchmark = F.lit(benchmark)
    chosen = companies.where(~F.col("is_index") if tickers is None else F.col("ticker").isin(list(tickers)))
    price = four_price_mean(F.col("open"), F.col("high"), F.col("low"), F.col("close"))
    usable = prices.select("company_id", "date", price.alias("price")).where("price > 0").where(
        F.col("price") < float("inf"))
    ranged = usable
    if start is not None:
        ranged = ranged.where(F.col("date").cast("date") >= F.lit(str(start)).cast("date"))
    if end is not None:
        ranged = ranged.where(F.col("date").cast("date") <= F.lit(str(end)).cast("date"))
    held = ranged.groupBy("company_id").agg(
        F.min("date").alias("buy_date"), F.max("date").alias("sell_date"),
        F.min_by("price", "date").alias("buy_price"), F.max_by("price", "date").alias("sell_price"))
    held = chosen.select("company_id", "ticker").join(held, "company_id")
    paid = (held.join(dividends.select("company_id", "ex_div_date", "adj_amount"), "company_id")
            .where("buy_date < ex_div_date and ex_div_date <= sell_date")
            .groupBy("company_id").agg(F.sum("adj_amount").alias("dividends")))
    index = usable.where(F.col("company_id") == benchmark)

    def on(day: str) -> DataFrame:
        return index.select(F.col("date").alias(f"{day}_date"), F.col("price").alias(f"{day}_index"))

    def column(name: str) -> Column:
        return F.col(name)

    rows = (held.join(paid, "company_id", "left").join(on("buy"), "buy_date", "left").join(on("sell"), "sell_date", "left")
            .withColumn("dividends", F.coalesce("dividends", F.lit(0.0)))
            .select("company_id", "ticker", "buy_date", "sell_date", "buy_price", "sell_price", "dividends",
                    simple_return(column("buy_price"), column("sell_price"), column("dividends")).alias("total_return"),
                    simple_return(column("buy_index"), column("sell_index")).alias("index_return")))
    rows = landed(rows, "returns", "companies")
    return rows.unionByName(rows.agg(F.avg("total_return").alias("total_return"),
                                     F.avg("index_return").alias("index_return")), allowMissingColumns=True)


def portfolio_total_return(spark: SparkSession, root: str, start: dt.date | str | None = None,
                           end: dt.date | str | None = None, tickers: Sequence[str] | None = None,
                           benchmark: int | None = None) -> DataFrame:
    """Return of a portfolio over a timeframe, beside the benchmark's."""
    tables = [read_table(spark, root, name) for name in ("companies", "dividends", "daily_prices")]
    return total_returns(*tables, start, end, tickers, benchmark)
