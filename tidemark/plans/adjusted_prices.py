"""Stored prices restated for the dividends paid after them.

Changes of restated prices show the return with dividends reinvested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidemark.operators.temporal import asof_join
from tidemark.sources.tables import read_table

ADJUSTED_PRICE_HISTORY_SQL = """
WITH usable AS (SELECT company_id, date, close FROM daily_prices WHERE close > 0 AND isfinite(close)),
paid AS (
  SELECT company_id, ex_div_date, sum(coalesce(adj_amount, 0)) AS amount
  FROM dividends WHERE company_id IS NOT NULL AND ex_div_date IS NOT NULL GROUP BY ALL
),
based AS (
  SELECT p.company_id, p.ex_div_date, 1 - p.amount / arg_max(u.close, (u.date, u.close)) AS factor
  FROM paid p JOIN usable u ON u.company_id = p.company_id AND u.date < p.ex_div_date
  GROUP BY p.company_id, p.ex_div_date, p.amount
),
factors AS (
  SELECT b.* FROM based b JOIN (SELECT company_id, max(date) AS last FROM usable GROUP BY ALL) USING (company_id)
  WHERE CAST(ex_div_date AS DATE) <= CAST(last AS DATE) AND factor > 0 AND factor <= 1
),
later AS (
  SELECT p.company_id, p.date, product(f.factor) AS factor
  FROM (SELECT DISTINCT company_id, date FROM daily_prices) p
  JOIN factors f ON f.company_id = p.company_id AND f.ex_div_date > p.date GROUP BY ALL
)
SELECT p.company_id, p.date, coalesce(factor, 1) AS adj_factor, open * coalesce(factor, 1) AS adj_open,
  high * coalesce(factor, 1) AS adj_high, low * coalesce(factor, 1) AS adj_low, close * coalesce(factor, 1) AS adj_close
FROM daily_prices p LEFT JOIN later USING (company_id, date)
"""


def dividend_factors(prices: DataFrame, dividends: DataFrame) -> DataFrame:
    """``company_id, ex_div_date, factor``: what each ex-date leaves of the price before it.

    Dividends of one date count together. An ex-date is left out if no usable close
    (finite, above 0) comes before it, if it lies after the last one, or if the
    factor isn't above 0 and at most 1.
    """
    usable = prices.where((F.col("close") > 0) & (F.col("close") < float("inf"))).select("company_id", "date", "close")
    paid = (dividends.where("company_id IS NOT NULL AND ex_div_date IS NOT NULL")
            .groupBy("company_id", "ex_div_date").agg(F.sum(F.coalesce("adj_amount", F.lit(0.0))).alias("amount"))
            .withColumn("date", F.col("ex_div_date") - F.expr("INTERVAL '0.000001' SECOND")))
    based = asof_join(paid, usable, ["company_id"], "date", ["close"], ["close"], prefix="base_")
    return (based.join(usable.groupBy("company_id").agg(F.max("date").alias("last")), "company_id")
            .where(F.col("ex_div_date").cast("date") <= F.col("last").cast("date"))
            .select("company_id", "ex_div_date", (1 - F.col("amount") / F.col("base_close")).alias("factor"))
            .where("factor > 0 AND factor <= 1"))


def adjust_prices(prices: DataFrame, dividends: DataFrame) -> DataFrame:
    """Every row of ``prices`` times the factors of its company's later ex-dates."""
    factors = dividend_factors(prices, dividends)
    later = (Window.partitionBy("company_id").orderBy(F.col("ex_div_date").desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    since = factors.select("company_id", F.col("ex_div_date").alias("date"),
                           F.coalesce(F.product("factor").over(later), F.lit(1.0)).alias("factor"))
    from_start = (factors.groupBy("company_id").agg(F.product("factor").alias("factor"))
                  .withColumn("date", F.lit("0001-01-01").cast("timestamp_ntz")))
    stored = ["open", "high", "low", "close"]
    adjusted = asof_join(prices.select("company_id", "date", *stored), since.unionByName(from_start),
                         ["company_id"], "date", ["factor"], prefix="adj_")
    factor = F.coalesce("adj_factor", F.lit(1.0))
    return adjusted.select("company_id", "date", factor.alias("adj_factor"),
                           *[(F.col(c) * factor).alias(f"adj_{c}") for c in stored])


def adjusted_price_history(spark: SparkSession, root: str) -> DataFrame:
    """All stored daily prices, restated for later dividends."""
    return adjust_prices(read_table(spark, root, "daily_prices"), read_table(spark, root, "dividends"))
