"""Daily price-bar statistics per company.

Every statistic is one grouped aggregate over ``daily_prices`` (map-side
partial aggregation, one shuffle keyed by company), so a company with a long
history costs no more than its row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.numeric import safe_ratio
from tidemark.operators.relational import conditional_share, pearson_corr
from tidemark.sources.tables import read_table

PRICE_FIELDS = ["open", "high", "low", "close", "volume"]


def high_volume_ratios(bars: DataFrame) -> DataFrame:
    """High / volume per bar; null when either is null or volume is 0."""
    return bars.select("company_id", "date",
                       safe_ratio(F.col("high"), F.col("volume")).alias("hv_ratio"))


def peak_high_days(bars: DataFrame) -> DataFrame:
    """Per company, the highest high and the earliest date it was reached."""
    best = F.max(F.struct(F.col("high"),
                          (-F.unix_micros(F.col("date").cast("timestamp"))).alias("neg_t"),
                          F.col("date")))
    return (bars.where(F.col("high").isNotNull()).groupBy("company_id").agg(best.alias("b"))
                .select("company_id", F.col("b.date").alias("peak_date"),
                        F.col("b.high").alias("peak_high")))


def close_volume_summary(bars: DataFrame) -> DataFrame:
    return bars.groupBy("company_id").agg(
        F.avg("close").alias("mean_close"),
        F.min("volume").alias("min_volume"),
        F.max("volume").alias("max_volume"))


def count_days_close_below(bars: DataFrame, limit: float = 60.0) -> DataFrame:
    return bars.groupBy("company_id").agg(
        F.count_if(F.col("date").isNotNull() & (F.col("close") < F.lit(limit)))
         .alias("days_below"))


def share_days_high_above(bars: DataFrame, limit: float = 80.0) -> DataFrame:
    """100 * days with high above ``limit`` / days with a date."""
    share = conditional_share(bars, F.col("high") > F.lit(limit), ["company_id"],
                              denominator=F.col("date"))
    return share.select("company_id", F.col("pct").alias("pct_above"))


def high_volume_correlation(bars: DataFrame) -> DataFrame:
    pairs = bars.where(F.col("high").isNotNull() & F.col("volume").isNotNull()) \
                .select("company_id", "high", F.col("volume").cast("double").alias("volume"))
    present = bars.select("company_id").distinct()
    corr = pairs.groupBy("company_id").agg(pearson_corr("high", "volume").alias("corr_high_volume"))
    return present.join(corr, on="company_id", how="left")


def max_high_per_year(bars: DataFrame) -> DataFrame:
    return bars.groupBy("company_id", F.year("date").alias("year")).agg(
        F.max("high").alias("max_high"))


def avg_close_per_month(bars: DataFrame) -> DataFrame:
    return bars.groupBy("company_id", F.month("date").alias("month")).agg(
        F.avg("close").alias("avg_close"))


def describe_prices(bars: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min and max of each price and volume
    column per company, as typed numbers in long form.

    Aggregated wide first, then unpivoted, so the shuffle carries one row per
    company instead of five per bar.
    """
    aggs = []
    for c in PRICE_FIELDS:
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"{c}__n"), F.avg(v).alias(f"{c}__mean"),
                 F.stddev_samp(v).alias(f"{c}__sd"), F.min(v).alias(f"{c}__min"),
                 F.max(v).alias(f"{c}__max")]
    wide = bars.groupBy("company_id").agg(*aggs)
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("n"),
                                 F.col(f"{c}__mean").alias("mean"),
                                 F.col(f"{c}__sd").alias("stddev"),
                                 F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"))
                        for c in PRICE_FIELDS])
    return wide.select("company_id", F.inline(entries))


def minute_bar_summary(bars: DataFrame) -> DataFrame:
    """Per ticker, lowest low, highest high and total volume of a day's
    minute bars (publish with ``sources.sinks.keyed_json``)."""
    return bars.groupBy("ticker").agg(F.min("low").alias("low"), F.max("high").alias("high"),
                                      F.sum("volume").alias("volume"))


# Jobs over a table folder -------------------------------------------------


def _bars(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "daily_prices")


def high_volume_ratio(spark: SparkSession, root: str) -> DataFrame:
    return high_volume_ratios(_bars(spark, root))


def peak_high_day(spark: SparkSession, root: str) -> DataFrame:
    return peak_high_days(_bars(spark, root))


def close_volume_stats(spark: SparkSession, root: str) -> DataFrame:
    return close_volume_summary(_bars(spark, root))


def days_close_below(spark: SparkSession, root: str, limit: float = 60.0) -> DataFrame:
    return count_days_close_below(_bars(spark, root), limit)


def pct_days_high_above(spark: SparkSession, root: str, limit: float = 80.0) -> DataFrame:
    return share_days_high_above(_bars(spark, root), limit)


def high_volume_corr(spark: SparkSession, root: str) -> DataFrame:
    return high_volume_correlation(_bars(spark, root))


def max_high_by_year(spark: SparkSession, root: str) -> DataFrame:
    return max_high_per_year(_bars(spark, root))


def avg_close_by_month(spark: SparkSession, root: str) -> DataFrame:
    return avg_close_per_month(_bars(spark, root))


def daily_price_describe(spark: SparkSession, root: str) -> DataFrame:
    return describe_prices(_bars(spark, root))
