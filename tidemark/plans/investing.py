"""Investing tables and the dividend event study.

Keyed tables: ``companies`` (key company_id), ``daily_prices`` (company_id,
date) and ``dividends`` (company_id, ex_div_date, freq_type). Refresh steps
merge staged downloads into them set-wise (all tickers at once) and write each
new table state as a new version, never over the version being read.

The event study asks which buy day before, and sell day on or after, an
ex-dividend date beat the benchmark index:

- ``event_price_panel``: each dividend with every price day within +-42
  calendar days, the stock's mean daily price and the index's on that day;
- ``holding_returns``: every (buy, sell) pair of one dividend's panel rows;
- ``excess_partials`` and ``excess_by_ticker_days`` / ``excess_by_days`` /
  ``excess_by_weeks``: mean excess return per ticker and day offsets, pooled
  per day offsets, and pooled per week offsets, the coarser grains
  re-aggregated from the finest one's sums and counts;
- ``best_window``: each ticker's best buy and sell offsets.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.dates import as_timestamp_literal, midnight, minus_days, week_bucket
from tidemark.functions.numeric import four_price_mean, simple_return
from tidemark.functions.text import empty_to_null, leading_token, normalize_symbol
from tidemark.operators.maintenance import assign_surrogate_keys, delete_by_key, upsert
from tidemark.operators.temporal import latest_per_key, range_join
from tidemark.session import fresh_work_dir, stable_token, work_dir
from tidemark.sources.json_records import flatten_json_records, invalid_json_records
from tidemark.sources.published import publish
from tidemark.sources.sinks import land, write_versioned
from tidemark.sources.tables import read_table

COMPANY_COLUMNS = ["company_id", "name", "description", "ticker", "sector", "industry",
                   "founded", "index_add_date", "index_remove_date", "is_index",
                   "has_dividend", "updated_at"]
PRICE_COLUMNS = ["company_id", "date", "open", "high", "low", "close", "volume", "updated_at"]
DIVIDEND_COLUMNS = ["company_id", "freq_type", "declare_date", "ex_div_date", "record_date",
                    "pay_date", "amount", "adj_amount", "split_adj_factor", "updated_at"]
PANEL_COLUMNS = ["ticker", "freq_type", "ex_div_date", "adj_amount", "price_date",
                 "ex_div_days", "avg_price", "index_avg_price"]
RETURN_COLUMNS = ["ticker", "freq_type", "ex_div_date", "buy_days", "sell_days", "buy_price",
                  "sell_price", "dividend", "buy_index_price", "sell_index_price",
                  "ticker_return", "index_return"]
GRAIN_COLUMNS = ["ticker", "buy_days", "sell_days", "total_days_held", "num_ex_div_dates",
                 "return_vs_index"]
WEEK_GRAIN_COLUMNS = ["ticker", "buy_weeks", "sell_weeks", "total_weeks_held",
                      "num_ex_div_dates", "return_vs_index"]

# Default run time of the scheduled refresh used by the registered jobs.
DEFAULT_AS_OF = "2025-01-08 00:00:00"

# Raw dividend-history response: {"data": [{id, type, attributes: {...}}]}.
DIVIDEND_PAYLOAD_SCHEMA = T.StructType([
    T.StructField("data", T.ArrayType(T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("attributes", T.StructType([
            T.StructField("year", T.LongType()),
            T.StructField("amount", T.StringType()),
            T.StructField("ex_date", T.StringType()),
            T.StructField("freq", T.StringType()),
            T.StructField("declare_date", T.StringType()),
            T.StructField("pay_date", T.StringType()),
            T.StructField("record_date", T.StringType()),
            T.StructField("date", T.StringType()),
            T.StructField("adjusted_amount", T.DoubleType()),
            T.StructField("split_adj_factor", T.DoubleType()),
        ])),
    ]))),
])

FLAT_DIVIDEND_COLUMNS = ["ticker", "fetched_at", "id", "type", "year", "amount", "ex_date",
                         "freq", "declare_date", "pay_date", "record_date", "date",
                         "adjusted_amount", "split_adj_factor"]


def _ts(value: str | dt.datetime | Column) -> Column:
    return value if isinstance(value, Column) else as_timestamp_literal(value)


# Index membership page -------------------------------------------------------


def _cell(i: int) -> Column:
    return F.get(F.col("cells"), i)


def index_members(page_rows: DataFrame) -> DataFrame:
    """Current-member rows of the index page (table 0), cells named and typed.

    Empty or missing cells become null; cik is the digits of its cell.
    """
    rows = page_rows.where((F.col("table_no") == 0) & ~F.col("is_header"))
    names = ["symbol", "security", "sec_filings", "sector", "sub_industry", "headquarters",
             "date_first_added"]
    cik = _cell(7)
    return rows.select(
        "fetched_at", "row_no",
        *[empty_to_null(_cell(i)).alias(n) for i, n in enumerate(names)],
        F.when(cik.rlike(r"^[0-9]+$"), cik.try_cast("bigint")).alias("cik"),
        empty_to_null(_cell(8)).alias("founded"),
    )


def index_changes(page_rows: DataFrame) -> DataFrame:
    """Membership-change rows of the index page (table 1, below its two
    header rows); the date reads like 'March 4, 2019'."""
    rows = page_rows.where((F.col("table_no") == 1) & ~F.col("is_header"))
    names = ["added_ticker", "added_security", "removed_ticker", "removed_security", "reason"]
    return rows.select(
        "fetched_at", "row_no",
        F.try_to_date(_cell(0), "MMMM d, yyyy").alias("change_date"),
        *[empty_to_null(_cell(i + 1)).alias(n) for i, n in enumerate(names)],
    )


def _founded_year(text: Column) -> Column:
    """Integer before the first space, then before the first '/'."""
    token = leading_token(text, " ", "/")
    return F.when(token.rlike(r"^[+-]?[0-9]+$"), token.try_cast("int"))


def _added_date(text: Column) -> Column:
    """Date before ' (' as a midnight timestamp ('1995-02-14 (1970-06-01)')."""
    return midnight(F.substring_index(text, " (", 1))


def refresh_companies(companies: DataFrame, page_rows: DataFrame,
                      as_of: str | dt.datetime) -> DataFrame:
    """The new companies table after reading the index membership page.

    Members whose ticker (cell 0) is stored get name, sector, industry,
    founding year and add date from the page, is_index false and
    updated_at as_of; unknown members become new rows with those values;
    then each removed ticker (cell 3, with a non-empty cell 4) that is still
    unknown becomes one new row named by cell 4. Repeated tickers on the
    page keep their greatest row_no. New ids follow the largest stored id.
    """
    stamp = _ts(as_of)
    body = page_rows.where(~F.col("is_header"))
    latest = [F.col("row_no").desc(), F.col("fetched_at").desc()]
    members = latest_per_key(
        body.where(F.col("table_no") == 0).withColumn("ticker", _cell(0)).where(
            F.col("ticker").isNotNull()), ["ticker"], latest)
    members = members.select(
        "ticker",
        _cell(1).alias("name"), _cell(3).alias("sector"), _cell(4).alias("industry"),
        _founded_year(_cell(8)).alias("founded"),
        _added_date(_cell(6)).alias("index_add_date"),
        F.lit(False).alias("is_index"), stamp.alias("updated_at"))
    update_cols = ["name", "sector", "industry", "founded", "index_add_date", "is_index",
                   "updated_at"]
    marks = members.select("ticker", *[F.col(c).alias(f"_m_{c}") for c in update_cols],
                           F.lit(True).alias("_m"))
    hit = F.col("_m").isNotNull()
    stored = companies.select(*COMPANY_COLUMNS).join(marks, on="ticker", how="left").select(
        *[F.when(hit, F.col(f"_m_{c}")).otherwise(F.col(c)).alias(c) if c in update_cols
          else F.col(c) for c in COMPANY_COLUMNS])
    new_members = members.join(companies.select("ticker"), on="ticker", how="left_anti")
    removed = latest_per_key(
        body.where((F.col("table_no") == 1) & (_cell(4) != F.lit("")) & _cell(3).isNotNull())
            .withColumn("ticker", _cell(3)), ["ticker"], latest)
    removed = (removed.select("ticker", _cell(4).alias("name"))
                      .join(companies.select("ticker"), on="ticker", how="left_anti")
                      .join(members.select("ticker"), on="ticker", how="left_anti")
                      .select("ticker", "name", F.lit(False).alias("is_index"),
                              stamp.alias("updated_at")))
    fresh = new_members.unionByName(removed, allowMissingColumns=True)
    fresh = assign_surrogate_keys(companies, fresh, "company_id", [F.col("ticker")])
    types = dict(companies.select(*COMPANY_COLUMNS).dtypes)
    fresh = fresh.select(*[(F.col(c) if c in fresh.columns else F.lit(None)).cast(types[c]).alias(c)
                           for c in COMPANY_COLUMNS])
    return stored.unionByName(fresh)


def delete_companies(companies: DataFrame, tickers: DataFrame) -> DataFrame:
    """Companies whose ticker is not listed (exact text; nulls match nothing)."""
    return delete_by_key(companies, tickers.select("ticker"), ["ticker"]).select(
        *companies.columns)


# Work lists ------------------------------------------------------------------


def stale_price_tickers(companies: DataFrame, prices: DataFrame, as_of: str | dt.datetime,
                        days: int = 0, n: int = 1000) -> DataFrame:
    """Normalized tickers with no stored price after as_of minus ``days``,
    in binary order, the first ``n``."""
    cutoff = minus_days(_ts(as_of), days)
    fresh = prices.where(F.col("date") > cutoff).select("company_id")
    stale = (companies.where(F.col("ticker").isNotNull())
                      .join(fresh, on="company_id", how="left_anti")
                      .select(normalize_symbol(F.col("ticker")).alias("ticker")).distinct())
    return stale.orderBy("ticker").limit(n)


def stale_dividend_tickers(companies: DataFrame, dividends: DataFrame,
                           as_of: str | dt.datetime, days: int = 0, n: int = 1000) -> DataFrame:
    """Normalized tickers of payers with no ex-date after as_of minus ``days``."""
    cutoff = minus_days(_ts(as_of), days)
    fresh = dividends.where(F.col("ex_div_date") > cutoff).select("company_id")
    stale = (companies.where((F.col("has_dividend") == F.lit(True)) & F.col("ticker").isNotNull())
                      .join(fresh, on="company_id", how="left_anti")
                      .select(normalize_symbol(F.col("ticker")).alias("ticker")).distinct())
    return stale.orderBy("ticker").limit(n)


# Staged downloads --------------------------------------------------------------


def _company_of(staged: DataFrame, companies: DataFrame) -> DataFrame:
    """Attach company_id to staged rows whose ticker equals a stored ticker
    with '.' read as '-'; other staged rows are dropped."""
    ids = companies.where(F.col("ticker").isNotNull()).select(
        "company_id", normalize_symbol(F.col("ticker")).alias("ticker"))
    return staged.join(ids, on="ticker", how="inner")


def refresh_prices(prices: DataFrame, staged: DataFrame, companies: DataFrame,
                   as_of: str | dt.datetime) -> DataFrame:
    """Upsert staged bars on (company_id, date).

    Per key the latest fetch wins, then the greatest close. Matches take the
    staged open/high/low/close/volume (nulls too) and updated_at = as_of,
    whatever the date; new keys are inserted only for dates from 1980-01-01
    up to the day before as_of.
    """
    stamp = _ts(as_of)
    batch = _company_of(staged, companies)
    batch = latest_per_key(batch, ["company_id", "date"],
                           [F.col("fetched_at").desc(), F.col("close").desc_nulls_last()])
    batch = batch.select("company_id", "date", "open", "high", "low", "close", "volume")
    day = stamp.cast("date")
    return upsert(
        prices.select(*PRICE_COLUMNS), batch, ["company_id", "date"],
        ["open", "high", "low", "close", "volume"], stamp={"updated_at": stamp},
        insert_when=lambda d: (d["date"] >= as_timestamp_literal("1980-01-01 00:00:00"))
        & (d["date"].cast("date") < day))


def flag_dividend_payers(companies: DataFrame, staged: DataFrame,
                         as_of: str | dt.datetime) -> DataFrame:
    """Set has_dividend and updated_at on companies whose staged download
    shows a dividend; never clear a flag."""
    payers = _company_of(staged.where(F.col("dividends") > 0).select("ticker").distinct(),
                         companies).select("company_id").distinct()
    hit = F.col("_pay").isNotNull()
    joined = companies.join(payers.withColumn("_pay", F.lit(True)), on="company_id", how="left")
    return joined.select(*[
        F.when(hit, F.lit(True)).otherwise(F.col(c)).alias(c) if c == "has_dividend"
        else F.when(hit, _ts(as_of)).otherwise(F.col(c)).alias(c) if c == "updated_at"
        else F.col(c)
        for c in companies.columns])


def flatten_dividend_payloads(payloads: DataFrame) -> DataFrame:
    """One row per element of each valid payload's ``data`` array."""
    return flatten_json_records(payloads, "payload", DIVIDEND_PAYLOAD_SCHEMA, "data",
                                keep=("ticker", "fetched_at"), nested="attributes").select(
        *FLAT_DIVIDEND_COLUMNS)


def invalid_dividend_payloads(payloads: DataFrame) -> DataFrame:
    """Payloads that are not valid JSON of the documented shape."""
    return invalid_json_records(payloads, "payload", DIVIDEND_PAYLOAD_SCHEMA)


def refresh_dividends(dividends: DataFrame, payloads: DataFrame, companies: DataFrame,
                      as_of: str | dt.datetime) -> DataFrame:
    """Upsert dividend records from raw payloads on (company_id, ex_div_date,
    freq_type); the latest fetch, then the greatest id, wins per key."""
    stamp = _ts(as_of)
    recs = _company_of(flatten_dividend_payloads(payloads), companies)
    recs = recs.select(
        "company_id", "fetched_at", "id",
        midnight(F.col("ex_date")).alias("ex_div_date"),
        F.col("freq").alias("freq_type"),
        midnight(F.col("declare_date")).alias("declare_date"),
        midnight(F.col("record_date")).alias("record_date"),
        midnight(F.col("pay_date")).alias("pay_date"),
        F.col("amount").try_cast("double").alias("amount"),
        F.col("adjusted_amount").alias("adj_amount"),
        F.col("split_adj_factor"),
    ).where(F.col("ex_div_date").isNotNull())
    recs = latest_per_key(recs, ["company_id", "ex_div_date", "freq_type"],
                          [F.col("fetched_at").desc(), F.col("id").desc()])
    return upsert(dividends.select(*DIVIDEND_COLUMNS), recs.drop("fetched_at", "id"),
                  ["company_id", "ex_div_date", "freq_type"],
                  ["declare_date", "record_date", "pay_date", "amount", "adj_amount",
                   "split_adj_factor"], stamp={"updated_at": stamp})


# Event study -------------------------------------------------------------------


def event_price_panel(companies: DataFrame, dividends: DataFrame, prices: DataFrame,
                      width: int = 42, benchmark_id: int | None = None) -> DataFrame:
    """Each payer's dividends with every price day within +-``width`` days.

    A payer without dividends gives one row with null dividend and price
    columns; a dividend without a price in range gives one row with null
    price columns. The benchmark (default: the company flagged is_index, of
    several the one with the smallest id) is matched on the same date; it holds at most one row per day, which bounds
    the broadcast.
    """
    payers = companies.where(F.col("has_dividend") == F.lit(True)).select("company_id", "ticker")
    divs = dividends.select("company_id", "freq_type", "ex_div_date", "adj_amount")
    events = payers.join(divs, on="company_id", how="inner")
    series = prices.select("company_id", F.col("date").alias("price_date"),
                           four_price_mean(F.col("open"), F.col("high"), F.col("low"),
                                           F.col("close")).alias("avg_price"))
    joined = range_join(events, series, ["company_id"], "ex_div_date", "price_date",
                        width, width)
    no_divs = payers.join(divs.select("company_id").distinct(), on="company_id", how="left_anti")
    joined = joined.unionByName(no_divs, allowMissingColumns=True)
    if benchmark_id is None:
        bench_ids = companies.where(F.col("is_index") == F.lit(True)).agg(F.min("company_id").alias("company_id"))
    else:
        bench_ids = companies.where(F.col("company_id") == F.lit(benchmark_id)).select("company_id")
    bench = (prices.join(bench_ids, on="company_id", how="left_semi")
                   .select(F.col("date").alias("price_date"),
                           four_price_mean(F.col("open"), F.col("high"), F.col("low"),
                                           F.col("close")).alias("index_avg_price")))
    panel = joined.join(F.broadcast(bench), on="price_date", how="left")
    return panel.select(
        "ticker", "freq_type", "ex_div_date", "adj_amount", "price_date",
        F.datediff(F.col("price_date").cast("date"), F.col("ex_div_date").cast("date"))
         .alias("ex_div_days"),
        "avg_price", "index_avg_price")


def holding_returns(panel: DataFrame, width: int = 42) -> DataFrame:
    """Every (buy, sell) pair of one dividend's panel rows: buy offsets
    -width..-1, sell offsets 0..width. One dividend yields at most
    width * (width + 1) pairs, whatever the size of the data."""
    key = ["ticker", "ex_div_date", "freq_type"]
    buy = panel.where(F.col("ex_div_days").between(-width, -1)).select(
        *key, F.col("ex_div_days").alias("buy_days"), F.col("avg_price").alias("buy_price"),
        F.col("index_avg_price").alias("buy_index_price"))
    sell = panel.where(F.col("ex_div_days").between(0, width)).select(
        *key, F.col("ex_div_days").alias("sell_days"), F.col("avg_price").alias("sell_price"),
        F.col("index_avg_price").alias("sell_index_price"),
        F.col("adj_amount").alias("dividend"))
    pairs = buy.join(sell, on=key, how="inner")
    return pairs.select(
        *key[:1], "freq_type", "ex_div_date", "buy_days", "sell_days", "buy_price",
        "sell_price", "dividend", "buy_index_price", "sell_index_price",
        simple_return(F.col("buy_price"), F.col("sell_price"), F.col("dividend"))
         .alias("ticker_return"),
        simple_return(F.col("buy_index_price"), F.col("sell_index_price")).alias("index_return"),
    )


def excess_partials(returns: DataFrame) -> DataFrame:
    """Sum and counts of excess return per (ticker, buy_days, sell_days), the
    finest grain; coarser grains re-aggregate these instead of the pairs."""
    excess = F.col("ticker_return") - F.col("index_return")
    return returns.groupBy("ticker", "buy_days", "sell_days").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(excess).alias("excess_sum"),
        F.count(excess).alias("excess_n"),
    )


def _mean(sum_col: str, n_col: str) -> Column:
    return F.try_divide(F.col(sum_col), F.col(n_col).cast("double"))


def excess_by_ticker_days(partials: DataFrame) -> DataFrame:
    return partials.select(
        "ticker", "buy_days", "sell_days",
        (F.col("sell_days") - F.col("buy_days")).alias("total_days_held"),
        F.col("rows").alias("num_ex_div_dates"),
        _mean("excess_sum", "excess_n").alias("return_vs_index"))


def excess_by_days(partials: DataFrame) -> DataFrame:
    """Pooled over tickers, weighted by pair row, labelled '_ALL_DAYS'."""
    g = partials.groupBy("buy_days", "sell_days").agg(
        F.sum("rows").alias("rows"), F.sum("excess_sum").alias("excess_sum"),
        F.sum("excess_n").alias("excess_n"))
    return g.select(
        F.lit("_ALL_DAYS").alias("ticker"), "buy_days", "sell_days",
        (F.col("sell_days") - F.col("buy_days")).alias("total_days_held"),
        F.col("rows").alias("num_ex_div_dates"),
        _mean("excess_sum", "excess_n").alias("return_vs_index"))


def excess_by_weeks(partials: DataFrame) -> DataFrame:
    """Pooled by week offsets (floor of days / 7), labelled '_ALL_WEEKS'."""
    g = (partials.withColumn("buy_weeks", week_bucket(F.col("buy_days")).cast("bigint"))
                 .withColumn("sell_weeks", week_bucket(F.col("sell_days")).cast("bigint"))
                 .groupBy("buy_weeks", "sell_weeks").agg(
                     F.sum("rows").alias("rows"), F.sum("excess_sum").alias("excess_sum"),
                     F.sum("excess_n").alias("excess_n")))
    return g.select(
        F.lit("_ALL_WEEKS").alias("ticker"), "buy_weeks", "sell_weeks",
        (F.col("sell_weeks") - F.col("buy_weeks")).alias("total_weeks_held"),
        F.col("rows").alias("num_ex_div_dates"),
        _mean("excess_sum", "excess_n").alias("return_vs_index"))


def best_window(grid: DataFrame, min_events: int = 1) -> DataFrame:
    """Per ticker, the competing row with the greatest return_vs_index; ties
    go to the shorter hold, then the later buy day."""
    comp = grid.where((F.col("num_ex_div_dates") >= min_events)
                      & F.col("return_vs_index").isNotNull())
    return latest_per_key(comp, ["ticker"], [F.col("return_vs_index").desc(),
                                             F.col("total_days_held").asc(),
                                             F.col("buy_days").desc()]).select(*GRAIN_COLUMNS)


def coverage(companies: DataFrame, prices: DataFrame) -> DataFrame:
    """First and last price date and number of price rows per company."""
    agg = prices.groupBy("company_id").agg(F.min("date").alias("first_date"),
                                           F.max("date").alias("last_date"),
                                           F.count(F.lit(1)).alias("price_days"))
    return (companies.select("company_id", "ticker", "name", "is_index")
            .join(agg, on="company_id", how="left")
            .select("company_id", "ticker", "name", "is_index", "first_date", "last_date",
                    F.coalesce(F.col("price_days"), F.lit(0)).alias("price_days"))
            .orderBy(F.col("is_index").desc(), F.col("name")))


# Jobs over a table folder ------------------------------------------------------


def _dir(spark: SparkSession, root: str, *parts: str) -> str:
    return work_dir(spark, "investing", stable_token(root), *parts)


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def _publish(spark: SparkSession, df: DataFrame, table_dir: str) -> DataFrame:
    """Write ``df`` as the table's new version and read that version back."""
    return spark.read.parquet(write_versioned(spark, df, table_dir))


def _new_dir(spark: SparkSession, root: str, *parts: str) -> str:
    """A new folder for what one run writes, so that runs never see each other's rows."""
    return fresh_work_dir(spark, "investing", stable_token(root), *parts)


def dividend_event_panel(spark: SparkSession, root: str, width: int = 42,
                         benchmark: int | None = None) -> DataFrame:
    """The event panel, published by ticker: a rerun replaces the tickers that it
    finds. ``benchmark`` is the company_id to compare with (default: the company
    flagged is_index); panels of other parameters have their own folders."""
    companies, dividends, prices = _tables(spark, root, "companies", "dividends", "daily_prices")
    return publish(event_price_panel(companies, dividends, prices, width, benchmark).select(*PANEL_COLUMNS),
                   _dir(spark, root, "event_panel", f"{width}-days-against-{benchmark or 'index'}"), ["ticker"])


def _panel(spark: SparkSession, root: str, job: str) -> DataFrame:
    """The event panel, landed by ticker for ``job`` and read back: the pair
    join reads it twice, and a stored panel is not recomputed for each side."""
    companies, dividends, prices = _tables(spark, root, "companies", "dividends", "daily_prices")
    return land(event_price_panel(companies, dividends, prices).select(*PANEL_COLUMNS),
                _new_dir(spark, root, job, "panel"), ["ticker"])


def dividend_holding_returns(spark: SparkSession, root: str) -> DataFrame:
    return holding_returns(_panel(spark, root, "returns")).select(*RETURN_COLUMNS)


def _write_grains(spark: SparkSession, partials: DataFrame, out: str) -> DataFrame:
    """Write the three grains as separate datasets from one set of partials."""
    stored = land(partials, f"{out}/partials", ["ticker"])
    excess_by_days(stored).write.parquet(f"{out}/all_days")
    excess_by_weeks(stored).write.parquet(f"{out}/all_weeks")
    return land(excess_by_ticker_days(stored).select(*GRAIN_COLUMNS), f"{out}/ticker_days", ["ticker"])


def excess_by_ticker_days_job(spark: SparkSession, root: str) -> DataFrame:
    """Excess return per ticker and day offsets; all three grains are written."""
    partials = excess_partials(holding_returns(_panel(spark, root, "ticker_days")))
    return _write_grains(spark, partials, _new_dir(spark, root, "grains"))


def excess_by_days_job(spark: SparkSession, root: str) -> DataFrame:
    return excess_by_days(excess_partials(holding_returns(_panel(spark, root, "days"))))


def excess_by_weeks_job(spark: SparkSession, root: str) -> DataFrame:
    return excess_by_weeks(excess_partials(holding_returns(_panel(spark, root, "weeks"))))


def best_holding_window(spark: SparkSession, root: str, min_events: int = 1) -> DataFrame:
    grid = excess_by_ticker_days(excess_partials(holding_returns(_panel(spark, root, "best"))))
    return best_window(grid, min_events)


def price_coverage(spark: SparkSession, root: str) -> DataFrame:
    companies, prices = _tables(spark, root, "companies", "daily_prices")
    return coverage(companies, prices)


def index_members_staged(spark: SparkSession, root: str) -> DataFrame:
    return index_members(read_table(spark, root, "index_page_rows"))


def index_changes_staged(spark: SparkSession, root: str) -> DataFrame:
    return index_changes(read_table(spark, root, "index_page_rows"))


def company_refresh(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Refresh companies from the index page; published as a new version."""
    companies, page = _tables(spark, root, "companies", "index_page_rows")
    return _publish(spark, refresh_companies(companies, page, as_of),
                    _dir(spark, root, "companies"))


def company_delete_by_ticker(spark: SparkSession, root: str,
                             tickers: Sequence[str | None] = ("AAAB", "AAAC", "NOPE", None)
                             ) -> DataFrame:
    companies = read_table(spark, root, "companies")
    listed = spark.createDataFrame([(t,) for t in tickers], "ticker string")
    return delete_companies(companies, listed)


def stale_price_tickers_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                            days: int = 0, n: int = 1000) -> DataFrame:
    companies, prices = _tables(spark, root, "companies", "daily_prices")
    return stale_price_tickers(companies, prices, as_of, days, n)


def stale_dividend_tickers_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                               days: int = 0, n: int = 1000) -> DataFrame:
    companies, dividends = _tables(spark, root, "companies", "dividends")
    return stale_dividend_tickers(companies, dividends, as_of, days, n)


def price_refresh(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    companies, prices, staged = _tables(spark, root, "companies", "daily_prices", "price_batches")
    return _publish(spark, refresh_prices(prices, staged, companies, as_of),
                    _dir(spark, root, "daily_prices"))


def dividend_payer_flags(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    companies, staged = _tables(spark, root, "companies", "price_batches")
    return flag_dividend_payers(companies, staged, as_of).select(
        "company_id", "ticker", "has_dividend", "updated_at")


def dividend_payload_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Flattened dividend records; payloads that fail to parse are kept aside."""
    payloads = read_table(spark, root, "dividend_payloads")
    invalid_dividend_payloads(payloads).write.mode("overwrite").parquet(
        _dir(spark, root, "payload_quarantine"))
    return flatten_dividend_payloads(payloads)


def dividend_refresh(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    companies, dividends, payloads = _tables(spark, root, "companies", "dividends",
                                             "dividend_payloads")
    return _publish(spark, refresh_dividends(dividends, payloads, companies, as_of),
                    _dir(spark, root, "dividends"))


def investing_full_refresh(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Refresh companies, prices, payer flags and dividends, then rebuild the
    event study on the refreshed tables. Every table is published as a new
    version and each step reads the previous step's published files, so a
    rerun after a stop gives the same tables."""
    companies, page, prices, staged, dividends, payloads = _tables(
        spark, root, "companies", "index_page_rows", "daily_prices", "price_batches",
        "dividends", "dividend_payloads")
    base = _dir(spark, root, "full_refresh")
    comp = _publish(spark, refresh_companies(companies, page, as_of), f"{base}/companies_step1")
    new_prices = _publish(spark, refresh_prices(prices, staged, comp, as_of),
                          f"{base}/daily_prices")
    comp = _publish(spark, flag_dividend_payers(comp, staged, as_of), f"{base}/companies")
    new_divs = _publish(spark, refresh_dividends(dividends, payloads, comp, as_of),
                        f"{base}/dividends")
    study = _new_dir(spark, root, "full_refresh", "study")
    panel = land(event_price_panel(comp, new_divs, new_prices).select(*PANEL_COLUMNS),
                 f"{study}/panel", ["ticker"])
    return _write_grains(spark, excess_partials(holding_returns(panel)), f"{study}/grains")
