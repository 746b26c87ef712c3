"""Applying a refresh or load twice gives the same table as applying it once."""

from compare import compare_rows, spark_rows
from conftest import data_dir
from tidemark.plans import investing, reports
from tidemark.sources.tables import read_table

AS_OF = "2025-01-08 00:00:00"


def _same(a, b):
    return compare_rows(spark_rows(a), spark_rows(b)) is None


def test_refreshes_are_idempotent(spark):
    root = data_dir("odd")
    comp, page, prices, staged, divs, payloads = (read_table(spark, root, n) for n in (
        "companies", "index_page_rows", "daily_prices", "price_batches", "dividends",
        "dividend_payloads"))
    once = investing.refresh_companies(comp, page, AS_OF)
    assert _same(investing.refresh_companies(once, page, AS_OF), once)
    p1 = investing.refresh_prices(prices, staged, once, AS_OF)
    assert _same(investing.refresh_prices(p1, staged, once, AS_OF), p1)
    d1 = investing.refresh_dividends(divs, payloads, once, AS_OF)
    assert _same(investing.refresh_dividends(d1, payloads, once, AS_OF), d1)
    f1 = investing.flag_dividend_payers(once, staged, AS_OF)
    assert _same(investing.flag_dividend_payers(f1, staged, AS_OF), f1)


def test_ticket_reload_changes_nothing(spark):
    batches = read_table(spark, data_dir("odd"), "ticket_sales")
    empty = spark.createDataFrame([], batches.select(*reports.SALE_COLUMNS).schema)
    once = reports.load_sales(empty, batches)
    assert _same(reports.load_sales(once, batches), once)
    assert _same(reports.load_sales(once, batches.where("batch_no = 1")), once)


def test_rerunning_whole_jobs_gives_same_rows(spark):
    from tidemark.plans import ticks

    root = data_dir("odd")
    first = spark_rows(ticks.tick_daily_run(spark, root))
    assert compare_rows(spark_rows(ticks.tick_daily_run(spark, root)), first) is None
    grid = spark_rows(investing.investing_full_refresh(spark, root))
    assert compare_rows(spark_rows(investing.investing_full_refresh(spark, root)), grid) is None


def test_ticket_load_job_appends_nothing_twice(spark):
    root = data_dir("odd")
    first = spark_rows(reports.ticket_sales_load(spark, root))
    again = spark_rows(reports.ticket_sales_load(spark, root))
    assert compare_rows(again, first) is None
    assert len({r[0] for r in first}) == len(first)
