"""Each table job against its reference SQL in DuckDB, at scale 0.01 and on
the folder of odd rows (nulls, repeats, repeated keys)."""

import pytest

from compare import compare_rows, duckdb_over, spark_rows, sql_rows
from conftest import data_dir
from tidemark.plans import (adjusted_prices, bars, bars_sql, executions, investing, investing_sql, minute_bars,
                            recommendations, reports, reports_sql, returns, returns_sql, tape, ticks, ticks_sql,
                            tournament, tournament_sql)
from tidemark.streaming import payments

CASES = {
    "tick_ingest": (ticks.tick_ingest, ticks_sql.TICK_INGEST_SQL),
    "tick_line_counts": (ticks.tick_line_counts, ticks_sql.TICK_LINE_COUNTS_SQL),
    "tick_eod_corrections": (ticks.tick_eod_corrections, ticks_sql.TICK_EOD_CORRECTIONS_SQL),
    "trade_moving_avg": (ticks.trade_moving_avg, ticks_sql.TRADE_MOVING_AVG_SQL),
    "prior_close": (ticks.prior_close, ticks_sql.PRIOR_CLOSE_SQL),
    "prior_close_trading_day": (ticks.prior_close_trading_day,
                                ticks_sql.PRIOR_CLOSE_TRADING_DAY_SQL),
    "quote_report": (ticks.quote_report, ticks_sql.QUOTE_REPORT_SQL),
    "daily_bar_summary": (ticks.daily_bar_summary, ticks_sql.DAILY_BAR_SUMMARY_SQL),
    "tick_daily_run": (ticks.tick_daily_run, ticks_sql.QUOTE_REPORT_SQL),
    "dividend_event_panel": (investing.dividend_event_panel, investing_sql.DIVIDEND_EVENT_PANEL_SQL),
    "dividend_holding_returns": (investing.dividend_holding_returns,
                                 investing_sql.DIVIDEND_HOLDING_RETURNS_SQL),
    "excess_by_ticker_days": (investing.excess_by_ticker_days_job,
                              investing_sql.EXCESS_BY_TICKER_DAYS_SQL),
    "excess_by_days": (investing.excess_by_days_job, investing_sql.EXCESS_BY_DAYS_SQL),
    "excess_by_weeks": (investing.excess_by_weeks_job, investing_sql.EXCESS_BY_WEEKS_SQL),
    "best_holding_window": (investing.best_holding_window, investing_sql.BEST_HOLDING_WINDOW_SQL),
    "price_coverage": (investing.price_coverage, investing_sql.PRICE_COVERAGE_SQL),
    "index_members_staged": (investing.index_members_staged, investing_sql.INDEX_MEMBERS_STAGED_SQL),
    "index_changes_staged": (investing.index_changes_staged, investing_sql.INDEX_CHANGES_STAGED_SQL),
    "company_refresh": (investing.company_refresh, investing_sql.COMPANY_REFRESH_SQL),
    "company_delete_by_ticker": (investing.company_delete_by_ticker,
                                 investing_sql.COMPANY_DELETE_BY_TICKER_SQL),
    "stale_price_tickers": (investing.stale_price_tickers_job, investing_sql.STALE_PRICE_TICKERS_SQL),
    "stale_dividend_tickers": (investing.stale_dividend_tickers_job,
                               investing_sql.STALE_DIVIDEND_TICKERS_SQL),
    "price_refresh": (investing.price_refresh, investing_sql.PRICE_REFRESH_SQL),
    "dividend_payer_flags": (investing.dividend_payer_flags, investing_sql.DIVIDEND_PAYER_FLAGS_SQL),
    "dividend_payload_flatten": (investing.dividend_payload_flatten,
                                 investing_sql.DIVIDEND_PAYLOAD_FLATTEN_SQL),
    "dividend_refresh": (investing.dividend_refresh, investing_sql.DIVIDEND_REFRESH_SQL),
    "investing_full_refresh": (investing.investing_full_refresh,
                               investing_sql.INVESTING_FULL_REFRESH_SQL),
    "high_volume_ratio": (bars.high_volume_ratio, bars_sql.HIGH_VOLUME_RATIO_SQL),
    "peak_high_day": (bars.peak_high_day, bars_sql.PEAK_HIGH_DAY_SQL),
    "close_volume_stats": (bars.close_volume_stats, bars_sql.CLOSE_VOLUME_STATS_SQL),
    "days_close_below": (bars.days_close_below, bars_sql.DAYS_CLOSE_BELOW_SQL),
    "pct_days_high_above": (bars.pct_days_high_above, bars_sql.PCT_DAYS_HIGH_ABOVE_SQL),
    "high_volume_corr": (bars.high_volume_corr, bars_sql.HIGH_VOLUME_CORR_SQL),
    "max_high_by_year": (bars.max_high_by_year, bars_sql.MAX_HIGH_BY_YEAR_SQL),
    "avg_close_by_month": (bars.avg_close_by_month, bars_sql.AVG_CLOSE_BY_MONTH_SQL),
    "daily_price_describe": (bars.daily_price_describe, bars_sql.DAILY_PRICE_DESCRIBE_SQL),
    "accidents_by_make_year": (reports.accidents_by_make_year,
                               reports_sql.ACCIDENTS_BY_MAKE_YEAR_SQL),
    "vehicles_by_make_year": (reports.vehicles_by_make_year, reports_sql.VEHICLES_BY_MAKE_YEAR_SQL),
    "ticket_sales_load": (reports.ticket_sales_load, reports_sql.TICKET_SALES_LOAD_SQL),
    "popular_events": (reports.popular_events, reports_sql.POPULAR_EVENTS_SQL),
    "answers_per_question_month": (reports.answers_per_question_month,
                                   reports_sql.ANSWERS_PER_QUESTION_MONTH_SQL),
    "payment_flags_batch": (reports.payment_flags_batch, reports_sql.PAYMENT_FLAGS_BATCH_SQL),
    "task_error_signatures": (reports.task_error_signatures, reports_sql.TASK_ERROR_SIGNATURES_SQL),
    "tournament_match_sheet": (tournament.tournament_match_sheet, tournament_sql.TOURNAMENT_MATCH_SHEET_SQL),
    "minute_bar_load": (minute_bars.minute_bar_load, minute_bars.MINUTE_BAR_LOAD_SQL),
    "dividend_capture_backtest": (returns.dividend_capture_backtest, returns_sql.DIVIDEND_CAPTURE_BACKTEST_SQL),
    "portfolio_total_return": (returns.portfolio_total_return, returns_sql.PORTFOLIO_TOTAL_RETURN_SQL),
    "adjusted_price_history": (adjusted_prices.adjusted_price_history, adjusted_prices.ADJUSTED_PRICE_HISTORY_SQL),
    "trade_execution_quality": (executions.trade_execution_quality, executions.TRADE_EXECUTION_QUALITY_SQL),
    "filled_tick_tape": (tape.filled_tick_tape, tape.FILLED_TICK_TAPE_SQL),
    "event_recommendations": (recommendations.event_recommendations, reports_sql.EVENT_RECOMMENDATIONS_SQL),
    "payment_fraud_routing": (payments.payment_fraud_routing, reports_sql.PAYMENT_FRAUD_ROUTING_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    root = data_dir(scale)
    job, sql = CASES[name]
    got = spark_rows(job(spark, root))
    want = sql_rows(duckdb_over(root), sql)
    assert compare_rows(got, want, rel=1e-6) is None


def test_quote_report_for_one_day(spark):
    root = data_dir("sf0.01")
    got = spark_rows(ticks.tick_daily_run(spark, root, trade_date="2024-03-05"))
    sql = f"SELECT * FROM ({ticks_sql.QUOTE_REPORT_SQL}) WHERE trade_dt = DATE '2024-03-05'"
    want = sql_rows(duckdb_over(root), sql)
    assert want and compare_rows(got, want, rel=1e-6) is None
