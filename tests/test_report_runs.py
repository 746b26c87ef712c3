"""The published quote report: runs by day of arrival, stops and changed feeds. All ticks are made up."""

import datetime as dt
from decimal import Decimal

import pytest

from compare import compare_rows, spark_rows
from tidemark.plans import report_runs, ticks


def trade(day, arrived, price, number=1):
    return f"2024-03-{day:02},2024-03-{arrived:02} 20:00:00.0,T,AAA,2024-03-{day:02} 09:00:00.0,{number},NYX,{price},100"


def quote(day, arrived, bid, number=2):
    return (f"2024-03-{day:02},2024-03-{arrived:02} 20:00:00.0,Q,AAA,2024-03-{day:02} 10:00:00.0,{number},NYX,"
            f"{bid},100,{bid + 1},100")


#: Trades and quotes of three days; a corrected trade of the 4th arrives on the 6th.
FIRST = [trade(4, 4, 10), quote(4, 4, 9), trade(5, 5, 12), quote(5, 5, 11)]
LATER = [quote(6, 6, 13), trade(4, 6, 20)]


def typed(spark, lines):
    rows = spark.createDataFrame([("landing/ticks/csv/feed.txt", line) for line in lines], "path string, line string")
    return ticks.parse_tick_lines(rows).select(*ticks.TICK_COLUMNS).where("rec_type <> 'B'")


def log_of(rows):
    return sorted((r.run_dt.day, r.trade_dt.day, r.quotes, r.last_trade_total, r.bid_move_total) for r in rows.collect())


EXPECTED = [(4, 4, 1, 10, None), (5, 5, 1, 12, 1), (6, 4, 1, 20, None), (6, 5, 1, 12, -9), (6, 6, 1, None, 1)]


def test_a_late_trade_publishes_its_day_and_the_next_again(spark, scratch):
    everything = typed(spark, FIRST + LATER)
    assert log_of(report_runs.publish_runs(everything, scratch)) == EXPECTED
    published = report_runs.published_report(spark, scratch)
    fixed = ticks.correct_end_of_day(everything)
    whole = ticks.enrich_quotes(fixed.where("rec_type = 'T'"), fixed.where("rec_type = 'Q'"))
    assert compare_rows(spark_rows(published), spark_rows(whole)) is None


def test_new_days_go_on_from_the_log_and_nothing_new_writes_nothing(spark, scratch, monkeypatch):
    done = []
    write = report_runs.write_run
    monkeypatch.setattr(report_runs, "write_run", lambda t, run, place: (done.append(run.run_dt.day), write(t, run, place)))
    assert log_of(report_runs.publish_runs(typed(spark, FIRST), scratch)) == EXPECTED[:2]
    assert log_of(report_runs.publish_runs(typed(spark, LATER + FIRST), scratch)) == EXPECTED
    assert log_of(report_runs.publish_runs(typed(spark, FIRST + LATER), scratch)) == EXPECTED
    assert done == [4, 5, 6]


def test_a_stopped_run_is_done_again(spark, scratch, monkeypatch):
    land_report = ticks.land_report

    def stopped(report, path):
        written = land_report(report, path)
        if written.where("trade_dt = DATE '2024-03-05'").count():
            raise RuntimeError("stopped after writing, before the log entry")
        return written

    everything = typed(spark, FIRST + LATER)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(ticks, "land_report", stopped)
        report_runs.publish_runs(everything, scratch)
    assert [r.trade_dt for r in report_runs.published_report(spark, scratch).collect()] == [dt.date(2024, 3, 4)]
    assert log_of(report_runs.publish_runs(everything, scratch)) == EXPECTED


def test_a_changed_past_is_published_anew(spark, scratch):
    report_runs.publish_runs(typed(spark, FIRST + LATER), scratch)
    changed = [line for line in FIRST if line != quote(5, 5, 11)] + LATER
    assert [row[:2] for row in log_of(report_runs.publish_runs(typed(spark, changed), scratch))] == [
        (4, 4), (6, 4), (6, 6)]
    published = report_runs.published_report(spark, scratch).collect()
    assert sorted((r.trade_dt.day, r.last_trade_pr) for r in published if r.trade_dt.day != 6) == [(4, Decimal(20))]


def test_without_ticks_the_log_and_the_report_are_empty(spark, scratch):
    assert report_runs.publish_runs(typed(spark, ["bad"]), scratch).count() == 0
    assert report_runs.published_report(spark, scratch).count() == 0


def test_a_report_deals_its_rows_once(spark, scratch):
    typed(spark, FIRST + LATER).write.parquet(f"{scratch}/ticks")
    report = ticks.report_of_ticks(spark.read.parquet(f"{scratch}/ticks"), scratch)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan and "ENSURE_REQUIREMENTS" not in plan


def test_a_report_is_the_same_if_symbol_days_are_split(spark, scratch, monkeypatch):
    typed(spark, FIRST + LATER).write.parquet(f"{scratch}/ticks")
    stored = spark.read.parquet(f"{scratch}/ticks")
    whole = spark_rows(ticks.report_of_ticks(stored, scratch))
    monkeypatch.setattr(ticks, "report_bucket_minutes", lambda trades, quotes: 45.0)
    assert len(whole) == 3 and compare_rows(spark_rows(ticks.report_of_ticks(stored, scratch)), whole) is None
