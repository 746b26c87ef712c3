"""Published datasets keep what a run doesn't replace, and stopped runs go on. All rows are made up."""

import os

import pytest

from tidemark.plans import ticks
from tidemark.sources import published
from compare import compare_rows, spark_rows

PATH = "landing/ticks/csv/2024-03-04/feed.txt"


def trade(day, price):
    return f"2024-03-0{day},2024-03-0{day} 10:00:00.5,T,AAA,2024-03-0{day} 09:00:00.5,1,NYX,{price},100"


def quote(day):
    return f"2024-03-0{day},2024-03-0{day} 10:00:00.5,Q,AAA,2024-03-0{day} 09:30:00.5,2,NYX,20,100,21,100"


def write_lines(spark, root, lines):
    spark.createDataFrame([(PATH, line) for line in lines], "path string, line string").write.mode(
        "overwrite").parquet(os.path.join(root, "tick_lines.parquet"))


def test_a_run_replaces_its_partitions_only(spark, scratch):
    def rows(*values):
        return spark.createDataFrame([*values], "n int, ticker string, kind string")

    assert published.published(spark, scratch, "ticker") is None
    published.publish(rows((1, "0700", "a"), (2, "0700", "b"), (3, "B", "a"), (4, None, "a")), scratch, ["ticker", "kind"])
    written = published.publish(rows((5, "0700", "a"), (6, None, "b")), scratch, ["ticker", "kind"])
    assert {tuple(r) for r in written.collect()} == {(5, "0700", "a"), (6, None, "b")}
    current = {tuple(r) for r in published.published(spark, scratch, "ticker").collect()}
    assert current == {(5, "0700", "a"), (3, "B", "a"), (6, None, "b")}
    published.publish(rows(), scratch, ["ticker", "kind"])
    assert published.published(spark, scratch, "ticker").count() == 3


def test_a_stopped_write_counts_for_nothing(spark, scratch):
    rows = spark.createDataFrame([(1, "A")], "n int, ticker string")
    published.publish(rows, scratch, ["ticker"])
    published.land(rows.selectExpr("n + 1 as n", "ticker"), f"{scratch}/data/run=stopped", ["ticker"])
    assert [r.n for r in published.published(spark, scratch, "ticker").collect()] == [1]


def test_one_day_leaves_the_other_days(spark, scratch):
    write_lines(spark, scratch, [trade(4, 10), quote(4), trade(5, 11), quote(5), trade(6, 12), quote(6)])
    everything = spark_rows(ticks.quote_report(spark, scratch))
    one, = ticks.quote_report(spark, scratch, trade_date="2024-03-05").collect()
    assert (one.last_trade_pr, one.bid_pr_mv) == (11, 10)
    place = ticks.published_dir(spark, scratch, "quote_report", "report")
    assert compare_rows(spark_rows(published.published(spark, place, "trade_dt")), everything) is None


def test_a_stopped_report_goes_on_from_its_corrections(spark, scratch, monkeypatch):
    write_lines(spark, scratch, [trade(4, 10), quote(4)])
    parsed = []
    parse, enrich = ticks.parse_tick_lines, ticks.enrich_quotes

    def stop(*args, **kwargs):
        raise RuntimeError("stopped after the corrections")

    monkeypatch.setattr(ticks, "parse_tick_lines", lambda lines: (parsed.append(1), parse(lines))[1])
    monkeypatch.setattr(ticks, "enrich_quotes", stop)
    with pytest.raises(RuntimeError):
        ticks.tick_daily_run(spark, scratch)
    monkeypatch.setattr(ticks, "enrich_quotes", enrich)
    assert [r.last_trade_pr for r in ticks.tick_daily_run(spark, scratch).collect()] == [10]
    assert len(parsed) == 1
    ticks.tick_daily_run(spark, scratch)  # a finished run is done anew
    assert len(parsed) == 2

    monkeypatch.setattr(ticks, "enrich_quotes", stop)
    with pytest.raises(RuntimeError):
        ticks.tick_daily_run(spark, scratch)
    monkeypatch.setattr(ticks, "enrich_quotes", enrich)
    write_lines(spark, scratch, [trade(4, 13), quote(4)])  # corrections of other lines don't serve
    assert [r.last_trade_pr for r in ticks.tick_daily_run(spark, scratch).collect()] == [13]
