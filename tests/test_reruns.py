"""Runs over changed input return only what the current input holds. All rows are made up."""

import datetime as dt
import os

from tidemark.plans import investing, ticks
from tidemark.plans.reports import flag_payments
from tidemark.sources.json_records import invalid_json_records
from tidemark.sources.sinks import land

TRADE = "2024-03-04,2024-03-04 10:00:00.5,T,AAA,2024-03-04 09:59:00.5,1,NYX,10.5,100"
QUOTE = "2024-03-05,2024-03-05 10:00:00.5,Q,AAA,2024-03-05 09:59:00.5,2,NYX,10.4,100,10.6,100"
PATH = "landing/ticks/csv/2024-03-04/feed.txt"


def _write_lines(spark, root, lines, path=PATH):
    spark.createDataFrame([(path, line) for line in lines], "path string, line string").write.mode(
        "overwrite").parquet(os.path.join(root, "tick_lines.parquet"))


def test_withdrawn_lines_leave_the_result(spark, scratch):
    _write_lines(spark, scratch, [TRADE, QUOTE, "bad"])
    assert ticks.tick_ingest(spark, scratch).count() == 3
    assert ticks.quote_report(spark, scratch).count() == 1
    _write_lines(spark, scratch, [TRADE])
    assert [r.rec_type for r in ticks.tick_ingest(spark, scratch).collect()] == ["T"]
    assert ticks.quote_report(spark, scratch).count() == 0


def test_day_without_trades_and_feed_without_events(spark, scratch):
    _write_lines(spark, scratch, [QUOTE])
    row, = ticks.quote_report(spark, scratch, trade_date="2024-03-05").collect()
    assert row.trade_dt == dt.date(2024, 3, 5)
    _write_lines(spark, scratch, ["bad"])
    assert ticks.tick_eod_corrections(spark, scratch).count() == 0


def test_text_behind_a_json_line_is_bad(spark, scratch):
    line = ('{"trade_dt": "2024-03-04", "file_tm": "2024-03-04 10:00:00.5", "event_type": "T", '
            '"symbol": "AAA", "event_tm": "2024-03-04 09:59:00.5", "event_seq_nb": 1, '
            '"exchange": "NYX", "price": 10.5, "size": 100}')
    _write_lines(spark, scratch, [line, line + " junk", line + line], PATH.replace("csv", "json"))
    assert sorted(r.rec_type for r in ticks.tick_ingest(spark, scratch).collect()) == ["B", "B", "T"]
    message = '{"source": "A", "target": "B", "amount": 950, "currency": "EUR"}'
    rows = spark.createDataFrame([(0, message), (1, message + " junk")], "msg_offset long, value string")
    assert {r.msg_offset: r.is_suspicious for r in flag_payments(rows).collect()} == {0: True, 1: None}


def test_payload_without_records_is_kept_aside(spark):
    rows = spark.createDataFrame([('{"data": []}',), ('{"message": "rate limit"}',)], "payload string")
    kept = invalid_json_records(rows, "payload", investing.DIVIDEND_PAYLOAD_SCHEMA).collect()
    assert [r.payload for r in kept] == ['{"message": "rate limit"}']


def test_landed_text_keeps_its_type_and_few_files(spark, scratch):
    rows = spark.range(2000).repartition(20).selectExpr("id", "concat('0', 700 + id % 2) as ticker")
    landed = land(rows, f"{scratch}/landed", ["ticker"])
    assert {r.ticker for r in landed.select("ticker").distinct().collect()} == {"0700", "0701"}
    assert all(len([f for f in os.listdir(f"{scratch}/landed/{d}") if f.endswith(".parquet")]) <= 2
               for d in os.listdir(f"{scratch}/landed") if d.startswith("ticker="))
