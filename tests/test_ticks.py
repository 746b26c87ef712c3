"""Tick parsing rules on made-up feed lines."""

import datetime as dt
from decimal import Decimal

from tidemark.plans.ticks import correct_end_of_day, land_ticks, parse_tick_lines
from tidemark.sources import sinks

CSV = "landing/ticks/csv/2024-03-04/feed.txt"
JSON = "landing/ticks/json/2024-03-04/feed.txt"

# Made-up feed lines for the test, good and bad.
LINES = [
    (CSV, "2024-03-04,2024-03-04 17:00:00.1,T,ZQH,2024-03-04 10:00:00.94,7,EXA,10.5,100"),
    (CSV, " 2024-03-04 , 2024-03-04 17:00:00.1 ,Q,ZQH,2024-03-04 10:00:01.000001,8,EXB,10.4,5,10.6,6,extra"),
    (CSV, "2024-03-04,2024-03-04 17:00:00,T,ZQH,2024-03-04 10:00:00.5,9,EXA,10.5,100"),
    (CSV, "2024-03-04,2024-03-04 17:00:00.1,X,ZQH,2024-03-04 10:00:00.5,9,EXA,10.5,100"),
    (CSV, "2024-03-04,2024-03-04 17:00:00.1,T,ZQH,2024-03-04 10:00:00.5,9,EXA,n/a,100"),
    (CSV, "2024-03-04,2024-03-04 17:00:00.1,Q,ZQH,2024-03-04 10:00:00.5,9,EXA,10.5,100"),
    (CSV, "   "),
    (JSON, '{"trade_dt":"2024-03-04","file_tm":"2024-03-04 17:05:00.2","event_type":"T",'
           '"symbol":"ZQH","event_tm":"2024-03-04 10:00:00.94","event_seq_nb":7,"exchange":"EXA",'
           '"price":10.123456789012345,"size":100}'),
    (JSON, '{"trade_dt":"2024-03-04","file_tm":"2024-03-04 17:0'),
]


def test_parse_rules(spark):
    df = spark.createDataFrame(LINES, "path string, line string")
    rows = parse_tick_lines(df).collect()
    assert len(rows) == len(LINES)
    kinds = [r.rec_type for r in rows]
    assert kinds == ["T", "Q", "B", "B", "B", "B", "B", "T", "B"]
    assert rows[0].event_tm == dt.datetime(2024, 3, 4, 10, 0, 0, 940000)
    assert rows[1].ask_size == 6 and rows[1].trade_pr is None
    assert rows[7].trade_pr == Decimal("10.123456789012345")
    errors = [r.error for r in rows]
    assert errors[2] == "bad arrival_tm" and errors[3] == "unknown record type"
    assert errors[4] == "bad trade_pr" and errors[5] == "too few fields"
    assert errors[6] == "blank line" and errors[8] == "broken json"
    assert all((r.raw_line is None) == (r.rec_type != "B") for r in rows)


def test_latest_arrival_wins(spark):
    df = spark.createDataFrame(LINES, "path string, line string")
    fixed = correct_end_of_day(parse_tick_lines(df)).collect()
    trades = [r for r in fixed if r.rec_type == "T"]
    assert len(trades) == 1
    assert trades[0].arrival_tm == dt.datetime(2024, 3, 4, 17, 5, 0, 200000)


def test_monday_quote_moves_against_friday_close(spark):
    from tidemark.plans.ticks import enrich_quotes

    fri, mon = dt.date(2024, 3, 8), dt.date(2024, 3, 11)
    trades = spark.createDataFrame(
        [(fri, "T", "ZQH", "EXA", dt.datetime(2024, 3, 8, 15, 59), 1, Decimal("10.0")),
         (mon, "T", "ZQH", "EXA", dt.datetime(2024, 3, 11, 9, 31), 2, Decimal("11.0"))],
        "trade_dt date, rec_type string, symbol string, exchange string, event_tm timestamp, "
        "event_seq_nb int, trade_pr decimal(30,15)")
    quotes = spark.createDataFrame(
        [(mon, "ZQH", dt.datetime(2024, 3, 11, 9, 30), 3, "EXA", Decimal("10.5"), 1,
          Decimal("10.7"), 1)],
        "trade_dt date, symbol string, event_tm timestamp, event_seq_nb int, exchange string, "
        "bid_pr decimal(30,15), bid_size int, ask_pr decimal(30,15), ask_size int")
    cal = enrich_quotes(trades, quotes).first()
    assert cal.bid_pr_mv is None and cal.last_trade_pr is None
    for day in (None, "2024-03-11"):
        row = enrich_quotes(trades, quotes, trade_date=day, close_day="trading").first()
        assert row.bid_pr_mv == Decimal("0.5") and row.ask_pr_mv == Decimal("0.7")


def test_report_is_the_same_for_any_bucketing_and_partitioning(spark):
    import os

    from compare import compare_rows, spark_rows
    from tidemark.plans.ticks import correct_end_of_day, enrich_quotes, parse_tick_lines

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    lines = spark.read.parquet(os.path.join(root, "tick_lines.parquet"))
    fixed = correct_end_of_day(parse_tick_lines(lines)).cache()
    trades = fixed.where("rec_type = 'T'")
    quotes = fixed.where("rec_type = 'Q'")
    base = spark_rows(enrich_quotes(trades, quotes, bucket_minutes=None))
    for bucket, parts in ((60, 3), (30, 11), (5, 4), ("auto", 8)):
        got = spark_rows(enrich_quotes(trades.repartition(parts), quotes.repartition(parts),
                                       bucket_minutes=bucket))
        assert compare_rows(got, base, rel=1e-12) is None
    plan = enrich_quotes(trades, quotes, bucket_minutes=60)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "_aj_b" in plan and "_ma_b" in plan
    fixed.unpersist()


def test_bucket_size_follows_the_hottest_group():
    from tidemark.plans.ticks import bucket_for

    assert bucket_for(1000) is None
    assert bucket_for(4_000_001) == 86_400_000_000 // 2
    six_and_half_hours = 23_400_000_000
    assert bucket_for(40_000_000, six_and_half_hours) == six_and_half_hours // 10
    assert bucket_for(10**12) == 60_000_000


def test_land_feed_files(spark, scratch):
    import os

    from tidemark.plans.ticks import land_feed_files

    # Made-up feed files in the landing layout, one CSV and one JSON.
    for path, line in LINES[:2] + LINES[7:]:
        folder = os.path.join(scratch, "landing", os.path.dirname(path).split("landing/")[1])
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, "feed_0.txt"), "a") as fh:
            fh.write(line + "\n")
    rows = land_feed_files(spark, os.path.join(scratch, "landing"),
                           os.path.join(scratch, "out")).collect()
    assert sorted(r.rec_type for r in rows) == ["B", "Q", "T", "T"]


def test_daily_summary_published_as_one_object_per_day(spark):
    import json
    import os

    from tidemark.plans import ticks

    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    summary = {(str(r.trade_dt), r.symbol): r for r in ticks.daily_bar_summary(spark, root).collect()}
    folder = ticks.daily_summary_dir(spark, root)
    docs = spark.read.text(folder).collect()
    days = {str(r.trade_dt) for r in spark.read.text(folder).select("trade_dt").collect()}
    assert len(docs) == len(days) == len({d for d, _ in summary})
    for r in spark.read.text(folder).collect():
        obj = json.loads(r.value)
        for sym, vals in obj.items():
            row = summary[(str(r.trade_dt), sym)]
            assert set(vals) == {"Low", "High", "Volume"}
            assert vals["Volume"] == row.volume and abs(vals["Low"] - float(row.low)) < 1e-9


def test_ticks_are_landed_without_a_shuffle(spark, scratch, monkeypatch):
    written = []
    sink = sinks.partitioned_parquet_sink

    def spy(frame, *args, gather=True, **options):
        written.append(gather)
        sink(frame, *args, gather=gather, **options)

    monkeypatch.setattr(sinks, "partitioned_parquet_sink", spy)
    lines = spark.createDataFrame(LINES, "path string, line string")
    assert land_ticks(parse_tick_lines(lines), f"{scratch}/ticks").count() == len(LINES)
    assert written == [False]
