"""File scans and sinks on files written to a scratch folder."""

import datetime as dt
import json
import os
import time

from pyspark.sql import functions as F

from tidemark.plans.bars import minute_bar_summary
from tidemark.sources import files, sinks


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


def test_text_and_recent_scans(spark, scratch):
    _write(f"{scratch}/a/x.txt", "one\ntwo\n")
    _write(f"{scratch}/a/b/y.txt", "three\n")
    _write(f"{scratch}/a/skip.log", "ERROR old\n")
    _write(f"{scratch}/a/_hidden/z.txt", "hidden\n")
    lines = files.text_scan(spark, f"{scratch}/a")
    assert sorted(r.line for r in lines.collect()) == ["one", "three", "two"]
    old = time.time() - 3 * 86400
    os.utime(f"{scratch}/a/skip.log", (old, old))
    _write(f"{scratch}/a/new.log", "ERROR new\nfine\n")
    since = dt.datetime.now(dt.UTC).replace(tzinfo=None) - dt.timedelta(days=1)
    recent = files.recent_file_scan(spark, f"{scratch}/a", "*.log", since)
    assert sorted(r.line for r in recent.collect()) == ["ERROR new", "fine"]


def test_csv_scans_and_minute_bar_summary(spark, scratch):
    # Made-up minute bars for two tickers on one day and one on another day.
    _write(f"{scratch}/bars/AAA_20240305.csv", "09:30,10.0,10.5,9.9,10.2,100\n09:31,10.2,10.9,10.1,10.8,50\n")
    _write(f"{scratch}/bars/BBB_20240305.csv", "09:30,5.0,5.1,4.8,5.0,10\n")
    _write(f"{scratch}/bars/AAA_20240306.csv", "09:30,1.0,1.0,1.0,1.0,1\n")
    schema = "minute string, open double, high double, low double, close double, volume long"
    day = files.csv_scan_by_filename(spark, f"{scratch}/bars", dt.date(2024, 3, 5), schema)
    summary = {r.ticker: (r.low, r.high, r.volume) for r in minute_bar_summary(day).collect()}
    assert summary == {"AAA": (9.9, 10.9, 150), "BBB": (4.8, 5.1, 10)}
    _write(f"{scratch}/h.csv", "name,qty\nx,1\ny,2\n")
    inferred = files.csv_scan_inferred(spark, f"{scratch}/h.csv")
    assert dict(inferred.dtypes)["qty"] == "int"
    positional = files.csv_scan_positional(spark, f"{scratch}/bars/BBB_20240305.csv", schema)
    assert positional.count() == 1


def test_partition_scan_and_dynamic_overwrite(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "v int, day string")
    sinks.partitioned_parquet_sink(df, f"{scratch}/p", ["day"])
    sinks.partitioned_parquet_sink(spark.createDataFrame([(3, "b")], "v int, day string"),
                                   f"{scratch}/p", ["day"])
    assert sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/p").collect()) == [
        (1, "a"), (3, "b")]
    one = files.partition_scan(spark, f"{scratch}/p", "day", "a", keep_column=False)
    assert one.columns == ["v"] and one.count() == 1


def test_keyed_json_and_versioned_table(spark, scratch):
    df = spark.createDataFrame([("d1", "X", 1.0), ("d1", "Y", 2.0), ("d2", "X", 3.0)],
                               "day string, sym string, low double")
    out = {r.day: json.loads(r.value) for r in sinks.keyed_json(df, ["day"], "sym", ["low"]).collect()}
    assert out == {"d1": {"X": {"low": 1.0}, "Y": {"low": 2.0}}, "d2": {"X": {"low": 3.0}}}
    table = f"{scratch}/t"
    assert sinks.read_versioned(spark, table) is None
    sinks.write_versioned(spark, spark.createDataFrame([(1,)], "k int"), table)
    first = sinks.read_versioned(spark, table)
    sinks.write_versioned(spark, first.withColumn("k", F.col("k") + 1), table)
    assert [r.k for r in sinks.read_versioned(spark, table).collect()] == [2]


def test_html_table_rows(spark):
    # A made-up page with two tables; the second has a two-row header.
    page = ("<html><table><tr><th>Symbol</th><th>Name</th></tr>"
            "<tr><td><a href='x'>AB.C</a></td><td>Ab &amp; C</td></tr></table>"
            "<table><tr><th>Date</th><th colspan=2>Added</th></tr><tr><th>a</th></tr>"
            "<tr><td>March 4, 2019</td><td></td></tr></table></html>")
    pages = spark.createDataFrame([(1, page)], "page_id long, html string")
    t0 = files.html_table_rows(pages, 0).orderBy("row_no").collect()
    assert [r.cells for r in t0] == [["Symbol", "Name"], ["AB.C", "Ab & C"]]
    assert [r.is_header for r in t0] == [True, False]
    t1 = files.html_table_rows(pages, 1).orderBy("row_no").collect()
    assert [r.is_header for r in t1] == [True, True, False]
    assert t1[2].cells == ["March 4, 2019", ""]


def test_csv_sink_and_update_matched(spark, scratch):
    from tidemark.operators.maintenance import update_matched

    df = spark.createDataFrame([("d1", "AAA", 1.5), ("d1", "BBB", 2.0), ("d2", "AAA", 3.0)],
                               "day string, ticker string, low double")
    sinks.csv_sink(df, f"{scratch}/csv", by=["day", "ticker"])
    back = files.csv_scan_positional(spark, f"{scratch}/csv", "low double")
    assert sorted((r.day, r.ticker, r.low) for r in back.collect()) == [
        ("d1", "AAA", 1.5), ("d1", "BBB", 2.0), ("d2", "AAA", 3.0)]
    target = spark.createDataFrame([(1, False), (2, None), (3, True)], "k int, flag boolean")
    changes = spark.createDataFrame([(2,), (2,), (9,)], "k int")
    out = update_matched(target, changes, ["k"], {"flag": F.lit(True)})
    assert sorted(tuple(r) for r in out.collect()) == [(1, False), (2, True), (3, True)]


def test_index_page_staging_with_odd_cells(spark):
    from tidemark.plans.investing import index_changes, index_members

    # Made-up page rows: a short member row, an empty cell, a bad date.
    rows = [(dt.datetime(2025, 1, 2), 0, 5, False, ["AB.C", "", "x", "Tech"]),
            (dt.datetime(2025, 1, 2), 0, 6, False, ["XY", "Xy Co", "", "", "", "", "", "12a", ""]),
            (dt.datetime(2025, 1, 2), 1, 7, False, ["Jan 4 2019", "", "", "QQ", "Qq Co", ""]),
            (dt.datetime(2025, 1, 2), 1, 8, False, ["March 4, 2019", "NEW", "New Co", "", "", "r"]),
            (dt.datetime(2025, 1, 2), 1, 0, True, ["Date", "Added"])]
    page = spark.createDataFrame(rows, "fetched_at timestamp, table_no int, row_no long, "
                                       "is_header boolean, cells array<string>")
    m = {r.row_no: r for r in index_members(page).collect()}
    assert m[5].security is None and m[5].sector == "Tech" and m[5].cik is None
    assert m[5].founded is None and m[6].cik is None and m[6].sec_filings is None
    c = {r.row_no: r for r in index_changes(page).collect()}
    assert set(c) == {7, 8}
    assert c[7].change_date is None and c[7].removed_ticker == "QQ" and c[7].reason is None
    assert c[8].change_date == dt.date(2019, 3, 4) and c[8].added_ticker == "NEW"
