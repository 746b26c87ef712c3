"""Made-up pages and feed files: table grids, files that arrive one by one, and late ticks."""

import os

from pyspark.sql import functions as F

from conftest import data_dir
from tidemark.functions.text import is_one_json_value
from tidemark.plans import ticks
from tidemark.sources.html_tables import table_rows
from tidemark.streaming.feeds import load_arrived_files

PAGE = """<!-- <table><tr><td>old</td></tr></table> --><script>"<table><tr><td>x</td></tr></table>"</script>
<TABLE class=wide><TR><TH rowspan="2">Date<TH COLSPAN=2>Added</th></TR><tr><th>Ticker</th><th>A&nbsp;&amp;lt; B</th></tr>
<tr><td rowspan=9>May<br>1 </td><td><a href="/x?a>b">Q&#65;</a></td><td></td></tr><tr><td colspan="2"> both\n </td></tr>
</TABLE><p><table></table><table><tr><td>z</td></tr></table>"""


def test_cells_that_span_rows_and_columns_are_repeated(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, "<p>no table")], "page_id long, html string")
    assert [tuple(r) for r in table_rows(pages).collect()] == [
        (1, 0, 0, True, ["Date", "Added", "Added"]), (1, 0, 1, True, ["Date", "Ticker", "A &lt; B"]),
        (1, 0, 2, False, ["May 1", "QA", ""]), (1, 0, 3, False, ["May 1", "both", "both"]), (1, 2, 0, False, ["z"])]


def test_each_feed_file_is_loaded_once(spark, scratch):
    day = "2024-03-05"
    trade = f"{day},{day} 10:00:01.5,T,AB,{day} 10:00:00.1,7,X,1.25,100"
    files = {"ticks/csv/a+b c.txt": [trade, trade, "", "broken"], "ticks/json/b.txt": ['{"event_type": "T"}]'],
             "late/c.txt": [trade]}
    landing, table = os.path.join(scratch, "landing"), os.path.join(scratch, "table")
    os.makedirs(landing)
    loaded = []
    for name, lines in files.items():
        path = os.path.join(landing, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as file:
            file.write("\n".join(lines) + "\n")
        os.utime(path, (1e9 - len(loaded), 1e9 - len(loaded)))  # older than the files before it
        loaded += [(name, line) for line in lines]
        rows = load_arrived_files(spark, landing, table)
        assert sorted((r.path, r.rec_type) for r in rows.collect()) == sorted(
            (p, "T" if line == trade else "B") for p, line in loaded)
    again = load_arrived_files(spark, landing, table)
    assert again.count() == len(loaded) and again.where("rec_type = 'B' and error is null").count() == 0


def test_only_late_and_changed_quotes_are_restated(spark):
    root = data_dir("sf0.01")
    got = {tuple(r[:5]): r for r in ticks.quote_report_restatement(spark, root).collect()}
    final = {(r.trade_dt, r.symbol, r.exchange, r.event_tm, r.event_seq_nb): r
             for r in ticks.quote_report(spark, root).collect()}
    assert got and set(got) < set(final) and {r.late for r in got.values()} == {True, False}
    for key, row in got.items():
        assert row.final_bid_pr == final[key].bid_pr and row.final_ask_pr_mv == final[key].ask_pr_mv
        assert not row.late or row.first_bid_pr is None


def test_text_behind_a_json_value_is_rejected(spark):
    texts = {"{}": True, '{"a": [1]}': True, "[]": True, "{}]": False, "{}] junk": False, "{},{}": False, "{} x": False,
             "": False, "{": False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", is_one_json_value(F.col("t")).alias("ok"))
    assert dict(map(tuple, rows.collect())) == texts
