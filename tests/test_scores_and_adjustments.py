"""Execution quality, adjusted prices, recommendations and account risks on rows made up for the tests."""

import datetime as dt
import json
import math

import numpy as np
import pytest

from tidemark.plans.account_risk import account_risks, payment_links
from tidemark.plans.adjusted_prices import adjust_prices
from tidemark.plans.executions import execution_quality
from tidemark.plans.recommendations import recommend_events
from tidemark.session import landed

DAY = dt.date(2024, 3, 4)


def at(minute, day=4):
    return dt.datetime(2024, 3, day, 10, minute)


@pytest.mark.parametrize("bucket_us", [None, 120_000_000])
def test_best_standing_quotes(spark, bucket_us):
    quotes = spark.createDataFrame(
        [(DAY, "A", "X", at(0), 1, 10.0, 12.0), (DAY, "A", "Y", at(1), 1, 9.0, 11.0), (DAY, "A", "X", at(5), 2, 8.0, 13.0),
         (DAY, "A", "X", at(5), 3, 7.0, 14.0), (DAY, "a", "X", at(0), 1, 50.0, 51.0)],
        "trade_dt date, symbol string, exchange string, event_tm timestamp_ntz, event_seq_nb int, bid_pr double, "
        "ask_pr double").selectExpr("* EXCEPT (bid_pr, ask_pr)", "CAST(bid_pr AS DECIMAL(30,15)) AS bid_pr",
                                    "CAST(ask_pr AS DECIMAL(30,15)) AS ask_pr")
    trades = spark.createDataFrame(
        [(DAY, "A", "Z", at(minute), minute, price, 1) for minute, price in [(0, 10.0), (1, 13.0), (5, 9.5), (9, 10.0)]]
        + [(DAY, "B", "Z", at(9), 1, 1.0, 1)],
        "trade_dt date, symbol string, exchange string, event_tm timestamp_ntz, event_seq_nb int, trade_pr double, "
        "trade_size int").selectExpr("* EXCEPT (trade_pr)", "CAST(trade_pr AS DECIMAL(30,15)) AS trade_pr")
    rows = execution_quality(trades, quotes, bucket_us).collect()
    got = {(r.symbol, r.event_tm.minute): (r.quoting_exchanges, r.best_bid_pr, r.best_ask_pr, r.outside_pr) for r in rows}
    assert len(rows) == 5 and got == {
        ("A", 0): (0, None, None, None),  # a quote of the same instant doesn't stand yet
        ("A", 1): (1, 10, 12, 1), ("A", 5): (2, 10, 11, 0.5), ("A", 9): (2, 9, 11, 0),
        ("B", 9): (0, None, None, None)}


def test_prices_before_a_dividend_shrink(spark):
    price = "company_id bigint, date timestamp_ntz, open double, high double, low double, close double"
    days = [dt.datetime(2024, 1, n) for n in range(1, 7)]
    prices = spark.createDataFrame(
        [(1, days[0], 90.0, None, 90.0, 100.0), (1, days[1], 1.0, 1.0, 1.0, float("nan")),
         (1, days[2], 80.0, 80.0, 80.0, 80.0), (1, days[4], 80.0, 80.0, 80.0, 50.0), (2, days[0], 5.0, 5.0, 5.0, 5.0),
         (None, days[0], 5.0, 5.0, 5.0, 5.0)], price)
    dividends = spark.createDataFrame(
        [(1, days[2], 5.0), (1, days[2], 5.0), (1, days[2], None),  # 10 of 100: the close before is not a number
         (1, days[4], 40.0),                                       # 40 of 80
         (1, days[5], 10.0), (1, days[0], 10.0),                    # after the last close; nothing before
         (2, days[0], 1.0), (None, days[4], 1.0)], "company_id bigint, ex_div_date timestamp_ntz, adj_amount double")
    got = {(r.company_id, r.date.day): (r.adj_factor, r.adj_high) for r in adjust_prices(prices, dividends).collect()
           if r.date.day != 2}
    assert got == {(1, 1): (pytest.approx(0.45), None), (1, 3): (0.5, 40.0), (1, 5): (1.0, 80.0), (2, 1): (1.0, 5.0),
                   (None, 1): (1.0, 5.0)}


def test_recommendations_leave_out_past_and_bought_events(spark):
    past, next_week = at(0, 1), at(0, 11)
    bought = [(1, 10), (1, 10), (1, 20), (2, 10), (2, 20), (2, 30), (3, 10), (3, 40), (4, 50), (None, 30), (4, None)]
    sales = spark.createDataFrame([(c, e, at(0), past if e == 40 else next_week) for c, e in bought],
                                  "customer_id bigint, event_id bigint, trans_date timestamp_ntz, event_date timestamp_ntz")
    got = {(r.customer_id, r.rank): (r.event_id, r.score) for r in recommend_events(sales, k=1).collect()}
    # Buyers: 10 has three, 20 two, 30 and 40 one. Customer 2 has all upcoming neighbours, customer 4 shares none.
    assert got == {(1, 1): (30, pytest.approx(1 / math.sqrt(3) + 1 / math.sqrt(2))),
                   (3, 1): (20, pytest.approx(2 / math.sqrt(6)))}


def payments(spark, rows):
    values = [json.dumps({"source": s, "target": t, "amount": a, "currency": "EUR", "id": i})
              for i, (s, t, a) in enumerate(rows)]
    return spark.createDataFrame([(v,) for v in values + values[:2] + ["{broken", None]], "value string")


def test_risks_solve_their_equations(spark):
    # A chain out of a ring, an account that pays itself, and a group without suspicious payments.
    rows = ([("a", "b", 950), ("b", "c", 10), ("c", "a", 10), ("c", "d", 10), ("d", "d", 900), ("d", "e", 1),
             ("b", "c", 20), ("x", "y", 899.99), ("y", "x", 5), ("a", None, 950), ("a", "b", None)]
            + [(f"e{'e' * n}", f"e{'e' * (n + 1)}", 1) for n in range(12)])
    got = {r.account: r for r in account_risks(landed(payment_links(payments(spark, rows)), "links")).collect()}
    names = sorted(got)
    sent, own, moves = np.zeros(len(names)), np.zeros(len(names)), np.zeros((len(names), len(names)))
    for source, target, amount in rows:
        if target and amount:
            sent[names.index(source)] += 1
            own[names.index(source)] += amount >= 900
            moves[names.index(target), names.index(source)] += 1
    want = np.linalg.solve(np.eye(len(names)) - 0.85 * moves / np.maximum(sent, 1), 0.15 * own / own.sum())
    assert [got[n].risk for n in names] == pytest.approx(want, rel=1e-5, abs=1e-15)
    assert [got[n].sent for n in names] == list(sent) and got["x"].risk == 0


def test_without_suspicious_payments_every_risk_is_0(spark):
    links = landed(payment_links(payments(spark, [("a", "b", 1), ("b", "c", 2)])), "links")
    assert {r.account: (r.sent, r.risk) for r in account_risks(links).collect()} == {
        "a": (1, 0.0), "b": (1, 0.0), "c": (0, 0.0)}
