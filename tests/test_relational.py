"""Relational helpers and the chunked running balance on hand-built rows."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from tidemark.operators.relational import (conditional_share,
                                           multi_grain_mean, not_in_join, propagate_master,
                                           relational_division, rows_tied_at_top)
from tidemark.plans.reports import running_balances


def test_not_in_join_null_semantics(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "id int")
    clean = spark.createDataFrame([(2,)], "id int")
    dirty = spark.createDataFrame([(2,), (None,)], "id int")
    assert [r.id for r in not_in_join(left, clean, "id").collect()] == [1]
    assert not_in_join(left, dirty, "id").count() == 0
    assert not_in_join(left, spark.createDataFrame([], "id int"), "id").count() == 2


def test_division_ties_share_grains_master(spark):
    pairs = spark.createDataFrame([(1, "a"), (1, "b"), (1, "b"), (2, "a")], "s int, c string")
    need = spark.createDataFrame([("a",), ("b",), ("b",)], "c string")
    assert [r.s for r in relational_division(pairs, need, "s", "c").collect()] == [1]
    none = spark.createDataFrame([], "c string")
    assert relational_division(pairs, none, "s", "c").count() == 0
    df = spark.createDataFrame([("x", 3), ("y", 3), ("z", 1)], "k string, m int")
    assert sorted(r.k for r in rows_tied_at_top(df, "m").collect()) == ["x", "y"]
    share = conditional_share(df, F.col("m") > 2).first()
    assert share.hits == 2 and abs(share.pct - 200 / 3) < 1e-9
    vals = spark.createDataFrame([("t1", 1, 1.0), ("t1", 1, None), ("t2", 1, 4.0), ("t2", 2, 2.0)],
                                 "t string, d int, v double")
    grains = multi_grain_mean(vals, F.col("v"), {"fine": [F.col("t"), F.col("d")],
                                                 "day": [F.col("d")]})
    day = {r.d: (r.rows, r.mean) for r in grains["day"].collect()}
    assert day == {1: (3, 2.5), 2: (1, 2.0)}
    rows = spark.createDataFrame([("v1", "I", 1, "ford"), ("v1", "A", 2, None),
                                  ("v1", "I", 3, "audi"), ("v2", "A", 4, None)],
                                 "vin string, t string, id int, make string")
    out = propagate_master(rows, "vin", F.col("t") == "I", ["make"], [F.col("id")])
    assert {(r.id, r.master_make) for r in out.collect()} == {
        (1, "audi"), (2, "audi"), (3, "audi"), (4, None)}


def test_running_balance_matches_brute_force(spark):
    rnd = random.Random(5)
    accounts = spark.createDataFrame([(1, Decimal("100.00")), (2, Decimal("0.00"))],
                                     "account_id long, opening_balance decimal(18,2)")
    rows = []
    for i in range(400):
        acct = 1 if i % 10 else 2  # account 1 holds most entries
        t = dt.datetime(2024, 1, 1) + dt.timedelta(minutes=rnd.randrange(60 * 24 * 20))
        rows.append((i, acct, t, rnd.choice(["deposit", "withdrawal", "payment"]),
                     Decimal(rnd.randrange(1, 10000)) / 100))
    ledger = spark.createDataFrame(rows, "entry_id long, account_id long, posted_at timestamp, "
                                         "kind string, amount decimal(18,2)")
    got = {r.entry_id: r.balance for r in running_balances(accounts, ledger).collect()}
    opening = {1: Decimal("100.00"), 2: Decimal("0.00")}
    for acct in (1, 2):
        bal = opening[acct]
        for e, _, _, kind, amt in sorted((r for r in rows if r[1] == acct),
                                         key=lambda r: (r[2], r[0], r[3], r[4])):
            bal += amt if kind == "deposit" else -amt
            assert got[e] == bal
