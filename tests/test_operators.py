"""Operators on small hand-built rows, checked against brute force."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark.operators.maintenance import delete_by_key, insert_if_absent, upsert
from tidemark.operators.temporal import asof_join, forward_fill, latest_per_key, range_join, time_moving_avg

T0 = dt.datetime(2024, 3, 4, 9, 30)


def _ticks(n, seed, symbols=("A", "B"), spread_minutes=400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        t = T0 + dt.timedelta(microseconds=rnd.randrange(spread_minutes * 60_000_000))
        if rnd.random() < 0.2 and rows:  # ties at the same instant
            t = rows[-1][1]
        rows.append((rnd.choice(symbols), t, i, Decimal(rnd.randrange(1000, 2000)) / 10))
    return rows


def test_moving_average_matches_brute_force(spark):
    rows = _ticks(300, 1)
    df = spark.createDataFrame(rows, "sym string, t timestamp, seq int, px decimal(30,15)")
    span = 30 * 60 * 1_000_000
    for bucket in (None, span, 2 * span):
        got = {(r.sym, r.seq): r.ma for r in
               time_moving_avg(df, ["sym"], "t", "px", span, out="ma", bucket_us=bucket).collect()}
        for sym, t, seq, _ in rows:
            frame = [float(p) for s, u, _, p in rows
                     if s == sym and t - dt.timedelta(minutes=30) <= u <= t]
            assert abs(got[(sym, seq)] - sum(frame) / len(frame)) < 1e-9


def test_asof_join_matches_brute_force(spark):
    right = _ticks(200, 2)
    left = [(s, t + dt.timedelta(seconds=1) if i % 3 else t, i) for s, t, i, _ in _ticks(150, 3)]
    r = spark.createDataFrame(right, "sym string, t timestamp, seq int, px decimal(30,15)")
    lf = spark.createDataFrame(left, "sym string, t timestamp, qid int")
    for bucket in (None, 60 * 60 * 1_000_000, 7 * 60 * 1_000_000):
        got = {row.qid: row.asof_px for row in
               asof_join(lf, r, ["sym"], "t", ["px"], tiebreak=["seq"], bucket_us=bucket).collect()}
        for sym, t, qid in left:
            cands = [(u, seq, p) for s, u, seq, p in right if s == sym and u <= t]
            want = max(cands)[2] if cands else None
            assert got[qid] == want


def test_range_join_keeps_every_event_once(spark):
    ev = spark.createDataFrame([(1, dt.datetime(2020, 3, 1), "Q"), (1, dt.datetime(2020, 3, 1), "S"),
                                (2, dt.datetime(2020, 1, 1), "Q")],
                               "k long, d timestamp, f string")
    days = [dt.datetime(2020, 1, 1) + dt.timedelta(days=i) for i in range(0, 200, 3)]
    se = spark.createDataFrame([(1, d, float(i)) for i, d in enumerate(days)],
                               "k long, sd timestamp, v double")
    out = range_join(ev, se, ["k"], "d", "sd", 42, 42).collect()
    for f in ("Q", "S"):
        got = sorted(r.sd for r in out if r.k == 1 and r.f == f)
        want = [d for d in days if abs((d - dt.datetime(2020, 3, 1)).days) <= 42]
        assert got == want
    lonely = [r for r in out if r.k == 2]
    assert len(lonely) == 1 and lonely[0].sd is None
    for width in (None, 85, 400):
        rows = range_join(ev, se, ["k"], "d", "sd", 10, 3, bucket_days=width).collect()
        got = sorted(r.sd for r in rows if r.k == 1 and r.f == "Q")
        want = [d for d in days if -10 <= (d - dt.datetime(2020, 3, 1)).days <= 3]
        assert got == want


def test_latest_per_key_breaks_ties_by_order(spark):
    df = spark.createDataFrame([(1, 5, "a"), (1, 5, "b"), (2, 1, "c")], "k int, v int, s string")
    got = latest_per_key(df, ["k"], [F.col("v").desc(), F.col("s").desc()]).collect()
    assert sorted((r.k, r.s) for r in got) == [(1, "b"), (2, "c")]


def test_upsert_updates_nulls_inserts_and_is_idempotent(spark):
    target = spark.createDataFrame([(1, "x", 10.0), (2, "y", 20.0)], "k int, name string, v double")
    source = spark.createDataFrame([(2, None), (3, 30.0), (4, 40.0)], "k int, v double")
    once = upsert(target, source, ["k"], ["v"], insert_when=lambda d: d["k"] != 4)
    twice = upsert(once, source, ["k"], ["v"], insert_when=lambda d: d["k"] != 4)
    want = [(1, "x", 10.0), (2, "y", None), (3, None, 30.0)]
    assert sorted(tuple(r) for r in once.collect()) == want
    assert sorted(tuple(r) for r in twice.collect()) == want


def test_upsert_matches_null_keys(spark):
    target = spark.createDataFrame([(1, "x", 1.0)], "k int, part string, v double")
    source = spark.createDataFrame([(1, None, 2.0), (1, "x", 3.0)], "k int, part string, v double")
    once = upsert(target, source, ["k", "part"], ["v"])
    twice = upsert(once, source, ["k", "part"], ["v"])
    assert {tuple(r) for r in once.collect()} == {(1, "x", 3.0), (1, None, 2.0)}
    assert twice.count() == 2


def test_insert_if_absent_and_delete(spark):
    target = spark.createDataFrame([(1, "old")], "k int, s string")
    source = spark.createDataFrame([(1, "new"), (2, "b"), (2, "a")], "k int, s string")
    out = insert_if_absent(target, source, ["k"], order=[F.col("s")])
    assert sorted(tuple(r) for r in out.collect()) == [(1, "old"), (2, "a")]
    doomed = spark.createDataFrame([(2,), (None,)], "k int")
    assert [tuple(r) for r in delete_by_key(out, doomed, ["k"]).collect()] == [(1, "old")]


def test_trailing_mean_any_bucket_matches_brute_force(spark):
    from tidemark.operators.temporal import trailing_mean

    rows = _ticks(300, 4)
    df = spark.createDataFrame(rows, "sym string, t timestamp, seq int, px decimal(30,15)")
    span = 30 * 60 * 1_000_000
    for bucket in (60 * 1_000_000, 7 * 60 * 1_000_000, 2 * span):
        got = {(r.sym, r.seq): r.ma for r in
               trailing_mean(df, ["sym"], "t", "px", span, bucket, out="ma").collect()}
        assert len(got) == len(rows)
        for sym, t, seq, _ in rows:
            frame = [float(p) for s, u, _, p in rows
                     if s == sym and t - dt.timedelta(minutes=30) <= u <= t]
            assert abs(got[(sym, seq)] - sum(frame) / len(frame)) < 1e-9


def test_timestamp_literals_ignore_zones(spark):
    from tidemark.functions.dates import as_timestamp_literal

    got = spark.range(1).select(
        as_timestamp_literal("2025-01-08 00:00:00").alias("a"),
        as_timestamp_literal(dt.datetime(1980, 1, 1, 12, 30)).alias("b"),
        as_timestamp_literal(dt.date(2024, 2, 29)).alias("c")).first()
    assert got.a == dt.datetime(2025, 1, 8)
    assert got.b == dt.datetime(1980, 1, 1, 12, 30)
    assert got.c == dt.datetime(2024, 2, 29)


@pytest.mark.parametrize("bucket_us", [None, 1_000_000, 7_000_000, 10**12])
def test_forward_fill_equals_a_loop(spark, bucket_us):
    rnd = random.Random(5)
    start = dt.datetime(2024, 3, 4)
    rows = [(rnd.choice(["a", "b", None]), None if n % 40 == 0 else start + dt.timedelta(seconds=rnd.randint(0, 60)), n,
             rnd.choice([None, None, n]), rnd.choice([None, None, None, str(n)])) for n in range(300)]
    filled = forward_fill(spark.createDataFrame(rows, "k string, at timestamp_ntz, n int, x int, y string"),
                          ["k"], "at", ["x", "y"], ["n"], bucket_us)
    want, last = set(), {}
    for k, at, n, x, y in sorted(rows, key=lambda r: (r[1] or dt.datetime.min, r[2])):
        before = last.get(k, (None, None))
        last[k] = (before[0] if x is None else x, before[1] if y is None else y)
        want.add((k, at, n, *last[k]))
    assert {tuple(r) for r in filled.collect()} == want
