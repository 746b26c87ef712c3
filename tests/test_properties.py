"""Property tests: bucketed operators equal their brute-force definitions
for random inputs and random bucket sizes."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.operators.temporal import asof_join, trailing_mean

T0 = dt.datetime(2024, 3, 4, 9, 30)
MINUTE = 60_000_000

events = st.lists(
    st.tuples(st.sampled_from(["A", "B"]), st.integers(0, 400 * 60), st.integers(0, 3),
              st.integers(100, 999)),
    min_size=1, max_size=40)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.too_slow,
                                                                  HealthCheck.function_scoped_fixture])
@given(right=events, left=events, bucket_minutes=st.sampled_from([None, 1, 7, 45, 600]))
def test_asof_join_property(spark, right, left, bucket_minutes):
    r_rows = [(s, T0 + dt.timedelta(seconds=sec), seq, Decimal(p)) for s, sec, seq, p in right]
    l_rows = [(s, T0 + dt.timedelta(seconds=sec), i) for i, (s, sec, _, _) in enumerate(left)]
    r = spark.createDataFrame(r_rows, "sym string, t timestamp, seq int, px decimal(30,15)")
    lf = spark.createDataFrame(l_rows, "sym string, t timestamp, qid int")
    bucket = bucket_minutes * MINUTE if bucket_minutes else None
    got = {row.qid: row.asof_px for row in
           asof_join(lf, r, ["sym"], "t", ["px"], tiebreak=["seq", "px"], bucket_us=bucket).collect()}
    for sym, t, qid in l_rows:
        cands = [(u, seq, p) for s, u, seq, p in r_rows if s == sym and u <= t]
        assert got[qid] == (max(cands)[2] if cands else None)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.too_slow,
                                                                 HealthCheck.function_scoped_fixture])
@given(rows=events, bucket_minutes=st.sampled_from([1, 5, 29, 31, 120]))
def test_trailing_mean_property(spark, rows, bucket_minutes):
    data = [(s, T0 + dt.timedelta(seconds=sec), i, Decimal(p)) for i, (s, sec, _, p) in
            enumerate(rows)]
    df = spark.createDataFrame(data, "sym string, t timestamp, id int, px decimal(30,15)")
    got = {r.id: r.m for r in trailing_mean(df, ["sym"], "t", "px", 30 * MINUTE,
                                            bucket_minutes * MINUTE, out="m").collect()}
    for s, t, i, _ in data:
        frame = [float(p) for s2, u, _, p in data if s2 == s and t - dt.timedelta(minutes=30) <= u <= t]
        assert abs(got[i] - sum(frame) / len(frame)) < 1e-9
