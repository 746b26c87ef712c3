"""Stream against batch, restart behaviour, and physical plan checks."""

import os

from pyspark.sql import functions as F

from conftest import data_dir
from tidemark.plans import investing, reports, ticks
from tidemark.streaming.payments import MESSAGE_SCHEMA, route_messages, start_file_routing


def test_stream_equals_batch_and_restart_adds_nothing(spark, scratch):
    # Made-up payment messages for the test, including broken and redelivered ones.
    msgs = [(0, '{"source": "A", "target": "B", "amount": 900.0, "currency": "EUR"}'),
            (1, '{"source": "A", "target": "B", "amount": 899.99, "currency": "EUR"}'),
            (2, '{"source": "A", "target": "B", "amount": null}'),
            (3, '{"source": "A", "targ'),
            (4, '[1, 2]'),
            (5, '{"source": "A", "target": "B", "amount": 900.0, "currency": "EUR"}')]
    src = os.path.join(scratch, "in")
    spark.createDataFrame(msgs, MESSAGE_SCHEMA).write.parquet(src)
    sink, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for _ in range(2):
        stream = spark.readStream.schema(MESSAGE_SCHEMA).parquet(src)
        start_file_routing(stream, sink, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(sink).select("msg_offset", "route").collect())
    batch = route_messages(spark.read.parquet(src)).select("msg_offset", "route")
    assert got == sorted(tuple(r) for r in batch.collect())
    assert [r for _, r in got] == ["fraud", "legit", "dead", "dead", "dead", "fraud"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_or_cartesian_in_plans(spark):
    root = data_dir("sf0.01")
    dfs = [ticks.trade_moving_avg(spark, root), investing.dividend_holding_returns(spark, root),
           reports.accidents_by_make_year(spark, root), reports.payment_flags_batch(spark, root)]
    for df in dfs:
        plan = _plan(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                    "BroadcastNestedLoopJoin"):
            assert bad not in plan


def test_point_lookup_pushes_filter_and_prunes(spark):
    from tidemark.plans.enrolment import student_by_id
    from tidemark.sources.tables import read_table

    students = read_table(spark, data_dir("sf0.01"), "customer").select(
        F.col("c_custkey").alias("id"), F.col("c_name").alias("name"))
    plan = _plan(student_by_id(students, 7))
    assert "PushedFilters: [IsNotNull(c_custkey), EqualTo(c_custkey,7)]" in plan
    assert "ReadSchema: struct<c_custkey:bigint,c_name:string>" in plan


def test_payment_fields_of_the_wrong_type_are_null(spark):
    from tidemark.plans.reports import flag_payments

    # Made-up messages: numbers where text is expected, text where a number is.
    msgs = spark.createDataFrame(
        [(0, '{"source": 7, "target": "B", "amount": "950", "currency": "EUR"}'),
         (1, '{"source": "A", "target": "B", "amount": 950, "currency": ["EUR"]}'),
         (2, '{"source": "A", "target": "B", "amount": 900.00, "currency": "EUR"}')],
        "msg_offset long, value string")
    rows = {r.msg_offset: r for r in flag_payments(msgs).collect()}
    assert rows[0].source is None and rows[0].amount is None and rows[0].is_suspicious is None
    assert rows[1].amount == 950.0 and rows[1].currency is None and rows[1].is_suspicious
    assert rows[2].amount == 900.0 and rows[2].is_suspicious


def test_upsert_is_one_full_outer_join(spark):
    from tidemark.operators.maintenance import upsert

    target = spark.range(100).selectExpr("id as k", "id * 2 as v")
    source = spark.range(50, 150).selectExpr("id as k", "id * 3 as v")
    plan = _plan(upsert(target, source, ["k"], ["v"]))
    assert plan.count("FullOuter") == 1 and "BroadcastHashJoin" not in plan
