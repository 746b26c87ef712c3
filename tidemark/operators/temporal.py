"""Time-ordered table operators: latest row per key, trailing averages,
forward fill, as-of joins and range joins.

Hot keys: a single symbol-day (or company) can hold a large share of all
rows. The windowed operators here accept a time bucket so that one key is
spread over many tasks; rows a bucket needs from earlier buckets are copied
in (moving average) or carried forward from a small per-bucket summary
(as-of join), so results stay exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import to_micros


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key group under ``order`` (give a total order).

    Planned as a window with ``row_number() == 1``; Spark adds a partial
    group limit before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") == 1)
              .drop("_rn"))


def time_moving_avg(df: DataFrame, by: Sequence[str], time: str, value: str,
                    span_us: int, out: str = "mov_avg",
                    bucket_us: int | None = None) -> DataFrame:
    """Unweighted mean of ``value`` over [t - span, t] per ``by`` group.

    Both ends are inclusive at microsecond precision and rows tied at t are
    included. Each row's frame is computed as the difference of two growing
    prefix frames (up to t, and up to t - span - 1us), so cost is linear in
    the rows rather than rows times frame size. Sums stay exact decimals.

    With ``bucket_us`` (at least ``span_us``), each group is split into time
    buckets; rows within ``span`` before a bucket start are copied into that
    bucket as context and dropped after the window, so a hot group runs in
    many tasks.
    """
    us = to_micros(F.col(time))
    part = list(by)
    data = df.withColumn("_ma_us", us)
    if bucket_us:
        if bucket_us < span_us:
            raise ValueError("bucket_us must be at least span_us")
        b = F.floor(F.col("_ma_us") / F.lit(bucket_us))
        starts_next = (b + 1) * F.lit(bucket_us)
        copies = F.when(
            F.col("_ma_us") >= starts_next - F.lit(span_us),
            F.array(F.struct(b.alias("b"), F.lit(False).alias("ctx")),
                    F.struct((b + 1).alias("b"), F.lit(True).alias("ctx"))),
        ).otherwise(F.array(F.struct(b.alias("b"), F.lit(False).alias("ctx"))))
        data = (data.withColumn("_ma_copy", F.explode(copies))
                    .withColumn("_ma_b", F.col("_ma_copy.b"))
                    .withColumn("_ma_ctx", F.col("_ma_copy.ctx"))
                    .drop("_ma_copy"))
        part = part + ["_ma_b"]
    upto = (Window.partitionBy(*part).orderBy("_ma_us")
            .rangeBetween(Window.unboundedPreceding, 0))
    before = (Window.partitionBy(*part).orderBy("_ma_us")
              .rangeBetween(Window.unboundedPreceding, -(span_us + 1)))
    v = F.col(value)
    total = F.sum(v).over(upto) - F.coalesce(F.sum(v).over(before), F.lit(0))
    n = F.count(v).over(upto) - F.coalesce(F.count(v).over(before), F.lit(0))
    data = data.withColumn(out, F.try_divide(total.cast("double"), n.cast("double")))
    if bucket_us:
        data = data.where(~F.col("_ma_ctx")).drop("_ma_b", "_ma_ctx")
    return data.drop("_ma_us")


def forward_fill(df: DataFrame, by: Sequence[str], time: str, cols: Sequence[str],
                 tiebreak: Sequence[str] = (), bucket_us: int | None = None) -> DataFrame:
    """Each column's last non-null value so far within ``by``, independently.

    Rows are ordered by (time, *tiebreak), nulls first. With ``bucket_us`` each
    group is split into time buckets, so a hot group runs in many tasks: rows are
    filled within their bucket, then from a summary with the last values of each
    earlier bucket. The result is the same for every bucket length. ``df`` is read
    twice then, so pass stored rows.
    """
    order = [time, *tiebreak]
    if not bucket_us:
        so_far = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return df.withColumns({c: F.last(F.col(c), ignorenulls=True).over(so_far) for c in cols})
    keys = [*by, "_ff_bucket"]
    data = df.withColumn("_ff_bucket", F.floor(to_micros(F.col(time)) / F.lit(bucket_us)))
    last = data.groupBy(*keys).agg(*[
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.struct(*order))).alias(f"_ff_{i}") for i, c in enumerate(cols)])
    earlier = Window.partitionBy(*by).orderBy("_ff_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select(*[F.col(k).alias(f"_ff_key_{k}") for k in keys],
                          *[F.last(f"_ff_{i}", ignorenulls=True).over(earlier).alias(f"_ff_{i}") for i in range(len(cols))])
    filled = forward_fill(data, keys, time, cols, tiebreak)
    same = [F.col(k).eqNullSafe(F.col(f"_ff_key_{k}")) for k in keys]
    return filled.join(carried, same, "left").withColumns(
        {c: F.coalesce(F.col(c), F.col(f"_ff_{i}")) for i, c in enumerate(cols)}).select(*df.columns)


def asof_join(left: DataFrame, right: DataFrame, by: Sequence[str], time: str,
              values: Sequence[str], tiebreak: Sequence[str] = (),
              bucket_us: int | None = None, prefix: str = "asof_") -> DataFrame:
    """Attach to each left row the values of the latest right row with the same
    ``by`` keys whose ``time`` is at or before the left row's time.

    Among right rows, "latest" means greatest (time, *tiebreak). A right row
    at exactly the left row's time counts. Values are null when no right row
    qualifies. Output: every left row with ``prefix + value`` columns.

    Left and right rows are merged into one time-ordered stream per key and
    the last right values are carried forward with a window. With
    ``bucket_us`` the stream is also split into time buckets; the last right
    row of earlier buckets reaches a bucket through a per-bucket summary, so
    one hot key is spread over many tasks without changing the result.
    """
    t_us = to_micros(F.col(time))
    vals = F.struct(*[F.col(v).alias(v) for v in values])
    r = right.select(*by, t_us.alias("_aj_t"),
                     *[F.col(c).alias(f"_aj_tb{i}") for i, c in enumerate(tiebreak)],
                     vals.alias("_aj_v"))
    r = r.withColumn("_aj_side", F.lit(0))
    lcols = left.columns
    l = left.withColumn("_aj_t", t_us).withColumn("_aj_side", F.lit(1))
    tb_names = [f"_aj_tb{i}" for i in range(len(tiebreak))]
    part = list(by)
    if bucket_us:
        bucket = F.floor(F.col("_aj_t") / F.lit(bucket_us))
        r = r.withColumn("_aj_b", bucket)
        l = l.withColumn("_aj_b", bucket)
        part = part + ["_aj_b"]
        r_order = F.struct(F.col("_aj_t"), *[F.col(c) for c in tb_names])
        last_in_bucket = (r.groupBy(*by, "_aj_b")
                           .agg(F.max_by(F.col("_aj_v"), r_order).alias("_aj_v")))
        left_buckets = l.select(*by, "_aj_b").distinct()
        # Carry: for each left bucket, the last right summary of a strictly
        # earlier bucket. One row per bucket, so this window is small.
        probe = (left_buckets.withColumn("_aj_side", F.lit(0))
                 .unionByName(last_in_bucket.withColumn("_aj_side", F.lit(1)),
                              allowMissingColumns=True))
        wc = (Window.partitionBy(*by).orderBy("_aj_b", "_aj_side")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        carry = (probe.withColumn("_aj_c", F.last("_aj_v", ignorenulls=True).over(wc))
                      .where((F.col("_aj_side") == 0) & F.col("_aj_c").isNotNull())
                      .select(*by, "_aj_b",
                              (F.col("_aj_b") * F.lit(bucket_us) - F.lit(1)).alias("_aj_t"),
                              F.col("_aj_c").alias("_aj_v"),
                              F.lit(0).alias("_aj_side")))
        r = r.unionByName(carry, allowMissingColumns=True)
    merged = l.unionByName(r, allowMissingColumns=True)
    w = (Window.partitionBy(*part)
         .orderBy(F.col("_aj_t"), F.col("_aj_side"), *[F.col(c) for c in tb_names])
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    merged = merged.withColumn("_aj_last", F.last("_aj_v", ignorenulls=True).over(w))
    out = merged.where(F.col("_aj_side") == 1)
    return out.select(*[F.col(c) for c in lcols],
                      *[F.col("_aj_last").getField(v).alias(prefix + v) for v in values])


def range_join(events: DataFrame, series: DataFrame, by: Sequence[str],
               event_day: str, series_day: str, before_days: int, after_days: int,
               bucket_days: int | None = None) -> DataFrame:
    """Left join of each event to the same-key series rows whose day lies in
    [event_day - before_days, event_day + after_days], both ends inclusive.

    Instead of comparing every event with every series row of its key, days
    are cut into buckets at least as wide as the range. Each event sits in
    one bucket; each series row is copied to the (at most two) buckets whose
    events can reach it. One left join on (key, bucket) with the range test
    in its condition then gives every match once, and exactly one row with
    null series columns for an event that matches nothing. Series columns
    must not clash with event columns apart from ``by``.
    """
    width = before_days + after_days + 1
    bucket = max(bucket_days or 2 * width, width)
    epoch = F.lit("1970-01-01").cast("date")
    ev = (events.withColumn("_rj_d", F.datediff(F.col(event_day).cast("date"), epoch))
                .withColumn("_rj_b", F.floor(F.col("_rj_d") / F.lit(bucket))))
    sd = F.datediff(F.col(series_day).cast("date"), epoch)
    reach = F.array_distinct(F.array(F.floor((sd - F.lit(after_days)) / F.lit(bucket)),
                                     F.floor((sd + F.lit(before_days)) / F.lit(bucket))))
    se = (series.withColumn("_rj_sd", sd)
                .withColumn("_rj_b", F.explode(reach))
                .withColumnsRenamed({c: f"_rj_k_{c}" for c in by}))
    cond = [ev[c] == se[f"_rj_k_{c}"] for c in by] + [
        ev["_rj_b"] == se["_rj_b"],
        se["_rj_sd"].between(ev["_rj_d"] - F.lit(before_days), ev["_rj_d"] + F.lit(after_days)),
    ]
    joined = ev.join(se, on=cond, how="left")
    return joined.drop("_rj_b", "_rj_d", "_rj_sd", *[f"_rj_k_{c}" for c in by])


def trailing_mean(df: DataFrame, by: Sequence[str], time: str, value: str, span_us: int,
                  bucket_us: int, out: str = "mov_avg") -> DataFrame:
    """Mean of ``value`` over [t - span, t] per ``by`` group, for any bucket
    size (unlike ``time_moving_avg``, buckets may be far shorter than the
    span, so one very hot group is split as finely as needed).

    1. Cumulative sum and count up to each row's instant (ties included)
       as a distributed prefix sum: within each time bucket, plus the
       totals of all earlier buckets of the group (a small window over one
       row per bucket).
    2. The cumulative values just before the frame (at t - span - 1us) are
       found with the bucketed as-of join against the same cumulative series.
    3. Frame sum and count are the differences; the mean is their ratio.
    """
    us = to_micros(F.col(time))
    v = F.col(value)
    data = (df.withColumn("_tm_t", us)
              .withColumn("_tm_b", F.floor(F.col("_tm_t") / F.lit(bucket_us))))
    within = (Window.partitionBy(*by, "_tm_b").orderBy("_tm_t")
              .rangeBetween(Window.unboundedPreceding, 0))
    data = (data.withColumn("_tm_s", F.sum(v).over(within))
                .withColumn("_tm_c", F.count(v).over(within)))
    totals = data.groupBy(*by, "_tm_b").agg(F.sum(v).alias("_tm_ts"), F.count(v).alias("_tm_tc"))
    earlier = (Window.partitionBy(*by).orderBy("_tm_b")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(
        *by, "_tm_b",
        F.coalesce(F.sum("_tm_ts").over(earlier), F.lit(0)).alias("_tm_os"),
        F.coalesce(F.sum("_tm_tc").over(earlier), F.lit(0)).alias("_tm_oc"))
    cum = (data.join(offsets, on=[*by, "_tm_b"], how="inner")
               .withColumn("_tm_sum_to", F.col("_tm_os") + F.col("_tm_s"))
               .withColumn("_tm_n_to", F.col("_tm_oc") + F.col("_tm_c"))
               .drop("_tm_b", "_tm_s", "_tm_c", "_tm_os", "_tm_oc"))
    series = cum.select(*by, F.timestamp_micros(F.col("_tm_t")).alias("_tm_at"),
                        "_tm_sum_to", "_tm_n_to")
    probe = cum.withColumn("_tm_at", F.timestamp_micros(F.col("_tm_t") - F.lit(span_us + 1)))
    joined = asof_join(probe, series, by, "_tm_at", ["_tm_sum_to", "_tm_n_to"], bucket_us=bucket_us,
                       prefix="_before")
    total = F.col("_tm_sum_to") - F.coalesce(F.col("_before_tm_sum_to"), F.lit(0))
    n = F.col("_tm_n_to") - F.coalesce(F.col("_before_tm_n_to"), F.lit(0))
    return (joined.withColumn(out, F.try_divide(total.cast("double"), n.cast("double")))
                  .drop("_tm_t", "_tm_sum_to", "_tm_n_to", "_tm_at", "_before_tm_sum_to", "_before_tm_n_to"))
