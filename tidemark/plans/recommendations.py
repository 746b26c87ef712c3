"""Upcoming events for ticket customers, from what other customers of the same events bought."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidemark.functions.dates import as_timestamp_literal
from tidemark.plans.reports import ticket_sales_load


def event_neighbours(bought: DataFrame, upcoming: DataFrame, n: int = 10) -> DataFrame:
    """``event_id, neighbour, likeness``: the ``n`` other upcoming events most like each event.

    Likeness is the cosine of the events' sets of buyers. Pairs of events are counted
    within each task before they are shuffled, so that popular events cost no more
    than others.
    """
    sized = bought.join(bought.groupBy("event_id").agg(F.count(F.lit(1)).alias("buyers")), "event_id")
    others = (sized.join(upcoming, "event_id", "left_semi")
              .select("customer_id", F.col("event_id").alias("neighbour"), F.col("buyers").alias("its_buyers")))
    likeness = F.col("both") / F.sqrt(F.col("buyers").cast("double") * F.col("its_buyers"))
    best = Window.partitionBy("event_id").orderBy(F.round("likeness", 9).desc(), "neighbour")
    return (sized.join(others, "customer_id").where("event_id <> neighbour")
            .groupBy("event_id", "neighbour", "buyers", "its_buyers").agg(F.count(F.lit(1)).alias("both"))
            .withColumn("likeness", likeness)
            .withColumn("place", F.row_number().over(best)).where(F.col("place") <= n)
            .select("event_id", "neighbour", "likeness"))


def recommend_events(sales: DataFrame, k: int = 3, n: int = 10,
                     as_of: dt.datetime | str | None = None) -> DataFrame:
    """Each customer's ``k`` best-scored events of those after ``as_of`` that they haven't bought.

    The score adds up the likeness of an event to those that the customer bought and
    whose ``n`` neighbours include it. ``as_of`` defaults to the last sale. Customers
    without such events are absent.
    """
    bought = sales.select("customer_id", "event_id").dropna().distinct()
    now = sales.agg(F.max("trans_date")).scalar() if as_of is None else as_timestamp_literal(as_of)
    upcoming = sales.where(F.col("event_date") > now).select("event_id").distinct()
    best = Window.partitionBy("customer_id").orderBy(F.round("score", 9).desc(), "event_id")
    return (bought.join(event_neighbours(bought, upcoming, n), "event_id")
            .groupBy("customer_id", F.col("neighbour").alias("event_id")).agg(F.sum("likeness").alias("score"))
            .join(bought, ["customer_id", "event_id"], "left_anti")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("customer_id", "rank", "event_id", "score"))


def event_recommendations(spark: SparkSession, root: str, k: int = 3, n: int = 10,
                          as_of: dt.datetime | str | None = None) -> DataFrame:
    """Recommendations from the sales table after all staged batches."""
    return recommend_events(ticket_sales_load(spark, root), k, n, as_of)
