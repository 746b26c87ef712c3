"""Accounts scored by their ties to suspicious payments, direct or through other accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.plans.reports import is_suspicious, parse_payments, payment_fields
from tidemark.session import landed
from tidemark.sources.tables import read_table

#: Share of an account's risk that its payments pass on to their receivers.
PASSED_ON = 0.85
ROUNDS_PER_STEP = 5


def payment_links(messages: DataFrame) -> DataFrame:
    """``source, target, payments, suspicious``: one row for each pair of accounts.

    Messages of equal value are one payment. Those without source, target or amount
    are left out.
    """
    parsed = parse_payments(messages.select("value").distinct()).select(payment_fields(F.col("_doc")).alias("p"))
    return (parsed.select("p.source", "p.target", "p.amount").dropna().groupBy("source", "target")
            .agg(F.count(F.lit(1)).alias("payments"), F.count_if(is_suspicious(F.col("amount"))).alias("suspicious")))


def account_risks(links: DataFrame, tolerance: float = 1e-7) -> DataFrame:
    """``account, sent, suspicious_sent, risk`` for every account of stored ``links``.

    Accounts share the risk of 0.15 by their suspicious payments. Each passes 0.85 of
    its own risk on, in equal parts by payment. The risks that agree with this are
    found by repeated rounds: a join with the links and a sum by receiver. After
    every five rounds the risks are stored, and scaled so that their total is right,
    which saves most rounds. They are final once five more change none by more than
    ``tolerance`` of itself, well below the 0.01 % that scores may be off.
    """
    sent = links.select(F.col("source").alias("account"), "payments", "suspicious")
    received = links.select(F.col("target").alias("account"), F.lit(0).alias("payments"), F.lit(0).alias("suspicious"))
    accounts = landed(sent.unionByName(received).groupBy("account").agg(
        F.sum("payments").alias("sent"), F.sum("suspicious").alias("suspicious_sent")), "account_risk")
    suspicious = accounts.agg(F.sum("suspicious_sent")).first()[0]
    if not suspicious:
        return accounts.withColumn("risk", F.lit(0.0))
    own = accounts.withColumn("own", (1 - PASSED_ON) * F.col("suspicious_sent") / F.lit(float(suspicious)))
    parts = landed(links.join(accounts.select(F.col("account").alias("source"), "sent"), "source")
                   .select(F.col("source").alias("account"), "target",
                           (PASSED_ON * F.col("payments") / F.col("sent")).alias("part")), "account_risk")
    risks = own.withColumn("risk", F.col("own"))
    while True:
        newer = risks
        for _ in range(ROUNDS_PER_STEP):
            passed = (parts.join(newer.select("account", "risk"), "account").groupBy(F.col("target").alias("account"))
                      .agg(F.sum(F.col("part") * F.col("risk")).alias("passed")))
            newer = own.join(passed, "account", "left").withColumn(
                "risk", F.col("own") + F.coalesce("passed", F.lit(0.0))).drop("passed")
        newer = landed(newer, "account_risk")
        kept = F.when(F.col("sent") > 0, 1 - PASSED_ON).otherwise(1.0)
        scale = (1 - PASSED_ON) / newer.agg(F.sum(F.col("risk") * kept)).first()[0]
        newer = newer.withColumn("risk", F.col("risk") * F.lit(scale))
        change = (newer.join(risks.select("account", F.col("risk").alias("before")), "account").where("risk > 0")
                  .agg(F.max(F.abs(F.col("risk") - F.col("before")) / F.col("risk"))).first()[0])
        risks = newer
        if change <= tolerance:
            return risks.select("account", "sent", "suspicious_sent", "risk")


def payment_account_risk(spark: SparkSession, root: str) -> DataFrame:
    """Risk of every account in the payment messages."""
    return account_risks(landed(payment_links(read_table(spark, root, "payment_messages")), "account_risk"))
