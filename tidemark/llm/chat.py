"""Logged conversations to training texts, each conversation once and in its longest form.

Chat services often log a conversation again after every turn, so most logged
conversations are the beginning of a longer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidemark.session import landed
from tidemark.sources.tables import read_table

#: Turn numbers in one section. A task orders and hashes sections, not whole conversations.
SECTION = 1000


def prefix_hashes(conversations: DataFrame) -> DataFrame:
    """For each distinct turn, a hash of its conversation up to there.

    Returns ``conv_id, n`` (1 for the first turn), ``turns`` (of the whole
    conversation) and the hashes ``h`` and ``g``. Sections are numbered and hashed
    apart, then the counts and hashes of earlier sections are added. Each turn's
    hash covers its number, so combining them by exclusive or keeps their order.
    """
    section, earlier = ["conv_id", "section"], Window.partitionBy("conv_id").orderBy("section").rowsBetween(
        Window.unboundedPreceding, -1)
    # xxhash64 skips nulls, so whether a value is there is hashed as well.
    content = [F.col("role").isNull(), F.col("role"), F.col("text").isNull(), F.col("text")]
    placed = landed(
        conversations.select("conv_id", "turn", "role", "text").distinct()
        .withColumn("section", F.coalesce(F.floor(F.col("turn") / SECTION), F.lit(-1 << 62)))
        .select(*section, F.row_number().over(Window.partitionBy(*section).orderBy("turn", "role", "text")).alias("place"),
                F.xxhash64(*content).alias("h"), F.xxhash64(F.lit(1), *content).alias("g")), "chat")
    sizes = placed.groupBy(*section).agg(F.count(F.lit(1)).alias("size")).select(
        *section, F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"),
        F.sum("size").over(Window.partitionBy("conv_id")).alias("turns"))
    n = F.col("before") + F.col("place")
    hashed = placed.join(sizes, section).select(
        *section, "turns", n.alias("n"), F.xxhash64(n, "h").alias("h"), F.xxhash64(n, "g").alias("g"))
    so_far = Window.partitionBy(*section).orderBy("n")
    starts = hashed.groupBy(*section).agg(F.bit_xor("h").alias("h"), F.bit_xor("g").alias("g")).select(
        *section, *[F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in "hg"])
    return (hashed.withColumns({c: F.bit_xor(c).over(so_far) for c in "hg"}).join(starts, section)
            .select("conv_id", "n", "turns", *[F.col(c).bitwiseXOR(F.col(f"{c}_before")).alias(c) for c in "hg"]))


def maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """``conv_id`` of the conversations that no other one repeats or continues.

    Of equal conversations the one with the lowest id stays.
    """
    ends = F.col("n") == F.col("turns")
    return (prefixes.groupBy("n", "h", "g")
            .agg(F.bool_or(~ends).alias("continued"), F.min(F.when(ends, F.col("conv_id"))).alias("conv_id"))
            .where(~F.col("continued")).select("conv_id"))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Training texts of the conversations that are not part of a longer one.

    Returns ``conv_id, n_turns, text``, one row for each conversation, however
    long. A turn is written as its role between ``<|`` and ``|>``, a line break,
    its text and another line break; a null role reads ``unknown``, a null text is
    empty. Turns are ordered by the number ``turn`` (nulls first), then role and
    text; repeated rows count once, and rows without ``conv_id`` belong to no
    conversation. Further columns are ignored.
    """
    known = conversations.where(F.col("conv_id").isNotNull())
    said = F.transform("turns", lambda t: F.concat(
        F.lit("<|"), F.coalesce(t.role, F.lit("unknown")), F.lit("|>\n"), F.coalesce(t.text, F.lit("")), F.lit("\n")))
    return (known.join(maximal_conversations(prefix_hashes(known)), "conv_id", "left_semi")
            .groupBy("conv_id").agg(F.array_sort(F.collect_set(F.struct("turn", "role", "text"))).alias("turns"))
            .select("conv_id", F.size("turns").alias("n_turns"), F.array_join(said, "").alias("text")))


def formatted_conversations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every logged conversation that no longer one contains, as a training text."""
    return format_conversations(read_table(spark, sf_dir, "conversations"))
