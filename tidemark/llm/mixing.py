"""Mixing the sources of a corpus to target weights by weighted fair queueing.

Every document of a source waits in shuffled order. Its virtual finish time is
the number of words its source has sent by then, divided by the source's target.
Sending documents of all sources by finish time gives every source its share at
any moment, so the mix can be cut off where its budget ends.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidemark.session import fresh_work_dir
from tidemark.sources.tables import read_table

WORDS = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
#: Sections of the shuffled order of a source, and of the finish times up to 1.
SECTIONS = 1024


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5,
                   repeats: int = 2) -> DataFrame:
    """``source, source_size, target``: the words that each source should send, from ``source, words``.

    Together the sources send ``share`` times all words, split by weight. The
    weights go to the sources in code point order, null last, and repeat. No
    source sends more than ``repeats`` times its words; what it can't send goes
    to the others by weight. The windows here run over one row per source.
    """
    listed = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          ((F.row_number().over(listed) - 1) % len(weights) + 1).cast("int"))
    sources = (sizes.groupBy("source").agg(F.sum("words").alias("source_size"))
               .withColumn("weight", weight)
               .withColumn("most", F.col("source_size") * float(repeats))
               .withColumn("full_at", F.col("most") / F.col("weight")))
    # Sources fill up in the order of full_at. The first that doesn't sets the level for the rest.
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = ((F.sum("source_size").over(everything) * share - before)
             / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
    levels = sources.withColumn("level", level)
    set_by = F.when(F.col("level") < F.col("full_at"), F.struct("full_at", "level"))
    return (levels.withColumn("level", F.min(set_by).over(everything)["level"])
            .select("source", "source_size",
                    F.least("most", F.coalesce(F.col("weight") * F.col("level"), "most")).alias("target")))


def mix_plan(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5,
             repeats: int = 2, seed: int = 7) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id, version`` (a hash of the text), ``source, rows`` (equal
    rows of ``docs``, usually 1), ``size`` (words), ``source_size, target,
    copies`` and ``finish`` (virtual time of the first copy). The shuffled order
    depends on ``seed``, id and text only, so reruns agree; equal rows are one
    entry and are taken alike. Null texts have no words, and null is a source of
    its own.

    Word counts are written once to the cluster's shared folder. Running sums go
    over :data:`SECTIONS` sections of each source, so that no task holds a whole
    source.
    """
    spark = docs.sparkSession
    kept = fresh_work_dir(spark, "mix")
    (docs.select("doc_id", F.xxhash64("text").alias("version"), F.col("source").cast("string"),
                 F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size"),
                 F.xxhash64(F.lit(seed), "doc_id", "text").alias("place"))
     .groupBy("doc_id", "version", "source", "size", "place").agg(F.count(F.lit(1)).alias("rows"))
     .withColumns({"section": F.pmod("place", F.lit(SECTIONS)), "words": F.col("size") * F.col("rows")})
     .write.parquet(kept))
    sizes = spark.read.parquet(kept)

    earlier = Window.partitionBy("source").orderBy("section").rowsBetween(Window.unboundedPreceding, -1)
    sections = (sizes.groupBy("source", "section").agg(F.sum("words").alias("words"))
                .select(F.col("source").alias("_source"), F.col("section").alias("_section"),
                        F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before")))
    targets = source_targets(sizes, weights, share, repeats).withColumnRenamed("source", "_of")
    sent = F.sum("words").over(Window.partitionBy("source", "section").orderBy("place"))
    queued = (sizes.withColumn("sent", sent)
              .join(sections, F.col("source").eqNullSafe(F.col("_source"))
                    & (F.col("section") == F.col("_section")))
              .join(targets, F.col("source").eqNullSafe(F.col("_of")))
              .withColumn("sent", F.col("sent") + F.col("before")))

    copies = (queued.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
              .withColumn("finish", F.when(F.col("target") > 0, (
                  F.col("copy") * F.col("source_size") + F.col("sent")) / F.col("target")).otherwise(0.0))
              .withColumn("moment", F.floor(F.least(F.col("finish"), F.lit(2.0)) * SECTIONS * 16)))
    # The budget ends within one short moment. Only there does the order of single documents count.
    budget = sizes.agg(F.sum("words") * F.lit(float(share))).scalar()
    until = Window.orderBy("moment")
    moments = (copies.groupBy("moment").agg(F.sum("words").alias("now"))
               .select("moment", F.sum("now").over(until).alias("by_then"), "now")
               .select("moment", (F.col("by_then") - F.col("now")).alias("by_now"),
                       F.when(F.col("by_then") <= budget, "all")
                       .when(F.col("by_then") - F.col("now") >= budget, "none").alias("taken")))
    in_order = F.sum("words").over(
        Window.partitionBy("moment", F.when(F.col("taken").isNotNull(), F.col("section")))
        .orderBy("finish", "place"))
    # At most one row for each of the 2 * 16 * SECTIONS + 1 moments, whatever the input.
    return (copies.join(F.broadcast(moments), "moment")
            .withColumn("in_order", in_order)
            .withColumn("is_taken", F.when(F.col("taken").isNotNull(), F.col("taken") == "all")
                        .otherwise(F.col("by_now") + F.col("in_order") <= budget))
            .groupBy("doc_id", "version", "source", "rows", "size", "source_size", "target")
            .agg(F.count_if("is_taken").alias("copies"), F.min("finish").alias("finish")))


def mix(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` in the mix, as often as :func:`mix_plan` takes them.

    Rows come in the order in which the sources send them, sorted over the whole
    result by ``finish_time`` (a column that replaces one of that name).
    """
    plan = (mix_plan(docs, **options).where("copies > 0")
            .select(F.col("doc_id").alias("_doc"), "version", F.col("source").alias("_source"),
                    F.col("copies").alias("_copies"), F.col("finish").alias("finish_time"),
                    (F.col("source_size") / F.nullif("target", F.lit(0.0))).alias("_round")))
    own = [c for c in docs.columns if c != "finish_time"]
    return (docs.select(*own, F.xxhash64("text").alias("_version"))
            .join(plan.withColumnRenamed("version", "_planned"),
                  F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("_version") == F.col("_planned"))
                  & F.col("source").cast("string").eqNullSafe(F.col("_source")))
            .withColumn("_copy", F.explode(F.sequence(F.lit(0), F.col("_copies").cast("int") - 1)))
            .select(*own, (F.col("finish_time") + F.col("_copy") * F.col("_round")).alias("finish_time"))
            .orderBy("finish_time"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document the mix takes, and what its source was to send.

    Equal rows are one row here; ``rows`` says how many, and ``taken`` holds for each.
    """
    return mix_plan(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
        "source", "finish", "rows")
