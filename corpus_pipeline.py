"""A training corpus from raw documents: good texts, no repeats, a weighted mix, token ids.

Each step takes ``(spark, docs, sf_dir)`` and returns the documents that go on to
the next one, with the columns of ``documents``. The last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.llm import bpe, line_dedup, mixing, near_texts, quality
from tidemark.session import fresh_work_dir
from tidemark.sources.tables import read_table


def small_batches(spark: SparkSession) -> None:
    """Send at most 8 MB of texts to a Python worker at once, unless the session sets a size.

    Spark's own limit, 64 MB, is held several times over in each of a worker's tasks.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, str(8 << 20))


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, learned from all labels, rejects."""
    small_batches(spark)
    model = quality.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    scored = quality.score_quality(docs, model)
    return scored.where(F.col("quality_score") >= quality.GOOD).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents of which nothing is left go."""
    small_batches(spark)
    cut = line_dedup.remove_repeated_lines(docs)
    return (cut.where((F.col("lines_removed") == 0) | (F.trim("text") != ""))
            .withColumn("n_chars", F.length("text").cast("long")).select(docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that are alike, keep the one with the lowest id."""
    small_batches(spark)
    others = near_texts.near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents of each source up to its share; small sources may be taken twice."""
    return mixing.mix(docs).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, with digests that can be compared between runs."""
    small_batches(spark)
    return bpe.encoded_corpus(spark, docs, sf_dir)


STAGES = [
    ("quality", keep_good_texts),
    ("repeated passages", cut_repeated_passages),
    ("near duplicates", keep_one_of_each_group),
    ("mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all steps to the documents of a table folder; each step's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = fresh_work_dir(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
