"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams in order. A text gets the
language whose profile is closest: for each of the text's own most frequent
n-grams, the distance grows by how far its rank is from the rank in the profile.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tidemark.llm import spans
from tidemark.llm.packing import sum_by_key
from tidemark.sources.tables import read_table

#: N-grams in a profile, and the longest n-gram (bits for three letters fit one number).
PROFILE = 300
LONGEST = 3
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """Each letter's own code point, 0 for all other characters."""
    codes = np.arange(0x110000, dtype=np.uint64)
    codes[[not chr(c).isalpha() for c in range(0x110000)]] = 0
    return codes


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of 1 to 3 letters in a text, case ignored, and their counts.

    What is no letter counts as one word end, which n-grams may hold at their
    ends but not alone.
    """
    chars = _letters()[np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)]
    chars = np.concatenate(([np.uint64(0)], chars, [np.uint64(0)]))
    chars = chars[np.append(True, (chars[1:] > 0) | (chars[:-1] > 0))]
    grams, longer = [chars[chars > 0]], chars
    for n in range(1, LONGEST):
        longer = longer[:-1] << np.uint64(21) | chars[n:]
        grams.append(longer)
    return np.unique(np.concatenate(grams), return_counts=True)


def most_frequent(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """Up to ``size`` n-grams by falling count; of equal counts, the smaller code first."""
    if len(grams) > size:
        few = counts >= np.partition(counts, -size)[-size]
        grams, counts = grams[few], counts[few]
    return grams[np.argsort(-counts, kind="stable")][:size]


def _count_by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for piece in spans.pieces(batches, size=1 << 22):
        new: dict[str, list] = {}
        for lang, text in zip(piece["lang"].to_pylist(), piece["text"].to_pylist()):
            new.setdefault(lang, []).append(ngram_counts(text))
        for lang, counts in new.items():
            if lang in totals:
                counts.append(totals[lang])
            totals[lang] = sum_by_key(*map(np.concatenate, zip(*counts)))
    for lang, (grams, counts) in totals.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(grams)), pa.array(grams.astype(np.int64)), pa.array(counts)],
            ["lang", "gram", "n"])


def learn_profiles(docs: DataFrame, size: int = PROFILE) -> dict[str, np.ndarray]:
    """The profile of each language in ``docs.lang``, from all its texts.

    Rows without language or text are left out. The result is bounded: ``size``
    numbers for each language.
    """
    counts = (docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
              .select(F.col("lang").cast("string"), "text")
              .mapInArrow(_count_by_language, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    profiles: dict[str, list[int]] = {}
    for row in counts.withColumn("place", place).where(F.col("place") <= size).orderBy("lang", "place").collect():
        profiles.setdefault(row.lang, []).append(row.gram)
    return {lang: np.array(grams, np.uint64) for lang, grams in profiles.items()}


def predict_language(docs: DataFrame, profiles: dict[str, np.ndarray], size: int = PROFILE) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` to ``docs`` (replacing columns of these names).

    The score is 1 for a text whose n-grams rank as in the profile and 0 for one
    that shares none. Texts that are null or have no letter get ``und`` and 0, as
    all do when there are no profiles. Of equally close languages the first by
    name is taken.
    """
    names = sorted(profiles)
    known = np.unique(np.concatenate([profiles[n] for n in names] or [np.zeros(0, np.uint64)]))
    ranks = np.full((len(known) + 1, len(names)), -1)
    for k, name in enumerate(names):
        ranks[np.searchsorted(known, profiles[name]), k] = np.arange(len(profiles[name]))

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in spans.pieces(batches, size=1 << 23):
            found, scores = [], []
            for text in piece["text"].to_pylist():
                grams = most_frequent(*ngram_counts(text or ""), size)
                if not len(grams) or not names:
                    found.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                at = np.searchsorted(known, grams)
                at[(at == len(known)) | (known[np.minimum(at, len(known) - 1)] != grams)] = len(known)
                there = ranks[at]
                apart = np.abs(there - np.arange(len(grams))[:, None])
                apart[there < 0] = size
                distance = apart.sum(axis=0)
                best = int(np.argmin(distance))
                found.append(names[best])
                scores.append(1.0 - distance[best] / (size * len(grams)))
            yield pa.RecordBatch.from_arrays(
                [*piece.columns, pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                [*piece.schema.names, "lang_pred", "lang_score"])

    kept = docs.drop("lang_pred", "lang_score")
    return kept.mapInArrow(predict, StructType([
        *kept.schema, StructField("lang_pred", StringType()), StructField("lang_score", DoubleType())]))


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to one of several equal parts of the corpus, by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is kept out of learning."""
    docs = read_table(spark, sf_dir, "documents")
    profiles = learn_profiles(docs.where(~in_fold(3, 1)))
    return predict_language(docs.select("doc_id", "text"), profiles).select(
        "doc_id", in_fold(3, 1).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
