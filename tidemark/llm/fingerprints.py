"""Document fingerprints from terms that are neither common nor rare (I-Match).

A text is reduced to its distinct terms within a band of document frequency.
Random subsets of that lexicon each give one hash of the sorted terms they keep,
so a small edit changes only the hashes whose subset holds a changed term.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tidemark.sources.tables import read_table

#: Shares of all documents between which the document frequency of a lexicon term lies.
RARE, COMMON = 1 / 1000, 1 / 5
#: Each subset keeps one of 2**bits terms; there are eight subsets of each size, so that
#: texts of all lengths have some with a few terms.
SUBSET_BITS = (4, 6, 8, 10)


def _terms(text: Column) -> Column:
    """Distinct lower-case terms, cut at white space and ASCII punctuation."""
    return F.array_distinct(F.split(F.lower(text), r"[\s\p{Punct}]+"))


def lexicon(docs: DataFrame, rare: float = RARE, common: float = COMMON) -> DataFrame:
    """``term``: those that stand in a share of ``rare`` to ``common`` of the documents.

    Its size is bounded: with d distinct terms in an average document there are
    at most ``d / rare`` terms, however many documents there are.
    """
    n = docs.agg(F.count(F.lit(1))).scalar()
    return (docs.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term")
            .agg(F.count(F.lit(1)).alias("n"))
            .where((F.col("n") >= n * rare) & (F.col("n") <= n * common) & (F.col("term") != ""))
            .select("term"))


def fingerprint_texts(texts: DataFrame, key: list[str], terms: DataFrame) -> DataFrame:
    """Add ``signatures`` and ``fingerprint`` to ``texts``, and drop ``text``.

    ``key`` names columns that identify a row. ``signatures`` has a number for
    each subset of the lexicon, null where the text has no term of it. A text
    without any lexicon term, also a null or empty one, has a hash of the whole
    text as its fingerprint. Equal texts have equal fingerprints.
    """
    carried = [c for c in texts.columns if c != "text" and c not in key]
    # An empty term that every text has keeps texts without lexicon terms.
    listed = terms.select("term").union(terms.sparkSession.sql("select ''"))
    found = (texts.withColumn("_whole", F.xxhash64(F.coalesce("text", F.lit(""))))
             .withColumn("term", F.explode(F.array_union(
                 F.array(F.lit("")), F.coalesce(_terms(F.col("text")), F.array().cast("array<string>")))))
             .drop("text").join(F.broadcast(listed), "term")
             .groupBy(*key).agg(
                 *[F.first(c).alias(c) for c in [*carried, "_whole"]],
                 F.array_sort(F.collect_set(F.when(F.col("term") != "", F.xxhash64("term")))).alias("_terms")))

    def signature(shift: int, bits: int) -> Column:
        own = F.filter("_terms", lambda t: F.shiftrightunsigned(t, shift).bitwiseAND(F.lit(2**bits - 1)) == 0)
        return F.transform(F.array(own), lambda kept: F.when(F.size(kept) > 0, F.xxhash64(kept)))[0]

    signatures = F.array(*[signature(7 * k, bits) for bits in SUBSET_BITS for k in range(8)])
    text = F.array_join(F.transform("signatures", lambda s: F.lpad(F.hex(s.bitwiseAND(F.lit(2**32 - 1))), 8, "0")),
                        "", "-")
    return found.withColumn("signatures", signatures).select(
        *key, *carried, "signatures",
        F.when(F.exists("signatures", lambda s: s.isNotNull()), text)
        .otherwise(F.concat(F.lit("text "), F.hex("_whole"))).alias("fingerprint"))


def likeness(a: str, b: str, same: Column) -> Column:
    """Share of equal signatures among those that either text has; for texts without any, 1 or 0 by ``same``."""
    both = F.zip_with(a, b, lambda x, y: F.when(x.isNotNull() | y.isNotNull(), x.eqNullSafe(y)))
    there = F.filter(both, lambda x: x.isNotNull())
    return F.when(F.size(there) > 0, F.size(F.filter(there, lambda x: x)) / F.size(there)).otherwise(
        same.cast("double"))


def with_sections(docs: DataFrame, n_sections: int) -> DataFrame:
    """Sections of documents in ascending ``doc_id``, in which each document stands before the next one.

    Adds ``section``, ``own`` (false for a copy of the next section's first
    document, added behind the last one) and ``order``. Null ids come first.
    After the last document the first one comes again. Only section limits and
    first ids reach the driver, ``n_sections`` of each at most.
    """
    at = F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63))
    limits = docs.agg(F.percentile_approx("doc_id", [k / n_sections for k in range(1, n_sections)],
                                          10 * n_sections)).first()[0] or []
    limits = F.array(*[F.lit(int(x)) for x in sorted(set(limits))]).cast("array<long>")
    section = F.size(F.filter(limits, lambda limit: limit <= at))
    firsts = docs.select(section.alias("section"), at.alias("at")).groupBy("section").agg(
        F.min("at").alias("at")).orderBy("section").collect()
    places = [F.struct(section.alias("section"), F.lit(True).alias("own"))]
    for before, first in zip([firsts[-1], *firsts] if firsts else [], firsts):
        places.append(F.when(at == first.at, F.struct(F.lit(before.section).alias("section"),
                                                      F.lit(False).alias("own"))))
    placed = docs.withColumn("_place", F.explode(F.filter(F.array(*places), lambda p: p.isNotNull())))
    return placed.select("*", F.col("_place.section").alias("section"), F.col("_place.own").alias("own"),
                         F.struct((~F.col("_place.own")).alias("behind"), at.alias("at"),
                                  F.xxhash64("text").alias("version")).alias("order")).drop("_place")


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, which ends like the next document begins.

    The second half of the edited text is the beginning of the next document.
    ``near_edited`` and ``near_next`` say how like the fingerprint is to those of
    the edited text and of the next document.
    """
    docs = read_table(spark, sf_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    terms = lexicon(docs)
    n_sections = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    in_order = Window.partitionBy("section").orderBy("order")
    length = F.length("text")
    half = F.floor(length / 2).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), length - half),
                      F.substr(F.coalesce("next_text", F.lit("")), F.lit(1), half))
    both = (with_sections(docs, n_sections)
            .select("*", F.lead("text").over(in_order).alias("next_text"), F.row_number().over(in_order).alias("number"))
            .select("section", "number", "own", "doc_id", length.cast("long").alias("n_chars"),
                    F.explode(F.array(F.struct(F.lit(False).alias("is_edited"), F.col("text").alias("text")),
                                      F.struct(F.lit(True).alias("is_edited"), edited.alias("text")))).alias("version"))
            .select("section", "number", "own", "doc_id", "n_chars", "version.*")
            .withColumn("sha256", F.when(F.col("is_edited"), F.sha2("text", 256))))
    prints = fingerprint_texts(both, ["section", "number", "is_edited"], terms)
    value = F.struct("fingerprint", "signatures", "sha256")
    paired = prints.groupBy("section", "number").agg(
        F.first("own").alias("own"), F.first("doc_id").alias("doc_id"), F.first("n_chars").alias("n_chars"),
        F.max(F.when(~F.col("is_edited"), value)).alias("text"), F.max(F.when(F.col("is_edited"), value)).alias("edited"))
    following = F.lead("text").over(Window.partitionBy("section").orderBy("number"))
    return paired.withColumn("next", following).where("own").select(
        "doc_id", "n_chars", F.col("edited.sha256").alias("edited_sha256"), "text.fingerprint",
        F.col("edited.fingerprint").alias("edited_fingerprint"),
        likeness("text.signatures", "edited.signatures",
                 F.col("text.fingerprint") == F.col("edited.fingerprint")).alias("near_edited"),
        likeness("text.signatures", "next.signatures",
                 F.col("text.fingerprint") == F.col("next.fingerprint")).alias("near_next"))
