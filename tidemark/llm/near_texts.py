"""Near-duplicate texts: MinHash bands find candidates, odd sketches sift them, full sets decide."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.llm import spans
from tidemark.llm.links import blocks, components, forest, in_blocks, sides
from tidemark.session import landed, scratch
from tidemark.sources.tables import read_table

#: Bands and samples in a band: two texts alike to 0.8 share no band once in a million pairs.
BANDS, ROWS = 28, 4
#: Bits of a sketch.
SKETCH = 256

_random = np.random.default_rng(11)
_FACTORS = (_random.integers(1, 2**31, BANDS * ROWS) * 2 + 1).astype(np.uint32)
_BITS = np.random.default_rng(12).integers(0, 2**63, BANDS * ROWS).astype(np.uint64)


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and the index of each text's first one.

    A text with fewer words has one shingle, all its words; one without words has none.
    """
    data, offsets = spans.text_bytes(texts, lower=True)
    starts, ends, first = spans.words(data, offsets)
    hashes = spans.span_hashes(data, starts, ends)
    n_words = np.diff(first)
    short = np.flatnonzero((n_words > 0) & (n_words < size))
    counts = np.maximum(n_words - size + 1, 0)
    counts[short] = 1
    at = np.append(0, np.cumsum(counts))
    begins = np.repeat(first[:-1] - at[:-1], counts) + np.arange(at[-1])
    padded = np.append(hashes, np.zeros(size, np.uint64))
    total = np.zeros(len(begins), np.uint64)
    for k in range(size):
        total = spans.mix(total + padded[begins + k])
    for text in short:
        own = n_words[text:text + 1].astype(np.uint64)
        for k in range(first[text], first[text + 1]):
            own = spans.mix(own + hashes[k:k + 1])
        total[at[text]] = own[0]
    return total, at


def _sketches(size: int):
    """Texts to the number and digest of their distinct shingles, band keys and odd sketch."""
    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in spans.pieces(batches):
            hashes, at = shingles(piece["text"], size)
            filled = np.flatnonzero(np.diff(at))
            heads = at[filled]
            high, low = (hashes >> np.uint64(32)).astype(np.uint32), hashes.astype(np.uint32)
            samples = np.empty((len(filled), BANDS * ROWS), np.uint64)
            for k, factor in enumerate(_FACTORS if len(filled) else ()):
                samples[:, k] = np.minimum.reduceat(low * factor + high, heads)
            keys = np.zeros((len(filled), BANDS), np.uint64)
            for k in range(ROWS):
                keys = spans.mix(keys + samples[:, k::ROWS] + np.arange(BANDS, dtype=np.uint64))
            # Each sample flips one bit, so samples that two texts share cancel out between them.
            bits = (spans.mix(samples ^ _BITS) % np.uint64(SKETCH)).astype(np.int64)
            flips = np.zeros((len(filled), SKETCH), np.int64)
            np.add.at(flips, (np.arange(len(filled))[:, None], bits), 1)
            parity = np.packbits(flips & 1, axis=1).view(np.int64)
            sums = np.zeros((len(filled), 2), np.uint64)
            sizes = np.zeros(piece.num_rows, np.int64)
            for row, text in enumerate(filled):
                own = np.unique(hashes[at[text]:at[text + 1]])
                sizes[text] = len(own)
                sums[row] = own.sum(), spans.mix(own).sum()
            rows = [None] * piece.num_rows
            for text, *values in zip(filled, sums.view(np.int64).tolist(), keys.view(np.int64).tolist(),
                                     parity.tolist()):
                rows[text] = values
            columns = list(zip(*[r or (None, None, None) for r in rows])) or [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [piece["doc_id"], pa.array(sizes),
                 *[pa.array(c, pa.list_(pa.int64())) for c in columns]],
                ["doc_id", "n_shingles", "digest", "bands", "sketch"])
    return sketch


def _shingle_sets(size: int):
    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in spans.pieces(batches):
            hashes, at = shingles(piece["text"], size)
            own = [np.unique(hashes[a:b]).tobytes() for a, b in zip(at, at[1:])]
            yield pa.RecordBatch.from_arrays([piece["family"], piece["node"], pa.array(own, pa.binary())],
                                             ["family", "node", "shingles"])
    return sets


def shared_shingles(sets: list[np.ndarray], rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """How many shingles each set of ``rows`` has in common with each of ``columns``."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, place, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = (np.cumsum(often > 1) - 1)[place]
    kept = often[place] > 1
    owner, number = owner[kept], number[kept]
    order = np.argsort(number, kind="stable")
    owner, number = owner[order], number[order]
    total = np.zeros((len(rows), len(columns)), np.int32)
    width = 1024
    for start in range(0, number[-1] + 1 if len(number) else 0, width):
        some = slice(*np.searchsorted(number, [start, start + width]))
        held = np.zeros((len(sets), width), np.float32)
        held[owner[some], number[some] - start] = 1
        total += (held[rows] @ held[columns].T).astype(np.int32)
    return total


def most_flips(similarity: float) -> int:
    """Bits in which the sketches of texts that are alike may differ, with six deviations to spare."""
    samples = BANDS * ROWS
    apart = 1 - similarity
    differ = min(samples, samples * apart + 6 * (samples * apart * similarity) ** 0.5)
    expected = SKETCH / 2 * (1 - (1 - 2 / SKETCH) ** (2 * differ))
    return int(expected + SKETCH ** 0.5 / 2)


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose sets of word shingles are alike.

    Two documents are linked when ``100 * intersection >= percent * union`` holds
    for their full sets. Returns ``doc_id, n_shingles, component_id`` (smallest
    id that can be reached over links, itself included) and ``kept`` (whether it
    is that document), a row for each row of ``docs``. Words are separated by
    ASCII white space, and A-Z is lower-cased. Texts without words are linked
    with nothing, and neither are rows without ``doc_id``, which are kept. Rows
    that share a ``doc_id`` are one document with several texts.

    Documents with equal sets are one node from the start. In each bucket, all
    nodes are first compared with one of them, picked at random, by their sketches.
    Only where this leaves a bucket in several families, the nodes of different
    families are compared, too. Full sets then travel once, to the other members of
    the family. Both comparisons return links that connect their members and
    no others, so what is written grows with the documents, not with their pairs.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = landed(texts.mapInArrow(
        _sketches(shingle), "doc_id long, n_shingles long, digest array<long>, bands array<long>, "
                            "sketch array<long>"), "near", "sketches")
    nodes = landed(sketches.where("doc_id is not null and n_shingles > 0").groupBy("digest")
                   .agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"),
                        F.first("sketch").alias("sketch")), "near", "nodes")
    sketch = nodes.select("node", "sketch")

    def buckets(members: DataFrame, *columns: str) -> DataFrame:
        return members.select("node", *columns, F.posexplode("bands").alias("band", "key")).select(
            "node", *columns, F.xxhash64("band", "key").alias("key"))

    with scratch(docs.sparkSession, "near") as folder:
        # Sides of these joins grow with the documents, so none is broadcast. Sketches follow once pairs are known.
        limit = most_flips(percent / 100)
        picked = buckets(nodes).groupBy("key").agg(
            F.min_by("node", F.xxhash64("key", "node")).alias("picked"), F.count(F.lit(1)).alias("n")).where("n > 1")
        pairs = (buckets(nodes).join(picked.hint("merge"), "key").where("node <> picked")
                 .select("node", "picked").distinct())
        flips = sum((F.bit_count(F.get("sketch", F.lit(k)).bitwiseXOR(F.get("of_picked", F.lit(k))))
                     for k in range(SKETCH // 64)), F.lit(0))
        first = landed(pairs.join(sketch.hint("merge"), "node")
                       .join(sketch.toDF("picked", "of_picked").hint("merge"), "picked").where(flips <= limit)
                       .select(F.col("node").alias("a"), F.col("picked").alias("b")), *folder)

        placed = nodes.join(components(first), "node", "left").withColumn("family", F.coalesce("component", "node"))
        placed = buckets(landed(placed.select("node", "family", "bands"), *folder), "family")
        open_keys = (placed.groupBy("key").agg(F.min("family").alias("low"), F.max("family").alias("high"))
                     .where("low < high").select("key"))

        def across(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Links between the families of a bucket that have members with close sketches."""
            for block in blocks(batches, "key"):
                rows, columns = sides(block)
                ids, family = block["node"].to_numpy(), block["family"].to_numpy()
                sketch = block["sketch"].flatten().to_numpy().reshape(len(ids), -1).view(np.uint64)
                close = np.empty((len(rows), len(columns)), bool)
                for start in range(0, len(rows), 256):
                    some = rows[start:start + 256]
                    apart = sum(np.bitwise_count(sketch[some, k][:, None] ^ sketch[columns, k]).astype(np.int16)
                                for k in range(sketch.shape[1]))
                    close[start:start + 256] = (apart <= limit) & (family[some][:, None] != family[columns])
                if close.any():
                    tree = forest(close, rows, columns, len(ids))
                    yield pa.RecordBatch.from_arrays([block["node"], pa.array(ids[tree])], ["a", "b"])

        opened = landed(placed.join(open_keys.hint("merge"), "key", "left_semi").join(sketch.hint("merge"), "node")
                        .select("key", "node", "family", "sketch"), *folder)
        second = in_blocks(opened, "key", "node").mapInArrow(across, "a long, b long").where("a <> b")
        families = components(first.union(second)).select(
            F.col("node").alias("doc_id"), F.col("component").alias("family"))

        def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Links between members of a family whose full sets are alike."""
            for block in blocks(batches, "family"):
                rows, columns = sides(block)
                ids = block["node"].to_numpy()
                sets = [np.frombuffer(s, np.uint64) for s in block["shingles"].to_pylist()]
                sizes = np.array([len(s) for s in sets])
                both = shared_shingles(sets, rows, columns)
                alike = np.empty(both.shape, bool)
                for start in range(0, len(rows), 256):
                    some = slice(start, start + 256)
                    shared = both[some].astype(np.int64)
                    alike[some] = shared * 100 >= (sizes[rows[some]][:, None] + sizes[columns] - shared) * percent
                tree = forest(alike, rows, columns, len(ids))
                yield pa.RecordBatch.from_arrays([block["node"], pa.array(ids[tree])], ["a", "b"])

        members = landed(texts.join(families.hint("merge"), "doc_id")
                         .select("family", F.col("doc_id").alias("node"), "text")
                         .mapInArrow(_shingle_sets(shingle), "family long, node long, shingles binary"), *folder)
        found = components(in_blocks(members, "family", "node").mapInArrow(compare, "a long, b long").where("a <> b"))

    placed = nodes.select("digest", "node").join(found, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("component"))
    return sketches.join(placed, "digest", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that agree in 85 percent of their three-word shingles."""
    return near_duplicates(read_table(spark, sf_dir, "documents"), shingle=3, percent=85)
