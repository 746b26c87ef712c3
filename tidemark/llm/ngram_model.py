"""An interpolated modified Kneser-Ney model over word pairs, counted by Spark and scored from disk.

Words are 64-bit hashes, and a word's number is its place in the sorted
vocabulary. Counting takes two passes: words first, then pairs of word numbers.
Spark brings equal words and pairs together, and each task stores its range as
sorted arrays in a folder that all workers mount. To score texts, workers map
the arrays into memory and search them, so the model may be larger than the
memory of any worker.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from tidemark.llm import spans
from tidemark.llm.language import in_fold
from tidemark.llm.packing import pack, pack_sorted, sum_by_key, unpack, unpack_sorted
from tidemark.session import fresh_work_dir
from tidemark.sources.tables import read_table

#: Numbers that a task gathers before it adds up equal ones.
HELD = 3_000_000
_PACKED = "part int, keys binary, counts binary"


def mounted_folder(uri: str) -> str:
    """The local path of a shared folder; the folder must be mounted where workers run."""
    parts = urlsplit(uri)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"workers map the model into memory, which {parts.scheme}:// does not allow; "
                         "pass a folder that every worker mounts")
    return unquote(parts.path)


def _save(folder: str, name: str, part: int, array: np.ndarray) -> None:
    """Store an array so that it appears whole, also when a task runs twice."""
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, f"{name}-{part}.npy")
    with open(f"{target}.{uuid.uuid4().hex}", "wb") as file:
        np.save(file, array)
    os.replace(file.name, target)


@dataclass
class PairModel:
    """Where a model's arrays are, and its totals; small enough for every task."""

    folder: str
    parts: int
    texts: int = 0
    #: Words stored before each part of the vocabulary, and their occurrences.
    first_word: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))
    first_count: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))
    discounts: np.ndarray = field(default_factory=lambda: np.zeros(4))
    word_discounts: np.ndarray = field(default_factory=lambda: np.zeros(4))
    #: Distinct pairs, and how much of the word distribution goes to unknown words.
    pairs: int = 0
    unseen: float = 1.0

    @property
    def words(self) -> int:
        return int(self.first_word[-1])

    @property
    def tokens(self) -> int:
        """Training tokens: all words, and an end for each text."""
        return int(self.first_count[-1]) + self.texts

    @property
    def vocabulary(self) -> int:
        return self.words + (self.texts > 0)

    def array(self, name: str, part: int) -> np.ndarray:
        return np.load(os.path.join(self.folder, f"{name}-{part}.npy"), mmap_mode="r")

    def word_part(self, hashes: np.ndarray) -> np.ndarray:
        """The part of the vocabulary with a word; rises with the hash."""
        return ((hashes >> np.uint64(32)) * np.uint64(self.parts) >> np.uint64(32)).astype(np.int64)

    def pair_part(self, context: np.ndarray, word: np.ndarray, before: np.ndarray, count: np.ndarray) -> np.ndarray:
        """The part with a pair: contexts share parts by how often they occur.

        ``before`` counts occurrences of smaller contexts. A very frequent
        context spans several parts, over which its pairs are spread by word.
        """
        at = before + count * (word / (self.words + 2))
        return np.minimum(at * self.parts / max(1, self.tokens), self.parts - 1).astype(np.int64)


def _found(array: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Places of keys in a sorted array, -1 for those that are absent."""
    if not len(array):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(array, keys), len(array) - 1)
    return np.where(array[at] == keys, at, -1)


def _by_part(parts: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Runs of equal parts in ascending part numbers."""
    cuts = np.flatnonzero(np.diff(parts)) + 1
    for a, b in zip([0, *cuts], [*cuts, len(parts)]):
        if b > a:
            yield int(parts[a]), slice(a, b)


def _packed(keys: np.ndarray, counts: np.ndarray, parts: np.ndarray) -> pa.RecordBatch:
    rows = [(part, pack_sorted(keys[own]), pack(counts[own])) for part, own in _by_part(parts)]
    part, keys, counts = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(keys, pa.binary()),
                                       pa.array(counts, pa.binary())], ["part", "keys", "counts"])


def _merged(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys = np.concatenate([unpack_sorted(k) for k in rows["keys"].to_pylist()])
    counts = np.concatenate([unpack(c) for c in rows["counts"].to_pylist()]).astype(np.int64)
    return sum_by_key(keys, counts)


class _Tally:
    """Adds up equal keys whenever :data:`HELD` new ones have come together."""

    def __init__(self) -> None:
        self.held: list[tuple[np.ndarray, np.ndarray]] = []
        self.new = 0

    def add(self, keys: np.ndarray) -> None:
        self.held.append(np.unique(keys, return_counts=True))
        self.new += len(self.held[-1][0])
        if self.new > HELD:
            self.held, self.new = [self.total()], 0

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        if not self.held:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        return sum_by_key(*map(np.concatenate, zip(*self.held)))


def _numbered(model: PairModel, hashes: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each distinct hash: word number (-1: unknown), count, and occurrences of words before it.

    Returns these with the place of every input in them.
    """
    distinct, place = np.unique(hashes, return_inverse=True)
    number, count, before = np.full(len(distinct), -1), np.zeros(len(distinct), np.int64), np.zeros(len(distinct))
    for part, own in _by_part(model.word_part(distinct)):
        at = _found(model.array("words", part), distinct[own])
        known = np.flatnonzero(at >= 0)
        at, known = at[known], known + own.start
        number[known] = at + model.first_word[part]
        sums = model.array("sums", part)
        before[known] = sums[at] + model.first_count[part]
        count[known] = sums[at + 1] - sums[at]
    return place, number, count, before


def _sequences(piece: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = spans.text_bytes(piece["text"], lower=True)
    starts, ends, first = spans.words(data, offsets)
    return spans.span_hashes(data, starts, ends), first


def _pairs(model: PairModel, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """Context and word of every token, texts one after the other, each with its end.

    Start and end have the numbers after the last word. Also returns the
    context's and the word's counts and the occurrences before the context.
    """
    place, number, count, before = _numbered(model, hashes)
    n_texts = len(first) - 1
    begins, stops = first[:-1] + np.arange(n_texts), first[1:] + np.arange(n_texts)
    inner = np.ones(len(hashes) + n_texts, bool)
    inner[stops] = False
    word = np.full(len(inner), model.words + 1)
    occurs = np.full(len(inner), model.texts)
    earlier = np.full(len(inner), float(model.first_count[-1]))
    word[inner], occurs[inner], earlier[inner] = number[place], count[place], before[place]
    context, seen, so_far = np.roll(word, 1), np.roll(occurs, 1), np.roll(earlier, 1)
    context[begins], seen[begins], so_far[begins] = model.words, model.texts, model.first_count[-1]
    return context, word, seen, occurs, so_far


def _discounts(n: np.ndarray) -> np.ndarray:
    """How much counts of 0, 1, 2 and at least 3 give up, from how many things were counted 1 to 4 times."""
    base = n[1] / max(1, n[1] + 2 * n[2])
    found = np.array([0.0, *(k - (k + 1) * base * n[k + 1] / n[k] if n[k] else 0.5 * k for k in (1, 2, 3))])
    return np.clip(found, [0, 0.05, 0.05, 0.05], [0, 0.999, 1.999, 2.999])


def train(docs: DataFrame, folder: str | None = None) -> PairModel:
    """Count all texts of ``docs`` and store the model below ``folder``.

    The folder defaults to a new one in the cluster's shared folder, and every
    worker must mount it. Null texts count as empty; without rows, every word is
    unknown. Words are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    folder = mounted_folder(folder or fresh_work_dir(spark, "ngrams"))
    model = PairModel(folder, 2 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    texts = docs.select("text")

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally, n = _Tally(), 0
        for piece in spans.pieces(batches):
            tally.add(_sequences(piece)[0])
            n += piece.num_rows
        keys, counts = tally.total()
        yield _packed(keys, counts, model.word_part(keys))
        yield pa.RecordBatch.from_arrays([pa.array([-1], pa.int32()), pa.array([b""]), pa.array([str(n).encode()])],
                                         ["part", "keys", "counts"])

    def store_words(rows: pa.Table) -> pa.Table:
        part = rows["part"][0].as_py()
        if part < 0:
            return pa.table({"part": [part], "n": [0], "total": [sum(map(int, rows["counts"].to_pylist()))]})
        keys, counts = _merged(rows)
        _save(folder, "words", part, keys)
        _save(folder, "sums", part, np.append(0, np.cumsum(counts)))
        return pa.table({"part": [part], "n": [len(keys)], "total": [int(counts.sum())]})

    stored = {r.part: r for r in texts.mapInArrow(count_words, _PACKED).groupBy("part")
              .applyInArrow(store_words, "part long, n long, total long").collect()}
    model.texts = stored.pop(-1).total if -1 in stored else 0
    sizes = np.array([(stored[k].n, stored[k].total) if k in stored else (0, 0) for k in range(model.parts)])
    model.first_word, model.first_count = np.vstack([[0, 0], np.cumsum(sizes, axis=0)]).T.astype(np.int64)
    for part in set(range(model.parts)) - set(stored):
        _save(folder, "words", part, np.zeros(0, np.uint64))
        _save(folder, "sums", part, np.zeros(1, np.int64))
    if not model.texts:
        return model

    def count_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = _Tally()
        def packed() -> pa.RecordBatch:
            keys, counts = tally.total()
            context, word = (keys >> np.uint64(32)).astype(np.int64), (keys & np.uint64(2**32 - 1)).astype(np.int64)
            part = np.searchsorted(model.first_word, context, "right") - 1
            before, count = np.full(len(keys), float(model.first_count[-1])), np.full(len(keys), model.texts)
            for k, own in _by_part(part):
                if k < model.parts:
                    sums, at = model.array("sums", k), context[own] - model.first_word[k]
                    before[own], count[own] = sums[at] + model.first_count[k], sums[at + 1] - sums[at]
            return _packed(keys, counts, model.pair_part(context, word, before, count))
        for piece in spans.pieces(batches):
            context, word, *_ = _pairs(model, *_sequences(piece))
            tally.add(context.astype(np.uint64) << np.uint64(32) | word.astype(np.uint64))
        yield packed()

    def store_pairs(rows: pa.Table) -> pa.Table:
        """Store a range of pairs, and pass on what it says about each context and word."""
        part = rows["part"][0].as_py()
        keys, counts = _merged(rows)
        _save(folder, "once", part, keys[counts == 1])
        _save(folder, "pairs", part, keys[counts > 1])
        _save(folder, "counts", part, counts[counts > 1].astype(np.uint32))
        out = []
        level = np.minimum(counts, 3)
        for kind, numbers in (*((k, keys[level == k] >> np.uint64(32)) for k in (1, 2, 3)),
                              (0, keys & np.uint64(2**32 - 1))):
            number, n = np.unique(numbers, return_counts=True)
            home = np.searchsorted(model.first_word, number.astype(np.int64), "right") - 1
            out += [(k, kind, pack_sorted(number[own]), pack(n[own]), None) for k, own in _by_part(home)]
        out.append((-1, part, None, None, np.bincount(np.minimum(counts, 5), minlength=6).tolist()))
        names = ["home", "kind", "keys", "counts", "how_often"]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out), (
            pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int64())))], names=names)

    facts = fresh_work_dir(spark, "ngrams", "facts")
    schema = "home int, kind int, keys binary, counts binary, how_often array<long>"
    texts.mapInArrow(count_pairs, _PACKED).groupBy("part").applyInArrow(store_pairs, schema).write.parquet(facts)
    facts = spark.read.schema(schema).parquet(facts)
    reports = facts.where("home < 0").select("kind", "how_often").collect()  # one from each part
    how_often = np.sum([r.how_often for r in reports], axis=0).astype(float)
    for part in set(range(model.parts)) - {r.kind for r in reports}:
        for name, kind in (("once", np.uint64), ("pairs", np.uint64), ("counts", np.uint32)):
            _save(folder, name, part, np.zeros(0, kind))
    model.discounts, model.pairs = _discounts(how_often), int(how_often.sum())

    def store_facts(rows: pa.Table) -> pa.Table:
        """For each word of a part: contexts it follows, and words that follow it once, twice or more."""
        home = rows["home"][0].as_py()
        first = model.first_word[home]
        size = model.first_word[home + 1] - first if home < model.parts else 2
        table = np.zeros((4, size), np.int64)
        for kind in range(4):
            own = rows.filter(pa.array(rows["kind"].to_numpy() == kind))
            if own.num_rows:
                number, n = _merged(own)
                table[kind, number.astype(np.int64) - first] = n
        _save(folder, "follows", home, table[0].astype(np.uint32))
        _save(folder, "left", home, (model.discounts[1:] @ table[1:]).astype(np.float32))
        return pa.table({"how_often": [np.bincount(np.minimum(table[0], 5), minlength=6).tolist()]})

    follows = (facts.where("home >= 0").groupBy("home").applyInArrow(store_facts, "how_often array<long>")
               .agg(*[F.sum(F.get("how_often", F.lit(k))) for k in range(6)]).first())
    how_often = np.array(follows, float)
    model.word_discounts = _discounts(how_often)
    taken = how_often[1:4].copy()
    taken[2] += how_often[4:].sum()
    model.unseen = float(model.word_discounts[1:] @ taken) / model.pairs
    return model


def score(docs: DataFrame, model: PairModel) -> DataFrame:
    """The log10 probability of every text, beside that of a model of single words.

    Adds to ``docs`` (replacing columns of these names) ``n_tokens`` (words and
    one end), ``n_known`` (of those, seen in training), ``word_score`` (single
    words with one added to each count) and ``pair_score``. Null texts score like
    empty ones, which have only their end.
    """
    def probabilities(piece: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        hashes, first = _sequences(piece)
        context, word, seen, occurs, so_far = _pairs(model, hashes, first)
        base = np.log10((occurs + 1) / (model.tokens + model.vocabulary + 1))
        count, left, follows = (np.zeros(len(word)) for _ in range(3))
        if model.texts:
            for numbers, name, out in ((word, "follows", follows), (context, "left", left)):
                distinct, place = np.unique(numbers, return_inverse=True)
                values = np.zeros(len(distinct))
                home = np.searchsorted(model.first_word, distinct, "right") - 1
                for k, own in _by_part(home):
                    if k >= 0:
                        values[own] = model.array(name, k)[distinct[own] - model.first_word[k]]
                out[:] = values[place]
            known = np.flatnonzero((context >= 0) & (word >= 0))
            keys = context[known].astype(np.uint64) << np.uint64(32) | word[known].astype(np.uint64)
            order = np.argsort(keys)
            known, keys = known[order], keys[order]
            parts = model.pair_part(context[known], word[known], so_far[known], seen[known])
            for k, own in _by_part(parts):
                at = _found(model.array("pairs", k), keys[own])
                n = np.where(at >= 0, model.array("counts", k)[at] if (at >= 0).any() else 0, 0)
                missing = n == 0
                n[missing] = _found(model.array("once", k), keys[own][missing]) >= 0
                count[known[own]] = n
        lower = ((follows - model.word_discounts[np.minimum(follows, 3).astype(int)]) / max(1, model.pairs)
                 + model.unseen / (model.vocabulary + 1))
        total = np.maximum(seen, 1)
        pair = np.where(seen > 0, (count - model.discounts[np.minimum(count, 3).astype(int)]
                                   + left * lower) / total, lower)
        stops = first + np.arange(len(first))
        return (np.diff(stops), *(np.add.reduceat(v, stops[:-1]) for v in (occurs > 0, base, np.log10(pair))))

    def scores(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in spans.pieces(batches, size=1 << 22):
            tokens, known, base, pair = probabilities(piece)
            yield pa.RecordBatch.from_arrays(
                [*piece.columns, pa.array(tokens.astype(np.int64)), pa.array(known.astype(np.int64)),
                 pa.array(base), pa.array(pair)],
                [*piece.schema.names, "n_tokens", "n_known", "word_score", "pair_score"])

    kept = docs.drop("n_tokens", "n_known", "word_score", "pair_score")
    return kept.mapInArrow(scores, StructType([
        *kept.schema, StructField("n_tokens", LongType()), StructField("n_known", LongType()),
        StructField("word_score", DoubleType()), StructField("pair_score", DoubleType())]))


def document_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of every document; a seventh of the documents is kept out of learning."""
    docs = read_table(spark, sf_dir, "documents")
    model = train(docs.where(~in_fold(7, 2)))
    return score(docs.select("doc_id", "text"), model).select(
        "doc_id", in_fold(7, 2).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), F.col("word_score").alias("base_score"),
        F.col("pair_score").alias("score"))
