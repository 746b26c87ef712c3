"""Fill-in-the-middle examples: texts cut into prefix, middle and suffix, and put in another order.

A text is cut between units: a word with the white space before it, or white
space at the end. Counts of units and code points are kept for each block of the
text in Fenwick trees, so that a cut is found by a descent over blocks and a
search in one of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidemark.llm import spans
from tidemark.sources.tables import read_table

#: What stands before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Bytes of text in a block.
BLOCK = 4096


def _tree(counts: np.ndarray) -> np.ndarray:
    """A Fenwick tree: entry i sums the last ``i & -i`` of the first i counts."""
    before = np.append(0, np.cumsum(counts, dtype=np.int64))
    at = np.arange(len(before))
    return before - before[at - (at & -at)]


class CutFinder:
    """Finds where the first k units of a text end.

    ``unit_ends`` marks the last byte of each unit, ``code_points`` the first of each code point.
    """

    def __init__(self, unit_ends: np.ndarray, code_points: np.ndarray):
        self.unit_ends, self.code_points = unit_ends, code_points
        heads = np.arange(0, len(unit_ends), BLOCK)
        self.units = _tree(np.add.reduceat(unit_ends, heads, dtype=np.int64) if len(heads) else heads)
        self.points = _tree(np.add.reduceat(code_points, heads, dtype=np.int64) if len(heads) else heads)

    def after(self, k: int) -> tuple[int, int]:
        """Bytes and code points of the first ``k`` units."""
        if not k:
            return 0, 0
        block = points = 0
        step = 1 << (len(self.units).bit_length() - 1)
        while step:
            if block + step < len(self.units) and self.units[block + step] < k:
                block += step
                k -= self.units[block]
                points += self.points[block]
            step >>= 1
        start = block * BLOCK
        end = start + int(np.flatnonzero(self.unit_ends[start:start + BLOCK])[k - 1]) + 1
        return end, int(points + np.count_nonzero(self.code_points[start:end]))


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts with a ``form`` and two random numbers to their parts in that form's order."""
    for piece in spans.pieces(batches):
        data, offsets = spans.text_bytes(piece["text"])
        _, ends, first = spans.words(data, offsets)
        unit_ends = np.zeros(len(data), bool)
        unit_ends[ends - 1] = True
        n = np.diff(first)
        filled = np.flatnonzero(np.diff(offsets))
        last = offsets[filled + 1] - 1
        n[filled] += ~unit_ends[last]  # white space at the end
        unit_ends[last] = True
        code_points = (data & 0xC0) != 0x80
        text = data.tobytes()
        out, sizes = [], []
        for row, (form, one, two) in enumerate(zip(*(piece[c].to_pylist() for c in ("form", "one", "two")))):
            start, end = int(offsets[row]), int(offsets[row + 1])
            if form == "plain":
                out.append(text[start:end])
                sizes.append((None, None))
                continue
            finder = CutFinder(unit_ends[start:end], code_points[start:end])
            (a, before), (b, until) = (finder.after(k) for k in sorted(int(x % (n[row] + 1)) for x in (one, two)))
            prefix, middle, suffix = text[start:start + a], text[start + a:start + b], text[start + b:end]
            p, s, m = (x.encode() for x in (PREFIX, SUFFIX, MIDDLE))
            out.append(b"".join((s, suffix, p, prefix, m, middle) if form == "spm" else
                                (p, prefix, s, suffix, m, middle)))
            sizes.append((before, until - before))
        yield pa.RecordBatch.from_arrays(
            [piece["doc_id"], pa.array(n, pa.int64()), piece["form"],
             *[pa.array([s[k] for s in sizes], pa.int64()) for k in (0, 1)],
             pa.array(out, pa.binary()).cast(pa.string())],
            ["doc_id", "n", "form", "prefix_chars", "middle_chars", "text"])


def fill_in_middle(docs: DataFrame, percent: int = 50, suffix_first: int = 80, seed: int = 42) -> DataFrame:
    """Training texts of which ``percent`` in 100 are to be completed in the middle.

    Returns a row for each row of ``docs``: ``doc_id``, ``n`` (units of the text),
    ``form``, ``prefix_chars`` and ``middle_chars`` (code points, null if plain) and
    ``text``. Of the texts that are cut, ``suffix_first`` in 100 begin with their
    suffix (form ``spm``), the others with their prefix (``psm``). All others are
    ``plain`` and stay as they are: so do empty texts, and those that hold one of
    the marks themselves. Null counts as an empty text. Choices depend on ``seed``
    and ``doc_id`` alone, so rows with the same id are cut after the same shares,
    and those without id are all treated as one id.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked |= F.contains("text", F.lit(mark))
    form = (F.when((F.col("text") == "") | marked | (chance[2] % 100 >= percent), "plain")
            .when(chance[3] % 100 < suffix_first, "spm").otherwise("psm"))
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
            .select("doc_id", "text", form.alias("form"), chance[0].alias("one"), chance[1].alias("two"))
            .mapInArrow(_cut, "doc_id long, n long, form string, prefix_chars long, middle_chars long, text string"))


def restored(form: Column, text: Column) -> Column:
    """The text that :func:`fill_in_middle` cut."""
    parts = F.split(text, f"{PREFIX}|{SUFFIX}|{MIDDLE}")

    def joined(*order: int) -> Column:
        return F.concat(*[F.get(parts, F.lit(k)) for k in order])

    return F.when(form == "plain", text).when(form == "spm", joined(2, 3, 1)).otherwise(joined(1, 3, 2))


def documents_to_complete(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document as a training text, and of the text restored from it."""
    made = fill_in_middle(read_table(spark, sf_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("text", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("form"), F.col("text")), 256).alias("restored_sha256"))
