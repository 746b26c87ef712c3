"""Passages that repeat across documents, cut from later ones: three lines or more, or 50 words or more.

Lines are found by three-line windows. Words are found wherever the passage
begins and ends: each window of 50 words is marked by the smallest hash of 25
words in it, so neighbouring windows mostly have the same mark and travel as one run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tidemark.llm import spans
from tidemark.session import landed, scratch
from tidemark.sources.tables import read_table

WINDOW = 3
#: Words in a row that make a passage, and words that are hashed together to mark it.
PASSAGE, GRAM = 50, 25
#: Odd factors of the two hashes that together identify a run of lines or words.
_FACTORS = 0xD6E8FEB86659FD93, 0xA0761D6478BD642F
_PLACES = "_doc long, _version long, at int, n int, h long, g long"


def _with_version(docs: DataFrame) -> DataFrame:
    """Rows that agree in id and text are one document."""
    return docs.select(F.col("doc_id").cast("long").alias("_doc"), F.xxhash64("text").alias("_version"), "text")


def _rows(piece: pa.RecordBatch, text: np.ndarray, first: np.ndarray, n: np.ndarray, hashes: Iterable[np.ndarray],
          *more: tuple[str, np.ndarray]) -> pa.RecordBatch:
    text = pa.array(text)
    columns = {"_doc": piece["_doc"].take(text), "_version": piece["_version"].take(text),
               "at": pa.array(first.astype(np.int32)), "n": pa.array(n.astype(np.int32)),
               **{name: pa.array(values.view(np.int64)) for name, values in (*zip("hg", hashes), *more)}}
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def line_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every run of ``window`` consecutive lines that are not blank.

    Returns the document, ``at`` and ``n`` (the first line, from 0, and how many up to the
    last) and two 64-bit hashes, which together identify the run's lines.
    """
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in spans.pieces(batches):
            data, offsets = spans.text_bytes(piece["text"])
            breaks = np.flatnonzero(data == 0x0A)
            text = np.concatenate([np.arange(piece.num_rows), np.searchsorted(offsets, breaks, "right") - 1])
            starts = np.concatenate([offsets[:-1], breaks + 1])
            order = np.lexsort((starts, text))
            text, starts = text[order], starts[order]
            last = np.append(text[1:] != text[:-1], True)[:len(text)]
            ends = np.where(last, offsets[text + 1], np.append(starts[1:], 0)[:len(text)] - 1)
            number = np.arange(len(text)) - np.searchsorted(text, text)
            inked = np.append(0, np.cumsum(~np.isin(data, [0x20, 0x09, 0x0D, 0x0A])))
            filled = np.flatnonzero(inked[ends] > inked[starts])
            text, number = text[filled], number[filled]
            hashes = spans.span_hashes(data, starts[filled], ends[filled])
            at = np.arange(max(len(text) - window + 1, 0))
            at = at[text[at] == text[at + window - 1]]
            yield _rows(piece, text[at], number[at], number[at + window - 1] - number[at] + 1,
                        [spans.run_hashes(hashes, at, at + window, f) for f in _FACTORS])

    return _with_version(docs).mapInArrow(find, _PLACES)


def _least(values: np.ndarray, span: int) -> np.ndarray:
    """The smallest of each ``span`` values in a row, in steps that double."""
    width = 1
    while width < span:
        step = min(width, span - width)
        values = np.minimum(values[:len(values) - step], values[step:])
        width += step
    return values


def _marked_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows with one mark: first window, number of windows, and hashes of all their words."""
    for piece in spans.pieces(batches):
        data, offsets = spans.text_bytes(piece["text"])
        starts, ends, first = spans.words(data, offsets)
        if len(starts) < PASSAGE:
            continue
        hashes = spans.span_hashes(data, starts, ends)
        at = np.arange(len(hashes) - GRAM + 1)
        marks = _least(spans.run_hashes(hashes, at, at + GRAM, _FACTORS[0]), PASSAGE - GRAM + 1)
        text = np.repeat(np.arange(piece.num_rows), np.diff(first))
        windows = np.flatnonzero(text[:len(marks)] == text[PASSAGE - 1:])
        if not len(windows):
            continue
        opens = np.append(True, (marks[windows[1:]] != marks[windows[:-1]]) | (text[windows[1:]] != text[windows[:-1]]))
        heads = windows[opens]
        n = np.diff(np.append(np.flatnonzero(opens), len(windows)))
        yield _rows(piece, text[heads], heads - first[text[heads]] + 1, n,
                    [spans.run_hashes(hashes, heads, heads + n + PASSAGE - 1, f) for f in _FACTORS],
                    ("mark", marks[heads]))


def _windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each window of the ``runs`` of a text."""
    for batch in batches:
        for row in range(batch.num_rows):
            piece = batch.slice(row, 1)
            data, offsets = spans.text_bytes(piece["text"])
            starts, ends, _ = spans.words(data, offsets)
            hashes = spans.span_hashes(data, starts, ends)
            at = np.concatenate([np.arange(r["at"], r["at"] + r["n"]) for r in piece["runs"][0].as_py()])
            yield _rows(piece, np.zeros(len(at), np.int64), at, np.ones(len(at)),
                        [spans.run_hashes(hashes, at - 1, at - 1 + PASSAGE, f) for f in _FACTORS])


def _later(places: DataFrame, keys: list[str]) -> DataFrame:
    """The rows whose ``keys`` an earlier place has."""
    place = F.struct("_doc", "_version", "at")
    repeated = (places.groupBy(*keys).agg(F.min(place).alias("earliest"), F.max(place).alias("other"))
                .where(F.col("earliest") != F.col("other")).drop("other"))
    return places.join(repeated, keys).where(~place.eqNullSafe(F.col("earliest"))).select("_doc", "_version", "at", "n")


def repeated_words(docs: DataFrame, *folder: str) -> DataFrame:
    """The words that belong to a run of :data:`PASSAGE` words which stands at an earlier place, too.

    Returns ``_doc, _version`` and ``_cuts``: first and last word of each stretch, from 1 and in order.

    Runs of windows with one mark are compared as a whole first. Only where runs
    with the same mark differ, the first of each kind is compared window by window.
    Steps are stored in ``folder`` below the shared work folder; the result reads them.
    """
    texts = _with_version(docs)
    runs = landed(texts.mapInArrow(_marked_runs, _PLACES + ", mark long"), *folder)
    often = runs.groupBy("mark").agg(F.count(F.lit(1)).alias("places"), F.max("n").alias("longest")).where(
        (F.col("places") > 1) | (F.col("longest") > PASSAGE - GRAM + 1)).select("mark")
    runs = landed(runs.join(often, "mark", "left_semi"), *folder)

    kinds = runs.groupBy("mark", "h", "g").agg(F.min(F.struct("_doc", "_version", "at")).alias("place"),
                                               F.first("n").alias("n"))
    # A mark that lasts longer than its words stay in the window stands there twice.
    unclear = kinds.groupBy("mark").agg(F.count("h").alias("kinds"), F.max("n").alias("longest")).where(
        (F.col("kinds") > 1) | (F.col("longest") > PASSAGE - GRAM + 1)).select("mark")
    compared = kinds.join(unclear, "mark", "left_semi").groupBy("place._doc", "place._version").agg(
        F.collect_list(F.struct("place.at", "n")).alias("runs")).withColumnsRenamed({"_doc": "_d", "_version": "_v"})
    compared = landed(compared, *folder)
    windows = landed(texts.join(compared, F.col("_doc").eqNullSafe(F.col("_d")) & (F.col("_version") == F.col("_v")))
                     .select("_doc", "_version", "text", "runs").mapInArrow(_windows, _PLACES), *folder)
    found = _later(runs, ["mark", "h", "g"]).union(_later(windows, ["h", "g"]))

    # Stretches that overlap or touch become one.
    before = Window.partitionBy("_doc", "_version").orderBy("at", "end").rowsBetween(Window.unboundedPreceding, -1)
    stretches = (found.select("_doc", "_version", "at", (F.col("at") + F.col("n") + PASSAGE - 2).alias("end"))
                 .withColumn("reached", F.max("end").over(before)))
    opens = F.col("reached").isNull() | (F.col("at") > F.col("reached") + 1)
    return (stretches.groupBy("_doc", "_version")
            .agg(F.array_sort(F.collect_list(F.when(opens, F.struct("at", "reached")))).alias("opens"),
                 F.max("end").alias("end"))
            .select("_doc", "_version", F.transform("opens", lambda o, k: F.struct(
                o["at"].alias("first"), F.coalesce(F.get("opens", k + 1)["reached"], F.col("end")).alias("last")))
                    .alias("_cuts")))


def _without_words(pieces: Column, cuts: Column) -> Column:
    """The text of ``pieces`` without ``cuts``; line breaks stay, so that lines keep their numbers."""
    def text(first: Column, last: Column) -> Column:
        return F.array_join(F.slice(pieces, first, last - first + 1), "")

    parts = F.transform(cuts, lambda cut, k: F.concat(
        text(F.coalesce(F.get(cuts, k - 1)["last"], F.lit(0)) + 1, cut["first"] - 1),
        F.regexp_replace(text(cut["first"], cut["last"]), r"[^\n]+", "")))
    return F.concat(F.array_join(parts, ""), text(F.element_at(cuts, -1)["last"] + 1, F.size(pieces)))


def remove_repeated_lines(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with later copies of repeated passages cut from ``text``.

    A run of ``window`` non-blank lines that stands at several places stays at
    the first (lowest ``doc_id``, then line) and goes everywhere else;
    overlapping runs merge, so a longer repeated passage goes as a whole. So does
    a run of :data:`PASSAGE` words, wherever its lines break. All rows and columns
    stay, and ``lines_removed`` counts the lines that went as a whole (it replaces
    a column of that name). Texts that are null or empty stay as they are; rows
    that repeat both id and text are one document and lose nothing to each other.

    Frequent passages are reduced to one row per task before they meet, and only
    hashes and line numbers are joined until the texts are cut.
    """
    with scratch(docs.sparkSession, "passages") as folder:
        covered = (_later(landed(line_windows(docs, window), *folder), ["h", "g"])
                   .select("_doc", "_version", F.explode(F.sequence("at", F.col("at") + F.col("n") - 1)).alias("line"))
                   .groupBy("_doc", "_version").agg(F.collect_set("line").alias("_gone")))
        cuts = repeated_words(docs, *folder)
        gone = covered.select("*", F.lit(None).cast(cuts.schema["_cuts"].dataType).alias("_cuts")).unionByName(
            cuts, allowMissingColumns=True).groupBy("_doc", "_version").agg(
            F.first("_gone", ignorenulls=True).alias("_gone"), F.first("_cuts", ignorenulls=True).alias("_cuts"))
        gone = landed(gone, "passages", "gone")
    # The caller's columns travel as one, so that their names can't clash with these.
    listed = docs.select(F.struct("*").alias("_row"), F.col("doc_id").cast("long").alias("_id"), F.col("text").alias("_text"),
                         F.xxhash64("text").alias("_text_version"))
    joined = listed.join(gone, F.col("_id").eqNullSafe(F.col("_doc"))
                         & (F.col("_text_version") == F.col("_version")), "left")
    # Each word with the white space after it; white space before the first one belongs to that.
    joined = joined.withColumn("_pieces", F.when(F.col("_cuts").isNotNull(), F.split("_text", r"(?<=\s)(?=\S)")))
    joined = joined.withColumn("_pieces", F.when(F.rlike("_text", F.lit(r"^\s")), F.concat(
        F.array(F.concat(F.get("_pieces", F.lit(0)), F.get("_pieces", F.lit(1)))),
        F.slice("_pieces", 3, F.size("_pieces")))).otherwise(F.col("_pieces")))
    joined = joined.withColumn("_lines", F.when(F.col("_version").isNotNull(), F.arrays_zip(
        F.split("_text", "\n").alias("old"), F.split(F.coalesce(
            _without_words(F.col("_pieces"), F.col("_cuts")), "_text"), "\n").alias("new"))))

    def blank(line: Column) -> Column:
        return F.trim(F.translate(line, "\t\r", "  ")) == ""

    joined = joined.withColumn("_kept", F.filter("_lines", lambda line, at: ~(
        F.coalesce(F.array_contains("_gone", at), F.lit(False)) | (blank(line["new"]) & ~blank(line["old"])))))
    text = F.when(F.col("_kept").isNull(), F.col("_text")).otherwise(F.array_join("_kept.new", "\n"))
    return joined.select(*[text.alias("text") if c == "text" else F.col("_row").getField(c).alias(c)
                           for c in docs.columns if c != "lines_removed"],
                         F.coalesce(F.size("_lines") - F.size("_kept"), F.lit(0)).alias("lines_removed"))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document, without the passages that an earlier one already has."""
    return remove_repeated_lines(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "text", "lines_removed")
