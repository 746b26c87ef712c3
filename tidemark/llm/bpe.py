"""Byte-level BPE: texts to token ids and back.

Most pre-tokens of a corpus are repeats, so each distinct one is encoded once
for the whole corpus:

1. Tasks split their texts into pre-tokens and list, for every distinct one,
   its positions in a block of texts.
2. The lists are shuffled by a hash of the pre-token. One task sees all blocks'
   lists of a pre-token, encodes it once and puts the ids in its place.
3. A second shuffle brings the lists of a block together, and the ids are laid
   out by position.

Positions travel as compressed gaps, so a very frequent pre-token costs about a
byte per occurrence and never becomes one row per occurrence.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from tidemark.llm import spans
from tidemark.llm.packing import pack, unpack
from tidemark.sources.tables import read_table

#: How texts are cut before their pieces are encoded.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")

#: Pre-tokens in a block: what one task holds while it lays out ids.
BLOCK = 2_000_000

_LISTS = ("bucket int, block long, doc_ids array<long>, doc_counts array<int>, "
          "pieces binary, lengths binary, repeats binary, gaps binary")


def read_ranks(path: str) -> dict[bytes, int]:
    """The token bytes and ids of a ``.tiktoken`` rank file, read where the job is started."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1 ... of every range, one range after the other."""
    shift = np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
    return shift + np.arange(len(shift))


def _position_lists(buckets: int):
    """Texts to the position lists of their pre-tokens, a row for each block and bucket."""
    def lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard
        from pyspark import TaskContext

        task, blocks, held, size = TaskContext.get().partitionId(), 0, [], 0

        def bucket_of(hashes: np.ndarray) -> np.ndarray:
            return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)

        def block() -> pa.RecordBatch:
            data, starts, ends, hashes, ids, counts = zip(*held)
            shifts = np.cumsum([0, *map(len, data)])
            starts = np.concatenate([s + k for s, k in zip(starts, shifts)])
            ends = np.concatenate([s + k for s, k in zip(ends, shifts)])
            data, hashes = np.concatenate(data), np.concatenate(hashes)
            order = np.argsort(hashes, kind="stable")
            hashes = hashes[order]
            heads = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[:len(order)])
            repeats = np.diff(heads, append=len(order))
            bucket = bucket_of(hashes[heads])
            # By frequency and first letters: similar gaps and similar pieces compress well together.
            letters = np.zeros(len(heads), np.uint64)
            for k in range(8):
                at = np.minimum(starts[order[heads]] + k, len(data) - 1)
                own = starts[order[heads]] + k < ends[order[heads]]
                letters = letters << np.uint64(8) | np.where(own, data[at], 0).astype(np.uint64)
            by_size = np.lexsort((letters, repeats, bucket))
            bucket, repeats = bucket[by_size], repeats[by_size]
            order = order[_ranges(heads[by_size], repeats)]
            heads = np.cumsum(repeats) - repeats
            gaps = np.diff(order, prepend=0)
            gaps[heads] = order[heads]
            starts, lengths = starts[order[heads]], (ends - starts)[order[heads]]
            key = (task << 24) + blocks
            rows = [(key % buckets, key, pa.concat_arrays(ids).to_pylist(),
                     np.concatenate(counts).tolist(), None, None, None, None)]
            cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
            for a, b in zip(cuts, np.append(cuts[1:], len(heads))):
                first, last = heads[a], heads[b] if b < len(heads) else len(order)
                text = data[_ranges(starts[a:b], lengths[a:b])].tobytes()
                rows.append((int(bucket[a]), key, None, None, zstandard.compress(text, 9),
                             pack(lengths[a:b]), pack(repeats[a:b]), pack(gaps[first:last])))
            return pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), (
                    pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()),
                    *[pa.binary()] * 4))],
                ["bucket", "block", "doc_ids", "doc_counts", "pieces", "lengths", "repeats", "gaps"])

        for piece in spans.pieces(batches):
            data, offsets = spans.text_bytes(piece["text"])
            starts, ends, first = spans.pretokens(data, offsets)
            held.append((data, starts, ends, spans.span_hashes(data, starts, ends),
                         piece["doc_id"], np.diff(first)))
            size += len(starts)
            if size >= BLOCK:
                yield block()
                blocks, held, size = blocks + 1, [], 0
        if held:
            yield block()
    return lists


def _encode_pieces(ranks):
    """Put ids in the place of pre-tokens; each distinct pre-token of the task is encoded once."""
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken
        import zstandard

        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, special_tokens={},
                                     mergeable_ranks=ranks.value)

        class Known(dict):
            def __missing__(self, piece: bytes) -> list[int]:
                self[piece] = ids = encoding.encode_ordinary(piece.decode())
                return ids

        known = Known()
        for batch in batches:
            pieces, lengths = [], []
            for packed, sizes in zip(batch["pieces"].to_pylist(), batch["lengths"].to_pylist()):
                if packed is None:
                    pieces.append(None)
                    lengths.append(None)
                    continue
                text, ends = zstandard.decompress(packed), np.cumsum(unpack(sizes)).tolist()
                ids = [known[text[a:b]] for a, b in zip([0, *ends], ends)]
                lengths.append(pack(np.fromiter(map(len, ids), np.int64, len(ids))))
                pieces.append(pack(np.array([i for own in ids for i in own], np.int64)))
            yield (batch.set_column(4, "pieces", pa.array(pieces, pa.binary()))
                   .set_column(5, "lengths", pa.array(lengths, pa.binary())))
    return encode


def _lay_out(lists: pa.Table) -> pa.Table:
    """One block's lists to the ids of its texts."""
    row = next(r for r in lists.select(["doc_ids", "doc_counts"]).to_pylist()
               if r["doc_ids"] is not None)
    ends = np.cumsum(row["doc_counts"], dtype=np.int64)
    which = np.zeros(ends[-1] if len(ends) else 0, np.int64)
    ids, lengths, known = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)], 0
    for tokens, sizes, repeats, gaps in zip(*(lists[c].to_pylist() for c in
                                              ("pieces", "lengths", "repeats", "gaps"))):
        if tokens is None:
            continue
        repeats, gaps = unpack(repeats).astype(np.int64), unpack(gaps).astype(np.int64)
        sums = np.cumsum(gaps)
        heads = np.cumsum(repeats) - repeats
        positions = sums - np.repeat(sums[heads] - gaps[heads], repeats)
        which[positions] = np.repeat(np.arange(known, known + len(repeats)), repeats)
        known += len(repeats)
        ids.append(unpack(tokens))
        lengths.append(unpack(sizes).astype(np.int64))
    ids, lengths = np.concatenate(ids), np.concatenate(lengths)
    at = np.cumsum(lengths) - lengths
    own = lengths[which]
    tokens = ids[_ranges(at[which], own)].astype("<u4")
    stops = np.append(0, np.cumsum(own))[np.append(0, ends)]
    return pa.table({
        "doc_id": pa.array(row["doc_ids"], pa.int64()),
        "n_tokens": pa.array(np.diff(stops), pa.int64()),
        "ids": pa.Array.from_buffers(pa.large_binary(), len(ends), [
            None, pa.py_buffer(stops * 4), pa.py_buffer(tokens)]).cast(pa.binary())})


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """The token ids of every whole text: ``doc_id, n_tokens, ids``.

    ``ids`` holds little-endian unsigned 32-bit numbers, as training jobs map
    them into memory. There is one row for each row of ``docs``, repeated and
    null ``doc_id`` included; a null or empty text has no tokens. Only the
    columns ``doc_id`` and ``text`` are read. ``ranks`` is one bounded
    vocabulary, which every task gets.
    """
    spark = docs.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared = spark.sparkContext.broadcast(ranks)
    lists = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _position_lists(tasks), _LISTS)
    return (lists.repartition(tasks, "bucket").mapInArrow(_encode_pieces(shared), _LISTS)
            .groupBy("block").applyInArrow(_lay_out, "doc_id long, n_tokens long, ids binary"))


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``decoded``, the bytes that the column ``ids`` stands for (null for null ids)."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.full(max(shared.value.values()) + 1, None, object)
        table[list(shared.value.values())] = list(shared.value)
        for batch in batches:
            decoded = [None if ids is None else b"".join(table[np.frombuffer(ids, "<u4")])
                       for ids in batch["ids"].to_pylist()]
            yield batch.append_column("decoded", pa.array(decoded, pa.binary()))

    kept = encoded.drop("decoded")
    return kept.mapInArrow(texts, StructType([*kept.schema, StructField("decoded", BinaryType())]))


def encoded_documents(spark: SparkSession, sf_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Encode and decode every document, with digests of the ids and of the decoded bytes.

    ``ranks_file`` defaults to ``byte_bpe_50k.tiktoken`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    return _digests(read_table(spark, sf_dir, "documents"), ranks_file)


def encoded_corpus(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The last step of a corpus run: ids of every text that the steps before kept.

    ``ids`` holds them as little-endian unsigned 32-bit integers.
    """
    return _digests(docs, None, "ids")


def _digests(docs: DataFrame, ranks_file: str | None, *more: str) -> DataFrame:
    ranks = read_ranks(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"],
                                                  "byte_bpe_50k.tiktoken"))
    return decode(encode(docs, ranks), ranks).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), *more)
