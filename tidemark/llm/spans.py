"""Words and pre-tokens of a column of texts as byte spans, found and hashed with NumPy.

Tasks that look at every word of a corpus spend most of their time creating a
Python object per word. These helpers work on the UTF-8 bytes of a whole Arrow
column instead: a word is a pair of byte positions, and its identity is a
64-bit hash of its bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that separate words: space, and the five controls from tab to carriage return.
_SEPARATES = np.zeros(256, bool)
_SEPARATES[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

SPACE, LETTER, NUMBER, OTHER = range(4)


def pieces(batches: Iterable[pa.RecordBatch], column: str = "text",
           size: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``size`` bytes of text each.

    A longer text is a slice of its own, so memory follows the longest text
    and not the number of rows in a batch.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(lengths.to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and where each text starts (one more for the end).

    Null counts as empty. ``lower`` turns A-Z into a-z and leaves other letters.
    """
    array = pc.fill_null(texts, "").cast(pa.large_binary())
    if not len(array):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[array.offset:array.offset + len(array) + 1]
    data = np.frombuffer(data if data is not None else b"", np.uint8)[offsets[0]:offsets[-1]]
    return (_LOWER[data] if lower else data), offsets - offsets[0]


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words, and the index of each text's first word (one more for the end)."""
    inside = ~_SEPARATES[data]
    opens = offsets[:-1][offsets[:-1] < len(data)]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    first[opens] = inside[opens]
    last[opens[opens > 0] - 1] = inside[opens[opens > 0] - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def pretokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pieces that a byte-level BPE tokenizer encodes separately; same form as :func:`words`.

    Splits as the pattern
    ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``
    does: runs of letters, numbers, white space or other characters. One space
    belongs to the run after it, other white space right before a run stands
    alone, and English endings after an apostrophe are cut off.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    at = np.flatnonzero((data & 0xC0) != 0x80)
    chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    kind = _kinds()[chars]
    edge = np.zeros(len(chars) + 1, bool)  # a text begins here
    edge[np.searchsorted(at, offsets)] = True
    begins = edge[:-1].copy()
    begins[1:] |= kind[1:] != kind[:-1]
    # The last white space before a run starts a token, which the run joins if it is a space.
    before = np.flatnonzero(begins[1:] & ~edge[1:-1] & (kind[:-1] == SPACE))
    begins[before] = True
    begins[before[chars[before] == 0x20] + 1] = False
    quotes = np.flatnonzero(begins & (chars == ord("'")))
    for ending in ("s", "t", "m", "d", "re", "ve", "ll"):
        found = quotes[quotes + len(ending) < len(chars)]
        for k, letter in enumerate(ending, 1):
            found = found[(chars[found + k] == ord(letter)) & ~edge[found + k]]
        begins[found + 1] = False
        after = found + len(ending) + 1
        begins[after[after < len(chars)]] = True
    starts = at[begins]
    return starts, np.append(starts[1:], len(data)), np.searchsorted(starts, offsets)


@cache
def _kinds() -> np.ndarray:
    """What each code point is to the split pattern."""
    import regex

    every = "".join("\0" if 0xD800 <= c < 0xE000 else chr(c) for c in range(0x110000))
    kinds = np.full(len(every), OTHER, np.uint8)
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\s+", SPACE)):
        for run in regex.finditer(pattern, every):
            kinds[run.start():run.end()] = kind
    return kinds


_FACTOR = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256).astype(np.uint64)
_powers: dict[int, np.ndarray] = {}


def _power_table(factor: int, length: int, least: int = 1 << 21) -> np.ndarray:
    """``factor ** 0, 1, 2 ...`` modulo 2**64, kept and extended as longer texts come."""
    known = _powers.get(factor)
    if known is None or len(known) < length:
        known = np.full(max(1 << length.bit_length(), least), factor, np.uint64)
        known[0] = 1
        known = _powers[factor] = np.multiply.accumulate(known)
    return known


def mix(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers whose results look random in every bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, the same wherever the span stands.

    Hashes are polynomials in an odd number modulo 2**64, so that one running
    sum over the bytes gives those of all spans.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power_table(_FACTOR, len(data))[:len(data)], out=sums[1:])
    shift = _power_table(pow(_FACTOR, -1, 2**64), len(data))
    return mix((sums[ends] - sums[starts]) * shift[starts] + (ends - starts).astype(np.uint64))


def run_hashes(hashes: np.ndarray, first: np.ndarray, end: np.ndarray, factor: int) -> np.ndarray:
    """A 64-bit hash of the ``hashes`` from each ``first`` up to its ``end``, the same wherever they stand.

    ``factor`` is odd; those of different factors are independent.
    """
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _power_table(factor, len(hashes), 1 << 17)[:len(hashes)], out=sums[1:])
    shift = _power_table(pow(factor, -1, 2**64), len(hashes) + 1, 1 << 17)
    return mix((sums[end] - sums[first]) * shift[first] + (end - first).astype(np.uint64))
