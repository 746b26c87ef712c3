"""Arrays of numbers as compressed binary values, for columns that are shuffled."""

from __future__ import annotations

import numpy as np


def pack(values: np.ndarray, kind: str = "<u4") -> bytes:
    """Numbers compressed byte plane by byte plane, because high bytes are mostly zero."""
    import zstandard

    kind = np.dtype(kind)
    planes = np.ascontiguousarray(values, dtype=kind).view(np.uint8).reshape(-1, kind.itemsize).T
    return zstandard.compress(planes.tobytes(), 6)


def unpack(packed: bytes, kind: str = "<u4") -> np.ndarray:
    """The numbers that :func:`pack` was given."""
    import zstandard

    kind = np.dtype(kind)
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(kind.itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def pack_sorted(values: np.ndarray) -> bytes:
    """Ascending unsigned 64-bit numbers, stored as gaps."""
    return pack(np.diff(values.astype(np.uint64), prepend=np.uint64(0)), "<u8")


def unpack_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed, "<u8"), dtype=np.uint64)


def sum_by_key(keys: np.ndarray, *counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct keys in ascending order, and the sums of each count over equal keys."""
    if not len(keys):
        return (keys, *counts)
    order = np.argsort(keys)
    keys = keys[order]
    heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return (keys[heads], *(np.add.reduceat(c[order], heads) for c in counts))
