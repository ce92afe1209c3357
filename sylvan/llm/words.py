"""Words and word hashes of whole Arrow text columns, computed with numpy.

A word is a run of bytes other than the space and the control characters 9 to
13. These separators are ASCII, so words can be cut in UTF-8 bytes directly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard

_ODD = np.uint64(0x9E3779B97F4A7C13)
_INVERSE = np.uint64(pow(int(_ODD), -1, 2**64))
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[32, 9, 10, 11, 12, 13]] = True
_BYTES = np.random.default_rng(20240229).integers(0, 2**64, 256, np.uint64)
_BYTES_FOLDED = _BYTES.copy()
_BYTES_FOLDED[65:91] = _BYTES[97:123]
SLICE_BYTES = 1 << 20
SLICE_ROWS = 4096


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def rolling(values: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive values; the last ``size - 1`` places have none."""
    starts = np.arange(max(0, len(values) - size + 1))
    return _differences(values, starts, starts + size)


def repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs twice or more."""
    ordered = np.sort(keys)
    often = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(often):
        return np.zeros(len(keys), bool)
    return often[np.minimum(np.searchsorted(often, keys), len(often) - 1)] == keys


def covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Whether each of ``n`` places lies in one of the stretches of ``size`` that begin at ``starts``."""
    edges = np.bincount(starts, minlength=n + 1)[: n + 1] - np.bincount(np.minimum(starts + size, n), minlength=n + 1)
    return np.cumsum(edges)[:n] > 0


def text_slices(batch: pa.RecordBatch, column: str) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut a batch into runs of rows with about a MB of text each, at least one row.

    Yields the rows and their texts with nulls as empty texts.
    """
    texts = batch.column(column).cast(pa.large_string()).fill_null("")
    ends = np.cumsum(np.diff(offsets(texts)))
    first = 0
    while first < len(texts):
        base = ends[first - 1] if first else 0
        last = int(np.searchsorted(ends, base + SLICE_BYTES, side="right"))
        last = min(max(last, first + 1), first + SLICE_ROWS)
        yield batch.slice(first, last - first), texts.slice(first, last - first)
        first = last


def offsets(texts: pa.Array) -> np.ndarray:
    """Byte offsets of the texts in their buffer, one more than there are texts."""
    return np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in one array, and the offset of each text in it."""
    at = offsets(texts)
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer else np.zeros(0, np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def word_bounds(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of the first word of each text (and the total)."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SEPARATOR[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    starts = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    return starts, ends, np.searchsorted(starts, at)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """64-bit hash of the bytes from each start to its end; ``fold_case`` makes A-Z equal to a-z."""
    codes = (_BYTES_FOLDED if fold_case else _BYTES)[data]
    return _differences(codes, starts, ends)


def _differences(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hashes of stretches of ``codes``, from running sums."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _powers(_ODD, len(codes)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(codes) + 1)[starts])


def word_hashes(texts: pa.Array, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the number of the first word of each text (and the total)."""
    data, at = text_bytes(texts)
    starts, ends, firsts = word_bounds(data, at)
    return span_hashes(data, starts, ends, fold_case), firsts


def owners(firsts: np.ndarray) -> np.ndarray:
    """For every word, the number of the text that holds it."""
    return np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))


def pack(*columns: np.ndarray) -> bytes:
    """Integer columns as one compressed string; sorted columns become very short."""
    parts = [np.array([len(columns), *map(len, columns)], np.int64).tobytes()]
    for column in columns:
        column = column.astype(np.uint64, copy=False)
        steps = np.diff(column, prepend=np.uint64(0))
        parts.append(np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T).tobytes())
    return zstandard.ZstdCompressor(level=1).compress(b"".join(parts))


def unpack(blob: bytes) -> list[np.ndarray]:
    """The columns given to ``pack``, as unsigned 64-bit integers."""
    data = np.frombuffer(zstandard.ZstdDecompressor().decompress(blob), np.uint8)
    count = int(data[:8].view(np.int64)[0])
    out, at = [], 8 * (count + 1)
    for n in data[8:at].view(np.int64):
        planes = data[at : at + 8 * n].reshape(8, n)
        out.append(np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64))
        at += 8 * int(n)
    return out


def deal(keys: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """The places of the values that go to each part, in their given order."""
    order = np.argsort(keys, kind="stable")
    cuts = np.searchsorted(keys[order], np.arange(parts + 1))
    for part in np.flatnonzero(np.diff(cuts)):
        yield int(part), order[cuts[part] : cuts[part + 1]]
