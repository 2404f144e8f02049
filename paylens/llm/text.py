"""Texts of an Arrow batch as flat arrays: bytes, words, word hashes and hashed windows.

Every function works on whole blocks of documents at once with numpy, so a
task handles megabytes of text without a Python step per word.  A block is the
UTF-8 bytes of some documents laid end to end plus the offsets between them;
null texts are empty documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
_BYTE_CODES = np.random.default_rng(11).integers(1 << 62, 1 << 63, 256, dtype=np.uint64)
_powers: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the hash base and of its inverse modulo 2**64, kept per process."""
    if "up" not in _powers or len(_powers["up"]) <= n:
        size = max(n + 1, BLOCK_BYTES + 1)
        for name, base in (("up", BASE), ("down", np.uint64(pow(int(BASE), -1, 1 << 64)))):
            table = np.full(size, base)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def prefix_hash(values: np.ndarray) -> np.ndarray:
    """Running polynomial sums of 64-bit codes; ``range_hash`` turns two of them into a hash."""
    up, _ = powers(len(values))
    sums = np.empty(len(values) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return sums


def range_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the codes in each range, equal for equal content wherever it stands."""
    _, down = powers(len(sums))
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def text_blocks(texts: pa.Array | pa.ChunkedArray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) blocks of about ``limit`` bytes; a longer text is a block of its own."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    if not len(texts):
        return
    wide = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, wide)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each white-space separated word, and the number of words before each document."""
    inside = ~WHITE_SPACE[data]
    edges = np.empty(len(data) + 1, bool)
    edges[0], edges[-1] = True, True
    edges[1:-1] = inside[1:] != inside[:-1]
    edges[offsets] = True
    at = np.flatnonzero(edges)
    at = at[:-1], at[1:]
    word = inside[at[0]] if len(data) else np.empty(0, bool)
    start, end = at[0][word], at[1][word]
    return start, end, np.searchsorted(start, offsets)


def word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    return range_hash(prefix_hash(_BYTE_CODES[data]), start, end)


def token_codes(values: np.ndarray) -> np.ndarray:
    """64-bit codes of bytes, or word hashes as they are, for ``prefix_hash``."""
    return _BYTE_CODES[values] if values.dtype == np.uint8 else values


def byte_grams(data: np.ndarray) -> np.ndarray:
    """Hash of the 32 bytes that start at each position."""
    if len(data) < 32:
        return np.empty(0, np.uint64)
    eight = np.ndarray((len(data) - 7,), "<u8", np.ascontiguousarray(data), strides=(1,)).copy()
    n = len(data) - 31
    h = eight[:n] * np.uint64(0x9FB21C651E98DF25)
    h ^= h >> np.uint64(32)
    for shift, factor in ((8, 0xD6E8FEB86659FD93), (16, 0xC2B2AE3D27D4EB4F), (24, 0x165667B19E3779F9)):
        h += eight[shift : shift + n]
        h *= np.uint64(factor)
        h ^= h >> np.uint64(31)
    return h


def word_grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words that start at each word."""
    if len(hashes) < n:
        return np.empty(0, np.uint64)
    total = hashes[: len(hashes) - n + 1].copy()
    for i in range(1, n):
        total *= np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(32)
        total += hashes[i : len(hashes) - n + 1 + i]
    return mix(total)


def sliding_min(values: np.ndarray, span: int) -> np.ndarray:
    """Smallest of each ``span`` neighbouring values, in log2(span) passes."""
    width = 1
    while width * 2 <= span:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[: width - span], values[span - width :]) if width < span else values


def window_runs(grams: np.ndarray, offsets: np.ndarray, window: int, gram: int) -> dict[str, np.ndarray]:
    """Runs of neighbouring windows that share their smallest gram, the rightmost among equals.

    A window is ``window`` consecutive tokens of one document.  Equal windows
    have the same smallest gram, wherever they stand, so all copies of a
    window lie in runs of the same ``key``; no run holds a window twice.  Returns each run's document
    (``row``), first window (``start``, counted from the document's start),
    number of windows (``count``), ``key``, and ``mark``, a hash of all tokens
    that the run covers.
    """
    span = window - gram + 1
    first, stop = offsets[:-1], np.maximum(offsets[1:] - window + 1, offsets[:-1])
    if len(grams) < span:
        return {"row": np.empty(0, np.int64), "start": np.empty(0, np.int64), "count": np.empty(0, np.int64), "key": np.empty(0, np.uint64), "mark": np.empty(0, np.uint64)}
    low = sliding_min(grams, span)
    change = np.empty(len(low) + 1, bool)
    change[0] = change[-1] = True
    np.not_equal(low[1:], low[:-1], out=change[1:-1])
    change[1:-1] |= grams[span:] == low[:-1]
    change[first[first < len(low)]] = True
    change[stop[stop < len(low)]] = True
    at = np.flatnonzero(change)
    start, end = at[:-1], at[1:]
    row = np.searchsorted(offsets, start, "right") - 1
    real = start < stop[row]
    start, end, row = start[real], end[real], row[real]
    sums = prefix_hash(grams)
    return {"row": row, "start": start - offsets[row], "count": end - start, "key": low[start], "mark": range_hash(sums, start, end + span - 1)}
