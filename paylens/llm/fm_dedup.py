"""Removing word passages that an earlier document has, by searching compressed full-text indexes.

The corpus is cut into shards in such a way that all copies of a passage fall
into one (see ``repeats``).  Each shard builds an FM-index over its words: the
Burrows-Wheeler transform of the word sequence, kept in a wavelet matrix of
packed bits.  The shard's documents are then streamed against it.  Backward
search extends every match one word at a time; a match that shrinks to a single
place can't be shared and is dropped, one that reaches the window length is
reported with the smallest document in its interval.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .repeats import covered, with_repeated_windows
from .text import WHITE_SPACE, text_blocks, word_grams, word_hashes, words

RESULT = "doc long, n_words long, n_removed long, kept string"


class WaveletMatrix:
    """Symbols as one packed bit vector per binary digit, with ``rank`` in one step per digit."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for level in range(bits - 1, -1, -1):
            ones = (symbols >> level & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            packed = np.append(packed, np.zeros(16 - len(packed) % 8, np.uint8)).view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((level, packed, before, len(symbols) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Position after all levels of each ``place``; two of them differ by the symbol's count between them."""
        for level, packed, before, zeros in self.levels:
            word = place >> 6
            low = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[word] + np.bitwise_count(packed[word] & low)
            place = np.where(symbol >> level & 1, zeros + ones, place - ones)
        return place


class FMIndex:
    """Backward search over tokens for patterns up to ``depth`` of them; the first is a 0, which patterns don't hold."""

    def __init__(self, tokens: np.ndarray, depth: int):
        self.suffixes = sort_by_prefix(tokens, depth + 1)
        self.symbols = int(tokens.max(initial=0)) + 1
        self.first = np.searchsorted(tokens[self.suffixes], np.arange(self.symbols + 1))
        self.matrix = WaveletMatrix(tokens[self.suffixes - 1], max(1, int(self.symbols - 1).bit_length()))
        self.zero = self.matrix.rank(np.arange(self.symbols), np.zeros(self.symbols, np.int64))

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the patterns with ``symbol`` put before them."""
        base = self.first[symbol] - self.zero[symbol]
        return base + self.matrix.rank(symbol, low), base + self.matrix.rank(symbol, high)


def sort_by_prefix(tokens: np.ndarray, depth: int) -> np.ndarray:
    """Order all suffixes by their first ``depth`` tokens at least, doubling the compared length each time."""
    rank, length = tokens.astype(np.int64), 1
    order = np.argsort(rank, kind="stable")
    while length < depth:
        after = np.zeros(len(rank), np.int64)
        after[: max(len(rank) - length, 0)] = rank[length:] + 1
        order = np.lexsort((after, rank))
        step = np.zeros(len(rank), np.int64)
        step[1:] = (rank[order[1:]] != rank[order[:-1]]) | (after[order[1:]] != after[order[:-1]])
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(step)
        length *= 2
    return order


def _shared_with_earlier(window: int):
    def resolve(tokens: np.ndarray, begin: np.ndarray, at: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
        # A separator before each segment keeps matches from running over its edge.
        _, ids = np.unique(tokens, return_inverse=True)
        text = np.insert(ids + 1, begin, 0)
        segment = np.searchsorted(begin, at, "right")
        index = FMIndex(text, window)
        owner = np.full(len(text), np.iinfo(np.int64).max)
        owner[at + segment] = doc
        owner = owner[index.suffixes]
        live = np.arange(len(at))
        last = at + segment + window - 1
        low, high = index.first[text[last]], index.first[text[last] + 1]
        for back in range(1, window):
            shared = high - low > 1
            live, low, high = live[shared], low[shared], high[shared]
            low, high = index.extend(text[last[live] - back], low, high)
        found, inverse = np.unique(low, return_inverse=True)
        out = np.zeros(len(at), bool)
        if len(found):
            end = np.empty(len(found), np.int64)
            end[inverse] = high
            smallest = np.minimum.reduceat(np.append(owner, owner[-1]), np.stack([found, end], 1).ravel())[::2]
            out[live] = smallest[inverse] < doc[live]
        return out

    return resolve


def _remove(window: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1)):
                n = len(offsets) - 1
                start, end, at = words(data, offsets)
                gone = covered(at, batch.column(2).slice(row, n), window)
                kept = np.flatnonzero(~gone)
                doc = np.searchsorted(at, kept, "right") - 1
                # Each kept word but a document's last brings the white space after it, as one space.
                more = np.zeros(len(kept), bool)
                more[:-1] = doc[1:] == doc[:-1]
                change = np.zeros(len(data) + 2, np.int8)
                change[start[kept]] = 1
                stop = end[kept] + more
                change[stop] -= 1
                inside = np.cumsum(change[: len(data)], dtype=np.int8).astype(bool)
                text = np.where(WHITE_SPACE[data], np.uint8(32), data)[inside]
                sizes = np.concatenate([[0], np.cumsum(inside)])[offsets].astype(np.int32)
                text = pa.Array.from_buffers(pa.string(), n, [None, pa.py_buffer(sizes.tobytes()), pa.py_buffer(text.tobytes())])
                total = np.diff(at)
                columns = [batch.column(0).slice(row, n), pa.array(total), pa.array(total - np.bincount(doc, minlength=n)), text]
                yield pa.RecordBatch.from_arrays(columns, names=["doc", "n_words", "n_removed", "kept"])

    return run


def remove_repeated_words(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 13, gram: int = 6) -> DataFrame:
    """Remove every word covered by ``window`` consecutive words that also start in a document with a smaller id.

    Words are what lies between ASCII white space, compared as they are.
    Windows are judged on the input, not on what is left, and never cross
    documents; repeats inside one document stay.  Returns the id, ``n_words``,
    ``n_removed`` and the ``kept`` words joined by one space, one row per input
    row; other columns are not read.

    A null text has no words, and nothing can repeat in texts under ``window``
    words.  Rows without an id are returned whole and compared with nothing;
    rows that repeat an id count as one document.  ``gram`` words in a row,
    at most ``window``, file the windows; it changes the cost only.
    """
    if not 1 <= gram <= window:
        raise ValueError("gram must lie between 1 and window")
    inner = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"), F.lit(None).cast("int").alias("others"))

    def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        start, end, at = words(data, offsets)
        return word_hashes(data, start, end), at

    def grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes, at = tokens(data, offsets)
        return word_grams(hashes, gram), at

    found = with_repeated_windows(inner, window, gram, grams, tokens, np.uint64, _shared_with_earlier(window), within=False)
    return found.mapInArrow(_remove(window), RESULT).withColumnRenamed("doc", id_column)
