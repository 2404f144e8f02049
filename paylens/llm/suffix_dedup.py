"""Removing byte passages that a corpus holds twice, by deep-shallow suffix sorting.

Suffixes are sorted in two phases.  A multikey quicksort whose keys are eight
bytes long orders them to a shallow depth; most groups fall apart there.  What
is still tied has a long common prefix, and a blind trie orders each such group
by where its members leave the group's first suffix and by the byte that
follows, so their common bytes are compared once rather than in every pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .repeats import covered, with_repeated_windows
from .text import byte_grams, text_blocks

GRAM = 32
SHALLOW = 24
#: A difference of two big-endian words below the n-th bound leaves their first n bytes equal.
LEADING = np.array([1 << (64 - 8 * n) for n in range(1, 8)], np.uint64)
RESULT = "doc long, n_bytes long, kept binary, removed array<struct<start: long, end: long>>"
NAMES = ["doc", "n_bytes", "kept", "removed"]


def sort_suffixes(text: np.ndarray, at: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Order the suffixes starting at ``at`` by their first ``depth`` bytes (8 at least).

    Returns the order and, for each place in it, whether the suffix differs
    from the one before.  Suffixes must have ``depth`` bytes left.
    """
    words = np.ndarray((max(len(text) - 7, 0),), "<u8", np.ascontiguousarray(text), strides=(1,)).byteswap()
    order = np.argsort(words[at], kind="stable")
    first = words[at[order]]
    new = np.ones(len(at), bool)
    new[1:] = first[1:] != first[:-1]
    steps = [*range(8, depth - 7, 8)] + ([depth - 8] if depth % 8 else [])
    for step in (s for s in steps if s < SHALLOW):
        tied = _tied(new)
        group = np.cumsum(new)[tied]
        key = words[at[order[tied]] + step]
        again = np.lexsort((key, group))
        order[tied] = order[tied][again]
        key = key[again]
        new[tied[1:]] |= (key[1:] != key[:-1]) & (group[1:] == group[:-1])
    _blind_tries(words, at, order, new, [s for s in steps if s >= SHALLOW])
    return order, new


def _tied(new: np.ndarray) -> np.ndarray:
    """Places that belong to a group of two or more."""
    alone = new.copy()
    alone[:-1] &= new[1:]
    return np.flatnonzero(~alone)


def _blind_tries(words: np.ndarray, at: np.ndarray, order: np.ndarray, new: np.ndarray, steps: list[int]) -> None:
    """Order all tied groups at once; each round hangs the members of a group into a trie below its first suffix.

    A member's branch is the depth at which it leaves the first suffix and its
    byte there.  Members of one branch form a group of the next round, those
    that never leave are equal to the first.
    """
    tied = _tied(new)
    while len(tied) and steps:
        head = np.maximum.accumulate(np.where(new[tied], np.arange(len(tied)), 0))
        own, lead = at[order[tied]], at[order[tied[head]]]
        depth = np.full(len(tied), 1 << 30)
        byte = np.zeros(len(tied), np.int64)
        side = np.zeros(len(tied), np.int64)
        open_ = np.arange(len(tied))
        for step in steps:
            a, b = words[own[open_] + step], words[lead[open_] + step]
            differ = a != b
            left, x = open_[differ], (a ^ b)[differ]
            equal_bytes = (x[:, None] < LEADING).sum(1)
            depth[left] = step + equal_bytes
            byte[left] = ((a[differ] >> (56 - 8 * equal_bytes).astype(np.uint64)) & np.uint64(255)).astype(np.int64)
            side[left] = np.where(a[differ] < b[differ], -1, 1)
            open_ = open_[~differ]
        # Smaller suffixes that leave early come first, larger ones that leave early last.
        place = np.where(side < 0, depth - (1 << 31), np.where(side > 0, (1 << 31) - depth, 0))
        group = np.cumsum(new[tied])
        again = np.lexsort((byte, place, group))
        order[tied] = order[tied][again]
        place, byte, equal = place[again], byte[again], side[again] == 0
        fresh = (group[1:] == group[:-1]) & ((place[1:] != place[:-1]) | (byte[1:] != byte[:-1]))
        new[tied[1:]] |= fresh
        start = np.maximum.accumulate(np.where(new[tied], np.arange(len(tied)), 0))
        size = np.bincount(start, minlength=len(tied))[start]
        tied = tied[~equal & (size > 1)]


def _repeated(depth: int):
    def resolve(text: np.ndarray, begin: np.ndarray, at: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
        order, new = sort_suffixes(text, at, depth)
        group = np.cumsum(new)
        order = order[np.lexsort((start[order], doc[order], group))]
        later = ~new
        later[1:] &= (doc[order[1:]] != doc[order[:-1]]) | (start[order[1:]] != start[order[:-1]])
        # A window listed twice at the head of its group is still the first.
        head = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
        later &= (doc[order] != doc[order[head]]) | (start[order] != start[order[head]])
        out = np.zeros(len(at), bool)
        out[order] = later
        return out

    return resolve


def _remove(window: int, whole_characters: bool, others: bool):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1)):
                n = len(offsets) - 1
                gone = covered(offsets, batch.column(2).slice(row, n), window)
                if whole_characters and len(data):
                    lead = np.flatnonzero((data & 0xC0) != 0x80)
                    gone = np.repeat(np.logical_or.reduceat(gone, lead), np.diff(np.append(lead, len(data))))
                edge = np.zeros(len(data) + 1, bool)
                edge[1:-1] = gone[1:] != gone[:-1]
                edge[offsets] = True
                at = np.flatnonzero(edge)
                removed = gone[at[:-1]]
                start, end = at[:-1][removed], at[1:][removed]
                doc = np.searchsorted(offsets, start, "right") - 1
                spans = pa.StructArray.from_arrays([pa.array(start - offsets[doc]), pa.array(end - offsets[doc])], names=["start", "end"])
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, np.arange(n + 1)).astype(np.int32)), spans)
                kept = np.concatenate([[0], np.cumsum(~gone)])[offsets].astype(np.int32)
                kept = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(kept.tobytes()), pa.py_buffer(data[~gone].tobytes())])
                columns = [batch.column(0).slice(row, n), pa.array(np.diff(offsets)), kept, lists]
                if others:
                    columns.append(batch.column(3).slice(row, n))
                yield pa.RecordBatch.from_arrays(columns, names=[*NAMES, "others"][: len(columns)])

    return run


def remove_repeated_bytes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 100, whole_characters: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or before in the same one.
    Strings are judged on the input, not on what is left, and never cross
    documents.  Returns the id, ``n_bytes``, the ``kept`` bytes and the
    ``removed`` spans [start, end), one row per input row.  Cuts can fall inside
    a character; with ``whole_characters`` the rest of it goes too.  Columns
    named in ``keep`` come along in a struct ``others``, whatever their names.

    A null text is an empty one, and nothing can repeat in texts under
    ``length`` bytes.  Rows without an id are returned whole and compared with
    nothing; rows that repeat an id and text count as one document.
    """
    if length < GRAM:
        raise ValueError(f"length must be at least {GRAM} bytes")
    others = F.struct(*(F.col(f"`{name}`") for name in keep)) if keep else F.lit(None).cast("int")
    inner = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"), others.alias("others"))
    whole = lambda data, offsets: (byte_grams(data), offsets)
    found = with_repeated_windows(inner, length, GRAM, whole, lambda data, offsets: (data, offsets), np.uint8, _repeated(length), within=True)
    result = RESULT + (f", others {found.schema['others'].dataType.simpleString()}" if keep else "")
    return found.mapInArrow(_remove(length, whole_characters, bool(keep)), result).withColumnRenamed("doc", id_column)
