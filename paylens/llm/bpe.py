"""Byte-level BPE encoding and decoding with vectorised pre-tokenisation.

The split pattern of byte-level vocabularies,

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

is applied without a regex engine.  Every character becomes a transition
function between seven states.  Functions compose associatively, so the state
at each character is a scan over them; all but those after an apostrophe are
constant, which ends the scan after a step or two.  Token borders follow from
neighbouring states.  Each distinct slice between borders is merged once, pair
by pair in the order of ranks, and its ids are kept in a cache.  The byte at
which each token ends stays with the ids, and puts it back in its place.
"""

from __future__ import annotations

import base64
import heapq
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .exchange import ranges
from .text import text_blocks

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CACHED_SLICES = 400_000
LONG_SLICE = 48
NEVER = 1 << 40

# Kinds of characters, by which transition functions are chosen.
WHITE, LETTER, NUMBER, OTHER, QUOTE, SUFFIX, SUFFIX_START = range(7)
# States after a character: within white space, letters, numbers or others; after
# a quote that opens a token; within a suffix such as 're; after its last letter.
IN_WHITE, IN_LETTERS, IN_NUMBERS, IN_OTHERS, OPENED, IN_SUFFIX, AFTER_SUFFIX = range(7)
STEP = np.empty((7, 7), np.uint8)
STEP[WHITE], STEP[LETTER], STEP[NUMBER], STEP[OTHER] = IN_WHITE, IN_LETTERS, IN_NUMBERS, IN_OTHERS
STEP[QUOTE] = OPENED
STEP[QUOTE, [IN_OTHERS, OPENED]] = IN_OTHERS
STEP[SUFFIX] = STEP[SUFFIX_START] = IN_LETTERS
STEP[SUFFIX, OPENED], STEP[SUFFIX_START, OPENED] = AFTER_SUFFIX, IN_SUFFIX
STEP[[LETTER, SUFFIX, SUFFIX_START], IN_SUFFIX] = AFTER_SUFFIX


@lru_cache(1)
def character_kinds() -> np.ndarray:
    """White space, letter, number or other for every code point."""
    by_category = {"L": LETTER, "N": NUMBER}
    kinds = np.fromiter((by_category.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    kinds[[*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = WHITE
    return kinds


def code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of UTF-8 bytes and where each starts."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    code = data[at].astype(np.int32)
    for lead, bits, more in ((0xC0, 0x1F, 1), (0xE0, 0x0F, 2), (0xF0, 0x07, 3)):
        long = np.flatnonzero(code[: len(at)] >= lead) if more == 1 else long[lengths >= more]
        if not len(long):
            break
        first = data[at[long]]
        lengths = 1 + (first >= 0xE0).astype(np.int64) + (first >= 0xF0)
        exact = long[lengths == more]
        value = data[at[exact]].astype(np.int32) & bits
        for i in range(1, more + 1):
            value = value << 6 | (data[at[exact] + i] & 0x3F)
        code[exact] = value
    return code, at


def scan_states(kinds: np.ndarray, varying: np.ndarray) -> np.ndarray:
    """State after each character; only those at ``varying`` depend on the state before."""
    states = STEP[kinds, IN_WHITE]
    function = STEP[kinds[varying]]
    before = varying - 1
    slot = np.full(len(kinds) + 1, -1)
    slot[varying] = np.arange(len(varying))
    while True:
        other = slot[before]
        open_ = other >= 0
        if not open_.any():
            states[varying] = function[np.arange(len(varying)), np.where(before >= 0, states[before], IN_WHITE)] if len(varying) else states[varying]
            return states
        function[open_] = np.take_along_axis(function[open_], function[other[open_]].astype(np.int64), 1)
        before = np.where(open_, before[other], before)


def split_slices(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions at which the pattern's matches start; ``offsets`` are the documents' borders."""
    if not len(data):
        return np.empty(0, np.int64)
    code, at = code_points(data)
    kinds = character_kinds()[code]
    n = len(code)
    opens = np.zeros(n + 1, bool)
    opens[np.searchsorted(at, offsets)] = True
    space = code == 0x20
    after_space = np.zeros(n, bool)
    after_space[1:] = space[:-1]
    after_space &= ~opens[:-1]
    quotes = np.flatnonzero((code == 0x27) & ~after_space)
    varying = np.empty(0, np.int64)
    if len(quotes):
        kinds[quotes] = QUOTE
        following = np.unique(np.concatenate([quotes + i for i in (1, 2)]))
        following = following[following < n]
        ahead = np.where((following + 1 < n) & ~opens[following + 1], code[np.minimum(following + 1, n - 1)], 0)
        own = code[following]
        single = np.isin(own, [ord(c) for c in "stmd"])
        double = (np.isin(own, [ord("r"), ord("v")]) & (ahead == ord("e"))) | ((own == ord("l")) & (ahead == ord("l")))
        kinds[following[single]], kinds[following[double]] = SUFFIX, SUFFIX_START
        varying = np.union1d(quotes, following[np.isin(kinds[following], [LETTER, SUFFIX, SUFFIX_START])])
        varying = varying[~opens[varying]]
        kinds[np.flatnonzero(opens[:-1] & ((kinds == SUFFIX) | (kinds == SUFFIX_START)))] = LETTER
    states = scan_states(kinds, varying)
    last = np.empty(n, np.uint8)
    last[0], last[1:] = AFTER_SUFFIX, states[:-1]
    white = states == IN_WHITE
    ends_white = np.ones(n, bool)
    ends_white[:-1] = ~white[1:]
    ends_text = opens[1:]
    # White space before text leaves its last character to what follows.
    final = white & ends_white & ~ends_text
    same = (states == last) & ~final
    same |= (states == IN_SUFFIX) | ((states == AFTER_SUFFIX) & ((last == OPENED) | (last == IN_SUFFIX)))
    same |= (states == IN_OTHERS) & (last == OPENED)
    same |= after_space & ~white
    same &= states != OPENED
    return at[~same | opens[:-1]]


class PairMerger:
    """Merges the bytes of slices into tokens: again and again the pair whose joined bytes have the lowest rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.byte_ids = np.array([ranks[bytes([i])] for i in range(256)])
        # Every way to put a token together from two others.
        pairs = [(ranks[a] << 32 | ranks[b], rank) for token, rank in ranks.items() for i in range(1, len(token)) if (a := token[:i]) in ranks and (b := token[i:]) in ranks]
        pairs.sort()
        self.pairs, self.ranks = (np.array(x, np.int64) for x in zip(*pairs))
        self.rank_of = dict(pairs)

    def ranks_between(self, ids: np.ndarray) -> np.ndarray:
        """Rank of each token joined with the next one, or ``NEVER``."""
        pair = ids[:-1] << 32 | ids[1:]
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], NEVER)

    def __call__(self, slices: list[bytes]) -> list[np.ndarray]:
        """Ids of each slice; short slices take each step together, long ones are merged one by one."""
        result = [self._long(x) if len(x) > LONG_SLICE else None for x in slices]
        short = [i for i, ids in enumerate(result) if ids is None]
        size = np.fromiter((len(slices[i]) for i in short), np.int64, len(short))
        ids, of = self.byte_ids[np.frombuffer(b"".join(slices[i] for i in short), np.uint8)], np.repeat(np.arange(len(short)), size)
        done, done_of = [], []
        while len(ids):
            rank = np.append(self.ranks_between(ids), NEVER)
            rank[:-1][of[1:] != of[:-1]] = NEVER
            start = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
            best = np.minimum.reduceat(rank, start)
            length = np.diff(start, append=len(ids))
            open_ = np.repeat(best < NEVER, length)
            done.append(ids[~open_])
            done_of.append(of[~open_])
            hit = np.flatnonzero(open_ & (rank == np.repeat(best, length)))
            hit = hit[np.append(True, of[hit[1:]] != of[hit[:-1]])] if len(hit) else hit
            ids[hit] = rank[hit]
            open_[hit + 1] = False
            ids, of = ids[open_], of[open_]
        ids, of = np.concatenate([*done, ids]), np.concatenate([*done_of, of])
        order = np.argsort(of, kind="stable")
        for i, own in zip(short, np.split(ids[order], np.searchsorted(of[order], np.arange(1, len(short))))):
            result[i] = own
        return result

    def _long(self, piece: bytes) -> np.ndarray:
        """The same for one slice of any length, with a queue of pairs instead of a search per step."""
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)]
        queue = [(rank, i) for i, rank in enumerate(self.ranks_between(ids).tolist()) if rank < NEVER]
        heapq.heapify(queue)
        ids, after, before = ids.tolist(), list(range(1, len(piece) + 1)), list(range(-1, len(piece)))
        while queue:
            rank, i = heapq.heappop(queue)
            j = after[i]
            if ids[i] is None or j == len(ids) or self.rank_of.get(ids[i] << 32 | ids[j]) != rank:
                continue
            ids[i], ids[j], after[i] = rank, None, after[j]
            before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(ids) and (found := self.rank_of.get(ids[a] << 32 | ids[b])) is not None:
                    heapq.heappush(queue, (found, a))
        return np.array([x for x in ids if x is not None], np.int64)


class SliceEncoder:
    """Ids of byte-level BPE slices by the ranks of a vocabulary file, with a bounded cache."""

    def __init__(self, ranks_path: str):
        import tiktoken

        with open(ranks_path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        # For callers that have single words instead of slices.
        self.merge = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens={}).encode_ordinary
        self.pairs = PairMerger(self.ranks)
        self.cache: dict[bytes, bytes] = {}

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all documents of a block and the number of ids before each document."""
        start = split_slices(data, offsets)
        raw = data.tobytes()
        ends = np.append(start[1:], len(raw)).tolist()
        slices = [raw[a:b] for a, b in zip(start.tolist(), ends)]
        if len(self.cache) > CACHED_SLICES:
            self.cache.clear()
        new = list(set(slices) - self.cache.keys())
        self.cache.update(zip(new, [ids.astype("<u4").tobytes() for ids in self.pairs(new)]))
        found = list(map(self.cache.__getitem__, slices))
        before = np.concatenate([[0], np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) >> 2)])
        return np.frombuffer(b"".join(found), "<u4"), before[np.searchsorted(start, offsets)]


@lru_cache(2)
def slice_encoder(ranks_path: str) -> SliceEncoder:
    return SliceEncoder(ranks_path)


def _encode(ranks_path: str) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = slice_encoder(ranks_path)
        size, _ = token_table(ranks_path)
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1)):
                ids, before = encoder(data, offsets)
                ends = np.cumsum(size[ids]) - np.repeat(offsets[:-1], np.diff(before))
                lists = [pa.ListArray.from_arrays(pa.array(before.astype(np.int32)), pa.array(x.astype(np.int32))) for x in (ids, ends)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(offsets) - 1), *lists], names=["doc", "ids", "ends"])

    return run


@lru_cache(2)
def token_table(ranks_path: str) -> tuple[np.ndarray, np.ndarray]:
    """Number of bytes of each token, and all tokens' bytes end to end."""
    ranks = slice_encoder(ranks_path).ranks
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return np.array([len(t) for t in tokens]), np.frombuffer(b"".join(tokens), np.uint8)


def _decode(ranks_path: str) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, table = token_table(ranks_path)
        first = np.cumsum(size) - size
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids, ends = (part.column(i).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for i in (1, 2))
                count = part.column(1).value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                last = np.cumsum(count)
                length = np.zeros(len(part), np.int64)
                length[count > 0] = ends[last[count > 0] - 1]
                start = np.cumsum(length) - length
                # Where each token begins: at the end of the one before it, or with its text.
                begins = np.append(0, ends[:-1])
                begins[(last - count)[count > 0]] = 0
                width = ends - begins
                text = np.empty(int(length.sum()), np.uint8)
                text[ranges(begins + np.repeat(start, count), width)] = table[ranges(first[ids], width)]
                borders = np.append(start, len(text)).astype(np.int32)
                text = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(borders.tobytes()), pa.py_buffer(text.tobytes())])
                yield pa.RecordBatch.from_arrays([*part.columns, text], names=["doc", "ids", "ends", "decoded"])

    return run


def encode_texts(docs: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id, ``ids``, the token ids of each whole text, and ``ends``, the byte each ends at; one row per input row.

    ``ranks_path`` is a rank file that every executor can open: a base64 token
    and its rank per line.  Strings of special tokens are ordinary text.  A
    null or empty text has no ids.  Rows may repeat and ids may be null; other
    columns are not read.
    """
    inner = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
    kind = inner.schema["doc"].dataType.simpleString()
    return inner.mapInArrow(_encode(ranks_path), f"doc {kind}, ids array<int>, ends array<int>").withColumnRenamed("doc", id_column)


def decode_ids(encoded: DataFrame, ranks_path: str, id_column: str = "doc_id") -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for, each token put where ``ends`` has it; null ids give no bytes."""
    inner = encoded.select(F.col(id_column).alias("doc"), "ids", "ends")
    kind = inner.schema["doc"].dataType.simpleString()
    return inner.mapInArrow(_decode(ranks_path), f"doc {kind}, ids array<int>, ends array<int>, decoded binary").withColumnRenamed("doc", id_column)
