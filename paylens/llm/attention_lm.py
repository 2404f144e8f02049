"""Scoring texts with a small causal self-attention model over subword ids, trained here in numpy.

Texts are sequences of words; words are cut into the subwords of a given BPE
vocabulary.  The model predicts the class of the next subword and, within it,
the subword by its frequency.  Frequent subwords are classes of their own, the
rest share classes by frequency and by whether they open a word.  Classes come
in groups: the model chooses a group and then one of its members, so a place
costs two choices among 16 instead of one among 256.  Logits of both choices are
a bigram table plus what one attention layer gathers from the window's subwords.

Subwords and pairs are counted over the whole training text, and every window of
it is trained on once.  Partitions train on their own windows, a block of text
at a time, and their weights are averaged after each quarter.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .bpe import slice_encoder
from .exchange import partitions, ranges
from .text import LOWER, text_blocks, word_hashes, words
from .word_model import learn_mixture, unigram_scores

#: Groups of classes, and classes in each.  A group's subwords either all open a word or none does.
GROUPS, MEMBERS = 16, 16
CLASSES = GROUPS * MEMBERS
#: Rare subwords share this many classes, for word-opening and for other ones.
BINS = 27
#: The end of a text is a class among those that open a word; the start is context only.
END, START = 0, CLASSES
CONTEXT, SCORED = 8, 24
WINDOW = CONTEXT + SCORED
WIDTH = 16
ROUNDS = 4
#: White space beyond ASCII, in UTF-8.
ODD_SPACE = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")
#: Values sent as one row when arrays of all partitions are added up.
PIECE = 8192
#: One in so many training documents is kept aside until the mix with word counts is learned from it.
ASIDE = 20
CAUSAL = np.where(np.arange(WINDOW)[None] <= np.arange(CONTEXT, WINDOW)[:, None], 0, -1e9).astype(np.float32)


def windows_of(stream: np.ndarray, ends: np.ndarray, choose: Callable[[int], np.ndarray] = np.arange) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows over the documents of a class stream that end at ``ends``.

    Returns the context classes of each window and the places in the stream
    that it scores, -1 for padding.  Every place is scored in one window.
    ``choose`` gets the number of windows and says which ones to return.
    """
    size = np.diff(ends, prepend=0)
    count = -(-size // SCORED)
    chosen = choose(int(count.sum()))
    doc = np.repeat(np.arange(len(size)), count)[chosen]
    first, end = (ends - size)[doc, None], ends[doc, None]
    begin = first + (chosen - (np.cumsum(count) - count)[doc])[:, None] * SCORED
    at = begin + np.arange(-CONTEXT - 1, SCORED - 1)
    context = np.where((at >= first) & (at < end), stream[np.clip(at, 0, len(stream) - 1)], START)
    target = begin + np.arange(SCORED)
    return context, np.where(target < end, target, -1)


def attend(w: dict[str, np.ndarray], context: np.ndarray) -> tuple[np.ndarray, ...]:
    """What attention gathers at each scored place, with what the gradient needs; attention is yet to be divided by its sum."""
    query, key, value = w["query"].take(context[:, CONTEXT:], 0), w["key"].take(context, 0), w["value"].take(context, 0)
    attention = query @ key.transpose(0, 2, 1)
    attention += w["place"] + CAUSAL
    np.exp(np.minimum(attention, 30, out=attention), out=attention)
    total = _row_sums(attention)
    gathered = attention @ value
    gathered /= total
    return gathered, attention, total, query, key, value


def _row_sums(rows: np.ndarray) -> np.ndarray:
    """Sums over the last axis, which stays; a product is faster than ``sum``."""
    return (rows.reshape(-1, rows.shape[-1]) @ np.ones(rows.shape[-1], rows.dtype)).reshape(*rows.shape[:-1], 1)


def scored_places(label: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]:
    """The places with a class, by its group: places, groups and members, and where each group begins and ends."""
    real = np.flatnonzero(label >= 0)
    group = (label[real] // MEMBERS).astype(np.uint8)
    order = np.argsort(group, kind="stable")
    real, group = real[order], group[order].astype(np.int64)
    return real, group, label[real] % MEMBERS, np.searchsorted(group, np.arange(GROUPS + 1)).tolist()


def by_group(rows: np.ndarray, border: list[int], matrices: np.ndarray) -> np.ndarray:
    """Each row times the matrix of its group."""
    out = np.empty((len(rows), matrices.shape[2]), np.float32)
    for matrix, a, b in zip(matrices, border[:-1], border[1:]):
        out[a:b] = rows[a:b] @ matrix
    return out


def log_choices(w: dict[str, np.ndarray], last: np.ndarray, gathered: np.ndarray, group: np.ndarray, border: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Natural logs of the probabilities of all groups, and of the members of ``group``, at each place."""
    choices = gathered @ w["out"], by_group(gathered, border, w["inner"])
    for logits, table, row in zip(choices, (w["near"], w["member"]), (last, last * GROUPS + group)):
        logits += table.take(row, 0)
        # The tables hold logs of probabilities, so logits stay near them.
        np.minimum(logits, 60, out=logits)
        logits -= np.log(_row_sums(np.exp(logits)))
    return choices


def log_masses(w: dict[str, np.ndarray], opens: np.ndarray, stream: np.ndarray, ends: np.ndarray, batch: int = 256) -> np.ndarray:
    """Natural logs of the probabilities of the class at each place of the stream, and of the groups that open a word."""
    context, target = windows_of(stream, ends)
    out = np.empty((len(stream), 2), np.float32)
    for at in range(0, len(context), batch):
        part, place = context[at : at + batch], target[at : at + batch].ravel()
        real, group, member, border = scored_places(np.where(place >= 0, stream[place], -1))
        place = place[real]
        groups, members = log_choices(w, part[:, CONTEXT:].ravel()[real], attend(w, part)[0].reshape(-1, WIDTH).take(real, 0), group, border)
        row = np.arange(len(place))
        out[place, 0] = groups[row, group] + members[row, member]
        out[place, 1] = np.log(np.exp(groups) @ opens.astype(np.float32))
    return out


def gradient(w: dict[str, np.ndarray], context: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
    """Gradient of the mean cross-entropy; ``label`` is -1 where nothing is scored."""
    gathered, attention, total, query, key, value = attend(w, context)
    real, group, member, border = scored_places(label.ravel())
    before, rows = context[:, CONTEXT:].ravel()[real], gathered.reshape(-1, WIDTH).take(real, 0)
    errors = log_choices(w, before, rows, group, border)
    for error, chosen in zip(errors, (group, member)):
        np.exp(error, out=error)
        error.reshape(-1)[np.arange(0, error.size, error.shape[1]) + chosen] -= 1
        error /= np.float32(max(len(real), 1))
    to_gathered = np.zeros((label.size, WIDTH), np.float32)
    to_gathered[real] = errors[0] @ w["out"].T + by_group(errors[1], border, w["inner"].transpose(0, 2, 1))
    to_gathered = to_gathered.reshape(gathered.shape)
    to_gathered /= total
    energy = to_gathered @ value.transpose(0, 2, 1)
    energy -= _row_sums(to_gathered * gathered)
    energy *= attention
    # What every place of the windows adds to the rows of its class; the first ones are not scored.
    added = np.zeros((*context.shape, 3 * WIDTH + GROUPS), np.float32)
    np.matmul(energy.transpose(0, 2, 1), query, out=added[:, :, :WIDTH])
    np.matmul(attention.transpose(0, 2, 1), to_gathered, out=added[:, :, WIDTH : 2 * WIDTH])
    np.matmul(energy, key, out=added[:, CONTEXT:, 2 * WIDTH : 3 * WIDTH])
    added[real // SCORED, real % SCORED + CONTEXT, 3 * WIDTH :] = errors[0]
    key, value, query, near = np.split(_sums_by_class(context.ravel(), added.reshape(context.size, -1)), [WIDTH, 2 * WIDTH, 3 * WIDTH], 1)
    chosen = np.zeros((CLASSES + 1) * GROUPS * MEMBERS, np.float32)
    np.add.at(chosen, (((before * GROUPS + group) * MEMBERS)[:, None] + np.arange(MEMBERS)).ravel(), errors[1].ravel())
    return {
        "near": near,
        "member": chosen.reshape(-1, MEMBERS),
        "out": rows.T @ errors[0],
        "inner": np.stack([rows[a:b].T @ errors[1][a:b] for a, b in zip(border[:-1], border[1:])]),
        "place": energy.sum(0),
        "query": query,
        "key": key,
        "value": value,
    }


def _sums_by_class(label: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sum of the rows of each class and of ``START``, by a product for each group of classes."""
    group = (label // MEMBERS).astype(np.uint8)
    order = np.argsort(group, kind="stable")
    border = np.searchsorted(group[order], np.arange(GROUPS + 2, dtype=np.uint8)).tolist()
    member, rows = np.eye(MEMBERS, dtype=np.float32).take(label[order] % MEMBERS, 0), rows.take(order, 0)
    return np.concatenate([member[a:b].T @ rows[a:b] for a, b in zip(border[:-1], border[1:])])[: CLASSES + 1]


def train(w: dict[str, np.ndarray], streams: Iterable[tuple[np.ndarray, np.ndarray]], part: int, batch: int = 64) -> tuple[dict[str, np.ndarray], int]:
    """One pass of Adam over the ``part``-th quarter of the windows of class streams, taken at random from each.

    Returns the new weights and the number of places in the streams.
    """
    random = np.random.default_rng(3)
    # All weights in one array, which ``w`` shows by name.
    flat = np.concatenate([np.empty(0, np.float32), *(v.ravel() for v in w.values())])
    ends_at = np.cumsum([v.size for v in w.values()], dtype=np.int64)
    w = {k: part.reshape(v.shape) for (k, v), part in zip(w.items(), np.split(flat, ends_at))}
    mean, square = np.zeros_like(flat), np.zeros_like(flat)
    step = places = 0
    for stream, ends in streams:
        context, target = windows_of(stream, ends, lambda n: random.permutation(n)[part::ROUNDS])
        label = np.where(target >= 0, stream[target], -1)
        places += len(stream)
        for at in range(0, len(context), batch):
            step += 1
            found = gradient(w, context[at : at + batch], label[at : at + batch])
            g = np.concatenate([flat[:0], *(found[k].ravel() for k in w)])
            # Moments are kept as plain sums, 10 and 100 times what Adam has.
            started = (1 - 0.99**step) ** 0.5
            mean *= 0.9
            mean += g
            square *= 0.99
            square += np.multiply(g, g, out=g)
            change = np.sqrt(square, out=g)
            change += 1e-5 * started
            np.divide(mean, change, out=change)
            change *= 0.003 * started / (1 - 0.9**step)
            flat -= change
    return w, places


@dataclass
class AttentionModel:
    """Classes of subwords, log10 of each subword's share in its class, groups that open a word, weights, and the counts behind them."""

    ranks_path: str
    classes: np.ndarray
    shares: np.ndarray
    opens: np.ndarray
    weights: dict[str, np.ndarray]
    counts: np.ndarray
    pairs: np.ndarray


def classify_subwords(counts: np.ndarray, opens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Class of every subword and log10 of its share in it, from counts with half a count for each added."""
    mass = np.bincount(opens, counts + 0.5, 2)
    opening = MEMBERS * int(np.clip(np.rint(GROUPS * mass[1] / mass.sum()), 1, GROUPS - 1))
    classes = np.empty(len(counts), np.int64)
    for kind, start, stop in ((1, END + 1, opening), (0, opening, CLASSES)):
        own = np.flatnonzero(opens == kind)
        own = own[np.argsort(-counts[own], kind="stable")]
        singles = stop - start - BINS if stop - start > BINS else 0
        classes[own[:singles]] = start + np.arange(len(own[:singles]))
        rest, bins = own[singles:], stop - start - singles
        upto = np.cumsum(counts[rest] + 0.5)
        classes[rest] = start + singles + np.minimum((upto * bins / upto[-1:]).astype(np.int64), bins - 1)
    return classes, shares_in_classes(counts, classes)


def shares_in_classes(counts: np.ndarray, classes: np.ndarray) -> np.ndarray:
    counts = counts + 0.5
    return np.log10(counts / np.bincount(classes, counts, CLASSES)[classes])


def pair_logits(pairs: np.ndarray) -> dict[str, np.ndarray]:
    """Natural logs of how likely each group, and each member of it, follows a class, drawn towards its overall share."""
    single = (pairs.sum(0) + 0.5) / (pairs.sum() + 0.5 * CLASSES)
    share = ((pairs + 20 * single) / (pairs.sum(1, keepdims=True) + 20)).reshape(-1, GROUPS, MEMBERS)
    group = share.sum(2)
    return {"near": np.log(group).astype(np.float32), "member": np.log(share / group[:, :, None]).reshape(-1, MEMBERS).astype(np.float32)}


def encode_words(ranks_path: str, data: np.ndarray, start: np.ndarray, end: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Subword ids of all distinct words of a block, how many each has, and which of them stands at each place.

    ``word`` has the words' hashes.  Words are encoded together, a line each.
    Only white space beyond ASCII could join a line's end, so words with any are
    encoded alone.
    """
    encoder = slice_encoder(ranks_path)
    order = np.argsort(word)
    new = np.ones(len(word), bool)
    new[1:] = word[order[1:]] != word[order[:-1]]
    kind = np.empty(len(word), np.int64)
    kind[order] = np.cumsum(new) - 1
    first = order[new]
    start, end = start[first], end[first]
    odd = np.zeros(len(first), bool)
    by_start = np.argsort(start)
    spaces = np.array([x.start() for x in ODD_SPACE.finditer(data)], np.int64)
    near = by_start[np.maximum(np.searchsorted(start[by_start], spaces, "right") - 1, 0)] if len(first) else by_start
    odd[near[spaces < end[near]]] = True
    plain, rest = np.flatnonzero(~odd), np.flatnonzero(odd)
    length = end[plain] - start[plain] + 2
    lines = np.full(int(length.sum()), 0x20, np.uint8)
    close = np.cumsum(length)
    lines[close - 1] = 0x0A
    lines[ranges(close - length + 1, length - 2)] = data[ranges(start[plain], length - 2)]
    ids = np.array(encoder.merge(lines.tobytes().decode()), np.int64)
    breaks = ids == encoder.ranks[b"\n"]
    alone = [encoder.merge(" " + data[a:b].tobytes().decode()) for a, b in zip(start[rest].tolist(), end[rest].tolist())]
    size = np.concatenate([np.diff(np.flatnonzero(breaks), prepend=-1) - 1, np.array([len(x) for x in alone], np.int64)])
    place = np.empty(len(first), np.int64)
    place[np.concatenate([plain, rest])] = np.arange(len(first))
    return np.concatenate([ids[~breaks], *(np.array(x, np.int64) for x in alone)]), size, place[kind]


def _joined(values: np.ndarray, size: np.ndarray, kind: np.ndarray, at: np.ndarray, last: int) -> tuple[np.ndarray, np.ndarray]:
    """The values of each document's words, then ``last``, and where each word and each end begins.

    Distinct words have ``size`` of the ``values`` each; ``at``: words before each document.
    """
    kind = np.insert(kind, at[1:], len(size))
    values, size = np.append(values, values.dtype.type(last)), np.append(size, 1)
    length = size[kind]
    return values[ranges((np.cumsum(size) - size)[kind], length)], np.concatenate([[0], np.cumsum(length)])


def _encoded(ranks_path: str, stop: int) -> Callable:
    """The subword ids of each document's words, then ``stop``, as bytes of the smallest type that holds them."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column(0)):
                data = LOWER[data]
                start, end, at = words(data, offsets)
                ids, size, kind = encode_words(ranks_path, data, start, end, word_hashes(data, start, end))
                ids, begin = _joined(ids.astype(np.min_scalar_type(stop)), size, kind, at, stop)
                borders = (begin[at + np.arange(len(at))] * ids.itemsize).astype(np.int32)
                docs = pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer(borders.tobytes()), pa.py_buffer(ids.tobytes())])
                yield pa.RecordBatch.from_arrays([docs], names=["ids"])

    return run


def _streams(batches: Iterable[pa.RecordBatch], classes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """What ``classes`` has for the ids of each block of documents, and where each document ends."""
    kind = np.min_scalar_type(len(classes) - 1)
    for batch in batches:
        for _, data, offsets in text_blocks(batch.column(0)):
            yield classes[data.view(kind)], offsets[1:] // kind.itemsize


def _pieces(find: Callable[[Iterable[pa.RecordBatch]], tuple[np.ndarray, int]]) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, weight = find(batches)
        if weight:
            cuts = [values[at : at + PIECE].tobytes() for at in range(0, len(values), PIECE)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(cuts)), pa.int32()), pa.array(cuts, pa.binary()), pa.array([weight] * len(cuts), pa.int64())], names=["piece", "cut", "weight"])

    return run


def _add_pieces(kind: type) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        weights: dict[int, int] = {}
        for batch in batches:
            for piece, cut, weight in zip(*(x.to_pylist() for x in batch.columns)):
                sums[piece] = sums.get(piece, 0.0) + weight * np.frombuffer(cut, kind).astype(float)
                weights[piece] = weights.get(piece, 0) + weight
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary()), pa.array(list(weights.values()), pa.int64())], names=["piece", "cut", "weight"])

    return run


def _add_up(encoded: DataFrame, find: Callable, size: int, kind: type) -> tuple[np.ndarray, int]:
    """Sum of the arrays that ``find`` makes of the partitions, each times its weight, and the sum of the weights."""
    schema = "piece int, cut binary, weight long"
    sent = encoded.mapInArrow(_pieces(find), schema).repartition(partitions(encoded), "piece")
    out, weight = np.zeros(size), 0
    for piece, cut, weight in sent.mapInArrow(_add_pieces(kind), schema).collect():
        values = np.frombuffer(cut)
        out[piece * PIECE : piece * PIECE + len(values)] = values
    return out, weight


def fit_attention_model(docs: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text", start: AttentionModel | None = None) -> AttentionModel:
    """Count the subwords and pairs of all ``docs`` and train on all their windows, a quarter a round.

    ``ranks_path`` is a rank file that every executor can open.  Rows without
    an id are left out; null texts are empty.  Without any text the model knows
    only the vocabulary.  With ``start``, what that model learned is kept and
    ``docs`` add to it.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    ranks = slice_encoder(ranks_path).ranks
    stop = max(ranks.values()) + 1
    opens = np.zeros(stop, np.int64)
    opens[[rank for token, rank in ranks.items() if token[:1] == b" "]] = 1
    encoded = docs.where(F.col(id_column).isNotNull()).select(F.col(text_column).alias("text")).mapInArrow(_encoded(ranks_path, stop), "ids binary").checkpoint()

    def count(batches: Iterable[pa.RecordBatch]) -> tuple[np.ndarray, int]:
        found = np.zeros(stop + 1, np.int64)
        for ids, _ in _streams(batches, np.arange(stop + 1)):
            found += np.bincount(ids, minlength=stop + 1)
        return found, int(found.any())

    counts = _add_up(encoded, count, stop + 1, np.int64)[0][:stop]
    if start:
        counts += start.counts
        classes, shares = start.classes, shares_in_classes(counts, start.classes)
    else:
        classes, shares = classify_subwords(counts, opens)
    known = np.append(classes, END)
    cells = (CLASSES + 1) * CLASSES

    def follow(batches: Iterable[pa.RecordBatch]) -> tuple[np.ndarray, int]:
        found = np.zeros(cells, np.int64)
        for stream, ends in _streams(batches, known):
            before = np.append(START, stream[:-1])
            before[ends[:-1]] = START
            found += np.bincount(before * CLASSES + stream, minlength=cells)
        return found, int(found.any())

    pairs = _add_up(encoded, follow, cells, np.int64)[0].reshape(-1, CLASSES)
    if start:
        pairs += start.pairs
        old = pair_logits(start.pairs)
        weights = start.weights | {name: start.weights[name] + new - old[name] for name, new in pair_logits(pairs).items()}
    else:
        random = np.random.default_rng(1)
        weights = {name: random.normal(0, 0.3, (CLASSES + 1, WIDTH)).astype(np.float32) for name in ("query", "key", "value")}
        weights |= {name: np.zeros(shape, np.float32) for name, shape in (("place", (SCORED, WINDOW)), ("out", (WIDTH, GROUPS)), ("inner", (GROUPS, WIDTH, MEMBERS)))}
        weights |= pair_logits(pairs)
    for part in range(ROUNDS):
        weights = _averaged(encoded, weights, known, part)
    opening = np.zeros(GROUPS, bool)
    opening[np.append(classes[opens == 1], END) // MEMBERS] = True
    return AttentionModel(ranks_path, classes, shares, opening, weights, counts, pairs)


def _averaged(encoded: DataFrame, weights: dict[str, np.ndarray], classes: np.ndarray, part: int) -> dict[str, np.ndarray]:
    """Train a copy of the weights in every partition and average them by the number of subwords."""

    def learn(batches: Iterable[pa.RecordBatch]) -> tuple[np.ndarray, int]:
        new, places = train(weights, _streams(batches, classes), part)
        return np.concatenate([new[k].ravel() for k in sorted(new)]), places

    total, weight = _add_up(encoded, learn, sum(x.size for x in weights.values()), np.float32)
    if not weight:
        return weights
    out, at = {}, 0
    for k in sorted(weights):
        out[k] = (total[at : at + weights[k].size] / weight).reshape(weights[k].shape).astype(np.float32)
        at += weights[k].size
    return out


class WordScorer:
    """Log10 probability of every word given the words before it.

    A word's subwords must be followed by one that opens the next word or by
    the end, so the probabilities of all possible words add up to one.
    """

    def __init__(self, model: AttentionModel):
        self.model = model

    def __call__(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, at: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores of the words at ``start`` to ``end`` and of the end of each document; ``at``: words before each, ``word``: hashes."""
        ids, size, kind = encode_words(self.model.ranks_path, data, start, end, word)
        stream, begin = _joined(self.model.classes[ids], size, kind, at, END)
        logs = log_masses(self.model.weights, self.model.opens, stream, begin[at[1:] + np.arange(1, len(at))]).astype(float)
        place = np.arange(len(kind)) + np.repeat(np.arange(len(at) - 1), np.diff(at))
        first, follow = begin[place], begin[place + 1]
        each = np.concatenate([[0], np.cumsum(logs[:, 0])])
        scores = each[follow] - each[first] - logs[first, 1] + logs[follow, 1]
        within = np.bincount(np.repeat(np.arange(len(size)), size), self.model.shares[ids], len(size))[kind]
        last = logs[begin[at[1:] + np.arange(len(at) - 1)]]
        return scores / np.log(10) + within, (last[:, 0] - last[:, 1]) / np.log(10)


def score_texts(docs: DataFrame, training: str, ranks_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probability of each whole text's words and its end.

    A word's probability is a mix of that of the attention model, which knows
    any word, and the word's share of the training words, which knows frequent
    words better.  Both learn from the rows of ``docs`` whose boolean column
    ``training`` is true.  One in 20 of these is kept aside at first, to learn
    how much each part of the mix weighs, and then learned from as well.
    Returns the columns of ``unigram_scores``; null and repeated rows are
    treated as there.
    """
    aside = F.pmod(F.xxhash64(F.col(id_column).cast("long")), F.lit(ASIDE)) == 0
    texts = docs.where(training)
    model = fit_attention_model(texts.where(~aside), ranks_path, id_column, text_column)
    mixture = learn_mixture(texts, aside, id_column, text_column, partial(WordScorer, model))
    model = fit_attention_model(texts.where(aside), ranks_path, id_column, text_column, model)
    return unigram_scores(docs, training, id_column, text_column, partial(WordScorer, model), mixture)
