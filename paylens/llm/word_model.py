"""Word scores of all documents from the word counts of a part of them, alone and blended with a model.

The corpus has too many words for one machine, so texts and counts meet by
word.  A word in one document of a thousand or more is frequent; as documents
hold a limited number of distinct words, few can be, and their counts go to
every task.  The others are sent to the partition of their word, which knows
their counts and returns sums by document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .exchange import ARROW, fold, partitions, unfold
from .text import LOWER, text_blocks, word_hashes, words

SHARE = 1000
#: Words seen 1, 2 to 3, 4 to 7 times and so on share a level; level 0 has those never seen.
LEVELS = 48
#: Steps of log10 in which the model's probabilities are told apart when the mixture is learned.
STEPS = 20
#: Stands for the end of a document among the words; no word's hash.
NO_WORD = -(1 << 63)
TALLY = {"word": "long", "seen": "int", "docs": "int"}
ENTRY = {"word": "long", "doc": "long", "training": "int", "model": "float"}
SUM = {"doc": "long", "base": "double", "known": "int", "score": "double"}
KEPT = {"kept": "long", "step": "int", "times": "int"}
#: Both columns of arrays: rare words for the partition that knows them, and sums that are ready.
SENT = ENTRY | {f"sum_{name}": kind for name, kind in SUM.items()}


def _schema(columns: dict[str, str]) -> str:
    return "part int, " + ", ".join(f"{name} array<{kind}>" for name, kind in columns.items())


def _tally(parts: int) -> Callable:
    """How often each word of a block occurs in training documents, and in how many documents."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trains = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            for row, data, offsets in text_blocks(batch.column(1)):
                data = LOWER[data]
                start, end, at = words(data, offsets)
                if not len(start):
                    continue
                word = word_hashes(data, start, end)
                order = np.argsort(word, kind="stable")
                word, doc = word[order], np.repeat(np.arange(len(at) - 1), np.diff(at))[order]
                new = np.ones(len(word), bool)
                new[1:] = word[1:] != word[:-1]
                other = new.copy()
                other[1:] |= doc[1:] != doc[:-1]
                first = np.flatnonzero(new)
                seen, docs = (np.add.reduceat(x.astype(np.int64), first) for x in (trains[row + doc], other))
                yield fold((word[first] % np.uint64(parts)).astype(np.int64), {"word": ("long", word[first]), "seen": ("int", seen), "docs": ("int", docs)})

    return run


def level_of(count: np.ndarray) -> np.ndarray:
    return np.frexp(np.asarray(count, float))[1]


def _frequent(least: float) -> Callable:
    """Words in at least ``least`` documents; and a row for each level with the partition's distinct and total training words."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = unfold(batches, list(TALLY))
        if not len(rows["word"]):
            return
        word, inverse = np.unique(rows["word"], return_inverse=True)
        seen, docs = (np.bincount(inverse, rows[x]).astype(np.int64) for x in ("seen", "docs"))
        often = np.flatnonzero(docs >= least)
        level = level_of(seen)
        sums = [np.bincount(level, x, LEVELS).astype(np.int64) for x in (seen, seen > 0)]
        columns = [np.append(word[often], np.arange(LEVELS)), np.append(seen[often], sums[0]), np.append(np.zeros(len(often), np.int64), sums[1])]
        total = np.append(np.zeros(len(often), bool), np.ones(LEVELS, bool))
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(total)], names=["word", "seen", "kinds", "total"])

    return run


def blended(count: np.ndarray, factors: np.ndarray, model: np.ndarray) -> np.ndarray:
    """Log10 probability of words seen ``count`` times, where ``model`` is a model's log10 probability.

    ``factors`` has the model's weight, then for each level from 1 what one
    occurrence of its words adds; each known word counts once more than it was seen.
    """
    known = np.where(count > 0, factors[level_of(count)] * (count + 1.0), 0)
    return np.log10(known + factors[0] * 10.0 ** np.maximum(model, -300))


def factors_of(mixture: np.ndarray, masses: np.ndarray) -> np.ndarray:
    """What ``blended`` needs so that all words together have a probability of one; ``masses`` are the levels' counts."""
    factors = np.where(masses > 0, mixture, 0)
    factors[0] = mixture[0] if masses.any() else 1.0
    factors /= factors.sum()
    factors[1:] /= np.maximum(masses[1:], 1)
    return factors


def fit_mixture(found: np.ndarray, masses: np.ndarray) -> np.ndarray:
    """Weights of the model and of each level of known words that make kept words most likely.

    ``found`` has rows of level, log10 of the model's probability over the
    word's count and one, and number of words.  One more word in all, half of it
    the model's, keeps levels without any kept words possible.
    """
    prior = 0.5 * masses / max(masses.sum(), 1)
    prior[0] = 1 - prior.sum()
    level, times = found[:, 0].astype(np.int64), found[:, 2]
    model = 10.0 ** found[:, 1]
    mixture = prior
    for _ in range(500):
        known = np.where(level > 0, mixture[level] / np.maximum(masses[level], 1), 0)
        own = times * known / (known + mixture[0] * model)
        new = prior + np.bincount(level, own, LEVELS)
        new[0] = prior[0] + (times - own).sum()
        mixture = new / new.sum()
    return mixture


def _kept_words(parts: int, scorer: Callable) -> Callable:
    """Words of documents kept aside with the model's probability in steps, and how often both occur together in a block."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = scorer()
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column(1)):
                data = LOWER[data]
                start, end, at = words(data, offsets)
                word = word_hashes(data, start, end)
                model, last = score(data, start, end, at, word)
                word = np.append(word.view(np.int64), np.full(len(last), NO_WORD))
                step = np.rint(np.maximum(np.append(model, last), -300) * STEPS).astype(np.int64)
                order = np.lexsort((step, word))
                word, step = word[order], step[order]
                new = np.ones(len(word), bool)
                new[1:] = (word[1:] != word[:-1]) | (step[1:] != step[:-1])
                first = np.flatnonzero(new)
                values = {"kept": word[first], "step": step[first], "times": np.diff(np.append(first, len(word)))}
                part = (values["kept"].view(np.uint64) % np.uint64(parts)).astype(np.int64)
                yield _sent(fold(part, {name: (KEPT[name], x) for name, x in values.items()}), TALLY | KEPT)

    return run


def _levels(ends: int) -> Callable:
    """Kept words by level and probability, and the counts of all words by level (without a step)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = unfold(batches, [*TALLY, *KEPT])
        word, inverse = np.unique(np.append(rows["word"], NO_WORD), return_inverse=True)
        count = np.bincount(inverse, np.append(rows["seen"], 0)).astype(np.int64)
        masses = np.bincount(level_of(count), count + (count > 0), LEVELS)
        count[0] = ends
        own = count[np.searchsorted(word, rows["kept"])]
        step = rows["step"] - np.rint(np.log10(own + 1.0) * STEPS).astype(np.int64)
        columns = [np.append(level_of(own), np.arange(LEVELS)).astype(np.int64), np.append(rows["times"], masses).astype(np.int64)]
        steps = pa.array(np.append(step, np.zeros(LEVELS, np.int64)), mask=np.arange(len(step) + LEVELS) >= len(step))
        batch = pa.RecordBatch.from_arrays([pa.array(columns[0]), steps, pa.array(columns[1])], names=["level", "step", "times"])
        for at in range(0, len(batch), 50_000):
            yield batch.slice(at, 50_000)

    return run


def learn_mixture(docs: DataFrame, aside: Column, id_column: str, text_column: str, scorer: Callable) -> np.ndarray:
    """How much a model and the words of each level weigh, learned from the documents ``aside`` and word counts of the others.

    ``scorer()`` makes the function of a model that hasn't seen the documents aside.
    """
    parts = partitions(docs)
    inner = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"), (~aside).alias("trains")).where("doc IS NOT NULL")
    ends = inner.where("trains").count()
    schema = _schema(TALLY | KEPT)
    tallies = inner.mapInArrow(_tally(parts), _schema(TALLY)).select("*", *(F.lit(None).cast(f"array<{kind}>").alias(name) for name, kind in KEPT.items()))
    kept = inner.where("NOT trains").mapInArrow(_kept_words(parts, scorer), schema)
    met = tallies.unionByName(kept).repartitionById(parts, F.col("part")).mapInArrow(_levels(ends), "level long, step long, times long")
    rows = met.groupBy("level", "step").agg(F.sum("times")).collect()
    masses = np.zeros(LEVELS)
    for level, step, times in rows:
        if step is None:
            masses[level] = times
    masses[level_of(ends)] += ends + 1 if ends else 0
    found = np.array([(level, step / STEPS, times) for level, step, times in rows if step is not None], float).reshape(-1, 3)
    return fit_mixture(found, masses)


def _score(parts: int, frequent: np.ndarray, seen: np.ndarray, ends: int, factors: np.ndarray, scorer: Callable) -> Callable:
    """Score frequent words and ends here and send the rare words away."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = scorer()
        for batch in batches:
            ids, trains = batch.column(0).to_numpy(), batch.column(2).to_numpy(zero_copy_only=False).astype(np.int32)
            for row, data, offsets in text_blocks(batch.column(1)):
                data = LOWER[data]
                start, end, at = words(data, offsets)
                n = len(at) - 1
                word = word_hashes(data, start, end)
                model, last = score(data, start, end, at, word)
                word = word.view(np.int64)
                doc = np.repeat(np.arange(n), np.diff(at))
                place = np.minimum(np.searchsorted(frequent, word), len(frequent) - 1)
                often = frequent[place] == word
                own, at_doc = seen[place[often]], doc[often]
                sums = {
                    "sum_doc": ids[row : row + n],
                    "sum_base": np.bincount(at_doc, np.log10(own + 1), n) + np.log10(ends + 1),
                    "sum_known": (np.bincount(at_doc, own > 0, n) + (ends > 0)).astype(np.int64),
                    "sum_score": np.bincount(at_doc, blended(own, factors, model[often]), n) + blended(np.full(n, ends), factors, last),
                }
                rare = ~often
                entries = {"word": word[rare], "doc": ids[row + doc[rare]], "training": trains[row + doc[rare]], "model": model[rare]}
                for part, columns in ((entries["word"].view(np.uint64) % np.uint64(parts), entries), (sums["sum_doc"] % parts, sums)):
                    if len(part):
                        yield _sent(fold(part.astype(np.int64), {name: (SENT[name], values) for name, values in columns.items()}), SENT)

    return run


def _sent(batch: pa.RecordBatch, every: dict[str, str]) -> pa.RecordBatch:
    """The batch with all columns of ``every``; those that it lacks are null."""
    here = dict(zip(batch.schema.names, batch.columns))
    columns = [here.get(name, pa.nulls(len(batch), pa.list_(ARROW[kind]))) for name, kind in every.items()]
    return pa.RecordBatch.from_arrays([here["part"], *columns], names=["part", *every])


def _sum_rare(parts: int, factors: np.ndarray) -> Callable:
    """Count each rare word in the training documents and add up its part of every document's scores."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = unfold(batches, list(SENT))
        if not len(rows["word"]) + len(rows["sum_doc"]):
            return
        word, inverse = np.unique(rows["word"], return_inverse=True)
        count = np.bincount(inverse, rows["training"], len(word))[inverse]
        doc, place = np.unique(np.concatenate([rows["doc"], rows["sum_doc"]]), return_inverse=True)
        values = {"base": np.log10(count + 1), "known": (count > 0).astype(np.int64), "score": blended(count, factors, rows["model"].astype(float))}
        sums = {name: np.bincount(place, np.concatenate([x, rows[f"sum_{name}"]]), len(doc)) for name, x in values.items()}
        sums["known"] = sums["known"].astype(np.int64)
        yield fold(doc % parts, {name: (kind, doc if name == "doc" else sums[name]) for name, kind in SUM.items()})

    return run


def _by_document(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = unfold(batches, list(SUM))
    doc, place = np.unique(rows["doc"], return_inverse=True)
    sums = [np.bincount(place, rows[name], len(doc)) for name in ("base", "known", "score")]
    for at in range(0, len(doc), 50_000):
        columns = [pa.array(x[at : at + 50_000]) for x in (doc, sums[0], sums[1].astype(np.int64), sums[2])]
        yield pa.RecordBatch.from_arrays(columns, names=["own", "base", "known", "score"])


def _lengths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_blocks(batch.column(1)):
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(offsets) - 1), pa.array(np.diff(words(data, offsets)[2]) + 1)], names=["doc", "n_tokens"])


def unigram_scores(docs: DataFrame, training: str, id_column: str, text_column: str, scorer: Callable, mixture: np.ndarray) -> DataFrame:
    """Log10 probability of each document's words and end, by counts alone and blended with a model.

    ``training`` is a boolean column; words of its true rows are counted.  With
    c the count of a token, N of all tokens and V of distinct ones,
    ``base_score`` adds up log10((c + 1) / (N + V + 1)).  ``score`` adds up the
    log10 of the model's probability times its weight in ``mixture`` plus, for
    known words, the weight of words seen about as often times the word's part
    of their counts.
    ``scorer()`` makes the model's function from a block's words to log10
    probabilities.  Returns the id, ``n_tokens``, ``n_known`` (with c > 0),
    ``train_tokens`` (N) and both scores.

    Words are what lies between ASCII white space, with A-Z as a-z.  A null or
    empty text is its end alone.  Rows without an id are left out; a repeated
    id gets the sum of its rows' scores in each of them.  Other columns are not
    read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    parts = partitions(docs)
    inner = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"), F.coalesce(F.col(training), F.lit(False)).alias("trains")).where("doc IS NOT NULL")
    n, ends = inner.agg(F.count("*"), F.coalesce(F.sum(F.col("trains").cast("long")), F.lit(0))).first()
    tallies = inner.mapInArrow(_tally(parts), _schema(TALLY)).repartitionById(parts, F.col("part"))
    found = tallies.mapInArrow(_frequent(n / SHARE), "word long, seen long, kinds long, total boolean").checkpoint()
    levels = np.zeros((LEVELS, 2), np.int64)
    for level, *sums in found.where("total").groupBy("word").agg(F.sum("seen"), F.sum("kinds")).collect():
        levels[level] = sums
    levels[level_of(ends)] += (ends, ends > 0)
    tokens, kinds = levels.sum(0).tolist()
    factors = factors_of(mixture, levels.sum(1))
    # At most SHARE times the distinct words of a mean document; the first entry is no word's hash.
    table = np.array([(NO_WORD, 0), *sorted((r["word"], r["seen"]) for r in found.where("NOT total").select("word", "seen").collect())], np.int64)
    frequent, seen = np.ascontiguousarray(table[:, 0]), np.ascontiguousarray(table[:, 1])
    sent = inner.mapInArrow(_score(parts, frequent, seen, ends, factors, scorer), _schema(SENT)).repartitionById(parts, F.col("part"))
    sums = sent.mapInArrow(_sum_rare(parts, factors), _schema(SUM)).repartitionById(parts, F.col("part"))
    sums = sums.mapInArrow(_by_document, "own long, base double, known long, score double")
    lengths = inner.select("doc", "text").mapInArrow(_lengths, "doc long, n_tokens long")
    return lengths.join(sums, F.col("doc") == F.col("own")).select(
        F.col("doc").alias(id_column),
        "n_tokens",
        F.col("known").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * F.log10(F.lit(float(tokens + kinds + 1)))).alias("base_score"),
        "score",
    )
