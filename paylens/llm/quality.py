"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages, and only the document has a label.  Every
passage is encoded from its characters and words; a gated attention layer
learns, from the documents' labels alone, which passages tell about quality;
and the attention-weighted mean of the passages is scored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import LOWER, WHITE_SPACE, text_blocks, word_hashes, words

PASSAGE_WORDS = 64
HASHED = 32
#: Characters counted apart; all others fall into wider classes.
SINGLE = b".,;:!?|#$%&*/<>=_-'\"()[]{}@\n"


def _byte_classes() -> np.ndarray:
    classes = np.zeros(256, np.int64)
    classes[128:] = 1
    for low, high, number in ((b"a", b"z", 2), (b"A", b"Z", 3), (b"0", b"9", 4)):
        classes[low[0] : high[0] + 1] = number
    classes[WHITE_SPACE] = 5
    for i, byte in enumerate(SINGLE):
        classes[byte] = 6 + i
    return classes


BYTE_CLASSES = _byte_classes()
CLASSES = 6 + len(SINGLE)
FEATURES = CLASSES + HASHED + 6


def encode_passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of a block, and the document of each.

    A passage is up to 64 words; a document without words has one empty passage.
    """
    start, end, at = words(data, offsets)
    count = np.diff(at)
    passages = np.maximum(-(-count // PASSAGE_WORDS), 1)
    doc = np.repeat(np.arange(len(count)), passages)
    before = np.concatenate([[0], np.cumsum(passages)])
    place = np.arange(len(start)) - np.repeat(at[:-1], count)
    passage = np.repeat(before[:-1], count) + place // PASSAGE_WORDS
    n = len(doc)
    # White space counts with the word before it.
    first = start[np.flatnonzero(np.diff(passage, prepend=-1))] if len(start) else start
    of_byte = np.zeros(len(data) + 1, np.int64)
    filled = np.unique(passage)
    np.add.at(of_byte, first, np.diff(filled, prepend=0))
    of_byte = np.cumsum(of_byte[: len(data)])
    sizes = np.maximum(np.bincount(of_byte, minlength=n), 1) if len(data) else np.ones(n)
    features = np.zeros((n, FEATURES), np.float32)
    if len(start):
        features[:, :CLASSES] = np.bincount(of_byte * CLASSES + BYTE_CLASSES[data], minlength=n * CLASSES).reshape(n, CLASSES) / sizes[:, None]
        hashes = word_hashes(LOWER[data], start, end)
        total = np.maximum(np.bincount(passage, minlength=n), 1)
        features[:, CLASSES : CLASSES + HASHED] = np.bincount(passage * HASHED + (hashes % np.uint64(HASHED)).astype(np.int64), minlength=n * HASHED).reshape(n, HASHED) / total[:, None]
        order = np.lexsort((hashes, passage))
        new = np.ones(len(order), bool)
        new[1:] = (hashes[order[1:]] != hashes[order[:-1]]) | (passage[order[1:]] != passage[order[:-1]])
        length = end - start
        mean = np.bincount(passage, length, n) / total
        last = data[end - 1]
        features[:, -6] = np.bincount(passage[order], new, n) / total
        features[:, -5] = mean / 10
        features[:, -4] = np.sqrt(np.maximum(np.bincount(passage, length.astype(float) ** 2, n) / total - mean**2, 0)) / 10
        features[:, -3] = np.bincount(passage, BYTE_CLASSES[last] >= 6, n) / total
        features[:, -2] = np.log1p(total) / 5
        features[:, -1] = np.bincount(passage, length == 1, n) / total
    return features, doc


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class QualityModel:
    """Gated attention over passages; ``fit`` learns from document labels."""

    weights: dict[str, np.ndarray]

    @staticmethod
    def forward(w: dict[str, np.ndarray], x: np.ndarray, first: np.ndarray) -> tuple:
        """Probability of each document, whose passages start at ``first``, and what the gradient needs."""
        size = np.diff(np.append(first, len(x)))
        hidden = np.tanh(x @ w["encode"] + w["bias"])
        gate, signal = _sigmoid(hidden @ w["gate"]), np.tanh(hidden @ w["signal"])
        energy = (gate * signal) @ w["attend"]
        energy = np.exp(energy - np.repeat(np.maximum.reduceat(energy, first), size))
        attention = energy / np.repeat(np.add.reduceat(energy, first), size)
        pooled = np.add.reduceat(attention[:, None] * hidden, first)
        return _sigmoid(pooled @ w["out"] + w["level"]), hidden, gate, signal, attention, pooled, size

    @classmethod
    def fit(cls, features: np.ndarray, first: np.ndarray, label: np.ndarray, width: int = 24, epochs: int = 30, batch: int = 128) -> QualityModel:
        """Adam on the cross-entropy; ``first`` is each document's first passage."""
        random = np.random.default_rng(5)
        mean, spread = features.mean(0), features.std(0) + 1e-3
        x = np.clip((features - mean) / spread, -8, 8)
        n = x.shape[1]
        w = {"encode": random.normal(0, n**-0.5, (n, width)), "bias": np.zeros(width), "gate": random.normal(0, 0.2, (width, width)), "signal": random.normal(0, 0.2, (width, width))}
        w |= {"attend": random.normal(0, 0.2, width), "out": random.normal(0, 0.2, width), "level": np.zeros(1)}
        moment = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in w.items()}
        ends = np.append(first, len(x))
        step = 0
        for _ in range(epochs):
            order = random.permutation(len(label))
            for at in range(0, len(order), batch):
                docs = order[at : at + batch]
                rows = np.concatenate([np.arange(ends[d], ends[d + 1]) for d in docs])
                begin = np.cumsum(ends[docs + 1] - ends[docs]) - (ends[docs + 1] - ends[docs])
                step += 1
                for k, g in cls._gradient(w, x[rows], begin, label[docs]).items():
                    m, v = moment[k]
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w[k] = w[k] * (1 - 1e-4) - 0.005 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        return cls(w | {"mean": mean, "spread": spread})

    @classmethod
    def _gradient(cls, w: dict[str, np.ndarray], x: np.ndarray, first: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        p, hidden, gate, signal, attention, pooled, size = cls.forward(w, x, first)
        error = (p - label) / len(label)
        spread = np.repeat(error, size)[:, None] * w["out"]
        pull = (spread * hidden).sum(1)
        energy = attention * (pull - np.repeat(np.add.reduceat(attention * pull, first), size))
        to_gate = energy[:, None] * w["attend"] * signal * gate * (1 - gate)
        to_signal = energy[:, None] * w["attend"] * gate * (1 - signal**2)
        to_hidden = (attention[:, None] * spread + to_gate @ w["gate"].T + to_signal @ w["signal"].T) * (1 - hidden**2)
        return {
            "encode": x.T @ to_hidden,
            "bias": to_hidden.sum(0),
            "gate": hidden.T @ to_gate,
            "signal": hidden.T @ to_signal,
            "attend": energy @ (gate * signal),
            "out": error @ pooled,
            "level": error.sum(keepdims=True),
        }

    def score(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each document."""
        x = np.clip((features - self.weights["mean"]) / self.weights["spread"], -8, 8)
        return self.forward(self.weights, x, first)[0]


def _passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_blocks(batch.column(1)):
            features, doc = encode_passages(data, offsets)
            ends = np.searchsorted(doc, np.arange(len(offsets))).astype(np.int32) * FEATURES
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(features.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(offsets) - 1), lists], names=["label", "features"])


def fit_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality", most: int = 4000) -> QualityModel:
    """Fit on up to ``most`` labelled documents, drawn by a hash of their ids.

    Labels are 0 or 1; rows with a null label or id, or without a document, are
    left out.  Without any label the model scores everything 0.5.
    """
    chosen = labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull()).select(F.col(id_column).alias("doc"), F.col(label_column).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc"), "label").limit(most)
    texts = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text")).join(F.broadcast(chosen), "doc").select("label", "text")
    rows = texts.mapInArrow(_passages, "label int, features array<float>").collect()
    if not rows:
        zero = np.zeros
        return QualityModel({"encode": zero((FEATURES, 1)), "bias": zero(1), "gate": zero((1, 1)), "signal": zero((1, 1)), "attend": zero(1), "out": zero(1), "level": zero(1), "mean": zero(FEATURES), "spread": zero(FEATURES) + 1})
    rows.sort()
    features = [np.array(row["features"]).reshape(-1, FEATURES) for row in rows]
    sizes = np.array([len(x) for x in features])
    return QualityModel.fit(np.concatenate(features), np.cumsum(sizes) - sizes, np.array([row["label"] for row in rows]))


def _score(model: QualityModel) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1)):
                features, doc = encode_passages(data, offsets)
                scores = model.score(features, np.searchsorted(doc, np.arange(len(offsets) - 1)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(offsets) - 1), pa.array(scores)], names=["doc", "score"])

    return run


def score_quality(docs: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and ``score``, the chance from 0 to 1 that a whole text is of good quality; one row per input row.

    Null texts and texts without words are scored as one empty passage.  Rows
    may repeat and ids may be null; other columns are not read.
    """
    inner = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
    kind = inner.schema["doc"].dataType.simpleString()
    return inner.mapInArrow(_score(model), f"doc {kind}, score double").withColumnRenamed("doc", id_column)


def keep_quality(docs: DataFrame, model: QualityModel, least: float, text_column: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores ``least`` or more."""
    place = docs.columns.index(text_column)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(place)):
                features, doc = encode_passages(data, offsets)
                scores = model.score(features, np.searchsorted(doc, np.arange(len(offsets) - 1)))
                yield batch.slice(row, len(offsets) - 1).filter(pa.array(scores >= least))

    return docs.mapInArrow(run, docs.schema)
