"""Tokens against their libraries, packing as a round trip, vectors against all pairs, models on held-out text."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from paylens.llm import attention_lm
from paylens.llm.attention_lm import classify_subwords, fit_attention_model, score_texts
from paylens.llm.bpe import PATTERN, decode_ids, encode_texts, slice_encoder
from paylens.llm.embedding_dedup import near_duplicate_vectors
from paylens.llm.neighbours import distinct_vectors, nearest_neighbours
from paylens.llm.packing import pack_sequences
from paylens.llm.quality import fit_quality, keep_quality, score_quality
from paylens.llm.text import word_hashes, words
from paylens.llm.token_counts import count_tokens

PARTS = ["'s", "'re", "'ll", "'", "a", "The", "don't", " ", "  ", "\n", " \n", "\t", "é", "　", "\x85", "12", "!", "?!", "中文", " of", "<|endoftext|>", "😀"]


@pytest.fixture(scope="module")
def texts() -> list:
    """Made-up texts with odd white space, quotes and strings of special tokens."""
    rng = random.Random(1)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 40))) for _ in range(1500)] + [None, "", "word " * 30_000]


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_encoding_matches_the_library_and_decodes_back(spark, texts):
    import tiktoken

    ranks = path("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=slice_encoder(ranks).ranks, special_tokens={})
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumnRenamed("doc_id", "ids")
    for row in decode_ids(encode_texts(docs.withColumnRenamed("ids", "doc_id"), ranks), ranks).collect():
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == library.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()


def test_pairs_merge_as_in_the_library():
    """Short words of made-up letters, which merge together, and long ones, which merge one by one."""
    encoder, rng = slice_encoder(path("byte_bpe_50k.tiktoken")), random.Random(9)
    words = ["".join(rng.choice("etaoinshrdlué中AB") for _ in range(rng.randint(1, 120))) for _ in range(3000)] + ["a" * 5000, "é" * 300, "x"]
    assert [ids.tolist() for ids in encoder.pairs([word.encode() for word in words])] == [encoder.merge(word) for word in words]
    assert encoder.pairs([]) == []


def test_counts_and_packed_ids_match_the_library(spark, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(path("byte_bpe_50k.json"))
    want = {i: library.encode(text or "", add_special_tokens=False).ids for i, text in enumerate(texts)}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    assert {r["doc_id"]: r["n_tokens"] for r in count_tokens(docs, path("byte_bpe_50k.json")).collect()} == {i: len(ids) for i, ids in want.items()}
    pieces = sorted(pack_sequences(docs, path("byte_bpe_50k.json"), length=256).collect(), key=lambda r: (r["sequence_id"], r["offset"]))
    found, place = {}, 0
    for piece in pieces:
        assert piece["sequence_id"] * 256 + piece["offset"] == place and piece["offset"] + piece["length"] <= 256
        assert piece["start"] == len(found.setdefault(piece["doc_id"], []))
        found[piece["doc_id"]] += np.frombuffer(piece["ids"], "<u4").tolist()
        place += piece["length"]
    assert found == {i: ids + [0] for i, ids in want.items()}


def test_token_operators_take_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert encode_texts(docs, path("byte_bpe_50k.tiktoken")).count() == 0
    assert count_tokens(docs, path("byte_bpe_50k.json")).count() == 0
    assert pack_sequences(docs, path("byte_bpe_50k.json")).count() == 0


@pytest.fixture(scope="module")
def vectors() -> list[tuple]:
    rng = np.random.default_rng(4)
    rows = rng.normal(size=(400, 16))
    rows[100:160] = rows[0] + rng.normal(scale=0.05, size=(60, 16))
    rows[200:230] = rows[1]
    listed = [(i, x.tolist(), int(i) % 2 if i >= 250 else 0) for i, x in enumerate(rows)]
    return listed + [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, [None] * 16, 0), (904, rows[1].tolist(), None)]


@pytest.mark.parametrize("n", [1, 5, 15, 21, 30])
def test_small_tables_give_every_neighbour_due(spark, n):
    rows = [(i, np.random.default_rng(i).normal(size=8).tolist()) for i in range(n)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, table, 20).groupBy("query_id").count().collect()
    assert dict(found) == {i: min(20, n - 1) for i in range(n) if n > 1}


def test_neighbours_are_nearly_those_of_all_pairs(spark, vectors):
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int")
    good = {i: np.array(x) for i, x, _ in vectors if i < 900 or i == 904}
    found: dict = {}
    for r in sorted(nearest_neighbours(table, table.where("vec_id % 20 = 0"), 10).collect()):
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    hits = 0
    for query, rows in found.items():
        assert len(rows) == 10 and rows == sorted(rows, key=lambda x: (-x[1], x[0]))
        exact = sorted((-(good[query] @ x), i) for i, x in good.items() if i != query)[:10]
        hits += len({i for _, i in exact} & {i for i, _ in rows})
    assert hits >= 0.9 * 10 * len(found) and len(found) == 20
    assert nearest_neighbours(table.limit(0), table, 3).count() == 0


def test_copies_of_a_vector_are_indexed_once(spark):
    rng = np.random.default_rng(5)
    rows = rng.normal(size=(300, 8))
    rows[100:] = 3 * rows[0]
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(rows)], "id long, vector array<double>")
    found = {tuple(r["vector"]): r["ids"] for r in distinct_vectors(table, 6).collect()}
    assert len(found) == 101 and found[tuple(rows[100])] == list(range(100, 106))
    near = nearest_neighbours(table, table.where("id IN (0, 102, 299)"), 5, "id", "vector").orderBy("query_id", "rank").collect()
    assert [r["id"] for r in near] == [100, 101, 102, 103, 104, 100, 101, 103, 104, 105, 100, 101, 102, 103, 104]


def test_vector_links_match_all_pairs(spark, vectors):
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int")
    unit = {i: np.array(x) / np.linalg.norm(x) for i, x, _ in vectors if i < 900}
    label = {i: group for i, _, group in vectors}
    links = {i: [j for j in unit if j != i and label[i] == label[j] and unit[i] @ unit[j] >= 0.98] for i in unit}
    group = {i: i for i, *_ in vectors}
    for _ in range(20):
        group |= {i: min([group[i], *(group[j] for j in links[i])]) for i in unit}
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_duplicate_vectors(table).collect()}
    assert got == {i: (len(links.get(i, [])), group[i]) for i in group}
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_quality_is_learned_from_document_labels(spark):
    rng = random.Random(6)
    plain = lambda: " ".join("".join(rng.choice("abcdefg") for _ in range(rng.randint(2, 8))) for _ in range(rng.randint(20, 300)))
    docs = [(i, plain() if i % 3 else plain().upper().replace(" ", "!! "), "x") for i in range(600)] + [(600, None, "x"), (601, "", "x")]
    table = spark.createDataFrame(docs, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(301, None), (None, 1)], "doc_id long, quality int")
    model = fit_quality(table, labels)
    scores = {r["doc_id"]: r["score"] for r in score_quality(table, model).collect()}
    assert np.mean([(scores[i] > 0.5) == (i % 3 > 0) for i in range(300, 600)]) > 0.97
    assert len(scores) == 602 and all(0 <= x <= 1 for x in scores.values())
    kept = keep_quality(table, model, 0.5)
    assert kept.columns == table.columns and kept.where("doc_id % 3 = 0 AND doc_id < 600").count() < 10
    assert score_quality(table, fit_quality(table, labels.limit(0))).where("score = 0.5").count() == 602


def test_model_counts_every_training_document(spark):
    rng = random.Random(7)
    texts = [" ".join(rng.choice(["stone", "river", "lantern", "qu", "zebra"]) for _ in range(rng.randint(1, 90))) for _ in range(50)]
    ranks = path("byte_bpe_50k.tiktoken")
    encoder = slice_encoder(ranks)
    opens = np.zeros(max(encoder.ranks.values()) + 1, np.int64)
    opens[[rank for token, rank in encoder.ranks.items() if token[:1] == b" "]] = 1
    counts = np.bincount([i for text in texts for word in text.split() for i in encoder.merge(" " + word)], minlength=len(opens))
    classes, shares = classify_subwords(counts, opens)
    model = fit_attention_model(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ranks)
    assert (model.classes == classes).all() and np.allclose(model.shares, shares)


def test_words_encoded_together_have_the_ids_that_each_has_alone():
    """Made-up words, some with white space beyond ASCII, which could join the white space around them."""
    rng, ranks = random.Random(10), path("byte_bpe_50k.tiktoken")
    listed = ["".join(rng.choice(["'s", "a", "The", "\x85", "\xa0", "\u2009", "\u3000", "12", "?!", "中文", "“", "😀"]) for _ in range(rng.randint(1, 6))) for _ in range(2000)]
    for listed in (listed, ["\u3000"], []):
        data = np.frombuffer(" ".join(listed).encode(), np.uint8)
        start, end, _ = words(data, np.array([0, len(data)]))
        ids, size, kind = attention_lm.encode_words(ranks, data, start, end, word_hashes(data, start, end))
        each = np.split(ids, np.cumsum(size))
        assert [each[i].tolist() for i in kind] == [slice_encoder(ranks).merge(" " + word) for word in listed]


def test_rounds_train_on_every_window_once(monkeypatch):
    stream, ends = np.arange(5000) % 200, np.array([7, 900, 901, 5000])
    seen = []
    monkeypatch.setattr(attention_lm, "gradient", lambda w, context, label: seen.append(label[label >= 0]) or {})
    for part in range(attention_lm.ROUNDS):
        attention_lm.train({}, [(stream, ends)], part)
    assert np.sort(np.concatenate(seen)).tolist() == np.sort(stream).tolist()


def small_model(rng: np.random.Generator) -> dict[str, np.ndarray]:
    m = attention_lm
    shapes = {"query": (m.CLASSES + 1, m.WIDTH), "key": (m.CLASSES + 1, m.WIDTH), "value": (m.CLASSES + 1, m.WIDTH), "place": (m.SCORED, m.WINDOW), "out": (m.WIDTH, m.GROUPS), "inner": (m.GROUPS, m.WIDTH, m.MEMBERS)}
    return {name: rng.normal(0, 0.3, shape) for name, shape in shapes.items()} | m.pair_logits(rng.integers(0, 9, (m.CLASSES + 1, m.CLASSES)))


def test_probabilities_and_gradients_of_the_model():
    """All classes together are certain at any place, and gradients are what small steps change."""
    rng = np.random.default_rng(4)
    weights, ends = small_model(rng), np.array([1, 90, 120])
    stream = rng.integers(0, attention_lm.CLASSES, 120)
    opens = np.arange(attention_lm.GROUPS) < 5
    logs = lambda stream, w=weights: attention_lm.log_masses(w, opens, stream, ends).astype(float)
    for place in (0, 40, 119):
        chance = [np.exp(logs(np.where(np.arange(120) == place, c, stream))[place]) for c in range(attention_lm.CLASSES)]
        assert np.isclose(sum(c[0] for c in chance), 1, atol=1e-4)
        assert np.isclose(sum(c[0] for c in chance[: 5 * attention_lm.MEMBERS]), chance[0][1], atol=1e-4)
    context, target = attention_lm.windows_of(stream, ends)
    found = attention_lm.gradient(weights, context, np.where(target >= 0, stream[target], -1))
    for name, of in found.items():
        steepest = np.unravel_index(np.abs(of).argmax(), of.shape)
        up, down = ({**weights, name: weights[name] + sign * 0.01 * (np.arange(of.size) == np.ravel_multi_index(steepest, of.shape)).reshape(of.shape)} for sign in (1, -1))
        assert np.isclose(of[steepest], (logs(stream, down)[:, 0] - logs(stream, up)[:, 0]).mean() / 0.02, rtol=0.02), name


def test_model_prefers_text_like_its_training(spark):
    rng = random.Random(8)
    syllables = ["ba", "ko", "ti", "ren", "lu"]
    known = lambda: " ".join("".join(rng.choice(syllables) for _ in range(rng.randint(1, 4))) for _ in range(60))
    other = lambda: " ".join("".join(rng.choice("qxzjvkw") for _ in range(rng.randint(2, 9))) for _ in range(60))
    docs = [(i, known(), True) for i in range(300)] + [(300 + i, known(), False) for i in range(20)] + [(400 + i, other(), False) for i in range(20)] + [(500, None, None)]
    table = spark.createDataFrame(docs, "doc_id long, text string, training boolean")
    rows = {r["doc_id"]: r for r in score_texts(table, "training", path("byte_bpe_50k.tiktoken")).collect()}
    assert len(rows) == len(docs) and rows[500]["n_tokens"] == 1
    like, unlike = (np.mean([rows[i]["score"] for i in range(a, a + 20)]) for a in (300, 400))
    assert like > unlike + 60
    assert like > np.mean([rows[i]["base_score"] for i in range(300, 320)])
    assert score_texts(table.limit(0), "training", path("byte_bpe_50k.tiktoken")).count() == 0
