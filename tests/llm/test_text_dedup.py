"""Repeated passages and near-duplicates against plain versions, on texts made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from paylens.llm import fm_dedup, repeats, suffix_dedup
from paylens.llm.fm_dedup import FMIndex, remove_repeated_words
from paylens.llm.minhash_dedup import near_duplicates, shingle_sets, super_minhash
from paylens.llm.suffix_dedup import remove_repeated_bytes, sort_suffixes
from paylens.llm.text import text_blocks

SCHEMA = "doc_id long, text string, kept int, doc string, removed string"
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def made_up_docs(seed: int = 1, n: int = 60) -> list[tuple]:
    """Texts that share passages, copies with changes, periodic text, and odd rows; other columns clash with results."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdéfgh") for _ in range(rng.randint(1, 9)))
    shared = [" ".join(word() for _ in range(40)) for _ in range(4)]
    texts = [" \n".join([" ".join(word() for _ in range(rng.randint(0, 60))), rng.choice(shared), word()]) for _ in range(n)]
    texts += [texts[0], texts[1].replace("a", "A", 1), texts[2] + " " + word(), texts[3][:-20], "ab " * 150, "x" * 400, "x" * 230]
    texts += [None, "", " \t\n", "one", "one two", "ONE two", shared[0] * 3]
    return [(i * 7 % 1009, text, 1, "x", "y") for i, text in enumerate(texts)]


def plain_bytes(docs: list[tuple], length: int = 100) -> dict[int, bytes]:
    seen, out = set(), {}
    for doc, text, *_ in sorted(docs, key=lambda row: row[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(data[i : i + length])
        out[doc] = bytes(x for x, g in zip(data, gone) if not g)
    return out


def plain_words(docs: list[tuple], window: int = 13) -> dict[int, bytes]:
    first, out = {}, {}
    for doc, text, *_ in sorted(docs, key=lambda row: row[0]):
        words = WORD.findall((text or "").encode())
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            if first.setdefault(tuple(words[i : i + window]), doc) < doc:
                gone[i : i + window] = [True] * window
        out[doc] = b" ".join(w for w, g in zip(words, gone) if not g)
    return out


def plain_groups(docs: list[tuple], size: int, percent: int) -> dict[int, int]:
    sets = {}
    for doc, text, *_ in docs:
        words = WORD.findall((text or "").encode().lower() if (text or "").isascii() else re.sub("[A-Z]", lambda m: m[0].lower(), text).encode())
        sets[doc] = {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()
    group = {doc: doc for doc in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    return group


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_bytes_match_a_plain_search(spark, seed):
    docs = made_up_docs(seed)
    got = {r["doc_id"]: r for r in remove_repeated_bytes(spark.createDataFrame(docs, SCHEMA)).collect()}
    want = plain_bytes(docs)
    assert {doc: bytes(row["kept"]) for doc, row in got.items()} == want
    assert all(row["n_bytes"] - len(want[doc]) == sum(s["end"] - s["start"] for s in row["removed"]) for doc, row in got.items())


def test_cuts_can_spare_characters_and_keep_columns(spark):
    docs = made_up_docs(3)
    found = remove_repeated_bytes(spark.createDataFrame(docs, SCHEMA), whole_characters=True, keep=["kept", "removed"]).collect()
    assert all(bytes(row["kept"]).decode() is not None and tuple(row["others"]) == (1, "y") for row in found)


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_words_match_a_plain_search(spark, seed):
    docs = made_up_docs(seed)
    got = {r["doc_id"]: r["kept"].encode() for r in remove_repeated_words(spark.createDataFrame(docs, SCHEMA)).collect()}
    assert got == plain_words(docs)


@pytest.mark.parametrize("operator, plain, module, name", [(remove_repeated_bytes, plain_bytes, suffix_dedup, "_repeated"), (remove_repeated_words, plain_words, fm_dedup, "_shared_with_earlier")])
def test_a_passage_in_many_contexts_is_spread(spark, monkeypatch, tmp_path, operator, plain, module, name):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(7))
    shared = " ".join(word() for _ in range(30))
    docs = [(i, " ".join([*(word() for _ in range(20)), shared, *(word() for _ in range(20))])) for i in range(300)]
    original = getattr(module, name)

    def counted(window):
        resolve = original(window)

        def run(tokens, begin, at, doc, start):
            (tmp_path / f"{len(at)}-{rng.random()}-{at[-1]}").touch()
            return resolve(tokens, begin, at, doc, start)

        return run

    monkeypatch.setattr(module, name, counted)
    monkeypatch.setattr(repeats, "MANY_RUNS", 50)
    got = {r["doc_id"]: r["kept"] for r in operator(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert {doc: x.encode() if isinstance(x, str) else bytes(x) for doc, x in got.items()} == plain(docs)
    sizes = [int(x.name.split("-")[0]) for x in tmp_path.iterdir()]
    assert max(sizes) < 0.25 * sum(sizes)


@pytest.mark.parametrize("seed", [1, 2])
def test_windows_filed_one_by_one_match_a_plain_search(spark, monkeypatch, seed):
    monkeypatch.setattr(repeats, "MANY_RUNS", 1)
    docs = made_up_docs(seed)
    table = spark.createDataFrame(docs, SCHEMA)
    assert {r["doc_id"]: bytes(r["kept"]) for r in remove_repeated_bytes(table).collect()} == plain_bytes(docs)
    assert {r["doc_id"]: r["kept"].encode() for r in remove_repeated_words(table).collect()} == plain_words(docs)


def test_near_duplicates_match_all_pairs(spark):
    docs = made_up_docs(4)
    got = {r["doc_id"]: r for r in near_duplicates(spark.createDataFrame(docs, SCHEMA), size=3).collect()}
    assert {doc: row["component_id"] for doc, row in got.items()} == plain_groups(docs, 3, 80)
    assert all(row["kept"] == (doc == row["component_id"]) for doc, row in got.items())


def test_a_large_family_of_copies_is_grouped_as_all_pairs_would(spark):
    rng = random.Random(9)
    base = [f"w{i}" for i in range(80)]
    docs = [(i, " ".join(w if rng.random() > 0.04 else f"n{rng.random()}" for w in base)) for i in range(120)]
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), size=2).collect()}
    assert got == plain_groups(docs, 2, 80)


def test_empty_tables_and_rows_without_id_or_twice(spark):
    empty = spark.createDataFrame([], SCHEMA)
    text = " ".join(f"word{i}" for i in range(50))
    odd = spark.createDataFrame([(None, text), (5, text), (5, text), (None, None)], "doc_id long, text string")
    for operator in (remove_repeated_bytes, remove_repeated_words, near_duplicates):
        assert operator(empty).count() == 0
        rows = operator(odd).collect()
        assert sorted(str(r["doc_id"]) for r in rows) == ["5", "5", "None", "None"]
    assert {bytes(r["kept"]) for r in remove_repeated_bytes(odd).collect()} == {text.encode(), b""}


def test_suffixes_are_sorted():
    rng = np.random.default_rng(2)
    text = np.concatenate([rng.integers(97, 99, 300), np.full(200, 97), np.tile(rng.integers(97, 99, 60), 5)]).astype(np.uint8)
    at = np.arange(len(text) - 100)
    order, new = sort_suffixes(text, at, 100)
    cuts = [text[i : i + 100].tobytes() for i in at[order]]
    assert cuts == sorted(cuts)
    assert new.tolist() == [i == 0 or cuts[i] != cuts[i - 1] for i in range(len(cuts))]


def test_backward_search_counts_matches():
    tokens = np.append(0, np.random.default_rng(3).integers(1, 6, 400))
    index = FMIndex(tokens, 4)
    for i in range(1, 390, 7):
        low, high = index.first[tokens[i + 3]], index.first[tokens[i + 3] + 1]
        for back in (2, 1, 0):
            low, high = (x[0] for x in index.extend(tokens[i + back : i + back + 1], np.array([low]), np.array([high])))
        assert high - low == sum((tokens[j : j + 4] == tokens[i : i + 4]).all() for j in range(398))


def test_signatures_estimate_similarity():
    import pyarrow as pa

    a, b = " ".join(f"a{i}" for i in range(400)), " ".join(f"a{i}" for i in range(100, 500))
    _, data, offsets = next(text_blocks(pa.array([a, b])))
    signature = super_minhash(*shingle_sets(data, offsets, 1), 2, 256)
    assert abs((signature[0] == signature[1]).mean() - 0.6) < 0.1
