"""Aligned tokens, fill-in-the-middle texts and judged addresses against plain versions, odd rows included."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from paylens.llm import token_alignment
from paylens.llm.byte_level import byte_level_encoding, bytes_of_characters, whole_text_ids
from paylens.llm.fill_in_middle import LEAST, ChunkSummaries, Marks, chunk_edges, fill_in_middle, restored_text
from paylens.llm.token_alignment import align_tokens, count_links
from paylens.llm.url_filter import UrlRule, judge_urls, path_templates

PARTS = ["'s", "don't", "The", "unhappiness", " ", "  ", "\n", " \n", "\t", "é", "▁", "\u3000", "\x1c", "12", "<0x41>", "?!", "中文", " of", " of", "<|endoftext|>", "<s>", "😀", "<P", ">", "<M>", "\x00"]


@pytest.fixture(scope="module")
def texts() -> list:
    """Made-up texts with odd white space, parts of marks and strings of special tokens; many hold one frequent word."""
    rng = random.Random(3)
    made = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 30))) for _ in range(1200)]
    shared = " ".join(rng.choice(["pay", "größe", "naïve", "report", "😀😀"]) for _ in range(900))
    return made + [None, "", " ", "a", "the " * 5000, shared, "intro " + shared, shared + " end", "x" * 9000, "<P>" + shared]


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain_alignment(texts: list) -> list[tuple]:
    """Walk both tokenizers' tokens side by side, one text after the other."""
    import sentencepiece
    from tokenizers import Tokenizer

    a_library = Tokenizer.from_file(path("byte_bpe_50k.json"))
    a_library.encode_special_tokens = True
    b_library = sentencepiece.SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    byte_of = bytes_of_characters()

    def b_bytes(i: int) -> bytes:
        piece = b_library.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b_library.is_byte(i) else piece.replace("▁", " ").encode()

    found, counts = [], Counter()
    for text in texts:
        a = a_library.encode(" " + (text or ""), add_special_tokens=False).ids
        b = b_library.encode(text or "")
        a_of = [i for i, token in enumerate(a) for _ in a_library.id_to_token(token)]
        b_of = [i for i, token in enumerate(b) for _ in b_bytes(token)]
        same = bytes(byte_of[c] for token in a for c in a_library.id_to_token(token)) == b"".join(map(b_bytes, b))
        if not text or not same:
            found.append(None)
            continue
        links = list(dict.fromkeys(zip(a_of, b_of)))
        counts.update((a[i], b[j]) for i, j in links)
        groups, seen = [], (0, 0)
        for at in range(1, len(a_of) + 1):
            if at == len(a_of) or (a_of[at] != a_of[at - 1] and b_of[at] != b_of[at - 1]):
                upto = (a_of[at - 1] + 1, b_of[at - 1] + 1)
                groups.append("|".join(",".join(map(str, ids[i:j])) for ids, i, j in zip((a, b), seen, upto)))
                seen = upto
        found.append((len(a), len(b), groups, [(a[i], b[j]) for i, j in links]))
    highest = Counter()
    for (_, b), count in counts.items():
        highest[b] = max(highest[b], count)
    empty = (0, 0, 0, 0, "", 0, 0)
    return [
        (x[0], x[1], len(x[2]), len(x[3]), ";".join(x[2]), sum(counts[k] == highest[k[1]] for k in x[3]), sum(counts[k] for k in x[3])) if x else empty
        for x in found
    ]


@pytest.mark.parametrize("held, piece", [(4_000_000, 16_384), (300, 7)])
def test_alignment_matches_a_plain_walk(spark, texts, monkeypatch, held, piece):
    monkeypatch.setattr(token_alignment, "HELD_PAIRS", held)
    monkeypatch.setattr(token_alignment, "PIECE_PAIRS", piece)
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, links string").repartition(5)
    aligned = align_tokens(docs, path("byte_bpe_50k.json"), path("piece_bpe_32k.model")).withColumn("run", F.lit("kept"))
    rows = {r["doc_id"]: r for r in count_links(aligned).collect()}
    assert len(rows) == len(texts) and {r["run"] for r in rows.values()} == {"kept"}
    for i, want in enumerate(plain_alignment(texts)):
        assert tuple(rows[i][name] for name in ("n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum")) == want, texts[i]


def test_merging_runs_that_share_ids():
    rng = np.random.default_rng(2)
    runs, held = [], []
    for i in range(6):
        pair = np.unique(rng.integers(0, 40, 60, dtype=np.uint64) << np.uint64(32) | rng.integers(0, 3, 60, dtype=np.uint64))
        count = rng.integers(1, 9, len(pair))
        cut = int(np.searchsorted(pair, np.uint64(20) << np.uint64(32)))
        pieces = [(int(p[0] >> np.uint64(32)), token_alignment.pack(p), token_alignment.pack(c)) for p, c in ((pair[:cut], count[:cut]), (pair[cut:], count[cut:])) if len(p)]
        runs.append(token_alignment.Run(i, pieces))
        runs[-1].number = i
        held.append(dict(zip(pair.tolist(), count.tolist())))
    total = sum(map(Counter, held), Counter())
    highest = Counter()
    for pair, count in total.items():
        highest[pair >> 32] = max(highest[pair >> 32], count)
    answers = [{} for _ in runs]
    for of, pairs, known in token_alignment.merge_runs(runs):
        answers[of] |= dict(zip(token_alignment.unpack(pairs).tolist(), token_alignment.unpack(known, "<i8").tolist()))
    assert answers == [{pair: 2 * total[pair] + (total[pair] == highest[pair >> 32]) for pair in own} for own in held]


def test_the_fast_encoder_gives_the_tokenizer_files_ids(texts):
    from tokenizers import Tokenizer

    library, ids = Tokenizer.from_file(path("byte_bpe_50k.json")), whole_text_ids(path("byte_bpe_50k.json"))
    for text in [*filter(None, texts), " " * 150_000 + "x"]:
        assert ids(text).tolist() == library.encode(text, add_special_tokens=False).ids
    assert byte_level_encoding(path("word_bpe_49k.json")) is None


def plain_middle(doc_id, text: str) -> tuple:
    digest, n = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest(), len(text)
    one, two, change, order = (int(digest[8 * i : 8 * i + 8], 16) for i in range(4))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or change % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((one % (n + 1), two % (n + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_move_and_come_back(spark, texts):
    rows = [(i, text, "x") for i, text in enumerate(texts)] + [(None, "no id, twice", "x")] * 2
    found = fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string, n string").repartition(4))
    found = found.withColumn("restored", restored_text(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(rows)
    for row in found:
        text = "no id, twice" if row["doc_id"] is None else texts[row["doc_id"]] or ""
        assert tuple(row)[1:] == (*plain_middle(row["doc_id"], text), text)
    assert {row["form"] for row in found} == {"plain", "psm", "spm"}


def test_marks_are_seen_across_chunks():
    text = ("lorem ipsum " * 400).encode()
    edges = chunk_edges(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    assert np.diff(edges)[:-1].min() >= LEAST and len(edges) > 2
    cut, summaries = int(edges[1]), ChunkSummaries(Marks())
    for i in (1, 2):
        left, right = summaries([text[:cut] + b"<P>"[:i], b"<P>"[i:] + text[cut:]])
        assert not left[1] and not right[1] and left[3] & right[2]
        assert not summaries([text[:cut] + b"<P"])[0][3] & summaries([b"<P" + text])[0][2]


RULES = [UrlRule("org", "/", "allow"), UrlRule("Example.org", "/es/", "block"), UrlRule("example.org", "/en/1", "block"), UrlRule("org", "/es/", "allow")]


def test_rules_fit_hosts_subdomains_and_paths(spark):
    # Made-up addresses, in the order: address, host, path, rule, verdict.
    cases = [
        ("https://A.Example.ORG/es/1?x=/y", "a.example.org", "/es/1", "example.org/es/", "block"),
        ("https://notexample.org/es/1", "notexample.org", "/es/1", "org/es/", "allow"),
        ("http://example.org/en/163#top", "example.org", "/en/163", "example.org/en/1", "block"),
        ("http://example.org/EN/163", "example.org", "/EN/163", "org/", "allow"),
        ("http://example.org", "example.org", "", None, "allow"),
        ("http://example.org?q=http://b.org/", "example.org", "", None, "allow"),
        ("x://É.net/a\nb#c", "É.net", "/a\nb", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("http://long.net/" + "a1/" * 50_000, "long.net", "/" + "a1/" * 50_000, None, "allow"),
    ]
    rows = [(i, case[0], "x") for i, case in enumerate(cases)] + [(None, cases[0][0], "x")] * 2
    found = judge_urls(spark.createDataFrame(rows, "page_id long, url string, verdict string"), RULES).collect()
    assert len(found) == len(rows)
    for row in found:
        assert tuple(row)[1:5] == cases[row["page_id"] or 0][1:]
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), RULES).count() == 0


def test_templates_carry_labels_to_similar_paths(spark):
    rows = [("a.net", "/shop/*", 40, 0), ("a.net", "/blog/*", 60, 60), ("a.net", "/shop/sale", 0, 0), ("a.net", "/news/*", 0, 0), ("b.net", "/shop/*", 0, 0)]
    found = path_templates(spark.createDataFrame(rows, "host string, shape string, labelled long, allowed long")).collect()
    found = {(r["host"], r["shape"]): (r["template"], r["purity"]) for r in found}
    assert found["a.net", "/shop/*"][0] == "/shop/*" and found["a.net", "/shop/*"][1] < 0.05
    assert found["a.net", "/shop/sale"] == found["a.net", "/shop/*"]
    assert found["a.net", "/blog/*"][0] == "/blog/*" and found["a.net", "/blog/*"][1] > 0.95
    assert found["a.net", "/news/*"][0] == "/*/*" and found["a.net", "/news/*"][1] == pytest.approx(0.6)
    assert found["b.net", "/shop/*"][1] == pytest.approx(0.6)
