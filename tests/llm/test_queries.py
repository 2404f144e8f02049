"""The registered queries and the pipeline's stages on a small folder of tables, against plain versions of each column."""

from __future__ import annotations

import math
import os
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from paylens.llm import queries
from tests.llm.test_text_dedup import WORD, made_up_docs, plain_bytes, plain_words

GOOD = "The committee reviewed the yearly report and agreed on a plan for the coming months. "
BAD = "click here buy now!!! $$$ free free win 1000 "


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with odd rows, extra columns and made-up prose of two kinds, which ``labels`` tells apart."""
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(doc, text, "en", "made up", len(text or "")) for doc, text, *_ in made_up_docs(5)]
    prose = [(2000 + i, (GOOD if i % 2 else BAD) * (2 + i % 9) + f"number {i} of {i * i}", "en", "made up", i) for i in range(160)]
    docs = spark.createDataFrame(rows + prose, "doc_id long, text string, lang string, source string, n_chars int")
    docs.repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(doc, i % 2, 0) for i, (doc, *_) in enumerate(prose)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def texts(spark, folder) -> dict[int, str]:
    return {doc: text or "" for doc, text in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}


def by_doc(df) -> dict:
    rows = df.collect()
    found = {r["doc_id"]: r.asDict() for r in rows}
    assert len(found) == len(rows)
    return found


def crc(doc: int) -> int:
    return zlib.crc32(str(doc).encode())


def test_token_queries(spark, folder, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {doc: library.encode(text, add_special_tokens=False).ids for doc, text in texts.items()}
    encoded, counted = by_doc(queries.encoded_and_decoded(spark, folder)), by_doc(queries.document_token_counts(spark, folder))
    assert encoded.keys() == counted.keys() == texts.keys()
    for doc, text in texts.items():
        digests = sha256(" ".join(map(str, ids[doc])).encode()).hexdigest(), sha256(text.encode()).hexdigest()
        assert tuple(encoded[doc].values()) == (doc, len(ids[doc]), *digests)
        assert tuple(counted[doc].values()) == (doc, len(text.encode()), len(ids[doc]), len(ids[doc]) > 1024)
    for piece in queries.packed_documents(spark, folder).collect():
        own = np.array(ids[piece["doc_id"]] + [0], "<u4")
        assert piece["doc_tokens"] == len(own)
        assert piece["ids_crc32"] == zlib.crc32(own[piece["start"] : piece["start"] + piece["length"]].tobytes())


def test_repeats_queries(spark, folder, texts):
    docs = list(texts.items())
    kept, words = plain_bytes(docs), plain_words(docs)
    bytes_removed, words_removed = by_doc(queries.repeated_bytes_removed(spark, folder)), by_doc(queries.repeated_passages_removed(spark, folder))
    assert bytes_removed.keys() == words_removed.keys() == texts.keys()
    for doc, text in texts.items():
        row, size = bytes_removed[doc], len(text.encode())
        assert (row["n_bytes"], row["n_removed"], row["kept_sha256"]) == (size, size - len(kept[doc]), sha256(kept[doc]).hexdigest())
        assert (row["n_spans"] > 0) == (row["n_removed"] > 0)
        row, n = words_removed[doc], len(WORD.findall(text.encode()))
        assert (row["n_words"], row["kept_sha256"]) == (n, sha256(words[doc]).hexdigest())
        assert row["n_removed"] == n - len(WORD.findall(words[doc]))


def test_quality_query(spark, folder, texts):
    found = by_doc(queries.document_quality(spark, folder))
    assert found.keys() == texts.keys()
    for doc, row in found.items():
        assert row["held_out"] == (crc(doc) % 4 == 2) and 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
    unseen = [(doc % 2, row["score"] > 0.5) for doc, row in found.items() if doc >= 2000 and row["held_out"]]
    assert np.mean([good == guess for good, guess in unseen]) > 0.9


def test_counts_and_base_of_the_language_model(spark, folder, texts):
    """Counts words in plain Python; every unknown word is charged as one that was never seen."""
    lower = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
    tokens = {doc: [*WORD.findall(text.encode().translate(lower)), None] for doc, text in texts.items()}
    counts = Counter(token for doc, own in tokens.items() if crc(doc) % 7 != 2 for token in own)
    n, distinct = sum(counts.values()), len(counts)
    found = by_doc(queries.document_log_probabilities(spark, folder))
    assert found.keys() == texts.keys()
    for doc, own in tokens.items():
        row = found[doc]
        assert (row["held_out"], row["n_tokens"], row["n_known"], row["train_tokens"]) == (crc(doc) % 7 == 2, len(own), sum(counts[t] > 0 for t in own), n)
        assert row["base_score"] == pytest.approx(sum(math.log10((counts[t] + 1) / (n + distinct + 1)) for t in own), rel=1e-9)
        assert row["score"] < 0


def test_stages_keep_columns_and_take_odd_rows(spark, folder, texts):
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("kept", F.lit("extra"))
    good = corpus_pipeline.keep_good_documents(spark, docs, folder)
    kept = {r["doc_id"] for r in good.collect()}
    prose = {doc for doc in texts if doc >= 2000}
    assert good.columns == docs.columns and len({d for d in prose if d % 2} - kept) < 8 and len({d for d in prose if d % 2 == 0} & kept) < 8
    single = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, folder)
    assert single.columns == docs.columns and {r["doc_id"] for r in single.collect()} < texts.keys()
    copies = docs.where("doc_id < 2000").withColumn("doc_id", F.col("doc_id") + 5000)
    rows = corpus_pipeline.keep_one_of_near_duplicates(spark, docs.unionByName(copies), folder).collect()
    assert not {r["doc_id"] - 5000 for r in rows if r["doc_id"] >= 5000 and len(texts[r["doc_id"] - 5000].split()) >= 5}
    cut = corpus_pipeline.remove_repeated_passages(spark, docs, folder)
    assert cut.columns == docs.columns
    for row in cut.collect():
        assert row["n_chars"] == len(row["text"]) <= len(texts[row["doc_id"]]) and row["kept"] == "extra"
    packed = corpus_pipeline.pack(spark, docs, folder).groupBy("doc_id").agg(F.sum("length") - F.first("doc_tokens")).collect()
    assert {tuple(r) for r in packed} == {(doc, 0) for doc in texts}


def test_stages_take_empty_tables(spark, folder):
    none = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0
