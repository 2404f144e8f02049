"""The corpus operators applied to the tables of a folder, with results reduced to digests."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .attention_lm import score_texts
from .bpe import decode_ids, encode_texts
from .embedding_dedup import near_duplicate_vectors
from .fill_in_middle import fill_in_middle, restored_text
from .fm_dedup import remove_repeated_words
from .minhash_dedup import near_duplicates
from .neighbours import nearest_neighbours
from .packing import pack_sequences
from .quality import fit_quality, score_quality
from .suffix_dedup import remove_repeated_bytes
from .token_alignment import align_tokens, count_links
from .token_counts import count_tokens
from .url_filter import UrlRule, judge_urls


def vocabulary(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings, by inner product, of every embedding whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 20)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Per embedding: others of its label at a cosine of 0.98 or more, and the smallest one that links lead to."""
    return near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def encoded_and_decoded(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: number of tokens, and digests of its token ids and of the bytes decoded from them."""
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    found = decode_ids(encode_texts(spark.read.parquet(f"{folder}/documents.parquet"), ranks), ranks)
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: bytes, tokens, and whether it exceeds a context of 1,024 tokens."""
    found = count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary("byte_bpe_50k.json"))
    return found.withColumn("over_limit", F.col("n_tokens") > 1024)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per piece of a document in a 1,024-token training sequence: its place and a checksum of its ids."""
    found = pack_sequences(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary("byte_bpe_50k.json"))
    return found.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: distinct 4-word shingles, and the smallest document that links of 80 % similarity lead to."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), size=4)


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words removed as part of 13 that an earlier document has, and a digest of the rest."""
    found = remove_repeated_words(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def repeated_bytes_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: bytes, bytes removed as repeats of 100 bytes or more, and a digest of the rest."""
    found = remove_repeated_bytes(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: a quality score learned from three quarters of the labels, and whether it passes 0.7."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out))
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: log10 probability under the attention model, beside that of smoothed word counts.

    Both learn from six sevenths of the documents.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", (~held_out).alias("training"))
    scores = score_texts(docs, "training", vocabulary("byte_bpe_50k.tiktoken"))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its fill-in-the-middle form and cuts, with digests of the new text and of the text restored from it."""
    found = fill_in_middle(spark.read.parquet(f"{folder}/documents.parquet"))
    restored = restored_text(F.col("output"), F.col("form"))
    digests = [F.sha2(text.cast("binary"), 256).alias(f"{name}_sha256") for name, text in (("output", F.col("output")), ("restored", restored))]
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


# Hosts and paths whose pages the corpus takes or leaves.
URL_RULES = [
    UrlRule("org", "/", "allow"),
    UrlRule("example.org", "/es/", "block"),
    UrlRule("example.org", "/en/1", "block"),
    UrlRule("com", "/fr/", "allow"),
    UrlRule("com", "/de/", "block"),
]


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Per web page: host, path, the rule that fits, and whether the page is allowed or blocked."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), URL_RULES)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: tokens of two tokenizers, the groups and links between them, and how common the links are."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = align_tokens(docs, vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    found = count_links(found.withColumn("groups", digest).withColumnRenamed("groups", "groups_sha256"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
