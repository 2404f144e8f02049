"""Turning a raw document table into packed training sequences.

Stages run in order.  Each takes the documents that the one before it kept,
and its result is stored before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.minhash_dedup import near_duplicates
from paylens.llm.packing import pack_sequences
from paylens.llm.quality import fit_quality, keep_quality
from paylens.llm.queries import vocabulary
from paylens.llm.suffix_dedup import remove_repeated_bytes
from paylens.session import new_run_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a classifier fitted to the ``labels`` table finds more likely bad than good."""
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return keep_quality(docs, model, 0.5)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id of each group of documents that share 80 % of their five-word shingles."""
    repeated = near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(repeated, "doc_id", "left_anti").select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut every passage of 100 bytes or more that an earlier document, or an earlier place, already has."""
    others = [name for name in docs.columns if name not in ("doc_id", "text")]
    found = remove_repeated_bytes(docs, whole_characters=True, keep=others)
    text = F.col("kept").cast("string")
    found = found.select("doc_id", text.alias("text"), *(F.col(f"others.`{name}`").alias(name) for name in others))
    if "n_chars" in others:
        found = found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return found.select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents' tokens end to end in sequences of 1,024."""
    return pack_sequences(docs, vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``; every result is stored in the shared folder."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
