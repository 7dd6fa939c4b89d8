"""Raw documents to training tokens, one stage at a time.

Each stage takes what the one before it kept, as a written table, so a lost
executor costs a part of one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewkit.llm.byte_pairs import encode_and_decode, read_vocabulary
from reviewkit.llm.decontaminate import remove_leaks
from reviewkit.llm.language import keep_known_language, train_language_model
from reviewkit.llm.ngram_join import drop_near_duplicates
from reviewkit.llm.personal_data import mask_personal_data, train_personal_data
from reviewkit.llm.staging import bound_batches, stage


def _recounted(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def keep_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text in a language: null, empty, or without a letter."""
    bound_batches(spark)
    return keep_known_language(docs, train_language_model(docs))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates (five-word shingles, 80% alike)."""
    bound_batches(spark)
    return drop_near_duplicates(docs)


def cut_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of the benchmark out of the texts."""
    bound_batches(spark)
    return _recounted(remove_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    bound_batches(spark)
    return _recounted(mask_personal_data(docs, train_personal_data(docs)))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts, and decode them again to show that nothing is lost.

    Returns doc_id, n_tokens, ids (little-endian unsigned 32-bit integers) and
    text_sha256, the digest of the decoded bytes.
    """
    bound_batches(spark)
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    decoded = encode_and_decode(docs.select("doc_id", "text"), vocabulary)
    return decoded.select("row.doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids", F.sha2("decoded", 256).alias("text_sha256"))


STAGES = [
    ("language", keep_texts),
    ("near_duplicates", keep_one_copy),
    ("decontamination", cut_benchmarks),
    ("personal_data", mask_people),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name)
    return docs
