"""From raw documents to training tokens.

Each stage takes the documents that the one before kept and returns them with the same
columns; the last one returns tokens. Stages are written as tables in the session's
checkpoint folder, so a lost executor repeats a part of one stage only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.bpe import bpe_decode, bpe_encode, read_ranks
from cartlens.llm.decontamination import without_leaks
from cartlens.llm.near_duplicates import near_duplicates
from cartlens.llm.quality import good_documents, train_quality
from cartlens.llm.queries import RANKS
from cartlens.llm.secrets import labelled_findings, mask_secrets, train_forest
from cartlens.llm.staging import staged

BATCH_BYTES = 2 << 20


def _small_batches(spark: SparkSession) -> None:
    """Texts go to Python tasks a few megabytes at a time: long ones would otherwise fill
    buffers of 64 MB on both sides. The setting stays, as stages are computed later."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model doesn't reject."""
    _small_batches(spark)
    return good_documents(docs, train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: five-word shingles, similarity 0.8."""
    _small_batches(spark)
    copies = near_duplicates(docs, size=5, percent=80).where("NOT kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    _small_batches(spark)
    return without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials masked."""
    masked = mask_secrets(docs, train_forest(labelled_findings(spark)), "source")
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``(doc_id, ids, text)``: byte-level BPE ids, and the text that they decode to. The ids
    are stored in between, so that an executor never holds Python workers for both steps."""
    _small_batches(spark)
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    encoded = staged(bpe_encode(docs, ranks), "token_ids")
    return bpe_decode(encoded, ranks).select("doc_id", "ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_first_copies),
    ("decontamination", keep_clean),
    ("secrets", hide_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
