"""One function of (spark, data_dir) for each operator of this package, over the tables
``documents``, ``labels`` and ``benchmark`` in ``data_dir`` (``<name>.parquet``).

``tokenizer_dir`` is the folder of the tokeniser files; by default the environment
variable TOKENIZER_DIR names it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm import bpe, token_files
from cartlens.llm.decontamination import find_leaks
from cartlens.llm.domain_score import score_domain
from cartlens.llm.fingerprints import containment, fingerprint
from cartlens.llm.licenses import find_licenses
from cartlens.llm.near_duplicates import near_duplicates
from cartlens.llm.neighbours import with_next
from cartlens.llm.quality import held_out, score_quality, train_quality
from cartlens.llm.quality_rules import COUNTS, judge, train_rules
from cartlens.llm.repeated_passages import drop_repeated_passages
from cartlens.llm.secrets import find_secrets, labelled_findings, train_forest
from cartlens.runtime import work_dir

RANKS = "byte_bpe_50k.tiktoken"
TOKENIZER = "byte_bpe_50k.json"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _file(tokenizer_dir: str | None, name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that documents mention, with the passage nearest to a known wording."""
    return find_licenses(_table(spark, data_dir, "documents"))


def duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, and which document of each group to keep."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of each document's byte-level BPE ids and of what they decode to, to
    compare tokenised copies of a corpus without moving them."""
    ranks = bpe.read_ranks(_file(tokenizer_dir, RANKS))
    decoded = bpe.bpe_decode(bpe.bpe_encode(_table(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates for credentials in documents, each with the chance that it is one."""
    model = train_forest(labelled_findings(spark))
    return find_secrets(_table(spark, data_dir, "documents"), model, "source")


def domain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much closer each document is to those labelled as good than to all others."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    return score_domain(docs, labels.where("quality = 1"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents contain, with the number of edits."""
    return find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fingerprints hold up: each text against itself with its last third replaced by
    the beginning of the next document, and against that next document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(docs.withColumn("fingerprint", fingerprint("text")), "doc_id", ["text", "fingerprint"])
    rows = rows.withColumn("n_chars", F.char_length("text").cast("long"))
    third = F.floor(F.col("n_chars") / 3).cast("int")
    kept = F.substring(F.col("text"), F.lit(1), F.col("n_chars").cast("int") - third)
    rows = rows.withColumn("edited", F.concat(kept, F.substring(F.col("next_text"), F.lit(1), third)))
    rows = rows.withColumn("edited_fingerprint", fingerprint("edited"))
    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        containment("fingerprint", "edited_fingerprint").alias("near_edited"),
        containment("fingerprint", "next_fingerprint").alias("near_next"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages that an earlier one holds."""
    kept = drop_repeated_passages(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for each document; ``held_out`` marks those never learnt from."""
    docs = _table(spark, data_dir, "documents")
    scores = score_quality(docs, train_quality(docs, _table(spark, data_dir, "labels")))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of each document, and whether rules and boosted trees keep it."""
    docs = _table(spark, data_dir, "documents")
    verdicts = judge(docs, train_rules(docs, _table(spark, data_dir, "labels")))
    return verdicts.select("doc_id", *COUNTS, "base_failed", "kept")


def token_file_index(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, output: str | None = None
) -> DataFrame:
    """Write the corpus as token files, to ``output`` or a new folder among the session's
    checkpoints, and read back where each document lies and a checksum of its ids."""
    with open(_file(tokenizer_dir, TOKENIZER), encoding="utf-8") as definition:
        tokenizer = definition.read()
    path = output or work_dir(spark, "token_files")
    token_files.write_tokens(_table(spark, data_dir, "documents"), tokenizer, path)
    return token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
