"""Prepares a corpus for language-model training.

Toxic documents go first, then all but one document of each group of near
copies, then documents that hold benchmark passages. Personal data in the rest
is replaced by placeholders, and what is left is turned into token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope.llm.batches import read_documents, small_batches
from moodscope.llm.decontaminate import drop_contaminated
from moodscope.llm.fuzzy_dedup import near_duplicates
from moodscope.llm.labelled import training_rows
from moodscope.llm.personal_data import fit_personal_data
from moodscope.llm.tokenizing import read_tokenizer, tokenizer_path
from moodscope.llm.toxicity import fit_toxicity
from moodscope.llm.tree_bpe import encode_column
from moodscope.session import checkpoint_dir, work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps documents that a classifier fitted on the labelled ones finds less than half likely to be toxic."""
    small_batches(spark)
    model = fit_toxicity(training_rows(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"), "toxic"))
    return docs.where(model.score(F.col("text")) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies, whatever the ids: they may be missing or repeated."""
    small_batches(spark)
    checkpoint_dir(spark)
    # Written out, so that every later read sees the same numbers.
    numbered = docs.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    first = near_duplicates(numbered.select(F.col("_row").alias("doc_id"), "text")).where(F.col("doc_id") == F.col("component_id"))
    return numbered.join(first.select(F.col("doc_id").alias("_row")), "_row", "left_semi").drop("_row")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps documents without a passage of the benchmark."""
    small_batches(spark)
    return drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces personal data by placeholders; ``n_chars`` follows the new text."""
    small_batches(spark)
    redacted = docs.withColumn("text", fit_personal_data(docs).redact(F.col("text")))
    return redacted.withColumn("n_chars", F.char_length("text").cast("bigint"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document as little-endian unsigned 32-bit integers, and their number."""
    small_batches(spark)
    ids = encode_column(F.col("text"), read_tokenizer(tokenizer_path("word_bpe_49k.json")))
    encoded = docs.select("doc_id", "lang", "source", ids.alias("ids"))
    return encoded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("bigint"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("benchmark_passages", drop_benchmark_passages),
    ("personal_data", redact_personal_data),
    ("token_ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents table; each stage's result is a Parquet table in the shared work folder."""
    folder = work_dir(spark, "corpus")
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
