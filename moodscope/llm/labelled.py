"""Rows to learn from: labelled documents, with a fixed fifth of the ids held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Classifiers are fitted on the driver, on at most this many labelled rows.
MAX_TRAINING_ROWS = 10_000


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the ids that is kept for measuring accuracy."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def training_rows(
    documents: DataFrame, labels: DataFrame, label: str, max_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """(text, label) of labelled documents that are not held out, at most ``max_rows`` of them.

    Beyond that bound the rows are a random sample, the same one each time,
    because rows are taken in the order of a hash of their id. Rows without
    text or label are left out, and of several texts under one id one is taken.
    """
    chosen = (
        labels.select("doc_id", F.col(label).cast("int").alias("_label"))
        .where(F.col("_label").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return (
        documents.select("doc_id", "text")
        .where(F.col("text").isNotNull())
        .join(F.broadcast(chosen), "doc_id")
        .groupBy("doc_id", "_label")
        .agg(F.min_by("text", F.xxhash64("text")).alias("text"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .select("text", F.col("_label").alias("label"))
    )
