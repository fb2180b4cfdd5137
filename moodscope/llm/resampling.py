"""Draws documents that resemble a target text collection.

Documents and target are compared by how often their runs of one to three words
fall into each of a fixed number of hash buckets. A bucket that is more common in the
target gains, and a document weighs the sum over its features. With Gumbel noise
added to the weights, the highest scores are a random draw without replacement in
which likelier documents are drawn more often. The noise comes from the id, so the
same documents are drawn each time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodscope.llm.batches import read_documents, small_batches
from moodscope.llm.radix_sort import with_rank
from moodscope.session import checkpoint_dir

BUCKETS = 10_000
MAX_WORDS = 3
SEED = 42
# Score steps among which the lowest drawn score is looked up before sorting.
_STEPS = 4096

# Letters, digits and all of non-ASCII text make words; A-Z count as a-z.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def feature_buckets(text: str | None, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of every run of one to three words, repeats included."""
    words = (text or "").encode().translate(_WORDS).split()
    spaced = [b" " + w for w in words]
    hashes = found = list(map(crc32, words))
    for size in range(1, MAX_WORDS):
        found = list(map(crc32, spaced[size:], found))  # goes on from the hash of the words before
        hashes = hashes + found
    return len(words), np.array(hashes, np.int64) % buckets


def bucket_counts(documents: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(feature_buckets(text.as_py(), buckets)[1], minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], names=["bucket", "n"])

    summed = documents.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, np.int64)
    for row in summed.collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to its share in the documents, one added to each count."""
    pool, wanted = float(documents.sum() + len(documents)), float(target.sum() + len(target))
    ratio = ((t + 1.0) * pool / ((s + 1.0) * wanted) for s, t in zip(documents.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(r)) for r in ratio], np.int64)


def weigh(text: Column, gains: np.ndarray) -> Column:
    """(n_words, n_features, weight) of each text."""

    @F.arrow_udf(T.StructType().add("n_words", T.LongType()).add("n_features", T.LongType()).add("weight", T.LongType()))
    def weights(texts: pa.Array) -> pa.Array:
        rows = np.zeros((len(texts), 3), np.int64)
        for k, one in enumerate(texts):
            words, found = feature_buckets(one.as_py(), len(gains))
            rows[k] = words, len(found), gains[found].sum()
        return pa.StructArray.from_arrays([pa.array(c) for c in rows.T.copy()], names=["n_words", "n_features", "weight"])

    return weights(text)


def noise(doc_id: Column, seed: int = SEED) -> Column:
    """Gumbel noise in thousandths, always the same for one id; a missing id counts as an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def _drawable(scored: DataFrame, share_percent: int) -> tuple[int, int]:
    """How many documents to draw, and a score that all of them reach, found from a coarse count of scores."""
    total, low, high = scored.where("_eligible").agg(F.count("*"), F.min("score"), F.max("score")).first()
    wanted = share_percent * total // 100
    if not wanted:
        return 0, 0
    width = (high - low) // _STEPS + 1
    step = F.floor((F.col("score") - low) / width)
    left = wanted
    for row in sorted(scored.where("_eligible").groupBy(step.alias("step")).count().collect(), reverse=True):
        left -= row["count"]
        if left <= 0:
            return wanted, low + row.step * width
    return wanted, low


def resample(documents: DataFrame, target: DataFrame, share_percent: int = 5, least_words: int = 20, seed: int = SEED) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every row of ``documents``.

    ``share_percent`` of the rows with at least ``least_words`` words are drawn:
    those with the highest scores, ties to the smaller doc_id. They are ranked from
    1 on; the others have no rank. Null and empty texts have no features and weigh
    nothing. Repeated rows are drawn each for itself. An empty target, or one
    without words, weighs all buckets as if each occurred once in it.
    """
    spark = documents.sparkSession
    checkpoint_dir(spark)
    gains = bucket_gains(bucket_counts(documents), bucket_counts(target))
    weighed = documents.select("doc_id", weigh(F.col("text"), gains).alias("_w"))
    scored = weighed.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        "_w.n_features",
        "_w.weight",
        (F.col("_w.weight") + noise(F.col("doc_id"), seed)).alias("score"),
        (F.col("_w.n_words") >= least_words).alias("_eligible"),
    ).checkpoint()
    wanted, least = _drawable(scored, share_percent)
    columns = ["doc_id", "n_features", "weight", "score"]
    may_be_drawn = F.col("_eligible") & (F.col("score") >= least) & F.lit(wanted > 0)
    others = scored.where(~may_be_drawn).select(*columns, F.lit(None).cast("bigint").alias("rank"))
    ranked = with_rank(scored.where(may_be_drawn).select(*columns), [-F.col("score"), F.col("doc_id")])
    return ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank"))).unionByName(others)


def resample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draws a twentieth of the documents table, those that most resemble the benchmark's texts."""
    small_batches(spark)
    return resample(read_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
