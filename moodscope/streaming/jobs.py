"""Structured Streaming forms of the ingest, new-posts and scoring jobs.

Posts are read as a stream of files (in arrival order) with the declared
schema and processed with ``trigger(availableNow=True)``: everything present
when the query starts, in as many micro-batches as the source limits allow,
then stop. Each query keeps a checkpoint folder, so a restarted query resumes
after its last committed batch, and every sink is idempotent per batch id:

* file sinks record committed batches in their metadata log and skip a
  replayed batch;
* ``foreachBatch`` sinks publish each batch under a commit id derived from
  the batch id and do nothing when that commit already exists.

Ranges that must stay fixed for a stream's whole life (its resume mark and
clock) are computed once when it is first started and stored beside its
checkpoint, never taken from the data or recomputed per batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodscope.functions.metrics import count_totals, metric_columns
from moodscope.functions.timecols import window_end_col
from moodscope.operators.filters import prepare_query
from moodscope.operators.incremental import resolve_range
from moodscope.operators.windows import check_window_size, search_rows
from moodscope.operators.terms import tag_terms, term_profile, term_scores, term_totals
from moodscope.plans.watchlist import counting_rows, with_range
from moodscope.sources.layout import LAYOUT_SCHEMA, QUARANTINE_SCHEMA, layout_posts, split_incomplete
from moodscope.sources.store import (
    append_atomically,
    latest_version,
    read_append_table,
    read_latest_version,
    write_version,
)
from moodscope.sources.tables import POST_COLUMNS, POSTS_SCHEMA, TERM_RESULT_COLUMNS, TERM_RESULTS_SCHEMA

# Most files that one micro-batch adds to a day of the ingested table.
FILES_PER_DAY = 4

RANGE_SCHEMA = T.StructType().add("start_ms", T.LongType()).add("stop_ms", T.LongType()).add("stream", T.StringType())


def read_post_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Posts as a stream of Parquet files, oldest file first, declared schema."""
    reader = spark.readStream.schema(POSTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source).select(*POST_COLUMNS)


def _run_available(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def fixed_range(spark: SparkSession, folder: str, compute) -> tuple[int, int, str]:
    """The stream's range and own id, set on first start and read back on restarts.

    They are published whole or not at all, so a crash on the first start
    leaves nothing that a restart would trip over.
    """
    path = f"{folder.rstrip('/')}/first_start"
    if latest_version(spark, path) is None:
        start, stop = compute()
        write_version(spark.createDataFrame([(int(start), int(stop), uuid.uuid4().hex)], RANGE_SCHEMA).coalesce(1), path, 1)
    row = read_latest_version(spark, path, RANGE_SCHEMA).first()
    return int(row["start_ms"]), int(row["stop_ms"]), row["stream"]


# ---------------------------------------------------------------- ingest


def stream_ingest_posts(
    spark: SparkSession,
    source: str,
    table: str,
    quarantine: str,
    checkpoint_root: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Ingest a stream of post files: complete rows to a day-partitioned
    table, incomplete ones (with their NULL columns) to a quarantine.

    Two file-sink queries over the same source, each with its own
    checkpoint; the sinks' metadata logs make every batch land exactly once.
    """
    good, bad = split_incomplete(read_post_stream(spark, source, max_files_per_trigger))
    _run_available(
        layout_posts(good).repartition("day", F.pmod("post_id", F.lit(FILES_PER_DAY))).writeStream.format("parquet").partitionBy("day").option("path", table),
        f"{checkpoint_root.rstrip('/')}/table",
    )
    _run_available(
        bad.writeStream.format("parquet").option("path", quarantine),
        f"{checkpoint_root.rstrip('/')}/quarantine",
    )
    return spark.read.schema(LAYOUT_SCHEMA).parquet(table).select(*[f.name for f in LAYOUT_SCHEMA.fields])


def read_stream_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine)


# ---------------------------------------------------------------- new posts


def stream_new_posts(
    spark: SparkSession,
    source: str,
    term_results: DataFrame,
    default_start: int,
    now: int,
    output: str,
    checkpoint_root: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The posts after the stored mark up to the clock, from a stream."""
    start, stop, _ = fixed_range(spark, checkpoint_root, lambda: resolve_range(term_results, default_start, now))
    rows = read_post_stream(spark, source, max_files_per_trigger).where(
        (F.col("post_timestamp") >= F.lit(start)) & (F.col("post_timestamp") <= F.lit(stop))
    )
    _run_available(rows.writeStream.format("parquet").option("path", output), f"{checkpoint_root.rstrip('/')}/sink")
    return spark.read.schema(POSTS_SCHEMA).parquet(output).select(*POST_COLUMNS)


# ---------------------------------------------------------------- windowed search


def stream_search_windows(
    spark: SparkSession,
    source: str,
    query: str | None,
    language: str,
    start: int,
    stop: int,
    size: int,
    output: str,
    checkpoint_root: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per-window sentiment of one search over a stream of posts.

    The window totals are the streaming state (one row per window, bounded
    by the range over the window size, so no watermark is needed and a row
    arriving weeks late still updates its window). Each batch publishes the
    complete state as the version named by its batch id; a replayed batch
    finds its version published and adds nothing.
    """
    size = check_window_size(size)
    cleaned, _ = prepare_query(spark, query)
    posts = read_post_stream(spark, source, max_files_per_trigger)
    rows = search_rows(posts, query, language, start, stop, cleaned)
    totals = (
        rows.select(window_end_col("post_timestamp", int(start), size).alias("window_end"), "sentiment")
        .groupBy("window_end")
        .agg(*count_totals())
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, output, int(batch_id))

    _run_available(
        totals.writeStream.outputMode("complete").foreachBatch(publish), f"{checkpoint_root.rstrip('/')}/state"
    )
    schema = T.StructType(
        [
            T.StructField("window_end", T.LongType()),
            T.StructField("sentiment_sum", T.LongType()),
            T.StructField("matches", T.LongType()),
            T.StructField("pos_matches", T.LongType()),
            T.StructField("neg_matches", T.LongType()),
        ]
    )
    return read_latest_version(spark, output, schema).select("window_end", *metric_columns())


# ---------------------------------------------------------------- watch-list scoring


def track_batch(
    batch: DataFrame,
    batch_id: int,
    terms: DataFrame,
    language: str,
    start: int,
    stop: int,
    results_table: str,
    tag: str,
    lengths: list[int] | None = None,
    term_count: int | None = None,
) -> str | None:
    """Score one micro-batch and append its rows under a batch-derived commit id."""
    rows = counting_rows(batch, language, start, stop)
    tagged = tag_terms(rows, terms, keep=["sentiment"], lengths=lengths, term_count=term_count)
    rows = term_scores(term_totals(tagged))
    commit = f"{stop:015d}-{tag}-{int(batch_id):010d}"
    return append_atomically(with_range(rows, start, stop).select(*TERM_RESULT_COLUMNS), results_table, commit_id=commit)


def stream_track_terms(
    spark: SparkSession,
    source: str,
    terms: DataFrame,
    results_table: str,
    language: str,
    default_start: int,
    now: int,
    checkpoint_root: str,
    tag: str = "stream",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Watch-list scoring over a stream; each batch appends its own rows.

    The range is the mark of the results table when the stream first starts,
    up to the clock, kept for the stream's life. Returns the stream's rows
    summed per term, which equal one batch run over the same range.
    """
    start, stop, stream = fixed_range(
        spark,
        checkpoint_root,
        lambda: resolve_range(read_append_table(spark, results_table, TERM_RESULTS_SCHEMA), default_start, now),
    )
    if start > stop:
        return spark.createDataFrame([], TERM_RESULTS_SCHEMA)
    tag = f"{tag}-{stream}"  # other streams may append to the same table
    terms = terms.checkpoint(eager=True)
    term_count, lengths = term_profile(terms)

    def score(batch: DataFrame, batch_id: int) -> None:
        track_batch(batch, batch_id, terms, language, start, stop, results_table, tag, lengths, term_count)

    posts = read_post_stream(spark, source, max_files_per_trigger)
    _run_available(posts.writeStream.foreachBatch(score), f"{checkpoint_root.rstrip('/')}/batches")
    return stream_term_totals(spark, results_table, tag)


def stream_term_totals(spark: SparkSession, results_table: str, tag: str = "stream") -> DataFrame:
    """The rows a stream appended, summed per term (sentiment from each result)."""
    rows = read_append_table(spark, results_table, TERM_RESULTS_SCHEMA, with_commit=True).where(
        F.col("commit").contains(f"-{tag}-")
    )
    sentiment = (F.lit(2.0) * F.col("result") - F.lit(1.0)) * F.col("total_relevance")
    agg = rows.groupBy("term", "start_timestamp", "stop_timestamp").agg(
        F.sum("processed_posts").cast("long").alias("processed_posts"),
        F.sum("total_relevance").cast("double").alias("total_relevance"),
        F.sum(sentiment).alias("_s"),
    )
    return agg.select(
        "term",
        "start_timestamp",
        "stop_timestamp",
        "processed_posts",
        "total_relevance",
        ((F.col("_s") / F.col("total_relevance") + F.lit(1.0)) / F.lit(2.0)).alias("result"),
    )
