"""Declared schemas and readers for the tables the workloads use.

Every table is read with its declared schema; nothing is inferred. Columns
are selected by name, so a file that lacks a column reads it as NULL, and
Parquet only decodes the columns a query actually needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POSTS_SCHEMA = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("nick", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("post_timestamp", T.LongType()),
        T.StructField("sentiment", T.IntegerType()),
        T.StructField("language", T.StringType()),
        T.StructField("crawled_at", T.TimestampType()),
    ]
)
POST_COLUMNS = [f.name for f in POSTS_SCHEMA.fields]

WATCH_TERMS_SCHEMA = T.StructType(
    [
        T.StructField("term_id", T.LongType()),
        T.StructField("term", T.StringType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)

SEARCH_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("job_id", T.StringType()),
        T.StructField("search_query", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("start_timestamp", T.LongType()),
        T.StructField("stop_timestamp", T.LongType()),
        T.StructField("window_size", T.LongType()),
        T.StructField("job_tag", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

AUTHOR_WEIGHTS_SCHEMA = T.StructType(
    [
        T.StructField("nick", T.StringType()),
        T.StructField("relevance", T.DoubleType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

TERM_RESULTS_SCHEMA = T.StructType(
    [
        T.StructField("term", T.StringType()),
        T.StructField("start_timestamp", T.TimestampType()),
        T.StructField("stop_timestamp", T.TimestampType()),
        T.StructField("processed_posts", T.LongType()),
        T.StructField("total_relevance", T.DoubleType()),
        T.StructField("result", T.DoubleType()),
    ]
)
TERM_RESULT_COLUMNS = [f.name for f in TERM_RESULTS_SCHEMA.fields]

SEARCH_RESULTS_SCHEMA = T.StructType(
    [
        T.StructField("job_id", T.StringType()),
        T.StructField("search_query", T.StringType()),
        T.StructField("start_timestamp", T.TimestampType()),
        T.StructField("stop_timestamp", T.TimestampType()),
        T.StructField("result", T.StringType()),
        T.StructField("job_tag", T.StringType()),
    ]
)
SEARCH_RESULT_COLUMNS = [f.name for f in SEARCH_RESULTS_SCHEMA.fields]

SEARCH_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("term", T.StringType()),
        T.StructField("times", T.LongType()),
    ]
)

SCHEMAS = {
    "posts": POSTS_SCHEMA,
    "watch_terms": WATCH_TERMS_SCHEMA,
    "search_requests": SEARCH_REQUESTS_SCHEMA,
    "author_weights": AUTHOR_WEIGHTS_SCHEMA,
    "term_results": TERM_RESULTS_SCHEMA,
    "search_results": SEARCH_RESULTS_SCHEMA,
    "search_counts": SEARCH_COUNTS_SCHEMA,
}


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read a table with a declared schema, selecting its columns by name."""
    reader = spark.read.format(fmt).schema(schema)
    if options:
        reader = reader.options(**options)
    df = reader.load(path)
    return df.select(*[f.name for f in schema.fields])


# Largest input that is dealt out anew before text work.
SPREAD_MAX_BYTES = 2_000_000_000


def scan_posts(
    spark: SparkSession,
    source: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """The post table with its declared schema; a missing cell reads as NULL.

    No trimming, case change, coercion or row filter happens here, so the
    filters of a workload are pushed into the scan by Catalyst afterwards.
    """
    return read_table(spark, source, POSTS_SCHEMA, fmt, options)


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_named(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from a folder of ``<name>.parquet`` tables."""
    return read_table(spark, table_path(tables_dir, name), SCHEMAS[name])


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread a small input over the cluster before CPU-heavy text work.

    A small table stored as one file would otherwise be cleaned and matched by
    a single task, so its rows are dealt round-robin over the cores first. An
    input estimated at more than ``SPREAD_MAX_BYTES``, or stored in as many
    files as there are cores, is left as it is. The estimate comes from the
    optimizer, and no part of the plan runs for it. Call it after the cheap
    filters, so only surviving rows move.
    """
    if df.isStreaming:
        return df
    estimate = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    if estimate > SPREAD_MAX_BYTES:  # also spares the driver a list of very many files
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if len(df.inputFiles()) >= cores else df.repartition(cores)
