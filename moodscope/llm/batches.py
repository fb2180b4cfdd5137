"""Reading of text tables for operators that run in Python workers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Texts can be long, and Spark's usual 10,000 rows of them would fill a worker's memory.
ROWS_PER_BATCH = 1000


def small_batches(spark: SparkSession) -> None:
    """Hands texts to Python workers in batches of at most ``ROWS_PER_BATCH`` rows from now on."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table, to be handed to Python workers in small batches."""
    small_batches(spark)
    return spark.read.parquet(f"{tables_dir}/documents.parquet")
