"""Day-partitioned post tables keyed for time-range scans.

Every row gets a salt bucket (post id modulo 32, two digits) and a
newest-first time key (``MAX_LONG - time``, 19 digits). The table is written
partitioned by the UTC day of the post time, each file sorted by time key, so
a time-range scan prunes whole days from the folder listing and skips row
groups inside the boundary days with Parquet min/max statistics.

The write range-partitions on (day, time_key): a hot day is split over
several tasks by key range instead of landing in one, and each task writes
few day folders. Rows sharing one time key (a burst within a millisecond, or
a group of copied rows) cannot be split by key range, so the number of the
task that read each row breaks such ties: the run spreads over as many
write tasks as read it, and every file still covers one contiguous key range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodscope.functions.timecols import MAX_DAY_MS, day_col, salt_col, time_key, time_key_col, utc_date
from moodscope.operators.filters import REQUIRED_FIELDS
from moodscope.sources.tables import POST_COLUMNS, POSTS_SCHEMA, read_table

LAYOUT_SCHEMA = T.StructType(
    POSTS_SCHEMA.fields
    + [
        T.StructField("salt", T.StringType()),
        T.StructField("time_key", T.StringType()),
        T.StructField("day", T.DateType()),
    ]
)
LAYOUT_COLUMNS = [f.name for f in LAYOUT_SCHEMA.fields]

QUARANTINE_SCHEMA = T.StructType(
    POSTS_SCHEMA.fields + [T.StructField("missing", T.ArrayType(T.StringType()))]
)


def layout_posts(posts: DataFrame) -> DataFrame:
    """The seven post columns plus salt, time_key and day."""
    return posts.select(
        *POST_COLUMNS,
        salt_col("post_id").alias("salt"),
        time_key_col("post_timestamp").alias("time_key"),
        day_col("post_timestamp").alias("day"),
    )


def write_layout(laid_out: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a laid-out table partitioned by day, each file in time-key order."""
    (
        laid_out.withColumn("_reader", F.spark_partition_id())
        .repartitionByRange("day", "time_key", "_reader")
        .sortWithinPartitions("day", "time_key")
        .drop("_reader")
        .write.mode(mode)
        .partitionBy("day")
        .parquet(path)
    )


def read_layout(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LAYOUT_SCHEMA).parquet(path).select(*LAYOUT_COLUMNS)


def scan_time_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """The posts of one time slice, both ends inclusive, reading only its days.

    Three predicates, each doing its own job: the day range prunes partition
    folders, the time-key range (later time, smaller key) and the time range
    are pushed into the Parquet reader. Negative times and those past the year
    9999 have no day, so their partition is read only when the range reaches them.
    """
    start, stop = int(start), int(stop)
    table = read_layout(spark, path)
    if start > stop:
        return table.where(F.lit(False)).select(*POST_COLUMNS)
    lo_day, hi_day = (utc_date(min(max(t, 0), MAX_DAY_MS)) for t in (start, stop))
    days = (F.col("day") >= F.lit(lo_day)) & (F.col("day") <= F.lit(hi_day))
    if start < 0 or stop > MAX_DAY_MS:
        days = days | F.col("day").isNull()
    keys = F.lit(True)
    if start >= 0:
        keys = (F.col("time_key") >= F.lit(time_key(stop))) & (F.col("time_key") <= F.lit(time_key(start)))
    times = (F.col("post_timestamp") >= F.lit(start)) & (F.col("post_timestamp") <= F.lit(stop))
    return table.where(days & keys & times).select(*POST_COLUMNS)


def split_incomplete(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(complete rows, incomplete rows with the names of their NULL fields)."""
    complete = " AND ".join(f"{c} IS NOT NULL" for c in REQUIRED_FIELDS)
    missing = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_FIELDS]), lambda x: x.isNotNull()
    )
    good = posts.where(complete)
    bad = posts.where(f"NOT ({complete})").select(*POST_COLUMNS, missing.alias("missing"))
    return good, bad


def ingest_posts(
    spark: SparkSession,
    source: str,
    table: str,
    quarantine: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read raw post files with the declared schema, quarantine incomplete
    rows with the names of their NULL columns, and write the complete rows as
    a day-partitioned table keyed for time-range scans. Returns the table.
    """
    raw = read_table(spark, source, POSTS_SCHEMA, fmt, options)
    good, bad = split_incomplete(raw)
    bad.write.mode("errorifexists").parquet(quarantine)
    write_layout(layout_posts(good), table)
    return read_layout(spark, table)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(path)
