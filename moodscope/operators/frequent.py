"""The most frequent values of a column, without shuffling all of them.

One pass keeps a fixed number of candidates in a summary, which undercounts each value by
a bounded amount. A second pass counts the candidates exactly. If the last one on the list
is more frequent than any value that the summary can have missed, the list is exact;
otherwise the summary is made larger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodscope.session import checkpoint_dir

TRACKED = 10_000
MAX_TRACKED = 1_000_000  # the most that Spark's summary takes


def _surely_found(rows: int, tracked: int) -> float:
    """A value that occurs more often than this is among the candidates: twice the summary's greatest error."""
    slots = 1 << (tracked * 4 // 3).bit_length()
    return 2 * 3.5 * rows / (slots // 2)


def most_frequent(rows: DataFrame, column: str, most: int, tracked: int = TRACKED, also: tuple[Column, ...] = ()) -> DataFrame:
    """(value, n): the ``most`` most frequent values of a text column, ties to the smaller value; exact.

    Nulls do not count. Should even the largest summary be too coarse, all values are counted.
    ``also`` names further aggregates of each value's rows. They are computed as the values are
    counted, which spares another pass over the rows.
    """
    checkpoint_dir(rows.sparkSession)
    values = rows.withColumnRenamed(column, "value").where("value IS NOT NULL")
    top = [F.desc("n"), F.asc("value")]
    while tracked <= MAX_TRACKED:
        summary = values.agg(F.call_function("approx_top_k", "value", F.lit(tracked), F.lit(tracked)).alias("found"), F.count("*").alias("rows")).checkpoint()
        candidates = summary.select(F.inline("found")).select(F.col("item").alias("value"))
        counted = values.join(F.broadcast(candidates), "value", "left_semi").groupBy("value").agg(F.count("*").alias("n"), *also)
        listed = counted.orderBy(*top).limit(most).checkpoint()
        least, size = listed.agg(F.min("n"), F.count("*")).first()
        if size == most and least > _surely_found(summary.first()["rows"], tracked):
            return listed
        tracked *= 10
    return values.groupBy("value").agg(F.count("*").alias("n"), *also).orderBy(*top).limit(most)
