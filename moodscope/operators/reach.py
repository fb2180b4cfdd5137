"""How many different people mention a term, from daily summaries that can be merged.

Distinct people cannot be added up over days. Each daily summary therefore holds a
small sketch of who wrote, and the sketches of several days merge into one for all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Standard error of about 0.8 %; a sketch takes at most 16 KB, and far less for few authors.
SKETCH_BITS = 14


def daily_reach(tagged: DataFrame) -> DataFrame:
    """(term, day, processed_posts, authors) per term and UTC day; ``authors`` is a sketch.

    ``tagged`` holds term, nick and post_timestamp. A hot term costs one partial
    sketch per task and day.
    """
    day = F.to_date(F.timestamp_millis("post_timestamp"))
    return tagged.groupBy("term", day.alias("day")).agg(
        F.count("*").alias("processed_posts"), F.hll_sketch_agg("nick", SKETCH_BITS).alias("authors")
    )


def reach_by_period(daily: DataFrame, first_day: str) -> DataFrame:
    """Posts and estimated authors per term for each day, week, month and overall, merged from daily summaries.

    Weeks start on Monday. A period is named by its first day, the whole range by ``first_day``.
    """
    starts = {"day": F.col("day"), "week": F.trunc("day", "week"), "month": F.trunc("day", "month"), "all": F.lit(first_day).cast("date")}
    periods = F.array(*[F.struct(F.lit(name).alias("period"), start.alias("period_start")) for name, start in starts.items()])
    merged = (
        daily.select("term", F.inline(periods), "processed_posts", "authors")
        .groupBy("term", "period", "period_start")
        .agg(F.sum("processed_posts").alias("processed_posts"), F.hll_union_agg("authors").alias("authors"))
    )
    return merged.withColumn("authors", F.hll_sketch_estimate("authors"))
