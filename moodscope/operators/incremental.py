"""Resume marks: where the next watch-list run starts.

The stored results double as the checkpoint: the latest stored stop time is
the high-water mark, and the next run covers the posts just after it up to
the injected clock. A post at or before the mark is never counted, however
late it arrives; the clock is always a parameter, never read from the data,
so one future-dated post cannot hide the posts before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodscope.operators.filters import filter_time_range


def next_range(term_results: DataFrame, default_start: int, now: int) -> DataFrame:
    """One row: start_ms = latest stored stop + 1 ms (or default_start), stop_ms = now."""
    mark = F.max(F.unix_millis("stop_timestamp"))
    return term_results.agg(
        F.coalesce(mark + F.lit(1), F.lit(int(default_start))).cast("long").alias("start_ms"),
        F.lit(int(now)).cast("long").alias("stop_ms"),
    )


def resolve_range(term_results: DataFrame, default_start: int, now: int) -> tuple[int, int]:
    """The next range as two driver-side integers (one tiny aggregate)."""
    row = next_range(term_results, default_start, now).first()
    return int(row["start_ms"]), int(row["stop_ms"])


def new_posts(posts: DataFrame, start_ms: int, stop_ms: int) -> DataFrame:
    """Posts after the mark up to the clock, as literal bounds the scan can prune on."""
    return filter_time_range(posts, start_ms, stop_ms)
