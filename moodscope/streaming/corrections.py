"""Watch-list scores that stay right while posts come late, twice or re-scored.

A post counts by its latest copy. A table beside the stream's checkpoint remembers, for each
post, when that copy arrived and what it added to the scores: the terms it mentions
and its sentiment, not its text. A newer copy takes that back and adds its own
share. Each batch appends its changes per term to another table, so their sums are always the
scores of the latest copies, whatever the order in which posts came.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodscope.functions.text import normalize_text_col
from moodscope.operators.bloom import is_flagged, key_flags
from moodscope.operators.incremental import resolve_range
from moodscope.operators.terms import ngrams_col, term_profile, term_scores
from moodscope.plans.watchlist import with_range
from moodscope.sources.store import COMMIT_COLUMN, append_atomically, read_append_table, read_commit
from moodscope.sources.tables import TERM_RESULT_COLUMNS, spread_small_input
from moodscope.streaming.jobs import _run_available, fixed_range, read_post_stream

CHANGES_SCHEMA = (
    T.StructType().add("term", T.StringType()).add("posts", T.LongType()).add("sentiment_sum", T.LongType())
)
_SHARE = T.StructType().add("phrases", T.StringType()).add("sentiment", T.LongType())
# The latest copy of a post after a batch: when it arrived, its share of the scores, and the share it replaced.
COPIES_SCHEMA = T.StructType().add("post_id", T.LongType()).add("arrived", T.LongType()).add("share", _SHARE).add("replaced", _SHARE)
# Every so many batches all posts are written again, so that a batch reads few folders.
FULL_EVERY = 50


def _latest_copies(copies: DataFrame, known: DataFrame, all_posts: bool) -> DataFrame:
    """The latest copy of each post that ``copies`` change, or of ``all_posts``, given those ``known`` before."""
    before = F.when(F.col("known"), F.col("arrived"))
    both = copies.withColumn("known", F.lit(False)).union(known.select("post_id", "arrived", "share", F.lit(True)))
    latest = both.groupBy("post_id").agg(
        F.max(before).alias("before"), F.max_by("share", before).alias("replaced"),
        F.max("arrived").alias("latest"), F.max_by("share", "arrived").alias("share"),
    )
    newer = F.col("before").isNull() | (F.col("latest") > F.col("before"))
    share = F.when(newer, F.col("share")).otherwise(F.col("replaced"))
    return latest.where(newer | F.lit(all_posts)).select("post_id", F.col("latest").alias("arrived"), share.alias("share"), "replaced")


def _phrases(terms: DataFrame, counts: Column) -> Column:
    """The phrases of a counting post that may be terms, one a line; empty for other posts."""
    term_count, lengths = term_profile(terms)
    text, flags = F.col("_text"), key_flags(terms, "term", term_count)
    found = F.filter(ngrams_col(text, F.split(text, " "), lengths), lambda phrase: is_flagged(phrase, flags))
    return F.when(counts, F.array_join(found, "\n")).otherwise("")


def _append_changes(latest: DataFrame, commit_id: str, terms: DataFrame, table: str) -> None:
    """Appends what a batch changes per term; a batch that comes again adds nothing."""
    shares = [F.struct(F.lit(times).alias("times"), f"{side}.phrases", f"{side}.sentiment") for side, times in (("share", 1), ("replaced", -1))]
    changed = latest.where(~F.col("share").eqNullSafe(F.col("replaced"))).select(F.inline(F.array(*shares))).where("phrases <> ''")
    each = changed.select(F.explode(F.split("phrases", "\n")).alias("term"), "times", (F.col("times") * F.col("sentiment")).alias("s"))
    changes = each.groupBy("term").agg(F.sum("times").alias("posts"), F.sum("s").alias("sentiment_sum")).join(terms, "term", "left_semi")
    append_atomically(changes.where("posts <> 0 OR sentiment_sum <> 0"), table, commit_id)


def stream_corrected_scores(
    spark: SparkSession,
    source: str,
    terms: DataFrame,
    results: DataFrame,
    changes_table: str,
    language: str,
    default_start: int,
    now: int,
    checkpoint_root: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Scores every term over the latest copies of the posts read so far; one row per term that any of them mentions.

    The range follows the mark in ``results`` when the stream first starts and then
    stays; ``terms`` must stay the same too. A copy counts like a post of a watch-list run; one without text, time, sentiment or
    the right language counts for nothing, so it takes its post back.
    """
    start, stop, stream = fixed_range(spark, checkpoint_root, lambda: resolve_range(results, default_start, now))
    terms = terms.checkpoint()
    counts = (F.col("language") == language) & F.col("post_timestamp").between(start, stop) & F.col("sentiment").isNotNull() & F.col("_text").isNotNull()
    phrases = _phrases(terms, F.coalesce(counts, F.lit(False)))
    share = F.struct(phrases.alias("phrases"), F.coalesce("sentiment", F.lit(0)).cast("long").alias("sentiment"))
    copies_table = f"{checkpoint_root.rstrip('/')}/latest"

    def publish(batch: DataFrame, batch_id: int) -> None:
        commit_id, last_full = f"{stream}-{batch_id:010d}", max(batch_id - 1, 0) // FULL_EVERY * FULL_EVERY
        commits = (F.col(COMMIT_COLUMN) >= f"{stream}-{last_full:010d}") & (F.col(COMMIT_COLUMN) < commit_id)
        known = read_append_table(spark, copies_table, COPIES_SCHEMA, with_commit=True).where(commits)
        copies = spread_small_input(batch).withColumn("_text", normalize_text_col("content")).select(
            "post_id", F.unix_micros("crawled_at").alias("arrived"), share.alias("share")
        )
        append_atomically(_latest_copies(copies, known, batch_id % FULL_EVERY == 0), copies_table, commit_id, skip_empty=False)
        _append_changes(read_commit(spark, copies_table, COPIES_SCHEMA, commit_id), commit_id, terms, changes_table)

    _run_available(read_post_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(publish), f"{checkpoint_root.rstrip('/')}/copies")
    return corrected_scores(read_append_table(spark, changes_table, CHANGES_SCHEMA), start, stop)


def corrected_scores(changes: DataFrame, start: int, stop: int) -> DataFrame:
    """The scores that all appended changes add up to."""
    totals = changes.groupBy("term").agg(F.sum("posts").alias("processed_posts"), F.sum("sentiment_sum").alias("sentiment_sum"))
    left = totals.where("processed_posts > 0").withColumn("total_relevance", F.col("processed_posts").cast("double"))
    return with_range(term_scores(left), start, stop).select(*TERM_RESULT_COLUMNS)
