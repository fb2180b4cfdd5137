"""The watch-list workload: sentiment per stored term since the last run.

A run reads its mark from the stored results, counts the posts after it up
to the clock, and appends one row per term found in one all-or-nothing
write; the appended stop time is the next run's mark. A run that finds
nothing writes nothing, so the mark stays where it was.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodscope.operators.filters import complete_posts, filter_language
from moodscope.operators.incremental import new_posts, resolve_range
from moodscope.operators.terms import DAY_MS, tag_terms, term_scores, term_totals, weighted_term_totals
from moodscope.plans.options import SIX_HOURS_MS
from moodscope.sources.store import append_atomically, append_commits_in_order, read_append_table, read_commit
from moodscope.sources.tables import TERM_RESULT_COLUMNS, TERM_RESULTS_SCHEMA

COUNT_COLUMNS = ["post_id", "crawled_at", "nick", "post_timestamp", "sentiment", "language"]


def counting_rows(posts: DataFrame, language: str, start_ms: int, stop_ms: int) -> DataFrame:
    """Complete posts of one language in the run's range (pushed into the scan)."""
    return new_posts(filter_language(complete_posts(posts), language), start_ms, stop_ms)


def with_range(scores: DataFrame, start_ms: int, stop_ms: int) -> DataFrame:
    return scores.select(
        "term",
        F.timestamp_millis(F.lit(int(start_ms))).alias("start_timestamp"),
        F.timestamp_millis(F.lit(int(stop_ms))).alias("stop_timestamp"),
        "processed_posts",
        "total_relevance",
        "result",
    )


def term_run(posts: DataFrame, terms: DataFrame, language: str, start_ms: int, stop_ms: int) -> DataFrame:
    """The rows one run appends: one per term with at least one counting row."""
    tagged = tag_terms(counting_rows(posts, language, start_ms, stop_ms), terms, keep=["sentiment"])
    return with_range(term_scores(term_totals(tagged)), start_ms, stop_ms)


def stored_results(spark: SparkSession, results_table: str) -> DataFrame:
    return read_append_table(spark, results_table, TERM_RESULTS_SCHEMA)


def track_terms(
    spark: SparkSession,
    posts: DataFrame,
    terms: DataFrame,
    results_table: str,
    language: str,
    default_start: int,
    now: int,
) -> DataFrame:
    """One watch-list run against a results table; returns the appended rows.

    The rows are computed once into the staging folder and published with one
    rename; the returned DataFrame reads them back from their commit folder.
    """
    start_ms, stop_ms = resolve_range(stored_results(spark, results_table), default_start, now)
    if start_ms > stop_ms:
        return spark.createDataFrame([], TERM_RESULTS_SCHEMA)
    rows = term_run(posts, terms, language, start_ms, stop_ms).select(*TERM_RESULT_COLUMNS)
    commit = append_atomically(rows, results_table)
    if commit is None:
        return spark.createDataFrame([], TERM_RESULTS_SCHEMA)
    return read_commit(spark, results_table, TERM_RESULTS_SCHEMA, commit).select(*TERM_RESULT_COLUMNS)


def track_terms_by_language(
    spark: SparkSession,
    posts: DataFrame,
    terms: DataFrame,
    tables: dict[str, str],
    default_start: int,
    now: int,
) -> DataFrame:
    """One watch-list run for several languages, each with its own results
    table and mark; returns the appended rows with a ``language`` column.

    Every language reads its own mark, so one language's run never moves
    another's. The posts are scanned and matched once for all languages
    (each row tested against its own language's range), the small per-term
    result is checkpointed, and then each language's rows are appended to
    its table in one write of their own.
    """
    ranges = {}
    for lang, table in tables.items():
        start_ms, stop_ms = resolve_range(stored_results(spark, table), default_start, now)
        if start_ms <= stop_ms:
            ranges[lang] = (start_ms, stop_ms)
    out_schema = T.StructType([T.StructField("language", T.StringType())] + TERM_RESULTS_SCHEMA.fields)
    if not ranges:
        return spark.createDataFrame([], out_schema)
    lang, ts = F.col("language"), F.col("post_timestamp")
    in_range = F.lit(False)
    start_of, stop_of = None, None
    for name, (start_ms, stop_ms) in ranges.items():
        is_lang = lang == F.lit(name)
        in_range = in_range | (is_lang & (ts >= F.lit(start_ms)) & (ts <= F.lit(stop_ms)))
        start_of = (F.when(is_lang, F.lit(start_ms)) if start_of is None else start_of.when(is_lang, F.lit(start_ms)))
        stop_of = (F.when(is_lang, F.lit(stop_ms)) if stop_of is None else stop_of.when(is_lang, F.lit(stop_ms)))
    rows = complete_posts(posts).where(in_range)
    tagged = tag_terms(rows, terms, keep=["language", "sentiment"])
    totals = tagged.groupBy("language", "term").agg(
        F.coalesce(F.sum(F.col("sentiment").cast("long")), F.lit(0)).alias("sentiment_sum"),
        F.count(F.lit(1)).alias("processed_posts"),
    )
    result = totals.select(
        "language",
        "term",
        F.timestamp_millis(start_of).alias("start_timestamp"),
        F.timestamp_millis(stop_of).alias("stop_timestamp"),
        "processed_posts",
        F.col("processed_posts").cast("double").alias("total_relevance"),
        ((F.col("sentiment_sum") / F.col("processed_posts").cast("double") + F.lit(1.0)) / F.lit(2.0)).alias("result"),
    ).checkpoint(eager=True)
    appended = None
    for name in ranges:
        commit = append_atomically(result.where(F.col("language") == name).select(*TERM_RESULT_COLUMNS), tables[name])
        if commit is None:
            continue
        rows_of = read_commit(spark, tables[name], TERM_RESULTS_SCHEMA, commit)
        rows_of = rows_of.select(F.lit(name).alias("language"), *TERM_RESULT_COLUMNS)
        appended = rows_of if appended is None else appended.unionByName(rows_of)
    return appended if appended is not None else spark.createDataFrame([], out_schema)


def weighted_term_scores(
    posts: DataFrame, terms: DataFrame, weights: DataFrame, language: str, start_ms: int, stop_ms: int
) -> DataFrame:
    """Term scores where each post weighs its author's latest weight (1.0 if none)."""
    tagged = tag_terms(counting_rows(posts, language, start_ms, stop_ms), terms, keep=["nick", "sentiment"])
    totals = weighted_term_totals(tagged, weights)
    result = F.coalesce(
        (F.try_divide(F.col("weighted_sum"), F.col("total_relevance")) + F.lit(1.0)) / F.lit(2.0), F.lit(0.0)
    )
    scores = totals.select("term", "processed_posts", "total_relevance", result.alias("result"))
    return with_range(scores, start_ms, stop_ms)


# ---------------------------------------------------------------- backfill


def backfill_rows(posts: DataFrame, terms: DataFrame, results: DataFrame, language: str) -> DataFrame:
    """The rows that all stored runs would have, had terms without any stored row been on the list.

    A post counts in every run whose range holds its time, whenever it arrived. Runs are
    looked up by UTC day, so a post meets only those of its day.
    """
    new_terms = terms.join(results.select("term").distinct(), "term", "left_anti").checkpoint()
    millis = [F.unix_millis(c).alias(n) for c, n in (("start_timestamp", "start_ms"), ("stop_timestamp", "stop_ms"))]
    runs = results.select("start_timestamp", "stop_timestamp").distinct().select("*", *millis).where("start_ms <= stop_ms").checkpoint()
    first, last, count = runs.agg(F.min("start_ms"), F.max("stop_ms"), F.count("*")).first()
    if not count:
        return results.limit(0).select(*TERM_RESULT_COLUMNS)
    day = F.floor(F.col("post_timestamp") / DAY_MS)
    tagged = tag_terms(counting_rows(posts, language, first, last), new_terms, keep=["post_timestamp", "sentiment"])
    # A term's posts of one time are alike, and few terms are new: what meets the runs is small.
    moments = tagged.groupBy("term", "post_timestamp").agg(F.count("*").alias("n"), F.sum("sentiment").alias("s")).withColumn("day", day)
    days = runs.withColumn("day", F.explode(F.sequence(F.floor(F.col("start_ms") / DAY_MS), F.floor(F.col("stop_ms") / DAY_MS))))
    counted = moments.join(days, "day").where("post_timestamp BETWEEN start_ms AND stop_ms")
    totals = counted.groupBy("term", "start_timestamp", "stop_timestamp").agg(F.sum("n").alias("processed_posts"), F.sum("s").alias("s"))
    relevance = F.col("processed_posts").cast("double")
    return totals.withColumns({"total_relevance": relevance, "result": (F.col("s") / relevance + 1) / 2}).select(*TERM_RESULT_COLUMNS)


def backfill_terms(spark: SparkSession, posts: DataFrame, terms: DataFrame, results_table: str, language: str) -> DataFrame:
    """Appends the missing history of new terms in one write, and returns it; the resume mark stays where it is."""
    commit = append_atomically(backfill_rows(posts, terms, stored_results(spark, results_table), language), results_table)
    if commit is None:
        return spark.createDataFrame([], TERM_RESULTS_SCHEMA)
    return read_commit(spark, results_table, TERM_RESULTS_SCHEMA, commit).select(*TERM_RESULT_COLUMNS)


# ---------------------------------------------------------------- catch-up replay


@dataclass(frozen=True)
class Schedule:
    """Run clocks ``base + every * k - 1`` for k = 1..runs (epoch ms)."""

    base: int
    runs: int
    every: int = SIX_HOURS_MS

    def clock(self, k: int) -> int:
        return self.base + self.every * k - 1

    def due_col(self, ms: F.Column) -> F.Column:
        """Index of the first run whose clock is at or after ``ms`` (at least 1)."""
        d = ms - F.lit(self.base - 1)
        whole = F.call_function("div", d, F.lit(self.every))
        k = whole + F.when(d % F.lit(self.every) > 0, F.lit(1)).otherwise(F.lit(0))
        return F.greatest(F.lit(1).cast("long"), k)


def catch_up_plan(
    spark: SparkSession,
    posts: DataFrame,
    terms: DataFrame,
    language: str,
    mark_ms: int,
    schedule: Schedule,
) -> DataFrame:
    """Rows the scheduled runs append, replayed in one pass over the posts.

    Run k at clock c_k sees the rows that arrived by c_k and counts those with
    mark_k < post time <= c_k. A row therefore can only be counted by the
    first run that both covers its time and has seen it (run k0), and is
    counted there unless an earlier productive run already moved the mark
    past its time. The posts are scanned once and pre-aggregated per
    (k0, due run, term); only one number per run (the latest due run among
    its rows) comes back to the driver, where the marks are replayed over
    the schedule, a loop over its runs, not over the data. The resulting run
    table (bounded by the number of runs) is broadcast back to pick the
    counted rows.
    """
    last_clock = schedule.clock(schedule.runs)
    # Rounded up: a row that arrives within the clock's millisecond comes after the clock.
    arrived = F.ceil(F.unix_micros("crawled_at") / 1000)
    rows = counting_rows(posts, language, mark_ms + 1, last_clock).where(
        arrived <= F.lit(last_clock)
    )
    tagged = tag_terms(rows, terms, keep=["post_timestamp", "crawled_at", "sentiment"])
    due = schedule.due_col(F.col("post_timestamp"))
    seen = schedule.due_col(arrived)
    grouped = (
        tagged.select("term", "sentiment", due.alias("due"), F.greatest(due, seen).alias("run"))
        .groupBy("run", "due", "term")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.coalesce(F.sum(F.col("sentiment").cast("long")), F.lit(0)).alias("s"),
        )
        .checkpoint(eager=True)
    )
    latest_due = {int(r["run"]): int(r["d"]) for r in grouped.groupBy("run").agg(F.max("due").alias("d")).collect()}

    runs, last = [], 0
    for k in range(1, schedule.runs + 1):
        d = latest_due.get(k)
        if d is not None and d > last:
            start = mark_ms + 1 if last == 0 else schedule.clock(last) + 1
            runs.append((k, last, start, schedule.clock(k)))
            last = k
    run_schema = T.StructType(
        [
            T.StructField("run", T.LongType()),
            T.StructField("after", T.LongType()),
            T.StructField("start_ms", T.LongType()),
            T.StructField("stop_ms", T.LongType()),
        ]
    )
    run_table = spark.createDataFrame(runs, run_schema)
    counted = grouped.join(F.broadcast(run_table), "run").where(F.col("due") > F.col("after"))
    totals = counted.groupBy("run", "start_ms", "stop_ms", "term").agg(
        F.sum("n").alias("processed_posts"), F.sum("s").alias("sentiment_sum")
    )
    return totals.select(
        "run",
        "term",
        F.timestamp_millis("start_ms").alias("start_timestamp"),
        F.timestamp_millis("stop_ms").alias("stop_timestamp"),
        "processed_posts",
        F.col("processed_posts").cast("double").alias("total_relevance"),
        ((F.col("sentiment_sum") / F.col("processed_posts").cast("double") + F.lit(1.0)) / F.lit(2.0)).alias(
            "result"
        ),
        F.lpad(F.col("stop_ms").cast("string"), 15, "0").alias("commit_id"),
    )


def track_terms_catch_up(
    spark: SparkSession,
    posts: DataFrame,
    terms: DataFrame,
    results_table: str,
    language: str,
    default_start: int,
    schedule: Schedule,
) -> DataFrame:
    """Replay the schedule against a results table, committing run by run.

    The mark is read from the table, so a replay restarted after a crash
    resumes after the last committed run: runs at or before the stored mark
    are done, and the remaining ones are replayed from it. Returns the rows
    of the commits this call published, taken from the replay (which stands
    on checkpointed partial sums) rather than by listing every commit the
    table has ever had.
    """
    start_ms, _ = resolve_range(stored_results(spark, results_table), default_start, schedule.clock(schedule.runs))
    plan = catch_up_plan(spark, posts, terms, language, start_ms - 1, schedule)
    staged = plan.select(*TERM_RESULT_COLUMNS, F.concat(F.col("commit_id"), F.lit("-run")).alias("commit"))
    published = append_commits_in_order(staged, results_table)
    return staged.where(F.col("commit").isin(published)).select(*TERM_RESULT_COLUMNS)
