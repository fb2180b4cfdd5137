"""Row filters and per-row flags over the post table.

The cheap filters (completeness, language, time range) are plain comparisons
that Catalyst pushes into the Parquet scan; they run before any text work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodscope.functions.text import normalize_query_col, normalize_text_col, search_pattern
from moodscope.sources.tables import POST_COLUMNS

REQUIRED_FIELDS = ["content", "post_timestamp", "sentiment", "language"]


class InvalidPatternError(ValueError):
    """A cleaned search query that is not a valid regular expression."""


def complete_posts(posts: DataFrame) -> DataFrame:
    """Keep rows whose content, time, sentiment and language are all present.

    Empty or blank text is present; only NULL counts as missing.
    """
    return posts.where(" AND ".join(f"{c} IS NOT NULL" for c in REQUIRED_FIELDS))


def validate_posts(posts: DataFrame) -> DataFrame:
    """Rows the workloads skip, with the names of their missing fields."""
    missing = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_FIELDS]),
        lambda x: x.isNotNull(),
    )
    return (
        posts.where(" OR ".join(f"{c} IS NULL" for c in REQUIRED_FIELDS))
        .select("post_id", "crawled_at", missing.alias("missing"))
    )


def filter_language(posts: DataFrame, language: str) -> DataFrame:
    """Exact, case-sensitive language equality; no trimming or region folding."""
    return posts.where(F.col("language") == F.lit(language))


def filter_time_range(posts: DataFrame, start: int, stop: int) -> DataFrame:
    """Keep ``start <= post_timestamp <= stop``, both ends included."""
    return posts.where(
        (F.col("post_timestamp") >= F.lit(int(start))) & (F.col("post_timestamp") <= F.lit(int(stop)))
    )


def check_pattern(spark, cleaned: str) -> str:
    """The search pattern of a cleaned query, or InvalidPatternError."""
    from moodscope.functions.text import pattern_is_valid_col

    pattern = search_pattern(cleaned)
    ok = spark.range(1).select(pattern_is_valid_col(F.lit(pattern)).alias("ok")).first()["ok"]
    if not ok:
        raise InvalidPatternError(f"invalid search pattern: {pattern!r} (cleaned query {cleaned!r})")
    return pattern


def prepare_query(spark, query: str | None) -> tuple[str, str]:
    """(cleaned query, search pattern) of a raw query, or InvalidPatternError.

    One tiny job cleans the query with the same expression as the posts and
    compiles the pattern with the JVM regex engine that ``rlike`` uses.
    """
    from moodscope.functions.text import pattern_is_valid_col, search_pattern_col

    cleaned_col = normalize_query_col(F.lit(query if query is not None else "."))
    row = spark.range(1).select(
        cleaned_col.alias("q"), pattern_is_valid_col(search_pattern_col(cleaned_col)).alias("ok")
    ).first()
    cleaned = row["q"]
    pattern = search_pattern(cleaned)
    if not row["ok"]:
        raise InvalidPatternError(f"invalid search pattern: {pattern!r} (cleaned query {cleaned!r})")
    return cleaned, pattern


def query_pattern(spark, query: str | None, cleaned: str | None = None) -> tuple[str, str]:
    """Like :func:`prepare_query`, reusing an already cleaned query when given."""
    if cleaned is None:
        return prepare_query(spark, query)
    return cleaned, check_pattern(spark, cleaned)


def search_posts(posts: DataFrame, query: str | None, cleaned: str | None = None) -> DataFrame:
    """Rows whose cleaned content matches the cleaned query as a regex.

    The query is cleaned in keyword mode and padded with optional separators;
    ``rlike`` finds it anywhere in the content cleaned in content mode, so a
    search is by substring. An empty cleaned query keeps every row with
    content. An invalid pattern raises before any job runs.
    """
    _, pattern = query_pattern(posts.sparkSession, query, cleaned)
    return posts.where(
        F.col("content").isNotNull() & normalize_text_col("content").rlike(pattern)
    )


def flag_sentiment(posts: DataFrame) -> DataFrame:
    """positive / negative flags from the sign of the sentiment; NULL stays NULL."""
    s = F.col("sentiment")
    return posts.select(
        "post_id",
        "crawled_at",
        "sentiment",
        F.when(s.isNotNull(), (s > 0).cast("int")).alias("positive"),
        F.when(s.isNotNull(), (s < 0).cast("int")).alias("negative"),
    )


def dedupe_posts(posts: DataFrame) -> DataFrame:
    """One row per post_id: its latest arrived copy, every column from that copy.

    ``max_by`` is combined map-side, so a post crawled many times costs one
    partial row per task before the shuffle.
    """
    others = [c for c in POST_COLUMNS if c not in ("post_id", "crawled_at")]
    latest = F.max_by(F.struct(*others), F.col("crawled_at"))
    return (
        posts.groupBy("post_id")
        .agg(latest.alias("row"), F.max("crawled_at").alias("crawled_at"))
        .select("post_id", *[F.col(f"row.{c}").alias(c) for c in others], "crawled_at")
        .select(*POST_COLUMNS)
    )
