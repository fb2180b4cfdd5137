"""Watch-list terms and how posts are matched to them.

A cleaned term ``t`` matches cleaned content ``c`` when ``' ' + c + ' '``
contains ``' ' + t + ' '`` and ``c != t``: the term must appear as whole
words. Because both are single-spaced and trimmed, that is exactly "the token
sequence of ``t`` occurs in the token sequence of ``c``, and ``c`` has more
tokens than ``t``". There is no posts x terms nested loop:

* up to a counted bound the terms are broadcast. Each distinct word of a post meets the terms
  that begin with it, and only these few are looked for in its text;
* a longer list is joined by a shuffle with salt, so that a very common term
  spreads over many tasks. Then each post is turned into its distinct word n-grams, for the n
  that occur as term lengths, and its text stays behind, so a long post costs
  its length, not its length squared;
* a term counts once per post row (words and n-grams are made distinct per row),
  while repeated post rows still count again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodscope.functions.metrics import polarity
from moodscope.functions.text import normalize_text_col
from moodscope.operators.bloom import drop_unmatched
from moodscope.operators.skew import DEFAULT_SALT_BUCKETS, bounded_join, salted_join
from moodscope.sources.tables import POST_COLUMNS, spread_small_input

DAY_MS = 86400000

TAG_COLUMNS = ["post_id", "crawled_at", "nick", "post_timestamp", "sentiment", "language"]

# Largest watch-list broadcast to every task: cleaned terms are short strings,
# so this many rows stay well under a hundred megabytes. A longer list is
# joined by a salted shuffle on the n-gram instead.
BROADCAST_MAX_TERMS = 1_000_000

# Largest author table broadcast to every task (one row per author: a nick
# and a weight). Beyond it the weights join is salted.
BROADCAST_MAX_AUTHORS = 2_000_000


def load_terms(watch_terms: DataFrame) -> DataFrame:
    """Distinct cleaned terms; NULL terms and terms that clean to '' are left out."""
    cleaned = normalize_text_col("term")
    return watch_terms.select(cleaned.alias("term")).where(F.col("term") != "").distinct()


def term_profile(terms: DataFrame) -> tuple[int, list[int]]:
    """(number of terms, their distinct word counts), from one small aggregate.

    The word counts are a handful of small integers, bounded by the longest
    term, not by the number of terms.
    """
    row = terms.agg(
        F.count(F.lit(1)).alias("n"),
        F.array_sort(F.collect_set(F.size(F.split("term", " ")))).alias("lengths"),
    ).first()
    return int(row["n"]), [int(x) for x in (row["lengths"] or [])]


def _ngram_pattern(n: int) -> str:
    """Java regex capturing, at every word start, the n words from there.

    A zero-width match at each position preceded by the start or a space,
    whose lookahead captures n space-separated words followed by the end or
    a space; ``regexp_extract_all`` collects every capture in one pass.
    """
    return r"(?<![^ ])(?=((?:[^ ]+ ){%d}[^ ]+)(?![^ ]))" % (n - 1)


def ngrams_col(text: Column, tokens: Column, lengths: list[int]) -> Column:
    """Distinct word n-grams of cleaned text for the given n, skipping the whole text.

    ``text`` is single-spaced and trimmed and ``tokens`` is its split on
    spaces. An n-gram as long as the text itself is the text, which never
    matches (a post that is exactly the term does not count), so only
    n < number of words.
    """
    size = F.size(tokens)
    empty = F.array().cast("array<string>")
    parts = []
    for n in lengths:
        grams = tokens if n == 1 else F.regexp_extract_all(text, F.lit(_ngram_pattern(n)), 1)
        parts.append(F.when(size > F.lit(n), grams).otherwise(empty))
    if not parts:
        return empty
    return F.array_distinct(F.concat(*parts) if len(parts) > 1 else parts[0])


def phrases_col(text: Column, max_words: int) -> Column:
    """Distinct runs of one to ``max_words`` neighbouring words of cleaned text; none for empty text."""
    runs = [F.regexp_extract_all(text, F.lit(_ngram_pattern(n)), 1) for n in range(2, max_words + 1)]
    return F.array_distinct(F.concat(F.array_remove(F.split(text, " "), ""), *runs))


def tag_terms(
    posts: DataFrame,
    terms: DataFrame,
    keep: list[str] | None = None,
    lengths: list[int] | None = None,
    term_count: int | None = None,
    broadcast_max: int | None = None,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """One row per post row and term it mentions, with the ``keep`` columns.

    ``lengths`` (the terms' word counts) and ``term_count`` are looked up in
    one small aggregate when not given; a stream passes them once for all
    its micro-batches. Up to ``broadcast_max`` (default BROADCAST_MAX_TERMS)
    terms are broadcast, so the posts never leave their task. With a longer list
    a Bloom filter drops the n-grams that are no terms. Only the others are
    shuffled, with salt, so a hot n-gram spreads over ``salt_buckets`` tasks.
    """
    keep = list(keep or TAG_COLUMNS)
    if lengths is None or term_count is None:
        term_count, lengths = term_profile(terms)
    if broadcast_max is None:
        broadcast_max = BROADCAST_MAX_TERMS
    texts = spread_small_input(posts.where(F.col("content").isNotNull())).select(*keep, normalize_text_col("content").alias("_text"))
    if term_count <= broadcast_max:
        return _tag_by_first_word(texts, terms).select(*_order(keep))
    grams = texts.select(*keep, "_text", F.split("_text", " ").alias("_tokens")).select(
        *keep, F.explode(ngrams_col(F.col("_text"), F.col("_tokens"), lengths)).alias("term")
    )
    grams = drop_unmatched(grams, terms, "term", term_count)
    return salted_join(grams, terms.select("term"), ["term"], "inner", salt_buckets).select(*_order(keep))


def _tag_by_first_word(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Each distinct word of a text meets the terms that begin with it; the rest of these is looked for in the text.

    The terms are broadcast, so the text itself is never copied or moved.
    """
    padded = {c: F.concat(F.lit(" "), c, F.lit(" ")) for c in ("_text", "term")}
    words = texts.withColumn("_text", padded["_text"]).withColumn("_word", F.explode(F.array_distinct(F.split(F.trim("_text"), " "))))
    by_word = terms.select("term", F.substring_index("term", " ", 1).alias("_word"), padded["term"].alias("_term"))
    found = ((F.col("_word") == F.col("term")) | F.contains("_text", "_term")) & (F.col("_text") != F.col("_term"))
    return words.join(F.broadcast(by_word), "_word").where(found)


def _order(keep: list[str]) -> list[str]:
    if keep == TAG_COLUMNS:
        return ["post_id", "crawled_at", "nick", "term", "post_timestamp", "sentiment", "language"]
    return [*keep, "term"]


def posts_with_any_term(posts: DataFrame, terms: DataFrame) -> DataFrame:
    """Post rows that mention at least one term, each row once, repeats kept.

    Rows equal in (post_id, crawled_at) are copies, so the matched keys are a
    semi-join filter that keeps every copy of a matching row.
    """
    keys = tag_terms(posts, terms, keep=["post_id", "crawled_at"]).select("post_id", "crawled_at").distinct()
    return posts.join(keys, ["post_id", "crawled_at"], "left_semi").select(*POST_COLUMNS)


def terms_per_post(tagged: DataFrame) -> DataFrame:
    """Per post_id, the distinct terms any of its rows mentions, sorted."""
    return tagged.groupBy("post_id").agg(F.array_sort(F.collect_set("term")).alias("terms"))


def term_totals(tagged: DataFrame) -> DataFrame:
    """Per term: sentiment sum, counting rows, total relevance (one per row)."""
    return tagged.groupBy("term").agg(
        F.coalesce(F.sum(F.col("sentiment").cast("long")), F.lit(0)).alias("sentiment_sum"),
        F.count(F.lit(1)).alias("processed_posts"),
        F.count(F.lit(1)).cast("double").alias("total_relevance"),
    )


def term_scores(totals: DataFrame) -> DataFrame:
    """result = (sentiment_sum / total_relevance + 1) / 2 per term."""
    return totals.select(
        "term",
        "processed_posts",
        "total_relevance",
        polarity("sentiment_sum", "total_relevance").alias("result"),
    )


def order_terms(scores: DataFrame) -> DataFrame:
    """Terms in binary (code point) order; the sort runs on one row per term."""
    return scores.orderBy(F.col("term").cast("binary"))


def latest_author_weights(weights: DataFrame) -> DataFrame:
    """Each author's latest weight update; a NULL latest weight stays NULL."""
    latest = F.max_by(F.col("relevance"), F.col("updated_at"))
    return weights.groupBy("nick").agg(latest.alias("relevance"), F.max("updated_at").alias("updated_at"))


def with_relevance(
    posts: DataFrame,
    weights: DataFrame | None = None,
    keep: list[str] | None = None,
    broadcast_max: int | None = None,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Each post row with its author's latest weight, 1.0 when there is none.

    A left join on the exact nick against one row per author. The authors
    are counted first: up to ``broadcast_max`` (default BROADCAST_MAX_AUTHORS)
    of them are broadcast, so the
    posts never move; more are joined by a salted shuffle, so a hot author
    (a bot writing a third of all rows) spreads over ``salt_buckets`` tasks.
    """
    keep = list(keep or ["post_id", "crawled_at", "nick"])
    if weights is None:
        return posts.select(*keep, F.lit(1.0).alias("relevance"))
    latest = latest_author_weights(weights).select("nick", F.col("relevance").alias("_w"))
    if broadcast_max is None:
        broadcast_max = BROADCAST_MAX_AUTHORS
    authors = latest.count()
    narrow = posts.select(*dict.fromkeys([*keep, "nick"]))
    joined = bounded_join(narrow, latest, ["nick"], "left", authors, broadcast_max, salt_buckets)
    return joined.select(*keep, F.coalesce("_w", F.lit(1.0)).alias("relevance"))


def weighted_term_totals(tagged: DataFrame, weights: DataFrame) -> DataFrame:
    """Per term: counting rows, sum of weights, and the weighted sentiment sum.

    A weight is constant per author, so the rows are first reduced to one per
    (term, author) — combined map-side, which folds a bot writing a large
    share of all rows into a handful of partial rows — and only those meet
    the weights: sum(w) = sum over authors of n * w, sum(w * s) = sum of w * s.
    """
    per_author = tagged.groupBy("term", "nick").agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.col("sentiment").cast("long")), F.lit(0)).alias("s"),
    )
    weighted = with_relevance(per_author, weights, keep=["term", "n", "s"])
    return weighted.groupBy("term").agg(
        F.sum("n").cast("long").alias("processed_posts"),
        F.sum(F.col("n").cast("double") * F.col("relevance")).cast("double").alias("total_relevance"),
        F.sum(F.col("relevance") * F.col("s").cast("double")).alias("weighted_sum"),
    )


def top_author_share(tagged: DataFrame) -> DataFrame:
    """Per term: mentions, distinct authors, the most active author and its share.

    Two algebraic aggregates: counts per (term, author), then per term the
    total, the number of authors and the author with the most mentions (ties
    go to the author name that sorts first). A bot behind a term shows up as a
    share near 1. A hot author is combined map-side in the first aggregate.
    """
    per_author = tagged.groupBy("term", "nick").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("nick").alias("nick")))
    agg = per_author.groupBy("term").agg(
        F.sum("n").cast("long").alias("mentions"),
        F.count(F.lit(1)).alias("authors"),
        best.alias("_best"),
    )
    return agg.select(
        "term",
        "mentions",
        "authors",
        F.col("_best.nick").alias("top_author"),
        (-F.col("_best.neg_n")).cast("long").alias("top_author_mentions"),
        ((-F.col("_best.neg_n")).cast("double") / F.col("mentions").cast("double")).alias("top_author_share"),
    )


def term_activity(tagged: DataFrame) -> DataFrame:
    """Per (term, language): first and last UTC day mentioned, mentions, active days.

    ``tagged`` holds term, language and post_timestamp (epoch ms). Counts per
    (term, language, day) come first, then per (term, language); both are
    algebraic, so a hot term folds into one partial row per task and day, and
    the distinct days are counted from those rows, not from the posts.
    """
    day = F.floor(F.col("post_timestamp") / F.lit(DAY_MS)).cast("int")
    per_day = tagged.groupBy("term", "language", day.alias("day")).agg(F.count(F.lit(1)).alias("n"))
    agg = per_day.groupBy("term", "language").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.sum("n").cast("long").alias("mentions"),
        F.count(F.lit(1)).alias("active_days"),
    )
    return agg.select(
        "term",
        "language",
        F.date_from_unix_date("first_day").alias("first_seen"),
        F.date_from_unix_date("last_day").alias("last_seen"),
        "mentions",
        "active_days",
    )
