"""Words and phrases that many authors suddenly use."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodscope.functions.text import normalize_text_col
from moodscope.functions.timecols import day_col
from moodscope.operators.terms import phrases_col
from moodscope.sources.tables import spread_small_input

MAX_WORDS = 3
EARLIER_DAYS = 7
MIN_AUTHORS = 10
# How many times its earlier share of the authors a phrase must exceed.
MIN_GROWTH = 5
# The phrases of so many posts are counted by one task.
POSTS_PER_PART = 20_000


def daily_authors(posts: DataFrame) -> DataFrame:
    """(phrase, day, authors): how many different authors use each phrase of one to three words on a day."""
    used = spread_small_input(posts).select(day_col("post_timestamp").alias("day"), "nick", normalize_text_col("content").alias("text"))
    phrases = used.select("day", "nick", F.explode(phrases_col(F.col("text"), MAX_WORDS)).alias("phrase"))
    # Dealt once for both the distinct authors and their number, into more parts the more posts there are.
    parts = max(int(posts.sparkSession.conf.get("spark.sql.shuffle.partitions")), posts.count() // POSTS_PER_PART)
    phrases = phrases.repartition(parts, "phrase", "day").distinct()
    return phrases.groupBy("phrase", "day").agg(F.count("nick").alias("authors"))


def emerging_phrases(posts: DataFrame, terms: DataFrame, start_ms: int) -> DataFrame:
    """Phrases of one to three words that emerge on a day, without known terms.

    ``posts`` are the rows that count, from ``start_ms`` on. A phrase emerges
    on a day if at least ten authors use it and its share of the day's authors
    is over five times its share in the seven days before. These must all lie
    in the range. A phrase inside a longer one that emerges that day with at
    least half as many authors is left out. Authors are counted, not posts, so
    a busy account counts once a day.
    """
    daily = daily_authors(posts)

    # One row per day of the range, each day also added to the seven after it.
    everyone = posts.select(day_col("post_timestamp").alias("day"), "nick").distinct().groupBy("day").agg(F.count("nick").alias("everyone"))
    later = everyone.select(F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", EARLIER_DAYS))).alias("day"), "everyone")
    earlier = later.groupBy("day").agg(F.sum("everyone").alias("everyone_before")).where("everyone_before > 0")
    first_day = F.to_date(F.timestamp_millis(F.lit(start_ms + 86_399_999)))
    days = everyone.join(earlier, "day").where(F.col("day") >= F.date_add(first_day, EARLIER_DAYS))

    week = Window.partitionBy("phrase").orderBy(F.unix_date("day")).rangeBetween(-EARLIER_DAYS, -1)
    counted = daily.withColumn("before", F.coalesce(F.sum("authors").over(week), F.lit(0))).where(F.col("authors") >= MIN_AUTHORS)
    exact = {c: F.col(c).cast("decimal(18,0)") for c in ("authors", "before", "everyone", "everyone_before")}
    grown = exact["authors"] * exact["everyone_before"] > MIN_GROWTH * exact["before"] * exact["everyone"]
    emerging = counted.join(F.broadcast(days), "day").where(grown).checkpoint()

    parts = emerging.select("day", "phrase", "authors", F.explode(phrases_col(F.col("phrase"), MAX_WORDS - 1)).alias("part"))
    longer = parts.where("part <> phrase").groupBy("day", F.col("part").alias("phrase")).agg(F.max("authors").alias("longer_authors"))
    listed = emerging.join(longer, ["day", "phrase"], "left").where("longer_authors IS NULL OR 2 * longer_authors < authors")
    return listed.join(terms.select(F.col("term").alias("phrase")), "phrase", "left_anti").select(
        "phrase",
        "day",
        "authors",
        (F.col("authors") / F.col("everyone")).alias("share"),
        (F.col("before") / F.col("everyone_before")).alias("earlier_share"),
    )
