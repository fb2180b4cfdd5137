"""Mends the labels that searches and watch-list runs rely on.

Both leave out posts without a sentiment, and posts whose language label is
missing, odd or wrong. Here the other posts teach what the labels should be,
and the posts are written as a new table that either can read instead.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope.operators.text_classes import class_chances, words_col
from moodscope.session import ensure_utc, work_dir
from moodscope.sources.tables import read_named, spread_small_input

LANGUAGES = ("en", "es", "pt", "fr", "de", "gl")
# The sentiment model is fitted in many passes, so each fit takes about so many scored posts at most.
MAX_SCORED_POSTS = 2_000_000


def relabel_languages(posts: DataFrame) -> DataFrame:
    """The posts with ``written_in``: the language that their text is written in.

    It is one of LANGUAGES, judged by the words of the text alone, and null for
    posts without any letter. One pass over the posts learns the words.
    """
    label = F.array_position(F.array(*map(F.lit, LANGUAGES)), F.col("language")) - 1
    found = class_chances(spread_small_input(posts), "content", words_col(F.col("content")), label, len(LANGUAGES), NaiveBayes(smoothing=0.1))
    best = F.array_position("chances", F.array_max("chances"))
    written_in = F.when(F.col("content").rlike(r"\p{L}"), F.element_at(F.array(*map(F.lit, LANGUAGES)), best.cast("int")))
    return found.select(*posts.columns, written_in.alias("written_in"))


def score_unscored_posts(posts: DataFrame, max_rows: int = MAX_SCORED_POSTS) -> DataFrame:
    """The posts with the chances of a negative, neutral and positive sentiment, and ``filled``.

    The chances follow from the words, signs and author of a post, and are null
    without text. ``filled`` is the stored sentiment, else the likeliest of -1,
    0 and 1; of equally likely ones it is 0, then -1.
    """
    lower = F.lower("content")
    pieces = F.array_distinct(F.concat(F.split(lower, r"\s+"), words_col(F.col("content"))))
    features = F.coalesce(F.array_append(pieces, F.concat(F.lit("author "), "nick")), F.array().cast("array<string>"))
    label = F.when(F.col("content").isNotNull(), F.signum("sentiment") + 1)
    model = LogisticRegression(family="multinomial", regParam=0.005, maxIter=30, standardization=False)
    found = class_chances(spread_small_input(posts), "content", features, label, 3, model, max_rows)
    tiny = 1e-9  # keeps every chance above zero
    chances = [F.when(F.col("content").isNotNull(), (F.col("chances")[k] + tiny) / (1 + 3 * tiny)) for k in range(3)]
    scored = found.select(*posts.columns, *(c.alias(n) for c, n in zip(chances, ("p_negative", "p_neutral", "p_positive"))))
    best = F.greatest("p_negative", "p_neutral", "p_positive")
    likeliest = F.when(F.col("p_neutral") == best, 0).when(F.col("p_negative") == best, -1).when(F.col("p_positive") == best, 1)
    return scored.withColumn("filled", F.coalesce("sentiment", likeliest))


def relabel_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all posts as a new table labelled by the language they are written in.

    The table keeps the old label as ``stored_language``. Returns both labels of every row.
    """
    ensure_utc(spark)
    table = f"{work_dir(spark, 'relabelled')}/posts"
    found = relabel_languages(read_named(spark, tables_dir, "posts")).withColumn("stored_language", F.col("language"))
    found.withColumn("language", F.coalesce("written_in", "language")).write.parquet(table)
    return spark.read.parquet(table).select("post_id", "crawled_at", F.col("stored_language").alias("language"), "written_in")


def score_unscored_posts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all posts as a new table in which every post with text has a sentiment.

    The table keeps the old one as ``stored_sentiment``. Returns the chances of every row with text.
    """
    ensure_utc(spark)
    table = f"{work_dir(spark, 'scored')}/posts"
    found = score_unscored_posts(read_named(spark, tables_dir, "posts")).withColumnRenamed("sentiment", "stored_sentiment")
    found.withColumnRenamed("filled", "sentiment").write.parquet(table)
    return spark.read.parquet(table).where("content IS NOT NULL").select(
        "post_id", "crawled_at", F.col("stored_sentiment").alias("sentiment"), "p_negative", "p_neutral", "p_positive",
        F.col("sentiment").alias("filled"),
    )
