"""Language and sentiment learned from other posts, on the test tables and on made-up rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, make_posts
from moodscope.plans import post_labels as P
from moodscope.sources.tables import POSTS_SCHEMA, read_named

# Made-up posts: only the words tell the language and the mood.
ROWS = [(k, f"the {w} is here {k}", 1000, 1, "en") for k, w in enumerate(["sun", "sea", "joy"] * 20)]
ROWS += [(100 + k, f"el {w} es malo {k}", 1000, -1, "es") for k, w in enumerate(["sol", "mar", "dia"] * 20)]
ODD = [
    (200, "the joy is the sun", 1000, None, None), (201, "el mar es el sol", 1000, None, "en-US"), (202, None, 1000, None, "fr"),
    (203, "123 :-)", 1000, None, "und"), (204, "", None, None, None), (205, "the sea " * 20000, 1000, None, " es"), (206, None, None, 1, None),
]


def test_posts_without_labels_get_those_of_similar_posts(spark):
    posts = make_posts(spark, ROWS + ODD + ODD[:1])
    language = {r.post_id: r.written_in for r in P.relabel_languages(posts).collect()}
    assert [language[k] for k in range(200, 207)] == ["en", "es", None, None, None, "en", None]
    scored = P.score_unscored_posts(posts).collect()
    assert len(scored) == len(ROWS) + len(ODD) + 1
    filled = {r.post_id: r.filled for r in scored}
    assert (filled[200], filled[201], filled[202], filled[205], filled[206]) == (1, -1, None, 1, 1)
    assert all((r.p_neutral is None) == (r.content is None) for r in scored)


def test_a_label_has_no_influence_on_its_own_text(spark):
    posts = make_posts(spark, ROWS)
    own = F.col("content") == ROWS[0][1]
    changed = posts.withColumn("language", F.when(own, "gl").otherwise(F.col("language"))).withColumn("sentiment", F.when(own, -1).otherwise(F.col("sentiment")))
    for operator, column in ((P.relabel_languages, "written_in"), (P.score_unscored_posts, "p_negative")):
        before, after = (operator(p).where(own).first()[column] for p in (posts, changed))
        assert before == after


@pytest.mark.parametrize("rows", [[], ODD])
def test_tables_that_teach_nothing(spark, rows):
    posts = make_posts(spark, rows) if rows else spark.createDataFrame([], POSTS_SCHEMA)
    assert P.relabel_languages(posts).count() == len(rows)
    assert P.score_unscored_posts(posts).count() == len(rows)


def test_languages_agree_with_most_stored_labels(spark):
    posts = read_named(spark, data_dir(), "posts")
    found = P.relabel_languages_job(spark, data_dir())
    assert found.count() == posts.count()
    long = posts.where(F.size(F.array_distinct(P.words_col(F.col("content")))) >= 5).select("post_id", "crawled_at").distinct()
    known = found.join(long, ["post_id", "crawled_at"], "left_semi").where(F.col("language").isin(*P.LANGUAGES))
    assert known.agg(F.avg((F.col("language") == F.col("written_in")).cast("int"))).first()[0] > 0.97


def test_chances_tell_more_than_the_overall_shares(spark):
    rows = P.score_unscored_posts_job(spark, data_dir()).cache()
    assert rows.where("filled IS NULL OR abs(p_negative + p_neutral + p_positive - 1) > 1e-6 OR least(p_negative, p_neutral, p_positive) <= 0").count() == 0
    given = F.when(F.col("sentiment") < 0, F.col("p_negative")).when(F.col("sentiment") > 0, F.col("p_positive")).otherwise(F.col("p_neutral"))
    scored = rows.where("sentiment IS NOT NULL")
    loss, total = scored.agg(F.avg(-F.log(given)), F.count("*")).first()
    shares = [r["count"] / total for r in scored.groupBy(F.signum("sentiment").alias("sign")).count().collect()]
    assert loss < 0.98 * -sum(s * math.log(s) for s in shares)
