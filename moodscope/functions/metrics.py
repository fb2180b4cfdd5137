"""Sentiment metrics from totals, with zero divisors turned into zero.

The eight metrics, in report order:

* polarity = (sentiment_sum / matches + 1) / 2, 0 when there are no matches
* matches, pol_matches = pos + neg, neutral_matches = matches - pol_matches
* pos_matches, pos_pol_ratio = pos / pol_matches (0 when no post is polarised)
* neg_matches, neg_pol_ratio = neg / pol_matches (0 when no post is polarised)

``try_divide`` keeps the division total under ANSI mode; the coalesce to zero
comes after the rescaling, so an empty input reads polarity 0, not 0.5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

METRIC_COLUMNS = [
    "polarity",
    "matches",
    "pol_matches",
    "neutral_matches",
    "pos_matches",
    "pos_pol_ratio",
    "neg_matches",
    "neg_pol_ratio",
]


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double, 0.0 when den is 0."""
    return F.coalesce(F.try_divide(_c(num).cast("double"), _c(den).cast("double")), F.lit(0.0))


def polarity(sentiment_sum: Column | str, count: Column | str) -> Column:
    """(mean sentiment + 1) / 2, 0.0 when count is 0."""
    mean = F.try_divide(_c(sentiment_sum).cast("double"), _c(count).cast("double"))
    return F.coalesce((mean + F.lit(1.0)) / F.lit(2.0), F.lit(0.0))


def metric_columns(
    sentiment_sum: Column | str = "sentiment_sum",
    matches: Column | str = "matches",
    positives: Column | str = "pos_matches",
    negatives: Column | str = "neg_matches",
) -> list[Column]:
    """The eight metrics, in report order, as columns over a totals row."""
    pos = _c(positives).cast("long")
    neg = _c(negatives).cast("long")
    m = _c(matches).cast("long")
    pol = pos + neg
    return [
        polarity(sentiment_sum, m).alias("polarity"),
        m.alias("matches"),
        pol.alias("pol_matches"),
        (m - pol).alias("neutral_matches"),
        pos.alias("pos_matches"),
        safe_ratio(pos, pol).alias("pos_pol_ratio"),
        neg.alias("neg_matches"),
        safe_ratio(neg, pol).alias("neg_pol_ratio"),
    ]


def count_totals(sentiment: Column | str = "sentiment") -> list[Column]:
    """Aggregates of a group of counting rows: sum, count, positives, negatives.

    All four are algebraic, so Spark combines them map-side before the shuffle
    and a hot key costs one partial row per task.
    """
    s = _c(sentiment)
    return [
        F.coalesce(F.sum(s.cast("long")), F.lit(0)).alias("sentiment_sum"),
        F.count(F.lit(1)).alias("matches"),
        F.count(F.when(s > 0, True)).alias("pos_matches"),
        F.count(F.when(s < 0, True)).alias("neg_matches"),
    ]


def flagged_totals(flag: Column | str, sentiment: Column | str = "sentiment") -> list[Column]:
    """:func:`count_totals` over only the rows where ``flag`` is true.

    Lets a grouped aggregate do the row selection itself, so an expensive
    per-row test runs where the aggregate's input is computed instead of in
    a filter the optimizer may move elsewhere; groups with no flagged row
    come out with ``matches`` 0.
    """
    f = _c(flag)
    s = _c(sentiment)
    return [
        F.coalesce(F.sum(F.when(f, s.cast("long"))), F.lit(0)).alias("sentiment_sum"),
        F.count(F.when(f, True)).alias("matches"),
        F.count(F.when(f & (s > 0), True)).alias("pos_matches"),
        F.count(F.when(f & (s < 0), True)).alias("neg_matches"),
    ]
