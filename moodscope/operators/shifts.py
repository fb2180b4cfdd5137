"""Splits a term's history into periods of steady opinion.

A split costs a fixed price per period, plus the squared distance of every post's
sentiment class from the mean of its period. The cheapest split is found exactly, by
dynamic programming over the term's windows from the last to the first. An end of a period
that another one has beaten for good is not tried again, so a long steady history takes
little more time than a short one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRICE = 10.0
# Costs this close count as equal: then fewer periods win, then the earlier first end.
TIE = 1e-6
_PERIODS = "term string, first_window long, last_window long, processed_posts long, polarity double, change double"


def cheapest_split(posts: np.ndarray, total: np.ndarray, squares: np.ndarray, price: float = PRICE) -> list[int]:
    """The end of each period, as a position after its last window.

    Per window: the number of posts, and the sums of their values and squared values.
    """
    n = len(posts)
    count, value, square = (np.append(0, np.cumsum(x)).astype(float) for x in (posts, total, squares))
    cost, periods, end = np.zeros(n + 1), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    ends = np.array([n])  # ascending
    for start in range(n - 1, -1, -1):
        spread = square[ends] - square[start] - (value[ends] - value[start]) ** 2 / (count[ends] - count[start])
        through = spread + cost[ends]
        tied = np.flatnonzero(through <= through.min() + TIE)
        best = tied[np.argmin(periods[ends[tied]])]
        cost[start], periods[start], end[start] = through[best] + price, periods[ends[best]] + 1, ends[best]
        # An end that costs more than a new period from here on can never win for an earlier start.
        ends = np.append(start, ends[through <= cost[start] + TIE])
    split, at = [], 0
    while at < n:
        at = int(end[at])
        split.append(at)
    return split


def _periods(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("window_end")
    posts, total = rows.processed_posts.to_numpy(), (rows.pos_matches - rows.neg_matches).to_numpy()
    last = np.array(cheapest_split(posts, total, (rows.pos_matches + rows.neg_matches).to_numpy()))
    first = np.append(0, last[:-1])
    size, value = np.add.reduceat(posts, first), np.add.reduceat(total, first)
    window, polarity = rows.window_end.to_numpy(), (value / size + 1) / 2
    return pd.DataFrame({
        "term": rows.term.iloc[0], "first_window": window[first], "last_window": window[last - 1],
        "processed_posts": size, "polarity": polarity, "change": np.append(np.nan, np.diff(polarity)),
    })


def opinion_shifts(trends: DataFrame) -> DataFrame:
    """One row per term and period of steady opinion, with the change from the period before.

    ``trends`` holds, per term and non-empty window, window_end, processed_posts,
    pos_matches and neg_matches. A term's windows go to one task; their number depends
    on the range, not on the posts.
    """
    windows = trends.select("term", "window_end", "processed_posts", "pos_matches", "neg_matches")
    found = windows.groupBy("term").applyInPandas(_periods, _PERIODS)
    return found.withColumn("change", F.when(~F.isnan("change"), F.col("change")))
