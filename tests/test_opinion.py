"""Periods of opinion and reach of terms, against exhaustive search and plain counts on made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import defaultdict

import numpy as np
from moodscope.operators.reach import daily_reach, reach_by_period
from moodscope.operators.shifts import cheapest_split, opinion_shifts


def _exhaustive(windows, price):
    """Tries every split of a short series."""
    n, found = len(windows), []
    for k in range(n):
        for cuts in itertools.combinations(range(1, n), k):
            ends, cost, start = [*cuts, n], 0.0, 0
            for end in ends:
                values = [v for w in windows[start:end] for v in w]
                cost += price + sum((v - np.mean(values)) ** 2 for v in values)
                start = end
            found.append((cost, len(ends), ends))
    least = min(f[0] for f in found)
    return min((f for f in found if f[0] <= least + 1e-6), key=lambda f: f[1:])[2]


def _sums(windows):
    return [np.array([f(w) for w in windows]) for f in (len, sum, lambda w: sum(v * v for v in w))]


def test_split_equals_exhaustive_search():
    random.seed(1)
    for _ in range(400):
        windows = [[random.choice([[-1, 0, 1], [1], [-1], [0]][random.randint(0, 3)]) for _ in range(random.randint(1, 6))] for _ in range(random.randint(1, 9))]
        price = random.choice([0.5, 1.0, 2.0])
        assert cheapest_split(*_sums(windows), price) == _exhaustive(windows, price), windows


def test_planted_change_is_found_and_steady_series_stay_whole(spark):
    rows = []
    for day in range(1, 2001):
        rows.append(("changed", day, 10, 9 if day > 700 else 1, 1 if day > 700 else 9))
        rows.append(("steady", day, 10, 5, 3))
    trends = spark.createDataFrame(rows, "term string, window_end long, processed_posts long, pos_matches long, neg_matches long")
    found = sorted(tuple(r) for r in opinion_shifts(trends).collect())
    assert [r[:4] for r in found] == [("changed", 1, 700, 7000), ("changed", 701, 2000, 13000), ("steady", 1, 2000, 20000)]
    assert [r[5] for r in found][::2] == [None, None] and abs(found[1][5] - 0.8) < 1e-9
    assert opinion_shifts(trends.limit(0)).count() == 0


def test_reach_counts_people_once_in_each_period(spark):
    random.seed(3)
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(random.choice(["a", "b"]), f"u{random.randint(0, 60)}", int((start + dt.timedelta(hours=random.randint(0, 1500))).timestamp() * 1000)) for _ in range(900)]
    people, posts = defaultdict(set), defaultdict(int)
    for term, nick, ms in rows + rows[:50]:
        day = dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc).date()
        periods = {"day": day, "week": day - dt.timedelta(days=day.weekday()), "month": day.replace(day=1), "all": dt.date(2024, 1, 1)}
        for key in ((term, period, first) for period, first in periods.items()):
            people[key].add(nick)
            posts[key] += 1
    tagged = spark.createDataFrame(rows + rows[:50], "term string, nick string, post_timestamp long")
    found = {(r.term, r.period, r.period_start): r for r in reach_by_period(daily_reach(tagged), "2024-01-01").collect()}
    assert {k: r.processed_posts for k, r in found.items()} == posts
    assert all(abs(r.authors - len(people[k])) <= 1 for k, r in found.items())
