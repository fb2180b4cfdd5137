"""Coordinated accounts, associated terms and frequent values against brute force, on made-up rows."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter, defaultdict
from math import prod

import pytest
from pyspark.sql import functions as F
from moodscope.operators.associations import term_associations
from moodscope.operators.frequent import most_frequent


def _coordinated(posts):
    items = defaultdict(set)
    for nick, content in posts:
        for item in re.findall(r"(?<!\S)((?:https?://|#)\S*)", content or "", re.ASCII):
            if (item := item.rstrip(".,:;!?)")) not in ("#", "http://", "https://"):
                items[nick].add(item)
    partners = defaultdict(set)
    for a, b in itertools.combinations(items, 2):
        both = len(items[a] & items[b])
        if both >= 2 and 2 * both >= len(items[a] | items[b]):
            partners[a].add(b)
            partners[b].add(a)
    found = []
    for nick in partners:
        group, left = set(), [nick]
        while left:
            if (one := left.pop()) not in group:
                group.add(one)
                left += partners[one]
        found.append((nick, min(group), len(group), len(partners[nick])))
    return sorted(found)


def test_associations_equal_counting_all_sets(spark):
    random.seed(5)
    terms = ["new", "new york", "york", "tea", "cafe", "rare"]
    rows = []
    for _ in range(300):
        has = {t for t in terms if random.random() < (0.02 if t == "rare" else 0.4)}
        if "new york" in has:
            has |= {"new", "york"}
        rows.append((sorted(has), random.choice([-1, 0, 1])))
    posts, least = 400, 8  # a hundred more posts mention nothing
    holding = {s: [r for r in rows if set(s) <= set(r[0])] for k in range(1, 7) for s in itertools.combinations(sorted(terms), k)}
    expected = {}
    for s, having in holding.items():
        if len(having) < least or any(len(holding[tuple(sorted({*s, t}))]) == len(having) for t in set(terms) - set(s)):
            continue
        left = [t for t in s if not any(t != o and f" {t} " in f" {o} " for o in s)]
        if len(left) > 1:
            lift = len(having) / posts / prod(len(holding[t,]) / posts for t in left)
            expected[tuple(left)] = (len(having), lift, (sum(r[1] for r in having) / len(having) + 1) / 2)
    mentioned = spark.createDataFrame([r for r in rows if r[0]], "terms array<string>, sentiment int")
    found = {tuple(r.terms): (r.posts, r.lift, r.polarity) for r in term_associations(mentioned, posts, 0.02).collect()}
    assert found.keys() == expected.keys() and len(found) > 5
    assert all(found[k] == pytest.approx(expected[k]) for k in found)
    assert term_associations(mentioned.limit(0), 0).count() == 0


def test_terms_that_always_come_together_are_one_association(spark):
    """Sixty terms have 2**60 sets of terms, of which only one is closed; a rarer term makes a second one."""
    terms = [f"t{k:02d}" for k in range(60)]
    rows = [(terms, 1)] * 30 + [([*terms, "zebra"], -1)] * 10
    found = {tuple(r.terms): (r.posts, r.polarity) for r in term_associations(spark.createDataFrame(rows, "terms array<string>, sentiment int"), 40).collect()}
    assert found == {tuple(terms): (40, 0.75), (*terms, "zebra"): (10, 0.0)}


@pytest.mark.parametrize("tracked", [8, 1000, 10**7])
def test_frequent_values_are_exact(spark, tracked):
    """Too small a summary is made larger, and beyond the largest one all values are counted."""
    random.seed(6)
    values = [f"v{int(random.paretovariate(0.6))}" for _ in range(5000)] + [None] * 50
    found = most_frequent(spark.createDataFrame([(v,) for v in values], "v string").repartition(3), "v", 12, tracked).collect()
    counts = Counter(v for v in values if v)
    assert [tuple(r) for r in found] == sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:12]


def test_frequent_values_come_with_other_aggregates(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 5), ("b", 6), ("b", 7), ("c", 9), (None, 4)], "v string, x int")
    assert [tuple(r) for r in most_frequent(rows, "v", 2, also=(F.sum("x").alias("s"),)).collect()] == [("b", 3, 18), ("a", 2, 3)]
