"""Periodic runs against a search that tries every period at every word, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
import time
from fractions import Fraction

from moodscope.llm.periodic_runs import collapse, find_runs, periodic_runs, summarise_runs


def _plain(words):
    """Every stretch with a period, tried one by one."""
    runs = {}
    for period in range(1, len(words)):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(6, 4 * period):
                runs.setdefault((start, length), period)
            start = end + 1
    return sorted((s, n, p) for (s, n), p in runs.items())


def test_runs_equal_the_plain_search():
    random.seed(3)
    for k in range(1500):
        letters = random.choice(["ab", "abc", "abcdefgh"])
        words = [random.choice(letters).encode() for _ in range(random.randint(0, 60))]
        for _ in range(random.randint(0, 3)):
            phrase = [random.choice(letters + "xyz").encode() for _ in range(random.randint(1, 7))]
            at = random.randint(0, len(words))
            words[at:at] = (phrase * 9)[: random.randint(1, 9 * len(phrase))]
        assert find_runs(words) == _plain(words), words


def test_long_texts_take_seconds():
    random.seed(4)
    many = [str(random.randrange(300)).encode() for _ in range(200_000)]
    start = time.monotonic()
    assert find_runs([b"x"] * 200_000) == [(0, 200_000, 1)]
    assert find_runs(many[:5000] * 40) == [(0, 200_000, 5000)]
    assert find_runs(many) == []
    assert time.monotonic() - start < 30


def test_only_the_first_period_stays():
    words = b"so a b a b a b a b a end".split()
    runs = find_runs(words)
    assert runs == [(1, 9, 2)]
    assert collapse(words, runs) == b"so a b end"


def test_rows_with_odd_texts(spark):
    texts = ["", None, " \n", "a", "x " * 7, "é é é é é é", "go on " * 4 + "z z z z z z z", "a b " * 6]
    rows = [(k, t, "r") for k, t in enumerate(texts)] + [(None, "x " * 7, "r")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, runs string")
    found = periodic_runs(documents)
    for row in summarise_runs(found).collect():
        words = (dict(enumerate(texts)).get(row.doc_id, "x " * 7) or "").encode().split()
        runs = _plain(words)
        best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=(None, None, None))
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *best)
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert row.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(collapse(words, runs)).hexdigest()
    assert periodic_runs(documents.limit(0)).count() == 0
