"""Resampling and its radix sort against plain Python, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from moodscope.llm.radix_sort import with_rank
from moodscope.llm.resampling import resample

DOCS = "doc_id bigint, text string, score string, rank int, n_features int"


def _buckets(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[k : k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(g.encode()) % 10000 for g in grams]


def _expected(rows, target, share, least):
    s = Counter(b for _, t in rows for b in _buckets(t)[1])
    t = Counter(b for x in target for b in _buckets(x)[1])
    pool, wanted = s.total() + 10000, t.total() + 10000
    result = []
    for doc_id, text in rows:
        words, found = _buckets(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * pool / ((s[b] + 1) * wanted))) for b in found)
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        result.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, words])
    able = sorted((r for r in result if r[5] >= least), key=lambda r: (-r[3], math.inf if r[0] is None else r[0]))
    for rank, r in enumerate(able[: share * len(able) // 100], 1):
        r[4] = rank
    return sorted((tuple(r[:5]) for r in result), key=str)


def test_draw_equals_plain_python(spark):
    random.seed(8)
    words = ["The", "cat", "é", "sat-on", "a", "MAT", "42", "x_y", "naïve", "\t", "end."]
    rows = [(k, " ".join(random.choices(words, k=random.randint(0, 60)))) for k in range(500)]
    rows += [(-5, "a " * 5000), (2**62, "cat " * 40), (None, "mat " * 30), (600, None), (601, ""), (1, rows[1][1])]
    target = ["the cat sat on a mat", None, "", "A MAT"]
    documents = spark.createDataFrame([(*r, "s", 1, 2) for r in rows], DOCS).repartition(5)
    benchmark = spark.createDataFrame([(k, t) for k, t in enumerate(target)], "item_id int, text string")
    for share, least in ((5, 20), (60, 1), (100, 0)):
        found = sorted((tuple(r) for r in resample(documents, benchmark, share, least).collect()), key=str)
        assert found == _expected(rows, target, share, least)
    assert resample(documents.limit(0), benchmark).count() == 0
    assert resample(documents, benchmark.limit(0)).where("rank IS NOT NULL").count() == share_of(rows)


def share_of(rows):
    return 5 * sum(_buckets(t)[0] >= 20 for _, t in rows) // 100


def test_ranks_of_extreme_and_equal_keys(spark):
    random.seed(9)
    rows = [(random.choice([-(2**63), 2**63 - 1, -1, 0, 5, random.getrandbits(60)]), random.randint(-3, 3)) for _ in range(700)]
    table = spark.createDataFrame([*rows, (None, None)], "a bigint, b int").repartition(6)
    found = sorted(with_rank(table, [F.col("a"), F.col("b")]).collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in found] == list(range(1, len(rows) + 2))
    last = 2**63 - 1
    key = lambda r: (last if r[0] is None else r[0], last if r[1] is None else r[1])
    assert [key(r) for r in found] == sorted([key(r) for r in rows] + [(last, last)])
    same = with_rank(spark.range(50).select(F.lit(1).alias("a")), [F.col("a")])
    assert sorted(r["rank"] for r in same.collect()) == list(range(1, 51))
