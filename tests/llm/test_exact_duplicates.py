"""Exact duplicates against a plain dictionary, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from moodscope.llm.content_sort import exact_duplicates

DOCS = "doc_id bigint, text string, part int, kept string"


def _expected(rows, largest=True):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    best = {t: (max if largest else min)((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    digest = {t: hashlib.sha256(t.encode()).hexdigest() for t in groups}
    return sorted(((i, best[t or ""], len(groups[t or ""]), digest[t or ""]) for i, t in rows), key=str)


def _found(result):
    return sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in result), key=str)


@pytest.fixture()
def many_tasks(spark):
    """Small ranges, so that groups of copies cross the borders of tasks."""
    settings = {"spark.sql.shuffle.partitions": "7", "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.execution.arrow.maxRecordsPerBatch": "5"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("largest", [True, False])
def test_groups_equal_a_dictionary(spark, many_tasks, largest):
    random.seed(5)
    long = "the same long beginning " * 500
    texts = ["", None, " ", "a", "A", "é", "é", "copy", long + "1", long + "2", long]
    rows = [(k, random.choice(texts + ["copy"] * 12)) for k in range(400)] + [(500 + k, f"text {k}") for k in range(50)]
    random.shuffle(rows)
    result = exact_duplicates(spark.createDataFrame([(*r, 1, "x") for r in rows], DOCS), "largest" if largest else "smallest").collect()
    assert _found(result) == _expected(rows, largest)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in result)


def test_missing_and_repeated_ids_leave_one_row(spark, many_tasks):
    rows = [(None, "x")] * 40 + [(3, "y")] * 60 + [(None, "y"), (2, "y"), (None, None)]
    result = exact_duplicates(spark.createDataFrame([(*r, 1, "x") for r in rows], DOCS), "largest").collect()
    assert _found(result) == _expected(rows)
    assert sorted(str(r.doc_id) for r in result if r.kept) == ["3", "None", "None"]


def test_normalised_texts_and_empty_tables(spark):
    documents = spark.createDataFrame([(1, "Ab", 1, "x"), (2, "aB", 1, "x"), (3, "b", 1, "x")], DOCS)
    kept = exact_duplicates(documents, normalise=F.lower).where("kept").select("doc_id").collect()
    assert sorted(r.doc_id for r in kept) == [1, 3]
    assert exact_duplicates(documents.limit(0)).count() == 0
    with pytest.raises(ValueError):
        exact_duplicates(documents, keep="first")
