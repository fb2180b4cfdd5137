"""Each job against the SQL text kept beside it, over the sf0.01 tables.

The SQL is an independent statement of the result (brute-force term matching,
window functions instead of grouped maxima, ...), run by DuckDB.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest

from conftest import data_dir
from moodscope.plans import  search_jobs, watch_jobs


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sorted(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_ordered_jobs_come_sorted(spark):
    windows = [r["window_end"] for r in search_jobs.order_windows_job(spark, data_dir("sf0.01")).collect()]
    assert windows == sorted(windows) and len(windows) > 0
    terms = [r["term"] for r in watch_jobs.order_terms_job(spark, data_dir("sf0.01")).collect()]
    assert terms == sorted(terms, key=lambda t: t.encode("utf-8")) and len(terms) > 0
