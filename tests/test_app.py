"""The command-line entry point: one program, a mode option, stored results."""

from __future__ import annotations

import json

from conftest import make_posts
from golden import GOLDEN_POSTS, GOLDEN_TERMS
from moodscope.plans import app
from moodscope.sources.store import read_append_table, read_latest_version
from moodscope.sources.tables import SEARCH_COUNTS_SCHEMA, SEARCH_RESULTS_SCHEMA, TERM_RESULTS_SCHEMA


def test_options_default_like_the_search_job():
    args = app.parse_args(["--store", "s", "--posts", "p"])
    assert (args.mode, args.search_query, args.language) == ("search", ".", "en")
    assert (args.start_timestamp, args.stop_timestamp, args.window_size, args.job_tag) == (
        1500000000000, 1600000000000, 900000, "untagged",
    )


def test_both_modes_through_main(spark, scratch):
    posts, terms, store = f"{scratch}/posts", f"{scratch}/terms", f"{scratch}/store"
    make_posts(spark, GOLDEN_POSTS).write.parquet(posts)
    spark.createDataFrame([(i, t) for i, t in enumerate(GOLDEN_TERMS)], "term_id long, term string").write.parquet(terms)
    app.main(["--store", store, "--posts", posts, "-q", "Café", "-b", "1000", "-e", "1250", "-w", "100", "-i", "job-1"])
    stored = read_append_table(spark, f"{store}/search_results", SEARCH_RESULTS_SCHEMA).collect()
    assert [r["job_id"] for r in stored] == ["job-1"]
    assert json.loads(stored[0]["result"])["global"]["matches"] == 5
    assert dict(read_latest_version(spark, f"{store}/search_counts", SEARCH_COUNTS_SCHEMA).collect()) == {"cafe": 1}
    app.main(["--store", store, "--posts", posts, "--mode", "watch", "--terms", terms, "-b", "1000", "--now", "1250"])
    rows = {r["term"]: r["processed_posts"] for r in read_append_table(spark, f"{store}/term_results", TERM_RESULTS_SCHEMA).collect()}
    assert rows == {"cafe": 3, "new": 2, "new york": 1}
