"""Jobs that lay out, ingest and stream the post table.

Outputs go to a fresh folder of the shared checkpoint location per call.
The streaming jobs read ``<tables_dir>/posts.parquet`` as a file stream, so
every file present is processed once; pointed at a landing folder that keeps
receiving files, the same functions pick up only the new files on each run.
"""

from __future__ import annotations

from moodscope.operators.terms import load_terms
from moodscope.plans.search_jobs import APRIL_FIRST, DAY_MS, SPAN_START, SPAN_STOP, STANDARD_SEARCH
from moodscope.plans.watch_jobs import DEFAULT_START, LANGUAGE, NOW, _seeded_results
from moodscope.session import ensure_utc, work_dir
from moodscope.sources import layout as L
from moodscope.sources.tables import POST_COLUMNS, read_named, table_path
from moodscope.streaming import jobs as SJ


def post_stream_source(tables_dir: str) -> str:
    """A file-stream path for the post table: a glob naming exactly its file.

    The file stream source lists a folder or a glob; the braces make the
    table's own name a one-alternative glob, so the other tables in the same
    folder are not picked up.
    """
    return f"{tables_dir.rstrip('/')}/{{posts.parquet}}"


def layout_posts_job(spark, tables_dir):
    """Lay the post table out by day with salt and time key; return it."""
    ensure_utc(spark)
    out = f"{work_dir(spark, 'layout')}/posts"
    L.write_layout(L.layout_posts(read_named(spark, tables_dir, "posts")), out)
    return L.read_layout(spark, out)


def scan_time_range_job(spark, tables_dir):
    """One UTC day read from the laid-out table, pruning every other day."""
    ensure_utc(spark)
    out = f"{work_dir(spark, 'layout')}/posts"
    L.write_layout(L.layout_posts(read_named(spark, tables_dir, "posts")), out)
    return L.scan_time_range(spark, out, *APRIL_FIRST)


def ingest_posts_job(spark, tables_dir):
    ensure_utc(spark)
    root = work_dir(spark, "ingest")
    return L.ingest_posts(spark, table_path(tables_dir, "posts"), f"{root}/posts", f"{root}/quarantine")


def stream_ingest_posts_job(spark, tables_dir):
    ensure_utc(spark)
    root = work_dir(spark, "stream-ingest")
    return SJ.stream_ingest_posts(
        spark, post_stream_source(tables_dir), f"{root}/posts", f"{root}/quarantine", f"{root}/checkpoints"
    )


def stream_new_posts_job(spark, tables_dir):
    ensure_utc(spark)
    root = work_dir(spark, "stream-new")
    results = read_named(spark, tables_dir, "term_results")
    return SJ.stream_new_posts(
        spark, post_stream_source(tables_dir), results, DEFAULT_START, NOW, f"{root}/posts", f"{root}/checkpoints"
    ).select(*POST_COLUMNS)


def stream_search_windows_job(spark, tables_dir):
    ensure_utc(spark)
    root = work_dir(spark, "stream-search")
    opts = STANDARD_SEARCH
    return SJ.stream_search_windows(
        spark,
        post_stream_source(tables_dir),
        opts.search_query,
        opts.language,
        SPAN_START,
        SPAN_STOP,
        DAY_MS,
        f"{root}/windows",
        f"{root}/checkpoints",
    )


def stream_track_terms_job(spark, tables_dir):
    ensure_utc(spark)
    table = _seeded_results(spark, tables_dir)
    terms = load_terms(read_named(spark, tables_dir, "watch_terms"))
    root = work_dir(spark, "stream-terms")
    return SJ.stream_track_terms(
        spark, post_stream_source(tables_dir), terms, table, LANGUAGE, DEFAULT_START, NOW, f"{root}/checkpoints"
    )


_POSTS_SQL = ", ".join(POST_COLUMNS).replace("crawled_at", "crawled_at::TIMESTAMP AS crawled_at")
_LAYOUT_SQL_COLUMNS = f"""{_POSTS_SQL},
       lpad(CAST(((post_id % 32) + 32) % 32 AS VARCHAR), 2, '0') AS salt,
       CASE WHEN post_timestamp >= 0 THEN lpad(CAST(9223372036854775807 - post_timestamp AS VARCHAR), 19, '0') END AS time_key,
       CASE WHEN post_timestamp >= 0 THEN CAST(make_timestamp(post_timestamp * 1000) AS DATE) END AS day"""
LAYOUT_POSTS_SQL = f"SELECT {_LAYOUT_SQL_COLUMNS} FROM posts"
SCAN_TIME_RANGE_SQL = (
    f"SELECT {_POSTS_SQL} FROM posts WHERE post_timestamp BETWEEN {APRIL_FIRST[0]} AND {APRIL_FIRST[1]}"
)
INGEST_POSTS_SQL = f"""
SELECT {_LAYOUT_SQL_COLUMNS} FROM posts
WHERE content IS NOT NULL AND post_timestamp IS NOT NULL AND sentiment IS NOT NULL AND language IS NOT NULL"""
