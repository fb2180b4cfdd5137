"""Result tables with all-or-nothing appends and versioned replacement.

Two layouts over Parquet, both safe for readers while a writer runs:

* **Append tables** (term results, search results): every write lands in a
  hidden staging folder (names starting with ``_`` are skipped by Spark's
  file listing) and is then published with one directory rename as
  ``commit=<id>``. Readers see either none or all of a write's rows, and a
  failed job leaves the table as it was.
* **Versioned tables** (query counters): each replacement is a complete new
  version written beside the old one and published as ``version=<n>``;
  readers take the highest version, so a job never overwrites files it is
  still reading.

The rename refuses an existing target, so of two jobs that publish the same
version the second one fails and can start over from the new version. It is
atomic on HDFS and local disks, where these tables must lie; object stores have
no such rename.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COMMIT_COLUMN = "commit"
VERSION_COLUMN = "version"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def _list_children(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory()]


def _remove_own(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this module created in the same run."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def _publish(spark: SparkSession, staging: str, final: str) -> None:
    """Renames a staged folder; an error if ``final`` exists, also if another job has just made it."""
    fs, src = _fs(spark, staging)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    no_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 0)
    context = hadoop.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        context.rename(fs.makeQualified(src), fs.makeQualified(_path(spark, final)), no_options)
    except Exception as error:
        raise RuntimeError(f"could not publish {staging} as {final}; it may exist already") from error


def new_commit_id() -> str:
    """Commit ids sort in commit order: millisecond clock, then a random tail."""
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def append_atomically(
    df: DataFrame,
    table: str,
    commit_id: str | None = None,
    skip_empty: bool = True,
) -> str | None:
    """Append ``df`` to an append table in one all-or-nothing write.

    Returns the commit id, or None when ``skip_empty`` is set and the data
    holds no rows (nothing is published then). A commit id that already
    exists is not written again, which makes replays of the same commit id
    (a restarted stream batch) add nothing.
    """
    spark = df.sparkSession
    commit_id = commit_id or new_commit_id()
    final = f"{table.rstrip('/')}/{COMMIT_COLUMN}={commit_id}"
    if path_exists(spark, final):
        return commit_id
    staging = f"{table.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    try:
        df.write.mode("errorifexists").parquet(staging)
        if skip_empty and spark.read.parquet(staging).isEmpty():
            _remove_own(spark, staging)
            return None
        _publish(spark, staging, final)
    except Exception:
        _remove_own(spark, staging)
        raise
    return commit_id


def append_commits_in_order(df: DataFrame, table: str, commit_col: str = COMMIT_COLUMN) -> list[str]:
    """Append several commits computed by one job, publishing them in order.

    ``df`` carries the commit id of every row in ``commit_col``. One
    distributed write stages all of them, each commit's rows gathered in one
    task so that a commit is one file rather than one per task; commits must
    therefore be of bounded size (a run's rows: at most one per term). Then
    each commit folder is published with its own rename, in ascending id
    order, so every commit is all-or-nothing and a reader (or a restarted
    job) sees a prefix of them. Commits that the table has already are left
    out; one that another job publishes in the meantime is an error.
    """
    spark = df.sparkSession
    staging = f"{table.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    published: list[str] = []
    try:
        staged = df.withColumnRenamed(commit_col, COMMIT_COLUMN)
        staged.repartition(COMMIT_COLUMN).write.mode("errorifexists").partitionBy(COMMIT_COLUMN).parquet(staging)
        prefix = f"{COMMIT_COLUMN}="
        ids = sorted(n[len(prefix):] for n in _list_children(spark, staging) if n.startswith(prefix))
        done = set(committed_ids(spark, table))
        for cid in ids:
            if cid not in done:
                _publish(spark, f"{staging}/{COMMIT_COLUMN}={cid}", f"{table.rstrip('/')}/{COMMIT_COLUMN}={cid}")
                published.append(cid)
    finally:
        _remove_own(spark, staging)
    return published


def committed_ids(spark: SparkSession, table: str) -> list[str]:
    prefix = f"{COMMIT_COLUMN}="
    return sorted(n[len(prefix):] for n in _list_children(spark, table) if n.startswith(prefix))


def read_append_table(spark: SparkSession, table: str, schema: T.StructType, with_commit: bool = False) -> DataFrame:
    """All committed rows of an append table (no rows when it has none)."""
    cols = [f.name for f in schema.fields]
    full = T.StructType(schema.fields + [T.StructField(COMMIT_COLUMN, T.StringType())])
    if not committed_ids(spark, table):
        return spark.createDataFrame([], full if with_commit else schema)
    df = spark.read.schema(full).option("basePath", table).parquet(f"{table.rstrip('/')}/{COMMIT_COLUMN}=*")
    return df.select(*cols, COMMIT_COLUMN) if with_commit else df.select(*cols)


def read_commit(spark: SparkSession, table: str, schema: T.StructType, commit_id: str) -> DataFrame:
    """The rows of one commit, read from its own folder without listing the others."""
    return spark.read.schema(schema).parquet(f"{table.rstrip('/')}/{COMMIT_COLUMN}={commit_id}")


def seed_append_table(df: DataFrame, table: str) -> str | None:
    """Start an append table from existing rows (kept even when empty)."""
    return append_atomically(df, table, commit_id="000000000000000-seed", skip_empty=False)


def latest_version(spark: SparkSession, table: str) -> int | None:
    prefix = f"{VERSION_COLUMN}="
    versions = [int(n[len(prefix):]) for n in _list_children(spark, table) if n.startswith(prefix)]
    return max(versions) if versions else None


def read_latest_version(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    v = latest_version(spark, table)
    if v is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table.rstrip('/')}/{VERSION_COLUMN}={v:08d}")


def write_version(df: DataFrame, table: str, version: int) -> bool:
    """Publish ``df`` as a given version; False (nothing written) if it exists.

    Used by streams whose batch id names the version, so a replayed batch
    leaves the published version untouched.
    """
    spark = df.sparkSession
    final = f"{table.rstrip('/')}/{VERSION_COLUMN}={int(version):08d}"
    if path_exists(spark, final):
        return False
    staging = f"{table.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    try:
        df.write.mode("errorifexists").parquet(staging)
        _publish(spark, staging, final)
    except Exception:
        _remove_own(spark, staging)
        raise
    return True


def write_new_version(df: DataFrame, table: str) -> int:
    """Publish ``df`` as the next version of a versioned table."""
    spark = df.sparkSession
    current = latest_version(spark, table)
    nxt = 1 if current is None else current + 1
    staging = f"{table.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    try:
        df.write.mode("errorifexists").parquet(staging)
        _publish(spark, staging, f"{table.rstrip('/')}/{VERSION_COLUMN}={nxt:08d}")
    except Exception:
        _remove_own(spark, staging)
        raise
    return nxt
