"""Exact duplicates by sorting whole texts.

Rows are dealt to tasks by ranges of content, with splitters that Spark samples,
and each task sorts its range, on disk if need be. Equal texts then stand next
to each other, so every text is compared in full with the one before it.

The order is: the first bytes of the text, a digest of all of it, the id. The
digest keeps the sampled splitters small however long texts are, and the id lets
a splitter fall inside a group of copies, so a group that holds a third of all
rows spreads over a third of the tasks. Only the first and last group of a task can
go on in a neighbouring one; these few are put together afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope.llm.batches import read_documents
from moodscope.session import work_dir

HEAD_BYTES = 32
_MARKED = "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string, part int, border boolean"


def _groups(ids: pa.Array, digests: pa.Array, sizes: np.ndarray, part: int, border: bool) -> pa.RecordBatch:
    """Rows of whole groups that follow each other in ``ids``; the last row of each is the one that stays."""
    last = np.cumsum(sizes) - 1
    of_row = np.repeat(last, sizes)
    columns = {
        "doc_id": ids,
        "keep_id": ids.take(pa.array(of_row)),
        "group_size": pa.array(np.repeat(sizes, sizes), pa.int64()),
        "kept": pa.array(of_row == np.arange(len(ids))),
        "text_sha256": digests,
        "part": pa.array(np.full(len(ids), part, np.int32)),
        "border": pa.array(np.full(len(ids), border)),
    }
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def _mark_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares each text of a sorted task with the one before it and marks the groups of equal ones."""
    part = TaskContext.get().partitionId()
    text, digest, ids, border = None, None, [], True  # the group that the rows read last belong to

    def copied(column: pa.Array) -> pa.Array:
        return column.take(pa.array(np.arange(len(column))))  # a slice would hold on to the texts of its batch

    def close() -> pa.RecordBatch:
        whole = pa.concat_arrays(ids)
        return _groups(whole, pa.repeat(digest, len(whole)), np.array([len(whole)]), part, border)

    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch["text"]
        starts = np.ones(len(texts), bool)
        starts[0] = texts[0].as_py() != text
        starts[1:] = pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
        at = np.flatnonzero(starts)
        first, last = (at[0], at[-1]) if len(at) else (len(texts), len(texts))
        if text is not None:
            ids.append(copied(batch["doc_id"][:first]))
        if not len(at):
            continue
        if text is not None:
            yield close()
            border = False
        if last > first:
            # The first group of a task may have begun in the task before.
            head = at[1] if border else first
            if head > first:
                yield _groups(batch["doc_id"][first:head], batch["text_sha256"][first:head], np.array([head - first]), part, True)
            if last > head:
                inner = np.diff(at[at >= head])
                yield _groups(batch["doc_id"][head:last], batch["text_sha256"][head:last], inner, part, False)
            border = False
        text, digest, ids = texts[int(last)].as_py(), batch["text_sha256"][int(last)].as_py(), [copied(batch["doc_id"][last:])]
    if text is not None:
        border = True
        yield close()


def exact_duplicates(
    documents: DataFrame, keep: str = "smallest", normalise: Callable[[Column], Column] | None = None
) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) of every row of ``documents``.

    Rows are equal if their texts are, after ``normalise`` if it is given. Of each
    group the row with the ``keep`` ("smallest" or "largest") doc_id stays;
    ``keep_id`` is that id. A null text counts as empty. A row without an id stays
    only if no row of its group has one. Repeated rows count as copies of each
    other, and just one of them stays. ``text_sha256`` is of the compared text.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    text = F.coalesce("text", F.lit(""))
    if normalise is not None:
        text = F.coalesce(normalise(text), F.lit(""))
    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"))
    rows = rows.withColumn("text_sha256", F.sha2("text", 256))
    by_id = F.col("doc_id").asc_nulls_first() if keep == "largest" else F.col("doc_id").desc_nulls_first()
    order = [F.substring(F.col("text").cast("binary"), 1, HEAD_BYTES), F.col("text_sha256"), by_id]
    folder = work_dir(spark, "content-sort")
    rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_mark_neighbours, _MARKED).write.parquet(folder)
    marked = spark.read.schema(_MARKED).parquet(folder)
    # At most two groups of each task: small enough to send everywhere.
    split = (
        marked.where("border AND kept")
        .groupBy("text_sha256")
        .agg(F.max("part").alias("last_part"), F.max_by("keep_id", "part").alias("last_id"), F.sum("group_size").alias("size"))
    )
    known = F.col("last_part").isNotNull()
    return marked.join(F.broadcast(split), "text_sha256", "left").select(
        "doc_id",
        F.when(known, F.col("last_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("size", "group_size").alias("group_size"),
        (F.col("kept") & (~known | (F.col("part") == F.col("last_part")))).alias("kept"),
        "text_sha256",
    )


def exact_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups equal texts of the whole documents table; the newest document, with the largest id, stays."""
    return exact_duplicates(read_documents(spark, tables_dir), keep="largest")
