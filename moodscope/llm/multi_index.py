"""Nearest neighbours by cosine with an inverted multi-index.

Vectors are scaled to length one and cut in two halves. Each half has centroids
of its own, so a vector's cell is a pair of centroids, and few centroids make
many cells. A search takes the cells in the order of the summed distance of
both halves, with a heap that holds only the pairs that can come next, until
the cells hold the demanded share of all vectors. Their vectors are ranked by
the exact cosine.

How large that share must be depends on the data. It is measured when the index
is fitted: the smallest one that finds the demanded part of the true
neighbours within a sample. Neighbours lie closer in the whole table than in a
sample of it, so the whole table does at least as well.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodscope.session import checkpoint_dir

# Centroids and the share of vectors to visit are fitted on at most this many vectors.
MAX_SAMPLE = 20_000
MAX_CENTROIDS = 256
RECALL = 0.96
# Vectors that a task ranks at once; larger cells are split.
BLOCK_ROWS = 2048
_CELL_ROWS = 50


def _squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.maximum((x**2).sum(1)[:, None] - 2 * x @ centroids.T + (centroids**2).sum(1), 0)


def _centroids(x: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """k-means from a fixed random start; a centroid without vectors stays where it is."""
    centroids = x[np.random.default_rng(3).choice(len(x), min(count, len(x)), replace=False)]
    for _ in range(rounds):
        nearest = _squared_distances(x, centroids).argmin(1)
        size = np.bincount(nearest, minlength=len(centroids))
        sums = np.stack([np.bincount(nearest, column, len(centroids)) for column in x.T], 1)
        centroids = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centroids)
    return centroids


def nearest_cells(first: np.ndarray, second: np.ndarray, size: np.ndarray, wanted: int) -> list[int]:
    """Cells by ascending sum of the distances to their two centroids, until they hold ``wanted`` vectors."""
    order = first.argsort(kind="stable"), second.argsort(kind="stable")
    one, other = first[order[0]].tolist(), second[order[1]].tolist()
    heap, cells, found = [(one[0] + other[0], 0, 0)], [], 0
    while heap and found < wanted:
        _, i, j = heapq.heappop(heap)
        cell = int(order[0][i]) * len(other) + int(order[1][j])
        if size[cell]:
            cells.append(cell)
            found += size[cell]
        if j + 1 < len(other):
            heapq.heappush(heap, (one[i] + other[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(one):
            heapq.heappush(heap, (one[i + 1] + other[0], i + 1, 0))
    return cells


@dataclass
class MultiIndex:
    """Centroids of both halves, and the share of all vectors that a search visits."""

    halves: tuple[np.ndarray, np.ndarray]
    share: float

    def distances(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cut = self.halves[0].shape[1]
        return _squared_distances(unit[:, :cut], self.halves[0]), _squared_distances(unit[:, cut:], self.halves[1])

    def cells(self, unit: np.ndarray) -> np.ndarray:
        first, second = self.distances(unit)
        return first.argmin(1) * len(self.halves[1]) + second.argmin(1)

    @property
    def n_cells(self) -> int:
        return len(self.halves[0]) * len(self.halves[1])


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.sqrt((x**2).sum(1))[:, None]


def _matrix(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 1))


def fit_index(sample: np.ndarray, total: int, neighbours: int = 5, recall: float = RECALL) -> MultiIndex:
    """Fits the index for ``total`` vectors to a sample of them."""
    unit = _unit(sample)
    count = int(np.clip((total / _CELL_ROWS) ** 0.5, 1, MAX_CENTROIDS))
    cut = max(unit.shape[1] // 2, 1)
    index = MultiIndex((_centroids(unit[:, :cut], count), _centroids(unit[:, cut:], count)), 1.0)
    cell = index.cells(unit)
    size = np.bincount(cell, minlength=index.n_cells)
    tried = np.arange(0, len(unit), max(1, len(unit) // 200))
    needed = []
    for k, first, second in zip(tried, *index.distances(unit[tried])):
        score = unit @ unit[k]
        score[k] = -np.inf
        true = np.argsort(-score, kind="stable")[: min(neighbours, len(unit) - 1)]
        cells = nearest_cells(first, second, size, len(unit))
        rank = np.zeros(index.n_cells, np.int64)
        rank[cells] = np.cumsum(size[cells])
        needed += (rank[cell[true]] / len(unit)).tolist()
    index.share = float(np.quantile(needed, recall)) if needed else 1.0
    return index


def _blocks(size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First block and number of blocks of each cell; small cells share a block."""
    first = (np.cumsum(size) - size) // BLOCK_ROWS
    return first, -(-size // BLOCK_ROWS)


def nearest_neighbours(
    vectors: DataFrame, query_every: int = 50, neighbours: int = 5, recall: float = RECALL, max_sample: int = MAX_SAMPLE
) -> DataFrame:
    """(query_id, rank, vec_id, score): the nearest vectors found for each vector whose id ``query_every`` divides.

    ``vectors`` holds vec_id and embedding; a query never finds its own id.
    Equal scores are ranked by vec_id. Vectors that are null, all zero, or hold
    a null, NaN or infinite component take no part, nor do those of another
    length than most, or without an id.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    x = F.col("embedding")
    infinite = F.lit(float("inf"))
    rows = vectors.where("vec_id is not null").select(F.col("vec_id").cast("bigint"), x.cast("array<double>").alias("embedding"))
    rows = rows.where(F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < infinite)) & F.exists(x, lambda v: v != 0))
    sizes = rows.groupBy(F.size(x).alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    result = "query_id bigint, rank int, vec_id bigint, score double"
    if not sizes:
        return spark.createDataFrame([], result)
    width, total = sizes[0]
    rows = rows.where(F.size(x) == width)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(max_sample).select("embedding").toArrow()
    index = fit_index(_matrix(sample["embedding"].combine_chunks()), total, neighbours, recall)

    @F.arrow_udf("int")
    def cell_of(v: pa.Array) -> pa.Array:
        return pa.array(index.cells(_unit(_matrix(v))), pa.int32())

    celled = rows.withColumn("cell", cell_of("embedding")).checkpoint()
    size = np.zeros(index.n_cells, np.int64)
    for cell, count in celled.groupBy("cell").count().collect():  # one row per cell, of which there are few
        size[cell] = count
    first_block, n_blocks = _blocks(size)
    wanted = max(int(np.ceil(index.share * total)), neighbours + 1)

    @F.arrow_udf("int")
    def block_of(ids: pa.Array, cells: pa.Array) -> pa.Array:
        cell = cells.to_numpy(zero_copy_only=False)
        spread = ids.to_numpy(zero_copy_only=False) % np.maximum(n_blocks[cell], 1)
        return pa.array(first_block[cell] + spread, pa.int32())

    @F.arrow_udf("array<struct<block: int, cells: array<int>>>")
    def visits(v: pa.Array) -> pa.Array:
        found = []
        for first, second in zip(*index.distances(_unit(_matrix(v)))):
            blocks: dict[int, list[int]] = {}
            for cell in nearest_cells(first, second, size, wanted):
                for block in range(first_block[cell], first_block[cell] + n_blocks[cell]):
                    blocks.setdefault(block, []).append(cell)
            found.append([{"block": int(b), "cells": cells} for b, cells in blocks.items()])
        return pa.array(found, pa.list_(pa.struct([("block", pa.int32()), ("cells", pa.list_(pa.int32()))])))

    stored = celled.select(block_of("vec_id", "cell").alias("block"), F.lit(False).alias("query"), "vec_id", "embedding", F.array("cell").alias("cells"))
    queries = celled.where(F.col("vec_id") % query_every == 0).select("vec_id", "embedding", F.explode(visits("embedding")).alias("v"))
    queries = queries.select("v.block", F.lit(True).alias("query"), "vec_id", "embedding", "v.cells")
    # A block's vectors come before its queries, so a task holds one block and streams the queries past it.
    ranked = (
        stored.union(queries)
        .repartition("block")
        .sortWithinPartitions("block", "query", "vec_id")
        .mapInArrow(lambda batches: _ranked(batches, neighbours), "query_id bigint, vec_id bigint, score double")
    )
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = ranked.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= neighbours)
    return best.select("query_id", "rank", "vec_id", "score")


def _ranked(batches: Iterator[pa.RecordBatch], neighbours: int) -> Iterator[pa.RecordBatch]:
    """The best of each block for each query that visits it."""
    held, block = [], None
    for batch in (b.slice(k, 256) for b in batches for k in range(0, b.num_rows, 256)):
        blocks, query = (batch[c].to_numpy(zero_copy_only=False) for c in ("block", "query"))
        edges = np.flatnonzero((np.diff(blocks) != 0) | (np.diff(query.astype(int)) != 0)) + 1
        for a, b in zip([0, *edges], [*edges, len(blocks)]):
            part = batch.slice(a, b - a)
            if blocks[a] != block:
                held, block = [], blocks[a]
            if not query[a]:
                held.append(part)
            elif held:
                yield _best(pa.Table.from_batches(held).combine_chunks(), part, neighbours)


def _best(stored: pa.Table, queries: pa.RecordBatch, neighbours: int) -> pa.RecordBatch:
    ids, own = stored["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
    x, q = _matrix(stored["embedding"].combine_chunks()), _matrix(queries["embedding"])
    cells, at = np.unique(stored["cells"].combine_chunks().flatten().to_numpy(), return_inverse=True)
    visited = np.stack([np.isin(cells, c) for c in queries["cells"].to_numpy(zero_copy_only=False)])
    # Rounded, so that equal vectors tie and the smaller id, which comes first, wins.
    score = np.round(_unit(q) @ _unit(x).T, 12)
    score[~visited[:, at] | (own[:, None] == ids)] = -np.inf
    best = np.argsort(-score, axis=1, kind="stable")[:, :neighbours]
    row, column = np.nonzero(np.take_along_axis(score, best, 1) > -np.inf)
    a, b = q[row], x[best[row, column]]
    exact = (a * b).sum(1) / (np.sqrt((a * a).sum(1)) * np.sqrt((b * b).sum(1)))
    return pa.RecordBatch.from_arrays([pa.array(own[row]), pa.array(ids[best[row, column]]), pa.array(exact)], names=["query_id", "vec_id", "score"])


def neighbours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one in the whole embeddings table."""
    return nearest_neighbours(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
