"""Connected components of a large graph, by contraction of its edges to stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodscope.operators.skew import salted_join
from moodscope.session import checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) of every vertex of ``edges`` (a, b); the component is its smallest vertex.

    Each round hangs the neighbours of a vertex below its smallest neighbour,
    first the larger ones, then the smaller ones, until nothing moves. The
    number of rounds grows with the logarithm of the longest path. Each round
    is written to the checkpoint folder, so a lost executor costs one round.
    A vertex with very many neighbours is spread over several tasks. Self
    loops, repeated edges and edges with a null end are ignored.
    """
    checkpoint_dir(edges.sparkSession)
    edges = (
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    before = None
    while (now := _summary(edges)) != before:
        before = now
        edges = _hang_smaller(_hang_larger(edges)).checkpoint()
    ids = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return ids.union(edges.select("b", "b").distinct())


def _summary(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Every larger neighbour of a vertex moves below the smallest vertex next to it."""
    least = (
        edges.select(F.col("b").alias("at"), F.col("b").alias("to"))
        .union(edges.select(F.col("a"), F.col("b")))
        .groupBy("at")
        .agg(F.min("to").alias("least"))
    )
    return salted_join(edges.withColumnRenamed("b", "at"), least, ["at"], buckets=8).select("a", F.col("least").alias("b")).distinct()


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """A vertex and all its smaller neighbours move below the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where(F.col("b") != F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).distinct()
