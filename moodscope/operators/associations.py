"""Watch-list terms that posts mention together.

A set of terms is closed if no further term is in all posts that have the set. Closed sets
are found from small to large. Each one is tried with every later term that enough of its posts
have, and what else all of those posts have is added. If that adds an earlier term,
the same set is also reached another way, and is dropped here. So every closed set is found once, and
the many sets within it are never listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodscope.session import checkpoint_dir

LEAST_SHARE = 0.01
# So many sets are counted in one pass over the posts.
SETS_AT_ONCE = 4096


def _inside(term, others):
    """True if ``term`` lies as whole words inside another of the terms."""
    return F.exists(others, lambda o: (o != term) & F.contains(F.concat(F.lit(" "), o, F.lit(" ")), F.concat(F.lit(" "), term, F.lit(" "))))


def _holders(terms: pa.Array, known: pa.Array) -> np.ndarray:
    """A row of bits for each known term: the posts that have it."""
    has = np.zeros((len(known), -(-len(terms) // 64) * 64), np.uint8)
    number = pc.index_in(pc.list_flatten(terms), known)
    listed = pc.is_valid(number)
    has[number.filter(listed).to_numpy(), pc.list_parent_indices(terms).filter(listed).to_numpy()] = 1
    return np.packbits(has, axis=1).view(np.uint64)


def _count_sets(mentioned: DataFrame, known: list[str], sets: list[tuple[int, ...]], least: int) -> tuple[np.ndarray, np.ndarray]:
    """How many posts with each set have each known term (0 if below ``least``), and the sentiment sum of each set's posts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, found = pa.array(known, pa.string()), np.zeros((len(sets), len(known) + 1), np.int64)
        for batch in batches:
            holders = _holders(batch["terms"], names)
            sentiment = batch["sentiment"].fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            for k, members in enumerate(sets):
                both = np.bitwise_and.reduce(holders[list(members)])
                if both.any():
                    found[k, :-1] += np.bitwise_count(holders & both).sum(axis=1, dtype=np.int64)
                    found[k, -1] += sentiment[np.unpackbits(both.view(np.uint8), count=len(sentiment)).view(bool)].sum()
        place = np.nonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(place[0]), pa.array(place[1]), pa.array(found[place])], names=["set", "term", "n"])

    counted = mentioned.mapInArrow(count, "set bigint, term bigint, n bigint").groupBy("set", "term").agg(F.sum("n").alias("n"))
    rows = counted.where((F.col("n") >= least) | (F.col("term") == len(known))).toArrow()
    totals = np.zeros((len(sets), len(known) + 1), np.int64)
    totals[rows["set"].to_numpy(), rows["term"].to_numpy()] = rows["n"].to_numpy()
    return totals[:, :-1], totals[:, -1]


def closed_sets(mentioned: DataFrame, known: list[str], least: int) -> list[tuple[list[str], int, int]]:
    """(terms, posts, sentiment sum) of every closed set of ``known`` terms that at least ``least`` posts have."""
    found = []
    waiting = [((t,), t) for t in range(len(known))]
    while waiting:
        tried, waiting = waiting[-SETS_AT_ONCE:], waiting[:-SETS_AT_ONCE]
        for (members, last), having, sentiment in zip(tried, *_count_sets(mentioned, known, [members for members, _ in tried], least)):
            closed = np.flatnonzero(having == having[last]).tolist()
            if any(t < last and t not in members for t in closed):
                continue
            found.append(([known[t] for t in closed], int(having[last]), int(sentiment)))
            more = np.flatnonzero((having > 0) & (having < having[last])).tolist()
            waiting += [((*closed, t), t) for t in more if t > last]
    return found


def term_associations(mentioned: DataFrame, posts: int, least_share: float = LEAST_SHARE) -> DataFrame:
    """(terms, posts, lift, polarity) of the sets of terms that at least ``least_share`` of the posts have together.

    ``mentioned`` holds the distinct terms and the sentiment of each post that has any;
    ``posts`` counts all of them. Only closed sets are listed, those to which no
    term can be added without losing a post. Terms inside another one of the set are then left
    out, and so are sets with fewer than two terms left. A lift of 1 means chance.
    """
    spark = mentioned.sparkSession
    checkpoint_dir(spark)
    least = max(1, -(-posts * round(least_share * 10**6) // 10**6))
    single = mentioned.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    single = single.select("term", (F.col("n") / posts).alias("share")).checkpoint()
    # A post has few terms on average, so only a few can be in so large a share of the posts.
    known = sorted(row.term for row in single.collect())
    # Each task returns one count for each set and term, so there are no more tasks than cores.
    dealt = mentioned.select("terms", "sentiment").coalesce(spark.sparkContext.defaultParallelism)
    closed = spark.createDataFrame(closed_sets(dealt, known, least), "items array<string>, posts bigint, s bigint")
    left = closed.withColumn("terms", F.filter("items", lambda t: ~_inside(t, F.col("items")))).where(F.size("terms") >= 2)
    chance = left.select("items", F.explode("terms").alias("term")).join(F.broadcast(single), "term").groupBy("items").agg(F.product("share").alias("chance"))
    return left.join(chance, "items").select(
        "terms", "posts", (F.col("posts") / posts / F.col("chance")).alias("lift"), ((F.col("s") / F.col("posts") + 1) / 2).alias("polarity")
    )
