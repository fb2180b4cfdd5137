"""Joins that stay balanced when one key holds a large share of the rows.

A shuffled equi-join sends every row of a key to one task, so a key holding a
third of all rows (a hot n-gram, a bot author, a busy day) makes one task do a
third of the work, or spill, or fail. Two ways out are used here:

* the small side is broadcast when its row count, counted beforehand, is under
  a fixed bound, so the large side never moves;
* otherwise the join is salted: each row of the large side gets one of
  ``buckets`` sub-keys, hashed from the row and its task, and each row of
  the small side is copied once per sub-key. A hot key's rows then spread over
  ``buckets`` tasks, and the result equals the plain join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sub-keys per join key on the salted path. Each small-side row is copied this
# many times; that side is too large to broadcast but far smaller than the
# large side, so the copies stay cheap, while a hot key's work is cut into
# this many tasks.
DEFAULT_SALT_BUCKETS = 32

SALT = "_salt"


def join_salt_col(buckets: int, columns: list[str]) -> F.Column:
    """Sub-key 0..buckets-1 from a hash of the row and the number of its task.

    A task rerun after a lost executor reads the same rows into the same
    partition number, so every row gets the same sub-key again, whatever
    order the rows arrive in. Copies of one row read by different tasks get
    different sub-keys, so a hot group of copies spreads over the tasks that
    read it; the copies within one task stay bounded by that task's input.
    """
    return F.pmod(F.xxhash64(F.spark_partition_id(), *columns), F.lit(buckets)).cast("int")


def salted_join(
    large: DataFrame,
    small: DataFrame,
    on: list[str],
    how: str = "inner",
    buckets: int = DEFAULT_SALT_BUCKETS,
    salt_on: list[str] | None = None,
) -> DataFrame:
    """``large.join(small, on, how)`` with every key spread over ``buckets`` tasks.

    Only inner and left joins keep their meaning: every large-side row meets
    exactly one copy of each matching small-side row. ``salt_on`` names the
    large-side columns hashed into the sub-key (all of them by default); a
    few short columns that vary between rows are enough, and long text
    need not be hashed.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"salted join supports inner and left joins, not {how!r}")
    if buckets <= 1:
        return large.join(small, on, how)
    salted = large.withColumn(SALT, join_salt_col(buckets, list(salt_on or large.columns)))
    copies = small.withColumn(SALT, F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    # A side is salted because it is too large to broadcast, but the optimizer
    # sizes the copies from before the explode; the hint keeps a shuffle join.
    return salted.join(copies.hint("shuffle_merge"), [*on, SALT], how).drop(SALT)


def bounded_join(
    large: DataFrame,
    small: DataFrame,
    on: list[str],
    how: str,
    small_rows: int,
    broadcast_max: int,
    buckets: int = DEFAULT_SALT_BUCKETS,
    salt_on: list[str] | None = None,
) -> DataFrame:
    """Broadcast ``small`` when its counted ``small_rows`` is at most ``broadcast_max``, else salt.

    ``small_rows`` must come from a count of ``small`` itself (or a proven
    upper bound), never from an estimate.
    """
    if small_rows <= broadcast_max:
        return large.join(F.broadcast(small), on, how)
    return salted_join(large, small, on, how, buckets, salt_on)
