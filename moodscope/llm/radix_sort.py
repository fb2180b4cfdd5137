"""Global ranks by a distributed radix sort, least significant digit first.

The rows lie in numbered blocks. One pass per digit of the key counts how often
each digit occurs in each block. Sums over these counts tell where the rows
of a block with a given digit begin in the new order, so each block moves its
rows there by itself, keeping their order among equal digits. After the pass over
the highest digit a row's place is its rank.

Each pass moves every row once, whatever the keys look like: many equal keys do
not burden a single task. Its result is written to the checkpoint folder, so a lost
executor costs one pass.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodscope.session import checkpoint_dir

DIGIT_BITS = 10
BLOCK_ROWS = 1_000_000
# Blocks of a small table, so that all cores take part.
LEAST_BLOCKS = 200
_SIGN = -(1 << 63)


def _digit(key: str, shift: int) -> Column:
    return F.shiftrightunsigned(key, shift).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1)).cast("int")


def _varying_bits(rows: DataFrame, keys: list[str]) -> tuple[int, list[int]]:
    """The number of rows, and per key how many of its low bits differ between rows."""
    first = rows.select(*keys).first()
    if first is None:
        return 0, [0] * len(keys)
    differ = [F.bit_or(F.col(k).bitwiseXOR(F.lit(first[k]))).alias(k) for k in keys]
    found = rows.agg(F.count("*").alias("_n"), *differ).first()
    return found["_n"], [(found[k] & ((1 << 64) - 1)).bit_length() for k in keys]


def _places(counts: DataFrame) -> dict[int, dict[int, int]]:
    """Per block and digit, where its rows begin in the new order: after all smaller digits and all earlier blocks."""
    table = counts.toArrow()
    block, digit, rows = (table[c].to_numpy() for c in ("_block", "_digit", "count"))
    order = np.lexsort((block, digit))
    before = np.cumsum(rows[order]) - rows[order]
    places: dict[int, dict[int, int]] = {}
    for b, d, start in zip(block[order].tolist(), digit[order].tolist(), before.tolist()):
        places.setdefault(b, {})[d] = start
    return places


def with_rank(rows: DataFrame, order: list[Column]) -> DataFrame:
    """``rows`` with a ``rank`` from 1 on, by the BIGINT columns in ``order``, ascending.

    Nulls come last. Rows equal in all of ``order`` get different ranks in no
    particular order. The driver gets one count per block and digit, at most one
    for a thousand rows of a large table. Columns starting with ``_`` are taken.
    """
    spark = rows.sparkSession
    checkpoint_dir(spark)
    keys = [f"_key{k}" for k in range(len(order))]
    columns = rows.columns
    # Bits in unsigned order: negative numbers first.
    unsigned = [F.coalesce(c.cast("bigint"), F.lit((1 << 63) - 1)).bitwiseXOR(F.lit(_SIGN)).alias(k) for c, k in zip(order, keys)]
    rows = rows.select("*", *unsigned, F.spark_partition_id().cast("bigint").alias("_block"), F.monotonically_increasing_id().alias("_at"))
    rows = rows.checkpoint()
    total, bits = _varying_bits(rows, keys)
    blocks = max(min(spark.sparkContext.defaultParallelism, LEAST_BLOCKS), -(-total // BLOCK_ROWS))
    size = max(1, -(-total // blocks))
    digits = [(key, shift) for key, width in reversed(list(zip(keys, bits))) for shift in range(0, width, DIGIT_BITS)]
    for key, shift in digits:
        rows = _pass(rows.withColumn("_digit", _digit(key, shift)), size).checkpoint()
    if not digits:  # all keys are equal: any order is right, if the numbers leave no gap
        rows = _pass(rows.withColumn("_digit", F.lit(0)), size)
    return rows.select(*columns, (F.col("_at") + 1).alias("rank"))


def _pass(rows: DataFrame, size: int) -> DataFrame:
    """Moves the rows into the order of their ``_digit``, without changing the order of rows with equal digits."""
    places = _places(rows.groupBy("_block", "_digit").count())

    def move(block: pa.Table) -> pa.Table:
        block = block.take(pa.array(np.argsort(block["_at"].to_numpy())))
        digit = block["_digit"].to_numpy().astype(np.uint16)
        order = np.argsort(digit, kind="stable")  # counts digits, as they are short
        start = places[block["_block"][0].as_py()]
        found, count = np.unique(digit, return_counts=True)
        first = np.array([start[d] for d in found.tolist()]) - (np.cumsum(count) - count)
        at = np.empty(len(digit), np.int64)
        at[order] = np.repeat(first, count) + np.arange(len(digit))
        block = block.drop_columns(["_digit", "_block", "_at"])
        return block.append_column("_block", pa.array(at // size)).append_column("_at", pa.array(at))

    kept = [f for f in rows.schema if f.name not in ("_digit", "_block", "_at")]
    schema = T.StructType([*kept, T.StructField("_block", T.LongType()), T.StructField("_at", T.LongType())])
    return rows.groupBy("_block").applyInArrow(move, schema)
