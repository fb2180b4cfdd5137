"""Even placement of rows on shards that moves little when shards come or go.

Every shard has its own order of preference over the slots of a table whose
size is prime. The shards take turns, and each claims the first free slot of
its order, until all slots are taken. A row's key is hashed to a slot, so
placing it is one look-up in a small broadcast table. Shards hold equally many
slots, give or take one, and removing a shard leaves most other slots alone.
``write_shards`` then stores the rows in one folder per shard.
"""

from __future__ import annotations

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope.session import work_dir

# A prime well above a hundred times the number of shards keeps them even. The
# table is broadcast, at about 20 bytes a slot.
TABLE_SIZE = 65_537
SHARDS = tuple(f"shard-{k:03d}" for k in range(256))


def slot_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """For each slot, the number of the shard that claimed it. ``size`` must be a prime."""
    if not 0 < len(set(shards)) == len(shards) <= size:
        raise ValueError("shards must be distinct, at least one, and no more than there are slots")
    if size < 2 or any(size % k == 0 for k in range(2, int(size**0.5) + 1)):
        raise ValueError(f"the table size must be a prime, not {size}")
    place = [xxhash.xxh64_intdigest(name, 1) % size for name in shards]
    skip = [xxhash.xxh64_intdigest(name, 2) % (size - 1) + 1 for name in shards]
    slots, free = [-1] * size, size
    while True:
        for shard in range(len(shards)):
            while slots[place[shard]] >= 0:
                place[shard] = (place[shard] + skip[shard]) % size
            slots[place[shard]] = shard
            free -= 1
            if not free:
                return slots


def place_rows(rows: DataFrame, key: str, shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """``rows`` with the slot and the shard of each. Equal keys share a shard, and so do all null keys.

    Columns of the input that are named ``slot`` or ``shard`` are replaced.
    """
    table = [(slot, shards[number]) for slot, number in enumerate(slot_table(shards, size))]
    slots = rows.sparkSession.createDataFrame(table, "slot int, shard string")
    keyed = rows.withColumn("slot", F.pmod(F.xxhash64(key), F.lit(size)).cast("int"))
    kept = [c for c in rows.columns if c not in ("slot", "shard")]
    return keyed.drop("shard").join(F.broadcast(slots), "slot").select(*kept, "slot", "shard")


def write_shards(rows: DataFrame, key: str, shards: list[str], folder: str, size: int = TABLE_SIZE) -> None:
    """Writes ``rows`` with all their columns as a new Parquet table with a folder ``shard=<name>`` for each shard.

    Each shard goes to few files. One too large for a single task, such as that of a
    very common key, is split over several tasks and files.
    """
    place_rows(rows, key, shards, size).hint("rebalance", F.col("shard")).write.partitionBy("shard").parquet(folder)


def placement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the whole documents table as 256 shards by document id, and returns where each document was stored."""
    folder = work_dir(spark, "shards")
    write_shards(spark.read.parquet(f"{tables_dir}/documents.parquet"), "doc_id", list(SHARDS), folder)
    return spark.read.parquet(folder).select("doc_id", "slot", "shard")
