"""Constant-time placement of documents on shards through a shared lookup table.

The table has a prime number of slots. Every shard prefers the slots in an
order of its own, a permutation of all slots that follows from the shard's
name, and the shards take turns claiming the first free slot they prefer. All
shards thus get the same number of slots, give or take one, and when a shard
comes or goes few other slots change hands. A document's key is hashed to a
slot; the table is small whatever the data, so each task has a copy.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A prime well above the number of shards: the larger, the more even the shares.
SLOTS = 65_537


def lookup_table(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """For every slot the position in ``shards`` of the shard that holds it."""
    if not 0 < len(shards) <= slots or len(set(shards)) < len(shards):
        raise ValueError(f"need 1 to {slots} distinct shard names")
    orders = []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        first = int.from_bytes(digest[:8], "little") % slots
        step = int.from_bytes(digest[8:16], "little") % (slots - 1) + 1
        orders.append([first, step])
    table = [-1] * slots
    free = slots
    while free:
        for shard, order in enumerate(orders):
            while table[order[0]] >= 0:
                order[0] = (order[0] + order[1]) % slots
            table[order[0]] = shard
            free -= 1
            if not free:
                break
    return table


def table_frame(spark: SparkSession, shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """The lookup table as rows of ``slot`` and ``shard`` (its name)."""
    owners = lookup_table(shards, slots)
    return spark.createDataFrame([(i, shards[k]) for i, k in enumerate(owners)], "slot int, shard string")


def place(docs: DataFrame, key: Column, shards: Sequence[str], otherwise: Column | None = None) -> DataFrame:
    """Give every row its shard: the columns ``row`` (the row as it was), ``slot`` and ``shard``.

    Rows with equal keys share a shard. Rows without a key are spread by
    ``otherwise``, if given, and else share one shard.
    """
    hashed = F.xxhash64(key) if otherwise is None else F.xxhash64(key, F.when(key.isNull(), otherwise))
    slotted = docs.select(F.struct("*").alias("row"), F.pmod(hashed, F.lit(SLOTS)).cast("int").alias("slot"))
    # SLOTS rows, however many documents there are.
    return slotted.join(F.broadcast(table_frame(docs.sparkSession, shards)), "slot").select("row", "slot", "shard")


def write_shards(placed: DataFrame, path: str, files_per_shard: int = 8) -> str:
    """Write the rows that :func:`place` gave out to one folder for each shard.

    The files have the columns of the rows. Returns the name of the column that
    holds the shard when the folders are read back: ``shard``, or that with
    underscores behind it if the rows have such a column themselves.
    """
    taken = {name.lower() for name in placed.schema["row"].dataType.names}
    name = "shard"
    while name in taken:
        name += "_"
    part = F.pmod(F.xxhash64("row"), F.lit(files_per_shard))
    placed.repartition("shard", part).select("row.*", F.col("shard").alias(name)).write.partitionBy(name).parquet(path)
    return name
