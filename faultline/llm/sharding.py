"""Place rows in shards through a lookup table that the shards fill by preference.

Each shard has its own permutation of the slots of a table of prime size. In turn, each claims the
first slot of its order that is still free, until none is. All shards then hold equally many slots
(but for one), and adding or losing a shard moves few rows besides those that must move.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A prime. With 100 slots for each shard or more, shards differ by a hundredth at most.
SLOTS = 65_537
SHARDS = 64


def slot_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """For each slot the index of the shard that holds it."""
    if not 0 < len(shards) <= slots:
        raise ValueError("there must be a shard, and no more shards than slots")
    codes = [hashlib.blake2b(name.encode(), digest_size=16).digest() for name in shards]
    at = [int.from_bytes(code[:8], "big") % slots for code in codes]
    step = [int.from_bytes(code[8:], "big") % (slots - 1) + 1 for code in codes]
    table = [-1] * slots
    for turn in range(slots):
        shard = turn % len(shards)
        while table[at[shard]] >= 0:
            at[shard] = (at[shard] + step[shard]) % slots
        table[at[shard]] = shard
    return table


def assign_shards(rows: DataFrame, key: str, shards: int = SHARDS, slots: int = SLOTS) -> DataFrame:
    """``rows`` with the column ``shard`` (int from 0), which replaces one of that name.

    The shard depends on the key's value alone: equal keys, null ones too, share a shard. The
    lookup table has ``slots`` rows whatever the input's size.
    """
    table = ",".join(map(str, slot_table([f"shard-{i}" for i in range(shards)], slots)))
    lookup = rows.sparkSession.range(1).select(
        F.posexplode(F.split(F.lit(table), ",")).alias("slot", "holder")
    )
    kept = [c for c in rows.columns if c.lower() != "shard"]
    placed = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"),
        F.pmod(F.xxhash64(F.col(f"`{key}`")), F.lit(slots)).cast("int").alias("slot"),
    )
    return placed.join(F.broadcast(lookup), "slot").select("row.*", F.col("holder").cast("int").alias("shard"))


def write_shards(placed: DataFrame, path: str) -> None:
    """Write one folder for each shard. Large shards are split over tasks, and a repeated task writes the same rows."""
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id")
    return assign_shards(documents, "doc_id")
