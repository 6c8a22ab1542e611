"""Stable shard numbers by jump consistent hashing.

A row's shard depends on its key and the number of shards alone, so there is
no table of shards to keep, and adding a shard moves only the rows that the
new shard takes over: about one in ``shards + 1``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diecast.llm.running import running_total

#: Jumps taken at a time; keys that have arrived skip the blocks that are left.
JUMPS = 16


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, 0 to ``shards - 1``, of a key of any type.

    The key jumps from shard to shard with pseudo-random strides and stays
    at the last one below ``shards``. A null key is a key like any other.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def jump(at: Column, _: Column) -> Column:
        # Uniform in (0, 1], drawn from the key and the shard it is at.
        chance = (F.shiftrightunsigned(F.xxhash64(key, at["next"]), 33) + 1) / F.lit(2.0**31)
        further = F.struct(at["next"].alias("shard"),
                           F.floor((at["next"] + 1) / chance).alias("next"))
        return F.when(at["next"] >= shards, at).otherwise(further)

    def block(at: Column, _: Column) -> Column:
        jumps = F.aggregate(F.sequence(F.lit(1), F.lit(min(JUMPS, shards))), at, jump)
        return F.when(at["next"] >= shards, at).otherwise(jumps)

    start = F.struct(F.lit(-1).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    blocks = F.sequence(F.lit(1), F.lit(-(-shards // JUMPS)))
    return F.aggregate(blocks, start, block)["shard"].cast("int")


def shard_texts(texts: DataFrame, key: str, text: str, shards: int) -> DataFrame:
    """Deal texts out to shards by key, with a slot for each in its shard.

    Returns, per input row: the key under its own name, ``size`` (UTF-8
    bytes of the text plus 8 for the key; a null text has none), its
    ``text_crc32``, ``shard``, ``slot`` (0, 1, 2, ... in each shard) and
    ``grown_shard`` (the shard if there were one more). Repeated rows go to
    one shard and get a slot each; null keys go to one shard; an empty table
    gives none.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    dealt = texts.select(
        F.col(key).alias("key"),
        (F.octet_length(content) + 8).cast("long").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"),
        jump_shard(F.col(key), shards).alias("shard"),
        jump_shard(F.col(key), shards + 1).alias("grown_shard"),
    )
    return running_total(dealt, ["shard"], F.lit(1)).select(
        F.col("key").alias(key), "size", "text_crc32", "shard",
        F.col("before").cast("long").alias("slot"), "grown_shard")
