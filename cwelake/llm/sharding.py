"""Placing rows in shards by jump consistent hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cwelake.operators.ranking import positions_within


def jump_shard(key: Column, shards: int, seed: int = 0) -> Column:
    """Shard 0 to ``shards`` - 1 of ``key``; null keys share one place.

    The key starts in shard 0 and jumps forward: from shard b it goes to
    floor((b + 1) / r), where r in (0, 1] is a hash of the key and b, and it
    stays in the last shard it reaches below ``shards``.  The jumps don't depend
    on the number of shards, so one more shard takes about 1/(n + 1) of the keys
    and moves none between the old ones.  The steps stop doing work once a jump
    leaves the range, which happens after about ln(n) of them.
    """
    def jump(at: Column) -> Column:
        r = (F.shiftrightunsigned(F.xxhash64(key, at, F.lit(seed)), 11) + 1) / float(2 ** 53)
        return F.floor(F.least((at + 1) / r, F.lit(float(2 ** 31)))).cast("long")

    start = F.struct(F.lit(0).cast("long").alias("at"), jump(F.lit(0).cast("long")).alias("next"))
    if shards == 1:
        return F.lit(0)
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(shards - 1)), start,
        lambda s, _: F.when(s["next"] < shards, F.struct(s["next"].alias("at"), jump(s["next"]).alias("next")))
        .otherwise(s), lambda s: s["at"].cast("int"))


def assign_shards(rows: DataFrame, key_col: str, shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, the row's place in its shard from 0 without gaps.

    Slots follow the key; rows that repeat a key get neighbouring slots and rows
    with a null key come first.  Keep other columns few: they are shuffled.
    """
    placed = rows.withColumn("shard", jump_shard(F.col(key_col), shards, seed))
    others = [c for c in rows.columns if c != key_col]
    return positions_within(placed, ["shard"], [key_col, *others], "slot").withColumn("slot", F.col("slot") - 1)


def write_shards(rows: DataFrame, key_col: str, shards: int, path: str, seed: int = 0) -> None:
    """Write full ``rows`` as Parquet, one folder ``shard=<n>`` each, spread over as many tasks as the data needs."""
    (rows.withColumn("shard", jump_shard(F.col(key_col), shards, seed))
     .hint("rebalance", "shard").write.partitionBy("shard").parquet(path))
