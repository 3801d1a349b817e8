"""Ranks and running positions that do not put a whole group in one task.

A plain ``row_number()`` over ``Window.partitionBy(group)`` sorts every row of
a group in a single task; with one group holding a third of the data that
task is the job.  ``positions_within`` instead range-partitions by
(group, order keys) - a hot group is split across many tasks - numbers rows
inside each partition, and adds the count of the group's rows in earlier
partitions.  Only (partition, group) counts are aggregated and joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def positions_within(df: DataFrame, group_cols, order_cols, name: str = "position") -> DataFrame:
    """Add ``name`` = 1..n per group in the given (ascending) order.

    Order keys must make the order total (ties would be numbered in an
    arbitrary but fixed order).  The sorted, tagged rows are checkpointed so
    the partition numbering stays fixed between the two uses.
    """
    keys = list(group_cols) + list(order_cols)
    tagged = (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    tagged = tagged.checkpoint(eager=True)
    parts = tagged.groupBy("_pid", *group_cols).agg(F.count(F.lit(1)).alias("_n"),
                                                      F.min("_mid").alias("_first"))
    w = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    out = tagged.join(offsets.select("_pid", *group_cols, "_first", "_before"), ["_pid", *group_cols])
    return (out.withColumn(name, (F.col("_before") + F.col("_mid") - F.col("_first") + 1).cast("long"))
            .drop("_pid", "_mid", "_first", "_before"))


def cumulative_within(df: DataFrame, group_cols, order_cols, sum_cols) -> DataFrame:
    """Add ``cum_<c>`` = running sum of each ``c`` per group, in order, current row included.

    ``order_cols`` may be columns or sort expressions (``F.desc``).  As in
    ``positions_within``, a group is spread over range partitions: sums run
    per (partition, group) and the totals of earlier partitions are added.
    """
    group_cols = list(group_cols)
    tagged = (df.repartitionByRange(*group_cols, *order_cols)
              .withColumn("_pid", F.spark_partition_id())).checkpoint(eager=True)
    parts = tagged.groupBy("_pid", *group_cols).agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    w_off = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_pid", *group_cols,
                           *[F.coalesce(F.sum(f"_t_{c}").over(w_off), F.lit(0)).alias(f"_o_{c}")
                             for c in sum_cols])
    w_in = (Window.partitionBy("_pid", *group_cols).orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = tagged.select("*", *[F.sum(c).over(w_in).alias(f"_r_{c}") for c in sum_cols])
    out = out.join(offsets, ["_pid", *group_cols])
    return out.select(*df.columns, *[(F.col(f"_r_{c}") + F.col(f"_o_{c}")).alias(f"cum_{c}")
                                     for c in sum_cols])


def mark_first(df: DataFrame, group_col: str, order_cols: list[str], most, name: str = "first") -> DataFrame:
    """Add ``name``: whether a row is among the first of its group in the given (ascending) order.

    ``most`` maps a group's size to how many rows are.  Only the groups and
    their first order key (a string) are shuffled, to find the key up to which
    each group goes; rows are ranked only where several have that key and not
    all of them fit.  Rows without a group are left out.
    """
    key = F.coalesce(order_cols[0], F.lit(""))
    keys = df.where(F.col(group_col).isNotNull()).groupBy(group_col, key.alias("_key")).agg(F.count(F.lit(1)).alias("_rows"))
    sums = cumulative_within(keys, [group_col], ["_key"], ["_rows"])
    sizes = sums.groupBy(group_col).agg(F.sum("_rows").alias("_n")).select(group_col, most(F.col("_n")).alias("_most"))
    left = F.col("_most") - F.col("cum__rows") + F.col("_rows")
    partial = F.max_by(F.struct(left.alias("left"), F.col("_rows").alias("rows")), F.when(left > 0, F.col("_key")))
    bounds = sums.join(F.broadcast(sizes), group_col).groupBy(group_col).agg(  # one row per group
        F.max(F.when(left > 0, F.col("_key"))).alias("_bound"), partial.alias("_at")).checkpoint()
    rows = df.join(F.broadcast(bounds), group_col)
    tied = (key == F.col("_bound")) & (F.col("_at.left") < F.col("_at.rows"))
    clear = rows.withColumn(name, F.coalesce(key <= F.col("_bound"), F.lit(False)))
    if not bounds.where("_at.left < _at.rows").isEmpty():
        ranked = positions_within(rows.where(tied), [group_col], order_cols[1:] or order_cols, "_pos")
        clear = clear.where(~F.coalesce(tied, F.lit(False))).unionByName(
            ranked.withColumn(name, F.col("_pos") <= F.col("_at.left")).drop("_pos"))
    return clear.select(*df.columns, name)
