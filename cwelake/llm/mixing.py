"""Mixing sources to target weights with whole copies and Pareto order sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cwelake.llm.common import WORD, written
from cwelake.operators.ranking import cumulative_within


def word_count(text: Column) -> Column:
    """Number of words; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Per source: ``_no`` (its rank, null last), ``source_size`` and ``target``.

    Together the targets make ``share`` times all sizes, split by ``weights``
    (dealt to the sources in order, again and again).  No target exceeds
    ``most`` times its source's size; what is cut off goes to the others by
    weight.  With sources sorted by how soon they fill, the common level of
    those that don't fill follows from running sums.  This table has one row
    per source, so its windows stay small.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy(F.col("_cap") / F.col("_weight"), "_no")
    everywhere = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    wanted = F.sum("source_size").over(everywhere) * F.lit(float(share))
    left = wanted - F.coalesce(F.sum("_cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = left / F.sum("_weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    full = F.col("_cap") <= F.col("_weight") * F.col("_level")
    open_level = (wanted - F.sum(F.when(full, F.col("_cap")).otherwise(0.0)).over(everywhere)) / F.sum(
        F.when(~full, F.col("_weight"))).over(everywhere)
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("_no", F.row_number().over(in_order))
            .withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                ((F.col("_no") - 1) % len(weights) + 1).cast("int")))
            .withColumn("_cap", F.col("source_size") * F.lit(float(most)))
            .withColumn("_level", level)
            .select("source", "_no", "source_size",
                    F.when(full, F.col("_cap")).otherwise(F.col("_weight") * open_level).alias("target")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1.0,), share: float = 1.0, most_copies: int = 2,
                id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                preference_col: str | None = None, seed: int = 42) -> DataFrame:
    """How often each document enters the mix: ``doc_id, source, size, source_size, target, copies``.

    Sizes are counted in words.  A source whose target is f times its size
    gives floor(f) certain copies of every document.  The rest is sampled in
    Pareto order: each document draws odds u/(1-u) from a hash of its id,
    divides them by the odds of its inclusion probability (the fraction of f,
    scaled by ``preference_col`` where given), and the lowest ranks enter until
    the words still wanted are reached.  One more document, the one whose size
    comes nearest to the remaining gap, closes it.

    A null source is a source of its own, ranked last.  Documents without words
    take no room.  Rows that repeat an id are separate documents with the same
    draw.  An empty table gives no rows.  The same rows give the same mix.
    """
    preference = F.coalesce(F.col(preference_col).cast("double"), F.lit(1.0)) if preference_col else F.lit(1.0)
    sizes = written(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                                word_count(F.col(text_col)).alias("size"), preference.alias("_preference")),
                    "mix-sizes")
    targets = source_targets(sizes, weights, share, most_copies)
    mean = sizes.groupBy("source").agg(F.avg("_preference").alias("_mean"))
    targets = targets.join(mean.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
    factor = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = written(targets.withColumn("_sure", F.floor(factor + 1e-12).cast("int"))
                      .withColumn("_part", F.greatest(factor - F.col("_sure"), F.lit(0.0)))
                      .withColumn("_wanted", F.col("_part") * F.col("source_size")), "mix-targets")

    draw = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(2 ** 53)
    chance = F.least(F.greatest(F.col("_part") * F.col("_preference") / F.col("_mean"), F.lit(1e-9)), F.lit(1 - 1e-9))
    rank = (draw / (1 - draw)) / (chance / (1 - chance))
    ranked = cumulative_within(
        sizes.join(targets.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
        .withColumn("_rank", rank).drop("_preference", "_mean"),
        ["_no"], ["_rank", "doc_id", "size"], ["size"])
    inside = F.col("cum_size") <= F.col("_wanted")
    gaps = ranked.groupBy("_no").agg((F.first("_wanted") - F.coalesce(F.max(F.when(inside, F.col("cum_size"))),
                                                                      F.lit(0))).alias("_gap"))
    miss = F.abs(F.col("size") - F.col("_gap"))
    closing = (ranked.filter(~inside).join(gaps, "_no").filter((miss < F.col("_gap")) & (F.col("_part") > 0))
               .groupBy("_no").agg(F.min_by("doc_id", F.struct(miss, "_rank", "doc_id")).alias("_closing")))
    extra = inside & (F.col("_part") > 0) | F.coalesce(~inside & (F.col("doc_id") == F.col("_closing")), F.lit(False))
    return (ranked.join(closing, "_no", "left")
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("_sure") + extra.cast("int")).alias("copies")))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", **how) -> DataFrame:
    """The rows of ``docs``, each as many times as the mix takes it (rows that share an id: the higher number)."""
    copies = (mix_sources(docs, id_col=id_col, **how).filter("copies > 0")
              .groupBy(F.col("doc_id").alias(id_col)).agg(F.max("copies").alias("_copies")))
    return (docs.join(copies, id_col).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select(*docs.columns))
