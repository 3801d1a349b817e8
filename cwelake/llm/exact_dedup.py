"""Exact deduplication: a 128-bit content hash finds groups, the bytes confirm them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cwelake.llm.common import ascii_lower, written


def leading_128_bits(sha256: Column) -> Column:
    """The first 16 bytes of a hexadecimal SHA-256."""
    return F.unhex(F.substring(sha256, 1, 32))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest",
                 content_hash: Callable[[Column], Column] = leading_128_bits) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when their bytes are equal after lower-casing A-Z; a null
    text counts as empty.  ``keep`` ("smallest" or "largest") names the id that
    stays.  Rows that repeat an id together with its text share one verdict;
    rows without an id count in ``group_size`` and stay only where no row of
    their group has an id.  Other columns of ``docs`` are not read.

    The grouping key is the hash followed by the text itself, so equality is
    decided on bytes while copies still collapse inside each input task.  Only
    (hash, id, count) rows go on from there.
    """
    pick = {"smallest": F.min, "largest": F.max}[keep]
    rows = (docs.select(F.col(id_col).alias("doc_id"),
                        ascii_lower(F.coalesce(F.col(text_col), F.lit(""))).alias("_text"))
            .withColumn("text_sha256", F.sha2("_text", 256))
            .withColumn("_hash", content_hash(F.col("text_sha256"))))

    def grouped(some: DataFrame) -> DataFrame:
        return some.groupBy("_hash", "_text").agg(pick("doc_id").alias("keep_id"),
                                                  F.count(F.lit(1)).alias("group_size"))

    groups = written(grouped(rows).drop("_text"), "exact-copies")
    per_hash = groups.groupBy("_hash").agg(F.count(F.lit(1)).alias("_texts"), F.first("keep_id").alias("keep_id"),
                                           F.first("group_size").alias("group_size"))
    out = rows.drop("_text").join(per_hash.filter("_texts = 1").drop("_texts"), "_hash")
    collided = per_hash.filter("_texts > 1").select("_hash")
    if not collided.isEmpty():
        apart = rows.join(collided, "_hash", "left_semi")
        out = out.unionByName(apart.join(grouped(apart), ["_hash", "_text"]).drop("_text"))
    return out.select("doc_id", "keep_id", "group_size",
                      F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      keep: str = "smallest") -> DataFrame:
    """``docs`` without the copies that ``exact_copies`` drops, all columns kept."""
    gone = exact_copies(docs, id_col, text_col, keep).filter(~F.col("kept")).select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(gone, id_col, "left_anti")
