"""Prepare a text corpus for language-model training, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps,
with the columns of ``documents``; the last returns packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cwelake.llm import exact_dedup, mixing, near_dedup, packing, toxicity
from cwelake.llm.common import written
from cwelake.llm.queries import MIX, TOXIC, tokenizer_file
from cwelake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that a classifier trained on the labels finds toxic."""
    weights = toxicity.train_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.score_toxicity(docs, weights).filter(F.col("toxicity") < TOXIC).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the newest of each group of equal texts."""
    return exact_dedup.drop_exact_copies(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares three quarters of its shingles."""
    return near_dedup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or sample documents until each source has its share of the mix."""
    return mixing.mixed_documents(docs, **MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the mix and pack it into training sequences."""
    return packing.pack_documents(docs, tokenizer_file(), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result but the last is written before the next stage reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, tables_dir), "corpus-" + name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
