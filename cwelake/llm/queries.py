"""Corpus jobs over a folder of tables; each takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cwelake.llm import (exact_dedup, language_model, mixing, near_dedup, packing, page_text, pattern_packing, personal_data,
                         sharding, toxicity, vector_search)
from cwelake.sources.tables import read_table

#: A text is toxic from this score on.
TOXIC = 0.7
#: The corpus mix: sources in order weigh 3, 1, 2, and so on, and fill one and a half times the corpus.
MIX = {"weights": (3, 1, 2), "share": 1.5, "most_copies": 2}


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are copies of one another, and which copy stays."""
    return exact_dedup.exact_copies(read_table(spark, tables_dir, "documents"), keep="largest")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the weighted corpus mix takes."""
    mix = mixing.mix_sources(read_table(spark, tables_dir, "documents"), **MIX)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of each document among 8 shards, and its shard if a ninth is added."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    slim = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(F.coalesce("text", F.lit(""))) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    return sharding.assign_shards(slim, "doc_id", 8).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        sharding.jump_shard(F.col("doc_id"), 9).alias("grown_shard"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents hold e-mail and IP addresses, card and phone numbers and other personal data."""
    found = personal_data.find_personal_data(read_table(spark, tables_dir, "documents"))
    base = personal_data.span_list(personal_data.all_spans(found, personal_data.KINDS, added=False))
    return found.select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in personal_data.KINDS],
        F.sha2(base, 256).alias("base_sha256"),
        personal_data.span_list(personal_data.all_spans(found, personal_data.KINDS, added=True)).alias("spans"))


def tokenizer_file() -> str:
    """The word-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents tokenised and packed into sequences of at most 4096 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file())


def fewest_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole documents tokenised and packed into as few sequences of at most 2048 tokens as possible."""
    return pattern_packing.pack_by_patterns(read_table(spark, tables_dir, "documents"), tokenizer_file())


def _id_hash(divisor: int):
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, learnt from two thirds of the labels."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = _id_hash(3) == 1
    weights = toxicity.train_toxicity(docs, labels.filter(~held_out))
    return toxicity.score_toxicity(docs.select("doc_id", "text"), weights).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_dedup.near_copies(read_table(spark, tables_dir, "documents"))


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable each document is to a byte model and to word counts, learnt from six sevenths of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = _id_hash(7) == 2
    scores = language_model.score_texts(docs, docs.filter(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
                         "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five embeddings most similar to every fiftieth one."""
    embedded = read_table(spark, tables_dir, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.when(finite, F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)))
    return vector_search.top_k(embedded.select("vec_id", whole.alias("vector")), F.col("vec_id") % 50 == 0)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = page_text.extract_main_text(read_table(spark, tables_dir, "pages"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
