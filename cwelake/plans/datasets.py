"""Training-set construction jobs over the labelled corpora and mined repositories.

Each public function takes ``(spark, tables_dir)``; jobs that must leave a
dataset behind write it to a fresh run folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cwelake.operators import chunking as ch
from cwelake.operators import datasets as ds
from cwelake.operators import rules
from cwelake.operators.ranking import positions_within
from cwelake.plans.code_analysis import mining_tree, tree
from cwelake.plans.rule_checks import mined_chunks
from cwelake.session import run_dir
from cwelake.sources.tables import read_table


def read_function_jsonl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled function corpus as samples (SAFE, CWE-<n> or CWE-Unknown)."""
    return ds.function_corpus_samples(read_table(spark, tables_dir, "code_functions"))


def read_summary_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fix-commit advisory summaries over 100 characters as vulnerable samples."""
    return ds.summary_samples(read_table(spark, tables_dir, "function_changes"))


def read_function_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fix-commit functions as samples: vulnerable keep a CWE- id, others SAFE."""
    return ds.changed_function_samples(read_table(spark, tables_dir, "function_changes"))


def balanced_corpus(spark: SparkSession, tables_dir: str, max_samples: int | None = None) -> DataFrame:
    """Balanced vulnerable/safe corpus of functions and summaries with its train/test split."""
    both = read_function_jsonl(spark, tables_dir).unionByName(read_summary_csv(spark, tables_dir))
    kept = ds.balance_classes(both, max_samples)
    return ds.split_samples(kept, class_col="vulnerable").select(*ds.SAMPLE_COLUMNS, "split")


def build_balanced_corpus(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build the balanced corpus, write it partitioned by split with a manifest, return it."""
    out = output_dir or run_dir(spark, "build_balanced_corpus")
    balanced_corpus(spark, tables_dir).write.mode("errorifexists").partitionBy("split").parquet(f"{out}/samples")
    written = spark.read.parquet(f"{out}/samples")
    (written.groupBy("split", "vulnerable").agg(F.count(F.lit(1)).alias("rows"))
     .write.mode("errorifexists").parquet(f"{out}/manifest"))
    return written.select(*ds.SAMPLE_COLUMNS, "split")


def dataset_roundtrip(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the balanced corpus by split, read it back, and report rows per (split, class)."""
    out = output_dir or run_dir(spark, "dataset_roundtrip")
    balanced_corpus(spark, tables_dir).write.mode("errorifexists").partitionBy("split").parquet(f"{out}/samples")
    back = spark.read.parquet(f"{out}/samples")
    return back.groupBy("split", "vulnerable").agg(F.count(F.lit(1)).alias("rows"))


def cap_negative_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All vulnerable functions and at most three safe ones per vulnerable one."""
    return ds.cap_negative_ratio(read_function_jsonl(spark, tables_dir))


def drop_rare_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capped samples of labels with at least five rows."""
    return ds.drop_rare_classes(ds.cap_negative_ratio(read_function_jsonl(spark, tables_dir)))


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded 80/20 split of the function corpus that keeps label shares."""
    return ds.split_samples(read_function_jsonl(spark, tables_dir)).select("sample_id", "label", "split")


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced class weights of the training rows of the function corpus."""
    train = ds.split_samples(read_function_jsonl(spark, tables_dir)).where(F.col("split") == "train")
    return ds.class_weights(train, "balanced")


def encode_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index of each function-corpus label in sorted order."""
    return ds.encode_labels(read_function_jsonl(spark, tables_dir))


def label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share per function-corpus label, largest first."""
    return ds.label_distribution(read_function_jsonl(spark, tables_dir))


def mined_samples(spark: SparkSession, tables_dir: str, max_safe: int | None = None) -> DataFrame:
    """Weak-labelled repository chunks: one row per label, or one SAFE row."""
    chunks = mined_chunks(mining_tree(spark, tables_dir)).withColumn("labels", rules.chunk_weak_labels(F.col("code")))
    rows = ds.explode_labels(chunks)
    if max_safe is not None:
        safe = rows.where(~F.col("vulnerable"))
        safe = safe.orderBy("repo", "path", "chunk_index").limit(max_safe)
        rows = rows.where(F.col("vulnerable")).unionByName(safe)
    return rows


def mine_repository_samples(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Mine labelled chunks from repositories and write the vulnerable and safe sets."""
    out = output_dir or run_dir(spark, "mine_repository_samples")
    rows = mined_samples(spark, tables_dir)
    rows.write.mode("errorifexists").partitionBy("vulnerable").parquet(f"{out}/samples")
    written = spark.read.parquet(f"{out}/samples")
    (written.groupBy("vulnerable").agg(F.count(F.lit(1)).alias("rows"))
     .write.mode("errorifexists").parquet(f"{out}/totals"))
    return written.select("repo", "path", "chunk_index", "label", "vulnerable", "language", "code", "cwes")


def propagate_file_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """60/40 chunks labelled with their file's first weak label, plus as many safe chunks."""
    files = tree(spark, tables_dir).withColumn("first_label", F.get(rules.file_weak_labels(F.col("content")), 0))
    chunks = ch.chunk_line_windows(files, 60, 40, extra=("first_label",))
    labelled = chunks.where(F.col("first_label").isNotNull())
    k = labelled.agg(F.count(F.lit(1))).scalar()
    safe = chunks.where(F.col("first_label").isNull()).withColumn("_c", F.lit(0))
    ranked = positions_within(safe, ["_c"], ["repo", "path", "chunk_index"], name="_pos")
    safe = ranked.where(F.col("_pos") <= k).withColumn("first_label", F.lit("SAFE"))
    cols = ["repo", "path", "chunk_index", F.col("first_label").alias("label"), "code"]
    return labelled.select(*cols).unionByName(safe.select(*cols))
