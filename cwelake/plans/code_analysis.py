"""Code analysis jobs: chunking source trees and featurising labelled functions.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cwelake.operators import char_tfidf as ct
from cwelake.operators import chunking as ch
from cwelake.operators import code_features as cf
from cwelake.sources.source_tree import MINING_SKIP_WORDS
from cwelake.sources.source_tree import read_source_tree as decode_tree
from cwelake.sources.tables import read_table


def tree(spark: SparkSession, tables_dir: str, skip_words=None) -> DataFrame:
    files = read_table(spark, tables_dir, "source_files")
    return decode_tree(files) if skip_words is None else decode_tree(files, skip_words=skip_words)


def c_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tree(spark, tables_dir).where(F.col("language") == "c")


def chunk_line_windows(spark: SparkSession, tables_dir: str, size: int = 30, step: int = 15) -> DataFrame:
    """Overlapping windows of lines (30 every 15 by default) with 1-based line ranges."""
    return ch.chunk_line_windows(tree(spark, tables_dir), size, step)


def chunk_c_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """C files cut into brace-delimited functions, or line windows when few are found."""
    return ch.chunk_c_functions(c_files(spark, tables_dir))


def chunk_declarations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files cut at declaration lines, or into eight-line blocks."""
    return ch.chunk_declarations(tree(spark, tables_dir))


def locate_chunk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line range of each C function chunk from its first occurrence in the file."""
    files = c_files(spark, tables_dir)
    return ch.locate_chunks(ch.chunk_c_functions(files), files)


def chunk_python_defs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files cut into def blocks, else five-line groups of non-blank lines, else whole."""
    return ch.chunk_python_defs(tree(spark, tables_dir))


def chunk_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files cut at function-marker lines and at class lines of long chunks."""
    return ch.chunk_markers(tree(spark, tables_dir), class_cut=True)


def chunk_java_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Java files cut into brace-balanced declaration blocks."""
    return ch.chunk_java_blocks(tree(spark, tables_dir).where(F.col("language") == "java"))


def chunk_python_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Python files cut into column-zero def/class blocks, preamble kept."""
    return ch.chunk_python_blocks(tree(spark, tables_dir).where(F.col("language") == "python"))


def relevant_snippet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display snippet of each C function chunk."""
    chunks = ch.chunk_c_functions(c_files(spark, tables_dir))
    return chunks.select("repo", "path", "chunk_index", ch.relevant_snippet(chunks).alias("snippet"))


def file_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file: lines, size, extension and SQL/exec/shell/network/crypto flags."""
    return tree(spark, tables_dir).select("repo", "path", *cf.file_profile_columns())


def _functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cf.with_code(read_table(spark, tables_dir, "code_functions").select("commit_id", "project", "func"), "func")


def code_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty-two vulnerability indicator flags per function, one row per indicator."""
    return cf.to_long(_functions(spark, tables_dir), cf.indicator_columns(), ["commit_id", "project"],
                      name_col="indicator", value_type="int")


def code_structure_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nine lexical structure counts per function, one row per count."""
    return cf.to_long(_functions(spark, tables_dir), cf.structure_columns(), ["commit_id", "project"],
                      value_type="long")


def _long(spark, tables_dir, feature_set):
    return cf.to_long(_functions(spark, tables_dir), cf.feature_columns(feature_set), ["commit_id", "project"])


def code_features_34(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 34-feature code vector, one row per feature, ordered by name."""
    return _long(spark, tables_dir, "34")


def code_features_28(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 28 size, punctuation and keyword-family features of the two-stage detector."""
    return _long(spark, tables_dir, "28")


def code_features_25(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 25 features of the wide two-stage model."""
    return _long(spark, tables_dir, "25")


def code_features_16(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length, lines, mean line length and thirteen regex flags per function."""
    return _long(spark, tables_dir, "16")


def code_features_13(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thirteen short features per function."""
    return _long(spark, tables_dir, "13")


def mining_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source tree with the mining skip words (tests, examples and samples left out)."""
    return tree(spark, tables_dir, skip_words=MINING_SKIP_WORDS)


def char_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights of the 5,000 most frequent character 1- to 3-grams in each function."""
    return ct.tfidf(read_table(spark, tables_dir, "code_functions").select("commit_id", "func"), "commit_id", "func",
                    lambda text: ct.char_terms(text, 1, 3))


def char_wb_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights of the 5,000 most frequent 1- to 3-grams inside words, found in two functions or more."""
    return ct.tfidf(read_table(spark, tables_dir, "code_functions").select("commit_id", "func"), "commit_id", "func",
                    lambda text: ct.word_char_terms(text, 1, 3), min_df=2)
