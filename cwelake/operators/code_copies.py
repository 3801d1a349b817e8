"""Copies of vulnerable code, found by short runs of lines that a fix removed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cwelake.functions.text import split_lines

def _with_windows(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``: each window of three successive lines of ``text`` as a hash with the number of its first line.

    White space and digits don't count, and lines without anything else are skipped.
    """
    lines = F.transform(split_lines(F.regexp_replace(text, "\r\n?", "\n")),
                        lambda line, i: F.struct(F.regexp_replace(line, r"(?U)[\s\x1c-\x1f0-9]+", "").alias("text"),
                                                 (i + 1).alias("line")))
    kept = F.filter(lines, lambda line: line.text != "")
    count = F.greatest(F.size("_lines") - 2, F.lit(0))
    first, second, third = (F.slice("_lines", k, count) for k in (1, 2, 3))
    pairs = F.zip_with(first, second, lambda x, y: F.struct(F.concat(x.text, F.lit("\n"), y.text).alias("text"), x.line.alias("line")))
    windows = F.zip_with(pairs, third, lambda x, y: F.struct(
        F.md5(F.concat(x.text, F.lit("\n"), y.text)).alias("window"), x.line.alias("line")))
    return df.withColumn("_lines", kept).withColumn(name, windows).drop("_lines")


def unpatched_copies(files: DataFrame, fixes: DataFrame) -> DataFrame:
    """Files that still hold windows which a fix removed from ``func_before``.

    One row per fix and file, with the number of different removed windows
    and the line where the first begins.
    """
    both = _with_windows(_with_windows(fixes, "func_before", "old"), "func_after", "new")
    removed = both.select("row_index", "cve_id", "cwe_id", F.explode(F.array_except("old.window", "new.window")).alias("window"))
    held = _with_windows(files.select("repo", "path", "content"), "content", "held").select(
        "repo", "path", F.explode("held").alias("w")).select("repo", "path", "w.window", "w.line")
    return (held.join(removed, "window").groupBy("row_index", "repo", "path", "cve_id", "cwe_id")
            .agg(F.count_distinct("window").alias("windows"), F.min("line").alias("line")))
