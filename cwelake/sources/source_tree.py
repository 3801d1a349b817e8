"""Repository source trees: raw file bytes to scannable text rows.

Input rows are ``(repo, path, content binary, ...)``, one per file, as a
binary-file listing produces them.  Only the ``repo``, ``path`` and
``content`` columns are read, so the scan prunes everything else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Extensions scanned by default, matched case-sensitively.
DEFAULT_EXTENSIONS = ("c", "h", "cpp", "java", "py", "js", "php", "go")
# Path words that mark vendored or generated folders (any substring of the
# lower-cased repository-relative path).
DEFAULT_SKIP_WORDS = ("venv", "node_modules", "__pycache__", ".git")
# Extra words of the mining preset, which also leaves out tests and samples.
MINING_SKIP_WORDS = DEFAULT_SKIP_WORDS + ("test", "example", "sample")

# Language per extension.
LANGUAGE_BY_EXT = {
    "c": "c", "h": "c", "cpp": "c", "go": "c",
    "java": "java", "py": "python", "js": "javascript", "php": "php",
}


def decode_lenient(content: Column) -> Column:
    """UTF-8 decode dropping invalid bytes, then CRLF and lone CR to LF.

    Invalid sequences are first replaced by U+FFFD, which is then removed
    (a genuine U+FFFD in the file is removed with them).
    """
    text = F.make_valid_utf8(content.cast("string"))
    text = F.regexp_replace(text, "�", "")
    return F.regexp_replace(text, "\r\n?", "\n")


def file_extension(path: Column) -> Column:
    """Text after the last '.' of the file name ('' when the name has none)."""
    name = F.element_at(F.split(path, "/", -1), -1)
    return F.when(name.contains("."), F.element_at(F.split(name, r"\.", -1), -1)).otherwise(F.lit(""))


def line_count(text: Column) -> Column:
    """Newlines, plus one for a non-empty text without a final newline."""
    nl = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))
    tail = F.when((F.length(text) > 0) & ~text.endswith("\n"), 1).otherwise(0)
    return (nl + tail).cast("int")


def read_source_tree(files: DataFrame, extensions=DEFAULT_EXTENSIONS,
                     skip_words=DEFAULT_SKIP_WORDS) -> DataFrame:
    """Keep scannable files and decode them.

    Columns: repo, path, ext, language, content, line_count.  Files whose
    lower-cased path contains a skip word, or whose extension is not listed,
    are dropped before any content is decoded.
    """
    ext = file_extension(F.col("path"))
    low = F.lower(F.col("path"))
    keep = ext.isin(list(extensions))
    for w in skip_words:
        keep = keep & ~low.contains(w)
    lang_map = F.create_map(*[F.lit(x) for kv in LANGUAGE_BY_EXT.items() for x in kv])
    out = (files.select("repo", "path", "content")
           .where(keep)
           .select("repo", "path", ext.alias("ext"),
                   F.coalesce(lang_map[ext], F.lit("other")).alias("language"),
                   decode_lenient(F.col("content")).alias("content")))
    return out.withColumn("line_count", line_count(F.col("content")))
