"""Chunkers: one source file row to many chunk rows with 1-based line ranges.

Every chunker works inside the row with array functions: the file is split
into lines once, chunk boundaries are computed with ``filter``/``sequence``
or, for chunkers whose state resets on their own output, with an
``aggregate`` fold that collects (start, end) line ranges only.  The text
of each chunk is then sliced from the line array.  No shuffle and no Python
is involved, so chunking fuses with the scan and the feature projection.

Input: ``files(repo, path, content, ...)``; output columns
``repo, path, chunk_index, line_start, line_end, code``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cwelake.functions.text import (NON_WS_CLASS, WS_CLASS, contains_any, is_blank, let, py_lstrip_len, py_regex,
                                    py_strip, split_lines, split_lines_no_tail)

CHUNK_COLUMNS = ["repo", "path", "chunk_index", "line_start", "line_end", "code"]

# Window presets (size, step) used by the scanners.
WINDOW_PRESETS = {"30/15": (30, 15), "50/16": (50, 16), "60/30": (60, 30), "60/40": (60, 40),
                  "20/20": (20, 20), "30/30": (30, 30)}

RANGE = "array<struct<s:int,e:int>>"


def _ranges_to_chunks(df: DataFrame, lines: str, ranges: Column, keep=None, extra=()) -> DataFrame:
    """Explode (s, e) 0-based inclusive line ranges into chunk rows; ``keep`` filters by code."""
    chunks = F.transform(ranges, lambda r: F.struct(
        r["s"].alias("s"), r["e"].alias("e"),
        F.array_join(F.slice(F.col(lines), r["s"] + 1, r["e"] - r["s"] + 1), "\n").alias("code")))
    if keep is not None:
        chunks = F.filter(chunks, keep)
    return (df.select("repo", "path", *extra, F.posexplode(chunks).alias("chunk_index", "c"))
            .select("repo", "path", *extra, F.col("chunk_index").cast("int"),
                    (F.col("c.s") + 1).cast("int").alias("line_start"),
                    (F.col("c.e") + 1).cast("int").alias("line_end"), F.col("c.code").alias("code")))


def _not_blank(chunk: Column) -> Column:
    return chunk["code"].rlike(r"(?U)" + NON_WS_CLASS)


def chunk_line_windows(files: DataFrame, size: int, step: int, extra=()) -> DataFrame:
    """Windows of ``size`` lines every ``step`` lines; whitespace-only windows dropped.

    A final empty element after a trailing newline is not a line.
    """
    x = files.withColumn("_l", split_lines_no_tail(F.col("content")))
    n = F.size("_l")
    starts = F.when(n > 0, F.sequence(F.lit(0), n - 1, F.lit(step))).otherwise(F.array().cast("array<int>"))
    ranges = F.transform(starts, lambda s: F.struct(s.alias("s"), (F.least(s + size, n) - 1).alias("e")))
    return _ranges_to_chunks(x, "_l", ranges, keep=_not_blank, extra=extra)


def _match_offsets(content: Column, matches: Column) -> Column:
    """1-based start offsets of non-overlapping left-to-right matches (each found after the previous)."""
    init = F.struct(F.lit(1).alias("pos"), F.array().cast("array<int>").alias("offs"))

    def step(acc, m):
        p = F.position(m, content, acc["pos"])
        return F.struct((p + F.length(m)).alias("pos"), F.array_append(acc["offs"], p).alias("offs"))

    return F.aggregate(matches, init, step, lambda acc: acc["offs"])


def _newlines(s: Column) -> Column:
    return F.length(s) - F.length(F.replace(s, F.lit("\n"), F.lit("")))


def _match_chunks(x: DataFrame, matches: str, extra=()) -> DataFrame:
    """Chunk rows for regex matches: code is the match, lines from its offset."""
    offs = _match_offsets(F.col("content"), F.col(matches))
    z = F.arrays_zip(F.col(matches).alias("m"), offs.alias("o"))
    y = x.select("repo", "path", *extra, "content", F.posexplode(z).alias("chunk_index", "t"))
    start = _newlines(F.substring(F.col("content"), F.lit(1), F.col("t.o") - 1)) + 1
    return y.select("repo", "path", *extra, F.col("chunk_index").cast("int"), start.cast("int").alias("line_start"),
                    (start + _newlines(F.col("t.m"))).cast("int").alias("line_end"), F.col("t.m").alias("code"))


C_FUNCTION = r"(?:void|int|char|float|double|struct|static|extern)\s+\*?\w+\s*\([^)]*\)\s*\{[^}]*\}"
C_START_MARKERS = ["int main", "void ", "struct ", "#include"]


def chunk_c_functions(files: DataFrame, extra=()) -> DataFrame:
    """Brace-delimited C functions when more than three are found, else 70-line windows every 50."""
    x = files.withColumn("_m", F.regexp_extract_all(F.col("content"), F.lit("(?s)" + py_regex(C_FUNCTION)), 0))
    funcs = _match_chunks(x.where(F.size("_m") > 3), "_m", extra)
    w = x.where(F.size("_m") <= 3).withColumn("_l", split_lines(F.col("content")))
    n = F.size("_l")

    def marker(i):
        low = F.lower(F.get(F.col("_l"), i))
        return F.exists(F.array(*[F.lit(m) for m in C_START_MARKERS]), lambda m: F.instr(low, m) > 0)

    first = F.get(F.filter(F.sequence(F.lit(6), F.least(n - 1, F.lit(29))), marker), 0)
    first = F.when(n > 6, first)
    start = F.coalesce(first - 2, F.lit(0))
    starts = F.when(start < n, F.sequence(start, n - 1, F.lit(50))).otherwise(F.array().cast("array<int>"))
    ranges = F.transform(starts, lambda s: F.struct(s.alias("s"), (F.least(s + 70, n) - 1).alias("e")))
    windows = _ranges_to_chunks(w, "_l", ranges, keep=lambda c: F.length(py_strip(c["code"])) > 100,
                                extra=extra)
    return funcs.unionByName(windows)


# Declaration lines that start a new chunk (searched at the start of each line).
DECLARATION_PATTERNS = [r"^\s*def\s+", r"^\s*function\s+", r"^\s*const\s+\w+\s*=\s*\(",
                        r"^\s*(public|private|protected)\s+", r"^\s*class\s+", r"""^\s*get\s+['"]""",
                        r"""^\s*post\s+['"]""", r"^\s*app\.(get|post|put)"]


def chunk_declarations(files: DataFrame, extra=()) -> DataFrame:
    """Chunks starting at declaration lines; 8-line blocks when at most 2 chunks or any over 20 lines."""
    rx = py_regex("|".join(f"({p})" for p in DECLARATION_PATTERNS))
    x = files.withColumn("_l", split_lines(F.col("content")))
    n = F.size("_l")
    bounds = F.filter(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
                      lambda i: (i < n) & F.get(F.col("_l"), i).rlike(rx))
    starts = F.concat(F.array(F.lit(0)), bounds)
    ends = F.concat(F.transform(bounds, lambda b: b - 1), F.array(n - 1))
    decl = F.arrays_zip(starts.alias("s"), ends.alias("e"))
    too_long = F.exists(decl, lambda r: r["e"] - r["s"] + 1 > 20)
    blocks = F.transform(F.sequence(F.lit(0), n - 1, F.lit(8)),
                         lambda s: F.struct(s.alias("s"), (F.least(s + 8, n) - 1).alias("e")))
    use_blocks = (F.size(decl) <= 2) | too_long
    ranges = F.when(use_blocks, blocks).otherwise(decl).cast(RANGE)
    y = x.withColumn("_b", use_blocks)
    return _ranges_to_chunks(y, "_l", ranges, keep=lambda c: ~F.col("_b") | _not_blank(c), extra=extra)


PY_DEF = r"(?s)def\s+\w+\([^)]*\):.*?(?=\n(?:def|class)\s|\z)"


def chunk_python_defs(files: DataFrame, extra=()) -> DataFrame:
    """``def`` blocks up to the next top-level def/class; else groups of 5 non-blank lines; else the file."""
    x = files.withColumn("_m", F.regexp_extract_all(F.col("content"), F.lit("(?U)" + PY_DEF), 0))
    defs = _match_chunks(x.where(F.size("_m") > 0), "_m", extra)
    filled = let(split_lines(F.col("content")), lambda lines: F.filter(
        F.transform(lines, lambda text, i: F.struct(i.alias("i"), text.alias("text"))), lambda l: ~is_blank(l["text"])))
    groups = let(filled, lambda lines: F.when(F.size(lines) > 0, F.transform(
        F.sequence(F.lit(0), F.size(lines) - 1, F.lit(5)), lambda g: F.slice(lines, g + 1, 5))))
    y = x.where(F.size("_m") == 0).withColumn("_g", groups)
    grouped = (y.select("repo", "path", *extra, F.posexplode("_g").alias("chunk_index", "g"))
               .select("repo", "path", *extra, F.col("chunk_index").cast("int"),
                       (F.get(F.col("g"), 0)["i"] + 1).cast("int").alias("line_start"),
                       (F.element_at(F.col("g"), -1)["i"] + 1).cast("int").alias("line_end"),
                       F.array_join(F.col("g.text"), "\n").alias("code")))
    whole = y.where(F.col("_g").isNull()).select("repo", "path", *extra, F.lit(0).alias("chunk_index"),
                                   F.lit(1).alias("line_start"),
                                   (F.lit(1) + _newlines(F.col("content"))).cast("int").alias("line_end"),
                                   F.col("content").alias("code"))
    return defs.unionByName(grouped).unionByName(whole)


# Substrings that mark a function start for the marker chunker (case-sensitive).
FUNCTION_MARKERS = ["def ", "function ", "public ", "private ", "protected ", "@app.", "@GetMapping",
                    "@PostMapping", "app.get(", "app.post("]


def chunk_markers(files: DataFrame, class_cut: bool = True, extra=()) -> DataFrame:
    """New chunk at a marker line; optionally also at a 'class ' line once a chunk exceeds 5 lines.

    Chunks are kept when their stripped text exceeds 10 characters; with none
    kept the whole file is one chunk.  The class cut depends on the current
    chunk, so boundaries come from a fold over the line indexes.
    """
    x = files.withColumn("_l", split_lines(F.col("content")))
    n = F.size("_l")
    mk = F.transform("_l", lambda l: F.exists(F.array(*[F.lit(m) for m in FUNCTION_MARKERS]),
                                               lambda m: F.instr(l, m) > 0))
    cl = F.transform("_l", lambda l: F.instr(l, "class ") > 0)
    x = x.withColumn("_mk", mk).withColumn("_cl", cl)
    init = F.struct(F.lit(0).alias("start"), F.array().cast(RANGE).alias("r"))

    def step(acc, i):
        s = acc["start"]
        close1 = F.get(F.col("_mk"), i) & (i > s)
        r1 = F.when(close1, F.array_append(acc["r"], F.struct(s.alias("s"), (i - 1).alias("e")))).otherwise(acc["r"])
        s1 = F.when(close1, i).otherwise(s)
        if not class_cut:
            return F.struct(s1.alias("start"), r1.alias("r"))
        close2 = F.get(F.col("_cl"), i) & (i - s1 + 1 > 5)
        r2 = F.when(close2, F.array_append(r1, F.struct(s1.alias("s"), (i - 1).alias("e")))).otherwise(r1)
        s2 = F.when(close2, i).otherwise(s1)
        return F.struct(s2.alias("start"), r2.alias("r"))

    def fin(acc):
        return F.array_append(acc["r"], F.struct(acc["start"].alias("s"), (n - 1).alias("e")))

    ranges = F.aggregate(F.sequence(F.lit(0), n - 1), init, step, fin)
    kept = _ranges_to_chunks(x.withColumn("_r", ranges), "_l", F.col("_r"),
                             keep=lambda c: F.length(py_strip(c["code"])) > 10, extra=extra)
    has = kept.select("repo", "path").distinct()
    whole = (x.join(has, ["repo", "path"], "left_anti")
             .select("repo", "path", *extra, F.lit(0).alias("chunk_index"), F.lit(1).alias("line_start"),
                     n.cast("int").alias("line_end"), F.col("content").alias("code")))
    return kept.unionByName(whole)


JAVA_DECL = r"(public|private|protected|static|void|class|interface)\s+"


def chunk_java_blocks(files: DataFrame, extra=()) -> DataFrame:
    """Blocks emitted when braces balance after a declaration and over 5 lines; the rest dropped."""
    x = files.withColumn("_l", split_lines(F.col("content")))
    n = F.size("_l")
    x = (x.withColumn("_d", F.transform("_l", lambda l: l.rlike(py_regex(JAVA_DECL))))
         .withColumn("_b", F.transform("_l", lambda l: (F.length(l) - F.length(F.replace(l, F.lit("{"), F.lit(""))))
                                       - (F.length(l) - F.length(F.replace(l, F.lit("}"), F.lit("")))))))
    init = F.struct(F.lit(0).alias("start"), F.lit(False).alias("flag"), F.lit(0).alias("count"),
                    F.array().cast(RANGE).alias("r"))

    def step(acc, i):
        fl = acc["flag"] | F.get(F.col("_d"), i)
        cnt = acc["count"] + F.get(F.col("_b"), i)
        emit = fl & (cnt == 0) & (i - acc["start"] + 1 > 5)
        return F.struct(F.when(emit, i + 1).otherwise(acc["start"]).alias("start"),
                        (fl & ~emit).alias("flag"), cnt.alias("count"),
                        F.when(emit, F.array_append(acc["r"], F.struct(acc["start"].alias("s"), i.alias("e"))))
                        .otherwise(acc["r"]).alias("r"))

    ranges = F.aggregate(F.sequence(F.lit(0), n - 1), init, step, lambda acc: acc["r"])
    return _ranges_to_chunks(x.withColumn("_r", ranges), "_l", F.col("_r"), extra=extra)


PY_BLOCK_START = r"^(def|class)" + WS_CLASS


def chunk_python_blocks(files: DataFrame, extra=()) -> DataFrame:
    """Column-zero def/class blocks ending at a dedent (that line is lost); the preamble is kept."""
    x = files.withColumn("_l", split_lines(F.col("content")))
    n = F.size("_l")
    x = (x.withColumn("_d", F.transform("_l", lambda l: l.rlike(py_regex(PY_BLOCK_START))))
         .withColumn("_nb", F.transform("_l", lambda l: ~is_blank(l)))
         .withColumn("_in", F.transform("_l", lambda l: py_lstrip_len(l))))
    init = F.struct(F.lit(-1).alias("start"), F.lit(False).alias("open"), F.lit(0).alias("base"),
                    F.array().cast(RANGE).alias("r"))

    def step(acc, i):
        s, op, base, r = acc["start"], acc["open"], acc["base"], acc["r"]
        d, nb, ind = F.get(F.col("_d"), i), F.get(F.col("_nb"), i), F.get(F.col("_in"), i)
        emit_prev = F.array_append(r, F.struct(s.alias("s"), (i - 1).alias("e")))
        dedent = op & nb & (ind <= base) & (s >= 0)
        new_start = F.when(d, i).when(dedent, F.lit(-1)).when(s < 0, i).otherwise(s)
        new_r = F.when(d & (s >= 0), emit_prev).when(~d & dedent, emit_prev).otherwise(r)
        new_open = op | d
        new_base = F.when(d, ind).when(dedent, ind).otherwise(base)
        return F.struct(new_start.alias("start"), new_open.alias("open"), new_base.alias("base"),
                        new_r.alias("r"))

    def fin(acc):
        last = F.struct(acc["start"].alias("s"), (n - 1).alias("e"))
        return F.when(acc["start"] >= 0, F.array_append(acc["r"], last)).otherwise(acc["r"])

    ranges = F.aggregate(F.sequence(F.lit(0), n - 1), init, step, fin)
    return _ranges_to_chunks(x.withColumn("_r", ranges), "_l", F.col("_r"), extra=extra)


# What lines before the first line of code start with.
COMMENT_STARTS = ["//", "/*", "*", "#include"]
# Substrings of a line that count as code for the display snippet.
SNIPPET_TOKENS = ["=", "(", "{", "malloc", "free", "memcpy", "strcpy", "printf", "scanf", "if", "for", "while"]


def relevant_snippet(chunks: DataFrame, max_length: int = 300) -> Column:
    """Display snippet: up to 15 lines from the line before the first code-looking line."""
    def chosen(lines: Column) -> Column:
        marked = F.transform(lines, lambda line, i: F.struct(i.alias("i"), py_strip(line).alias("text")))

        def begins(l):
            return (F.length(l["text"]) > 0) & ~F.exists(F.array(*[F.lit(c) for c in COMMENT_STARTS]),
                                                         lambda c: l["text"].startswith(c))

        def from_first(places: Column) -> Column:
            first = F.coalesce(F.get(F.filter(places, begins), 0)["i"], F.lit(0))
            hit = let(first, lambda s: F.get(F.filter(
                places, lambda l: (l["i"] >= s) & contains_any(l["text"], SNIPPET_TOKENS)), 0)["i"])
            return F.when(hit.isNull(), first).when(hit > 0, hit - 1).otherwise(0)

        return F.array_join(F.slice(lines, let(marked, from_first) + 1, 15), "\n")

    snip = let(split_lines(F.col("code")), chosen)
    return F.when(F.length(snip) > max_length, F.concat(F.substring(snip, 1, max_length), F.lit("..."))).otherwise(snip)


def locate_chunks(chunks: DataFrame, files: DataFrame) -> DataFrame:
    """Line range of each chunk from its first occurrence in the file text (nulls if absent)."""
    j = chunks.select("repo", "path", "chunk_index", "code").join(files.select("repo", "path", "content"),
                                                                  ["repo", "path"])
    p = F.instr(F.col("content"), F.col("code"))
    start = F.when(p > 0, _newlines(F.substring(F.col("content"), F.lit(1), p - 1)) + 1)
    return j.select("repo", "path", "chunk_index", start.cast("int").alias("line_start"),
                    (start + _newlines(F.col("code"))).cast("int").alias("line_end"))
