"""Column expressions with Python text semantics.

The rules and features of this library are defined by Python string
behaviour (``str.strip``, ``str.split('\\n')``, ``re.search``).  Spark's
``trim`` removes only spaces and Java regex differs from Python's ``re`` in a
few defaults, so these helpers pin the behaviour down:

* whitespace is Unicode whitespace plus the separators U+001C..U+001F, as in
  ``str.isspace``;
* regexes run with UNIX_LINES (only ``\\n`` ends a line, as in Python) and
  Unicode character classes (``\\w``, ``\\s``, case folding);
* ``\\A`` and ``\\z`` are used for anchors so a final newline is never
  special.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters str.isspace() accepts that Java's Unicode \s does not.
_EXTRA_WS = r"\x1c-\x1f"
WS_CLASS = r"[\s" + _EXTRA_WS + r"]"
NON_WS_CLASS = r"[^\s" + _EXTRA_WS + r"]"

# Flags that make Java regex behave like Python's re on str patterns.
PY = "(?dU)"
PY_I = "(?idU)"


def py_regex(pattern: str, ignore_case: bool = False) -> str:
    """Prefix a Python ``re`` pattern with the Java flags matching its defaults."""
    return (PY_I if ignore_case else PY) + pattern


def py_search(col: Column, pattern: str, ignore_case: bool = False) -> Column:
    """``bool(re.search(pattern, s[, re.I]))``; null text gives false."""
    return F.coalesce(col.rlike(py_regex(pattern, ignore_case)), F.lit(False))


def py_strip(col: Column) -> Column:
    """``s.strip()``."""
    return F.regexp_replace(col, r"(?U)\A" + WS_CLASS + r"+|" + WS_CLASS + r"+\z", "")


def py_lstrip_len(col: Column) -> Column:
    """``len(s) - len(s.lstrip())``: count of leading whitespace characters."""
    return F.length(col) - F.length(F.regexp_replace(col, r"(?U)\A" + WS_CLASS + r"+", ""))


def is_blank(col: Column) -> Column:
    """``not s.strip()``: empty or only whitespace (null counts as blank)."""
    return F.coalesce(~col.rlike(r"(?U)" + NON_WS_CLASS), F.lit(True))


def split_lines(col: Column) -> Column:
    """``s.split('\\n')``: keeps a final empty element after a trailing newline."""
    return F.split(col, "\n", -1)


def split_lines_no_tail(col: Column) -> Column:
    """Lines as ``split('\\n')`` without the empty element a trailing newline adds."""
    parts = F.split(col, "\n", -1)
    return F.when(col.endswith("\n"), F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)


def count_sub(col: Column, sub: str) -> Column:
    """``s.count(sub)`` (non-overlapping, left to right); null text gives 0."""
    n = len(sub)
    return F.coalesce(
        ((F.length(col) - F.length(F.replace(col, F.lit(sub), F.lit("")))) / F.lit(n)).cast("long"),
        F.lit(0).cast("long"))


def contains_any(col: Column, subs) -> Column:
    """``any(x in s for x in subs)``; null text gives false."""
    out = F.lit(False)
    for s in subs:
        out = out | col.contains(s)
    return F.coalesce(out, F.lit(False))


def word_count(col: Column) -> Column:
    """``len(s.split())``: runs of non-whitespace."""
    return F.coalesce(F.regexp_count(col, F.lit(r"(?U)" + NON_WS_CLASS + r"+")), F.lit(0))


def flag(cond: Column) -> Column:
    """Boolean to 0/1 int, null as 0."""
    return F.coalesce(cond.cast("int"), F.lit(0))


def md5_hex_key(*cols: Column) -> Column:
    """Lower-case hex md5 of the parts joined with '|' (null parts as 'None')."""
    parts = [F.coalesce(c.cast("string"), F.lit("None")) for c in cols]
    return F.md5(F.concat_ws("|", *parts))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, also where lambdas inside ``body`` use it."""
    return F.get(F.transform(F.array(value), body), 0)
