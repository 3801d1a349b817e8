"""Lexical code features: indicator flags, structure counts and fixed-width feature vectors.

Every feature is a JVM column expression (substring tests, ``regexp_count``,
length differences), so one projection computes a whole vector inside
whole-stage codegen.  Keyword tests are raw substrings, not tokens: 'des'
matches inside 'description', as the trained models expect.

Each ``*_columns`` function returns ``[(name, Column)]`` in vector order over
two input columns: ``code`` (the text, null read as '') and ``low``
(``lower(code)``).  ``to_long`` turns a vector into one row per feature.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cwelake.functions.text import count_sub, flag, py_search, word_count



def _code() -> Column:
    return F.col("code")


def _low() -> Column:
    return F.col("low")


def with_code(df: DataFrame, col: str) -> DataFrame:
    """Add ``code`` (null as '') and its lower-case form ``low``."""
    c = F.coalesce(F.col(col), F.lit(""))
    return df.withColumn("code", c).withColumn("low", F.lower(c))


def _has(col: Column, s: str) -> Column:
    return col.contains(s)


def _sum_counts(col: Column, words) -> Column:
    return sum((count_sub(col, w) for w in words), F.lit(0).cast("long"))


def _present(col: Column, words) -> Column:
    return sum((flag(col.contains(w)) for w in words), F.lit(0))


# ------------------------------------------------------------ 22 indicators

def indicator_columns():
    """The 22 vulnerability indicators (SQL, command, XSS, path, secrets, deserialisation, crypto)."""
    return [
        ("has_select_statement", flag(_has(_low(), "select") & (_has(_low(), "from") | _has(_low(), "where")))),
        ("has_insert_statement", flag(_has(_low(), "insert into"))),
        ("has_update_statement", flag(_has(_low(), "update") & _has(_low(), "set"))),
        ("has_delete_statement", flag(_has(_low(), "delete from"))),
        ("uses_statement_not_prepared", flag(_has(_low(), "createstatement") & ~_has(_low(), "preparedstatement"))),
        ("has_sql_concat", flag(py_search(_code(), r"(select|insert|update|delete).*\+", True))),
        ("uses_runtime_exec", flag(_has(_low(), "runtime.getruntime().exec"))),
        ("uses_processbuilder", flag(_has(_low(), "processbuilder"))),
        ("has_command_concat", flag(py_search(_code(), r"(exec|processbuilder).*\+", True))),
        ("uses_innerhtml", flag(_has(_low(), "innerhtml"))),
        ("uses_document_write", flag(_has(_low(), "document.write"))),
        ("uses_eval", flag(_has(_low(), "eval("))),
        ("uses_file_operations", flag(_has(_low(), "file(") | _has(_low(), "fileinputstream")
                                      | _has(_low(), "fileoutputstream") | _has(_low(), "path.get"))),
        ("has_path_concat", flag(py_search(_code(), r"(file|path).*\+", True))),
        ("has_dotdot_pattern", flag(_has(_code(), ".."))),
        ("has_password_assignment", flag(py_search(_code(), r"""password\s*=\s*["'][^"']{6,}["']""", True))),
        ("has_api_key", flag(py_search(_code(), r"""(api[_-]?key|secret)\s*=\s*["'][a-zA-Z0-9]{16,}["']""", True))),
        ("uses_readobject", flag(_has(_low(), "readobject"))),
        ("uses_pickle", flag(_has(_low(), "pickle.loads") | _has(_low(), "unpickle"))),
        ("uses_md5", flag(_has(_low(), "md5"))),
        ("uses_sha1", flag(_has(_low(), "sha1") & ~_has(_low(), "sha256"))),
        ("uses_des", flag(_has(_low(), "des") & ~_has(_low(), "aes"))),
    ]


# ------------------------------------------------------------ 9 structure counts

# Comments and string/char literals, removed before structure counting.
_NOISE = r"""(?s)//[^\n]*|/\*.*?\*/|"(?:\\.|[^"\\\n])*"|'(?:\\.|[^'\\\n])*'"""
_NOT_DECL = r"(?!(?:if|for|while|switch|catch|return|new|else|throw|do|case)\b)"
_METHOD_DECL = (r"(?U)\b" + _NOT_DECL + r"[\w<>\[\].]+\s+" + _NOT_DECL
                + r"\w+\s*\([^();{}]*\)\s*(?:throws\s+[\w.,\s]+)?\{")
_CALL = r"(?U)\b(?!(?:if|for|while|switch|catch|return|sizeof|synchronized|new|super|this)\b)\w+\s*\("
_DANGEROUS_CALL = r"(?U)\b\w*(?:execute|createStatement|eval|innerHTML|readObject)\w*\s*\("

STRUCTURE_NAMES = ["method_declarations", "class_declarations", "if_statements", "for_loops", "while_loops",
                   "try_catch", "method_calls", "dangerous_method_calls", "string_concatenations"]


def structure_columns(mode: str = "lexical"):
    """Nine structure counts.

    ``lexical`` counts declarations, branches, loops, try blocks and calls
    with regexes over the code stripped of comments and literals;
    ``zero`` gives all zeros, as a failed syntax parse does.
    """
    if mode == "zero":
        return [(n, F.lit(0).cast("long")) for n in STRUCTURE_NAMES]
    clean = F.regexp_replace(_code(), _NOISE, " ")

    def rc(p):
        return F.regexp_count(clean, F.lit(p)).cast("long")

    decl = rc(_METHOD_DECL)
    return [
        ("method_declarations", decl),
        ("class_declarations", rc(r"(?U)\b(?:class|interface|enum)\s+\w+")),
        ("if_statements", rc(r"(?U)\bif\s*\(")),
        ("for_loops", rc(r"(?U)\bfor\s*\(")),
        ("while_loops", rc(r"(?U)\bwhile\s*\(")),
        ("try_catch", rc(r"(?U)\btry\s*[{(]")),
        ("method_calls", F.greatest(rc(_CALL) - decl, F.lit(0).cast("long"))),
        ("dangerous_method_calls", rc(_DANGEROUS_CALL)),
        ("string_concatenations", count_sub(_code(), "+") - count_sub(_code(), "++")),
    ]


def features_34_columns(mode: str = "lexical"):
    """Indicators, structure counts, length, line count and comment density, sorted by name."""
    lines = count_sub(_code(), "\n") + 1
    extra = [("code_length", F.length(_code())), ("line_count", lines),
             ("comment_ratio", (count_sub(_code(), "//") + count_sub(_code(), "/*")) / F.greatest(lines, F.lit(1)))]
    return sorted(indicator_columns() + structure_columns(mode) + extra, key=lambda kv: kv[0])


# ------------------------------------------------------------ 28 two-stage features

# Keyword families of the two-stage detector, counted as occurrences in lower-case code.
CONTROL_KEYWORDS = ["if", "else", "for", "while", "switch", "case", "try", "catch", "finally"]
SQL_KEYWORDS = ["select", "insert", "update", "delete", "drop", "create", "alter", "where", "from"]
EXEC_KEYWORDS = ["exec", "eval", "system", "popen", "subprocess", "runtime", "processbuilder", "shell"]
FILE_KEYWORDS = ["open", "file", "read", "write", "path", "sendfile", "readfile"]
WEAK_CRYPTO = ["md5", "sha1", "des", "rc4"]
STRONG_CRYPTO = ["sha256", "sha512", "bcrypt", "argon2", "aes256"]
SANITIZE_KEYWORDS = ["escape", "sanitize", "validate", "filter", "whitelist", "prepare", "parameterized"]
HARDCODED_PATTERNS = [r"""password\s*=\s*["']""", r"""api[_-]?key\s*=\s*["']""", r"""secret\s*=\s*["']""",
                      r"""token\s*=\s*["'][a-zA-Z0-9]+"""]
INPUT_SOURCES = ["request", "input", "argv", "query", "params", "form", "body", "cookie", "header"]
DANGEROUS_SINKS = ["innerhtml", "eval", "exec", "system", "query", "execute"]
TYPE_KEYWORDS = ["int", "str", "bool", "float", "string", "number", "boolean"]
ENV_PATTERNS = ["getenv", "process.env", "os.environ", "system.getenv"]
DESER_PATTERNS = ["pickle", "unserialize", "deserialize", "readobject", "loads"]
XML_PATTERNS = ["xml", "etree", "documentbuilder", "saxparser"]
SECURITY_MARKERS = ["@csrf", "@authorize", "@authenticate", "@secure", "@validated"]


def features_28_columns():
    """Sizes, punctuation and keyword-family occurrence counts of the two-stage detector."""
    return [
        ("char_length", F.length(_code())),
        ("line_count", count_sub(_code(), "\n") + 1),
        ("token_count", word_count(_code())),
        ("control_flow_keywords", _sum_counts(_low(), CONTROL_KEYWORDS)),
        ("open_parens", count_sub(_code(), "(")),
        ("dots", count_sub(_code(), ".")),
        ("plus_signs", count_sub(_code(), "+")),
        ("interpolations", count_sub(_code(), 'f"') + count_sub(_code(), "f'") + count_sub(_code(), "`")),
        ("quotes", count_sub(_code(), '"') + count_sub(_code(), "'")),
        ("sql_keywords", _sum_counts(_low(), SQL_KEYWORDS)),
        ("exec_keywords", _sum_counts(_low(), EXEC_KEYWORDS)),
        ("file_keywords", _sum_counts(_low(), FILE_KEYWORDS)),
        ("weak_crypto", _sum_counts(_low(), WEAK_CRYPTO)),
        ("strong_crypto", _sum_counts(_low(), STRONG_CRYPTO)),
        ("sanitizers", _sum_counts(_low(), SANITIZE_KEYWORDS)),
        ("hardcoded_patterns", sum((flag(py_search(_code(), p, True)) for p in HARDCODED_PATTERNS), F.lit(0))),
        ("input_sources", _sum_counts(_low(), INPUT_SOURCES)),
        ("dangerous_sinks", _sum_counts(_low(), DANGEROUS_SINKS)),
        ("type_keywords", _sum_counts(_low(), TYPE_KEYWORDS)),
        ("try_keywords", count_sub(_low(), "try")),
        ("except_catch", count_sub(_low(), "except") + count_sub(_low(), "catch")),
        ("env_access", _sum_counts(_low(), ENV_PATTERNS)),
        ("deserialization", _sum_counts(_low(), DESER_PATTERNS)),
        ("xml_processing", _sum_counts(_low(), XML_PATTERNS)),
        ("security_markers", _sum_counts(_low(), SECURITY_MARKERS)),
        ("regex_usage", count_sub(_code(), "re.") + count_sub(_code(), "regex") + count_sub(_code(), "/^")),
        ("line_comments", count_sub(_code(), "//") + count_sub(_code(), "#")),
        ("block_comments", count_sub(_code(), "/*") + count_sub(_code(), '"""')),
    ]


# ------------------------------------------------------------ 25 wide two-stage features

# Keyword categories counted once each when present in lower-case code.
WIDE_CATEGORIES = [
    ("sql", ["select", "insert", "update", "delete", "drop", "union", "exec", "execute"]),
    ("exec", ["eval", "exec", "system", "shell", "runtime", "subprocess", "popen"]),
    ("file", ["open", "read", "write", "file", "include", "require", "load"]),
    ("crypto", ["md5", "sha1", "des", "rc4"]),
    ("web", ["request", "post", "get", "cookie", "session"]),
    ("secrets", ["password", "secret", "key", "token", "api_key", "credential"]),
]
# Vulnerability indicators counted once each when present in the code (case-sensitive).
WIDE_INDICATORS = ["${", "%s", "%d", "#{", "../", "..\\", "<script", "innerHTML", "document.",
                   "pickle.loads", "unserialize", "eval("]


def features_25_columns():
    """Sizes, keyword presence per category, punctuation, flags, structure and indicators."""
    cols = [("char_length", F.length(_code())), ("line_count", count_sub(_code(), "\n") + 1),
            ("token_count", word_count(_code()))]
    cols += [(f"{name}_keywords", _present(_low(), kws)) for name, kws in WIDE_CATEGORIES]
    cols += [("plus_signs", count_sub(_code(), "+")), ("double_quotes", count_sub(_code(), '"')),
             ("single_quotes", count_sub(_code(), "'")), ("open_parens", count_sub(_code(), "(")),
             ("open_brackets", count_sub(_code(), "[")), ("open_braces", count_sub(_code(), "{"))]
    cols += [("spaced_concat", flag(_code().contains(" + "))), ("format_call", flag(_code().contains(".format("))),
             ("f_string", flag(_code().contains('f"') | _code().contains("f'"))),
             ("placeholder", flag(_code().contains("?"))), ("prepared", flag(_low().contains("prepared"))),
             ("escaping", flag(_low().contains("escape") | _low().contains("sanitize")))]
    cols += [("function_defs", count_sub(_code(), "def ") + count_sub(_code(), "function ") + count_sub(_code(), "public ")),
             ("class_defs", count_sub(_code(), "class ")),
             ("imports", count_sub(_code(), "import ") + count_sub(_code(), "require")),
             ("indicators", _present(_code(), WIDE_INDICATORS))]
    return cols


# ------------------------------------------------------------ 16 snippet features

# Regex flags of the snippet detector: (name, pattern, ignore case).
SNIPPET_FLAGS = [
    ("has_sql_keywords", r"SELECT|INSERT|UPDATE|DELETE|DROP", True),
    ("has_exec_eval", r"\bexec\b|\beval\b", True),
    ("has_system_call", r"system\(|popen\(|shell=True", True),
    ("has_file_ops", r"open\(|read\(|write\(", True),
    ("has_network", r"socket\(|request\.|urllib", True),
    ("has_crypto", r"md5|sha1|hashlib|crypto", True),
    ("has_pickle", r"pickle|yaml\.load|unserialize", True),
    ("has_string_concat", r"""\+\s*["']|["']\s*\+""", False),
    ("has_f_string", r"""f["']""", False),
    ("has_format", r"\.format\(|%\s*\(", False),
    ("has_password", r"password|passwd|pwd|secret|key", True),
    ("has_hardcoded_string", r"""=\s*["'][^"']{8,}["']""", False),
    ("has_path_traversal", r"\.\.|/etc/|/var/", False),
]


def features_16_columns():
    """Length, line count, mean line length and thirteen regex flags."""
    lines = count_sub(_code(), "\n") + 1
    cols = [("code_length", F.length(_code())), ("num_lines", lines),
            ("avg_line_length", F.length(_code()) / F.greatest(lines, F.lit(1)))]
    return cols + [(n, flag(py_search(_code(), p, ic))) for n, p, ic in SNIPPET_FLAGS]


# ------------------------------------------------------------ 13 short features

# Keywords counted once each when present, for the short detector.
SHORT_KEYWORDS = ["eval", "exec", "system", "sql", "query", "select", "insert", "update", "delete",
                  "password", "secret", "md5", "sha1", "pickle"]


def features_13_columns():
    """Sizes, keyword presence count, five punctuation counts and four flags."""
    return [("char_length", F.length(_code())), ("line_count", count_sub(_code(), "\n") + 1),
            ("token_count", word_count(_code())), ("dangerous_keywords", _present(_low(), SHORT_KEYWORDS)),
            ("plus_signs", count_sub(_code(), "+")), ("double_quotes", count_sub(_code(), '"')),
            ("single_quotes", count_sub(_code(), "'")), ("open_parens", count_sub(_code(), "(")),
            ("open_brackets", count_sub(_code(), "[")), ("spaced_concat", flag(_code().contains(" + "))),
            ("format_call", flag(_code().contains(".format("))), ("placeholder", flag(_code().contains("?"))),
            ("dotdot", flag(_code().contains("../") | _code().contains("..\\")))]


def file_flag_columns(code: Column | None = None):
    """SQL, exec, shell, network and crypto flags of a file's text."""
    code = F.col("code") if code is None else code
    low, up = F.lower(code), F.upper(code)
    return [(name, flag(found)) for name, found in (
        ("has_sql", up.contains("SELECT") | up.contains("INSERT")),
        ("has_exec", low.contains("exec(") | low.contains("eval(")),
        ("has_shell", low.contains("subprocess") | low.contains("os.system")),
        ("has_network", low.contains("requests") | low.contains("urllib") | low.contains("socket")),
        ("has_crypto", low.contains("hashlib") | low.contains("crypto")))]


def file_feature_columns():
    """The file profile as model features: lines, size and flags."""
    return [("lines", F.regexp_count("code", F.lit("\n")) + 1), ("size", F.length("code")), *file_flag_columns()]


FEATURE_SETS = {
    "file": file_feature_columns,
    "34": features_34_columns,
    "28": features_28_columns,
    "25": features_25_columns,
    "16": features_16_columns,
    "13": features_13_columns,
    "indicators": indicator_columns,
    "structure": structure_columns,
}


def feature_columns(feature_set: str):
    return FEATURE_SETS[feature_set]()


def feature_names(feature_set: str):
    return [n for n, _ in feature_columns(feature_set)]


def to_long(df: DataFrame, cols, keep, name_col="feature", value_col="value", value_type="double") -> DataFrame:
    """One row per (input row, feature) with the kept columns carried."""
    arr = F.array(*[F.struct(F.lit(n).alias("n"), c.cast(value_type).alias("v")) for n, c in cols])
    return (df.select(*keep, F.explode(arr).alias("f"))
            .select(*keep, F.col("f.n").alias(name_col), F.col("f.v").alias(value_col)))


def to_array(cols) -> Column:
    """The feature vector as array<double> in order."""
    return F.array(*[c.cast("double") for _, c in cols])


def file_profile_columns():
    """Lines, size and extension plus SQL, exec, shell, network and crypto flags of a file."""
    return [F.col("line_count").alias("lines"), F.length("content").cast("long").alias("size"),
            F.concat(F.lit("."), F.col("ext")).alias("extension"),
            *[found.alias(name) for name, found in file_flag_columns(F.col("content"))]]
