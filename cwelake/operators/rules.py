"""Rule packs over chunks and files: CWE tags, weak labels, suppressions, verdicts.

Each rule is a boolean column expression; a rule pack is an ordered
``when`` chain (first match wins) or an array of ``when`` results with nulls
filtered out (every match).  Everything stays in one projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cwelake.functions.text import contains_any, count_sub, let, py_regex, py_search, py_strip, split_lines


def _any_regex(col: Column, patterns, ignore_case=True, multiline=False) -> Column:
    out = F.lit(False)
    for p in patterns:
        out = out | py_search(col, ("(?m)" if multiline else "") + p, ignore_case)
    return out


# ------------------------------------------------------------ C weakness tags

UNSAFE_COPY = ["strcpy(", "strcat(", "gets(", "sprintf("]
SAFE_COPY = ["strncpy", "strncat", "fgets", "snprintf"]
NULL_CHECKS = ["if", "null", "==", "!="]
INPUT_CALLS = ["scanf(", "gets(", "fgets("]
BOUNDS_CHECKS = ["strlen", "sizeof", "validate", "bounds"]


def c_weakness_tags(code: Column) -> Column:
    """Ordered probable CWEs of a C chunk; ['CWE-Unknown'] when no test holds."""
    low = F.lower(code)

    def unchecked_deref(lines):
        def at(line, i):
            before = F.greatest(i - 3, F.lit(0))
            checks = F.lower(F.array_join(F.slice(lines, before + 1, i - before), "\n"))
            return (i > 0) & line.contains("->") & ~contains_any(checks, NULL_CHECKS)

        return F.exists(F.transform(lines, at), lambda found: found)

    tags = F.array(
        F.when(contains_any(low, UNSAFE_COPY) & ~contains_any(low, SAFE_COPY), F.lit("CWE-787")),
        F.when(count_sub(low, "free(") > 1, F.lit("CWE-416")),
        F.when(py_search(low, r"malloc\s*\([^)]*[+*]"), F.lit("CWE-190")),
        F.when(code.contains("->") & let(split_lines(code), unchecked_deref), F.lit("CWE-476")),
        F.when(contains_any(low, ["system(", "popen(", "execv"]), F.lit("CWE-78")),
        F.when(py_search(code, r"""printf\s*\([^"]*%[^"]*\)""") & ~py_search(code, r"""printf\s*\(\s*\""""),
               F.lit("CWE-134")),
        F.when(contains_any(low, INPUT_CALLS) & ~contains_any(low, BOUNDS_CHECKS), F.lit("CWE-20")),
    )
    found = F.filter(tags, lambda t: t.isNotNull())
    return F.when(F.size(found) > 0, found).otherwise(F.array(F.lit("CWE-Unknown")))


# ------------------------------------------------------------ weak labels of mined chunks

# (CWE, regexes searched ignoring case, veto substrings of the lower-case chunk, case-sensitive veto).
CHUNK_LABEL_RULES = [
    ("CWE-89", [r"(select|insert|update|delete).*\+.*[\w]+", r"executeQuery\([^)]*\+", r"createQuery\([^)]*\+",
                r"""execute\([^)]*".*select""", r"Statement.*execute", r"createNativeQuery"],
     ["preparedstatement"], []),
    ("CWE-78", [r"Runtime\.getRuntime\(\)\.exec", r"ProcessBuilder.*start", r"exec\([^)]*\+", r"system\([^)]*\+",
                r"subprocess\.(call|run|Popen)", r"os\.system"], [], []),
    ("CWE-79", [r"innerHTML\s*=", r"document\.write\(", r"eval\(", r"<script.*\+",
                r"response\.getWriter\(\)\.write.*\+"], ["htmlescape", "sanitize"], []),
    ("CWE-22", [r"(File|Path|FileInputStream|FileReader)\([^)]*\+", r"Paths\.get\([^)]*\+", r"open\([^)]*\+"],
     ["sanitize", "validate"], []),
    ("CWE-798", [r"""password\s*=\s*["'][^"']{6,}["']""", r"""api[_-]?key\s*=\s*["'][^"']+["']""",
                 r"""secret\s*=\s*["'][^"']+["']""", r"""token\s*=\s*["'][^"']{10,}["']"""],
     ["example", "test"], []),
    ("CWE-502", [r"ObjectInputStream.*readObject", r"pickle\.loads?", r"yaml\.load\(", r"unserialize\("], [], []),
    ("CWE-611", [r"DocumentBuilderFactory", r"SAXParserFactory", r"XMLInputFactory"], [], ["setFeature"]),
]


def chunk_weak_labels(code: Column) -> Column:
    """Sorted distinct CWE labels whose regexes match and whose veto words are absent."""
    low = F.lower(code)
    labels = []
    for cwe, pats, veto_low, veto_exact in CHUNK_LABEL_RULES:
        cond = _any_regex(code, pats) & ~contains_any(low, veto_low) & ~contains_any(code, veto_exact)
        labels.append(F.when(cond, F.lit(cwe)))
    return F.array_sort(F.filter(F.array(*labels), lambda t: t.isNotNull()))


def file_weak_labels(code: Column) -> Column:
    """Ordered whole-file labels: CWE-89, 78, 22, 79, 798, 502."""
    low = F.lower(code)
    tags = F.array(
        F.when(py_search(code, r"(select|insert|update|delete).*\+.*search", True)
               | (low.contains("createstatement") & low.contains("executequery")), F.lit("CWE-89")),
        F.when(py_search(code, r"runtime\.getruntime\(\)\.exec.*\+", True), F.lit("CWE-78")),
        F.when(py_search(code, r"(file|path).*\+.*request", True), F.lit("CWE-22")),
        F.when(low.contains("innerhtml") | (low.contains("eval(") & low.contains("request")), F.lit("CWE-79")),
        F.when(py_search(code, r"""password\s*=\s*["'][a-zA-Z0-9]{8,}["']""", True), F.lit("CWE-798")),
        F.when(low.contains("readobject") | low.contains("unserialize"), F.lit("CWE-502")),
    )
    return F.filter(tags, lambda t: t.isNotNull())


# ------------------------------------------------------------ suppressions

def _all_lines_comments(code: Column) -> Column:
    lines = F.filter(F.transform(split_lines(code), py_strip), lambda s: F.length(s) > 0)
    return F.forall(lines, lambda s: s.startswith("//") | s.startswith("#") | s.startswith("/*") | s.startswith("*"))


def trivial_reason(code: Column) -> Column:
    """First trivial reason not to scan a chunk, or null."""
    s = py_strip(code)
    config = (py_search(code, r"@Configuration|@Bean|@EnableJpa") & ~py_search(code, r"(if|for|while|switch)\s*\(")
              & ~py_search(code, r"(query|execute|select|insert)", True))
    return (F.when(F.length(s) < 15, "too_short")
            .when(s.rlike(r"(?U)\A[\s}]+\z"), "braces_only")
            .when(s.rlike(py_regex(r"\A(import|package)\s+")), "import_or_package")
            .when(_all_lines_comments(code), "comments_only")
            .when(config, "config_only"))


SPRING_CONFIG = [r"@Configuration", r"@Bean\s+public", r"@EnableJpaRepositories", r"@ComponentScan",
                 r"@SpringBootApplication"]
JPA_ENTITY = [r"@Entity", r"@Table", r"@Id\s+@GeneratedValue", r"@Data\s+@Builder"]
SAFE_RETURNS = [r"^\s*public\s+\w+\s+get\w+\(\)\s*\{\s*return\s+\w+;\s*\}\s*$", r"""^\s*return\s+"[\w\-]+";\s*$""",
                r"^\s*\}\s*$"]


def context_reason(code: Column) -> Column:
    """First context reason to skip a chunk in the context-aware scanner, or null."""
    s = py_strip(code)
    low = F.lower(code)
    template = code.contains("model.addAttribute") & ~contains_any(low, ["innerhtml", "eval(", "exec("])
    return (F.when(F.length(s) < 10, "Too short/empty")
            .when(s.rlike(r"(?U)\A[\s}]+\z"), "Only closing braces")
            .when(_any_regex(code, SPRING_CONFIG, ignore_case=False), "Spring Configuration")
            .when(_any_regex(code, JPA_ENTITY, ignore_case=False), "JPA Entity")
            .when(template, "Safe Template Rendering")
            .when(_any_regex(code, SAFE_RETURNS, ignore_case=False, multiline=True), "Safe getter/return"))


# ------------------------------------------------------------ pattern cascade

CASCADE_SQL = [r"(select|insert|update|delete|drop)\s+.*\+\s*\w+", r"""=\s*["'][^"']*["'].*\+""",
               r"""executeQuery\s*\(["'][^"']*\+""", r"createStatement\(\).*executeQuery",
               r"query.*=.*\+.*getParameter", r"query.*=.*\+.*request\."]
CASCADE_COMMAND = [r"Runtime\.getRuntime\(\)\.exec\([^)]*\+", r"ProcessBuilder.*\+", r"exec\s*\([^)]*\+",
                   r"system\s*\([^)]*\+", r"subprocess\.call.*\+", r"os\.system.*\+"]
CASCADE_PATH = [r"(File|Path|Paths\.get).*\+.*request", r"readFile.*\+.*getParameter",
                r"FileInputStream.*\+.*request", r"\.\./|\.\."]
CASCADE_SECRETS = [r"""password\s*=\s*["'][^"']{8,}["']""", r"""api[_-]?key\s*=\s*["'][a-zA-Z0-9]{20,}["']""",
                   r"""secret\s*=\s*["'][a-zA-Z0-9]{16,}["']""", r"""token\s*=\s*["'][a-zA-Z0-9]{32,}["']""",
                   r"AWS_SECRET_ACCESS_KEY"]
CONTEXT_SQL = [r"(select|insert|update|delete|drop)\s+.*\+\s*\w+", r"""=\s*["'].*["'].*\+""",
               r"""executeQuery\(["'].*\+""", r"createStatement\(\).*executeQuery\("]
CONTEXT_COMMAND = [r"""Runtime\.getRuntime\(\)\.exec\(["'].*\+""", r"ProcessBuilder.*\+", r"""exec\(["'].*\+"""]


def _verdict(cwe, typ, conf):
    return F.struct(F.lit(cwe).alias("cwe_id"), F.lit(typ).alias("type"), F.lit(conf).alias("confidence"))


def cascade_verdict(code: Column, pack: str = "balanced") -> Column:
    """First matching rule as struct(cwe_id, type, confidence), or null."""
    if pack == "context":
        return (F.when(_any_regex(code, CONTEXT_SQL), _verdict("CWE-89", "SQL Injection", 0.95))
                .when(_any_regex(code, CONTEXT_COMMAND, ignore_case=False),
                      _verdict("CWE-78", "OS Command Injection", 0.95)))
    low = F.lower(code)
    example = low.contains("// example") | low.contains("# example")
    return (F.when(_any_regex(code, CASCADE_SQL, multiline=True), _verdict("CWE-89", "SQL Injection", 0.95))
            .when(_any_regex(code, CASCADE_COMMAND), _verdict("CWE-78", "OS Command Injection", 0.95))
            .when(_any_regex(code, CASCADE_PATH), _verdict("CWE-22", "Path Traversal", 0.90))
            .when(~example & _any_regex(code, CASCADE_SECRETS), _verdict("CWE-798", "Hard-coded Credentials", 0.85)))


# ------------------------------------------------------------ vulnerability type from flags

def vulnerability_type(code: Column, flags: dict, ordering: str = "enhanced") -> Column:
    """Name a chunk's vulnerability type from its regex flags by a priority list."""
    f = {k: (v == 1) for k, v in flags.items()}
    low = F.lower(code)
    if ordering == "hybrid":
        return (F.when(f["has_sql_keywords"] & f["has_string_concat"], "SQL Injection")
                .when(f["has_exec_eval"], "Command/Code Injection")
                .when(f["has_system_call"], "Command Injection")
                .when(f["has_pickle"], "Insecure Deserialization")
                .when(f["has_password"] & f["has_hardcoded_string"], "Hard-coded Secrets")
                .when(low.contains("md5") | low.contains("sha1"), "Weak Cryptography")
                .when(f["has_path_traversal"], "Path Traversal")
                .when(low.contains("xss") | low.contains("innerhtml"), "Cross-Site Scripting (XSS)")
                .otherwise("Potential Vulnerability"))
    return (F.when(f["has_sql_keywords"] & f["has_string_concat"], "SQL Injection")
            .when(f["has_exec_eval"], "Command/Code Injection")
            .when(f["has_system_call"], "OS Command Injection")
            .when(f["has_pickle"], "Insecure Deserialization")
            .when(f["has_path_traversal"], "Path Traversal")
            .when(f["has_password"] & f["has_hardcoded_string"], "Hard-coded Secrets")
            .when(f["has_crypto"] & py_search(code, r"md5|sha1", True), "Weak Cryptography")
            .otherwise("Potential Vulnerability"))
