"""Findings: one schema for every scanner's output, dedup, rollups and triage.

Saved findings come in two shapes: older scanners fill (type, risk_level,
probability), newer ones (vulnerability_type, severity, confidence), and one
scanner reports confidence as a percentage.  ``normalize_findings`` maps both
onto one schema; every report below starts from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cwelake.functions.text import py_strip
from cwelake.operators.ranking import positions_within

SEVERITY_LEVELS = ("CRITICAL", "HIGH", "MEDIUM", "LOW")

FINDINGS_SCHEMA = T.StructType([
    T.StructField("finding_id", T.LongType()),
    T.StructField("repo", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("line", T.IntegerType()),
    T.StructField("scanner", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("cwe_id", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("description", T.StringType()),
    T.StructField("snippet", T.StringType()),
    T.StructField("scanned_at", T.TimestampType()),
])


def normalize_cwe(cwe):
    """'CWE-' + digits for a bare number, else the text as given (null stays null)."""
    return F.when(cwe.rlike(r"\A[0-9]+\z"), F.concat(F.lit("CWE-"), cwe)).otherwise(cwe)


def normalize_findings(raw: DataFrame) -> DataFrame:
    """Saved findings of any scanner version in the one findings schema."""
    conf = F.coalesce(F.col("confidence"), F.col("probability"))
    return raw.select(
        F.col("finding_id").cast("long").alias("finding_id"), "repo",
        F.col("file").alias("path"), F.col("line").cast("int").alias("line"), "scanner",
        F.coalesce(F.col("vulnerability_type"), F.col("type")).alias("type"),
        normalize_cwe(F.col("cwe")).alias("cwe_id"),
        F.upper(py_strip(F.coalesce(F.col("severity"), F.col("risk_level")))).alias("severity"),
        F.when(conf > 1, conf / 100.0).otherwise(conf).cast("double").alias("confidence"),
        "description", F.col("code_snippet").alias("snippet"),
        F.col("scanned_at").cast("timestamp").alias("scanned_at"))


def dedup_findings(findings: DataFrame) -> DataFrame:
    """One finding per (repo, path, cwe_id): most confident, then earliest line, then id.

    ``min_by`` over a sort key is a hash aggregate with map-side partial
    aggregation, so a hot file is reduced inside each task before the shuffle.
    """
    key = F.struct(F.col("confidence").isNull().alias("a"), (-F.col("confidence")).alias("b"),
                   F.col("line").alias("c"), F.col("finding_id").alias("d"))
    best = F.min_by(F.struct("finding_id", "line", "confidence", "severity"), key)
    return (findings.groupBy("repo", "path", "cwe_id").agg(best.alias("w"))
            .select("w.finding_id", "repo", "path", "cwe_id", "w.line", "w.confidence", "w.severity"))


def findings_summary(findings: DataFrame) -> DataFrame:
    """Counts per (repo, dimension, value) for severity (zero-filled), type, scanner, files.

    Each finding is expanded to its three dimension values and to its repo
    and 'ALL', then counted in one aggregation (partial counts map-side).
    """
    repo_keys = F.array(F.col("repo"), F.lit("ALL"))
    dims = F.array(
        F.struct(F.lit("severity").alias("dimension"), F.col("severity").alias("value")),
        F.struct(F.lit("type").alias("dimension"), F.col("type").alias("value")),
        F.struct(F.lit("scanner").alias("dimension"), F.col("scanner").alias("value")))
    expanded = findings.select(F.explode(repo_keys).alias("repo"), dims.alias("dims"), "path")
    counts = (expanded.select("repo", F.explode("dims").alias("d"))
              .groupBy("repo", F.col("d.dimension").alias("dimension"), F.col("d.value").alias("value"))
              .agg(F.count(F.lit(1)).alias("count")))
    files = (expanded.groupBy("repo").agg(F.countDistinct("path").alias("count"))
             .select("repo", F.lit("files").alias("dimension"),
                     F.lit(None).cast("string").alias("value"), "count"))
    levels = F.array(*[F.lit(s) for s in SEVERITY_LEVELS])
    zero = (files.select("repo", F.lit("severity").alias("dimension"), F.explode(levels).alias("value"))
            .join(counts, ["repo", "dimension", "value"], "left_anti")
            .withColumn("count", F.lit(0).cast("long")))
    return counts.unionByName(zero).unionByName(files).select(
        "repo", "dimension", "value", F.col("count").cast("long").alias("count"))


def findings_by_cwe(findings: DataFrame) -> DataFrame:
    """Findings per CWE (null as CWE-Unknown), share of all and share of the largest."""
    per = (findings.groupBy(F.coalesce("cwe_id", F.lit("CWE-Unknown")).alias("cwe_id"))
           .agg(F.count(F.lit(1)).alias("count")))
    w = Window.partitionBy()
    return per.select("cwe_id", "count",
                      (F.col("count") / F.sum("count").over(w)).alias("share"),
                      (F.col("count") / F.max("count").over(w)).alias("share_of_max"))


def top_vulnerable_files(findings: DataFrame, top_n: int = 10) -> DataFrame:
    """The ``top_n`` files with most findings per repo; 'high' above two findings.

    The rank filter becomes a per-task group limit before the shuffle
    (window group-limit), so a repository with many files never sorts all of
    them in one task.
    """
    per = findings.groupBy("repo", "path").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("repo").orderBy(F.desc("count"), F.asc("path"))
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_n)
            .select("repo", F.col("rank").cast("int"), "path", "count",
                    F.when(F.col("count") > 2, "high").otherwise("medium").alias("level")))


def severity_rank(sev):
    return (F.when(sev == "CRITICAL", 0).when(sev == "HIGH", 1).when(sev == "MEDIUM", 2)
            .when(sev == "LOW", 3).when(sev.isNotNull(), 4).otherwise(5))


def triage_order(findings: DataFrame) -> DataFrame:
    """Positions 1..n per repo: CRITICAL, HIGH, MEDIUM, LOW, others, null; then path, line, id."""
    keyed = findings.select("repo", "finding_id", "severity", "path", "line",
                            severity_rank(F.col("severity")).alias("sev_rank"))
    ranked = positions_within(keyed, ["repo"], ["sev_rank", "path", "line", "finding_id"])
    return ranked.select("repo", "position", "finding_id", "severity")


def ci_gate(findings: DataFrame) -> DataFrame:
    """Per repository: CRITICAL findings and 'fail' when there is any."""
    return (findings.groupBy("repo").agg(F.count_if(F.col("severity") == "CRITICAL").alias("critical"))
            .select("repo", "critical",
                    F.when(F.col("critical") > 0, "fail").otherwise("pass").alias("verdict")))


# Severity profiles of the scanners.  Profile A: CWE-89, 78, 94 CRITICAL;
# 79, 22, 502, 798 HIGH; otherwise MEDIUM.  B: as A plus CWE-611 HIGH.
# C: 89, 78, 94, 502 CRITICAL; 79, 22, 798, 611 HIGH; 327, 352 MEDIUM; otherwise LOW.
SEVERITY_PROFILES = {
    "A": ({"CWE-89": "CRITICAL", "CWE-78": "CRITICAL", "CWE-94": "CRITICAL",
           "CWE-79": "HIGH", "CWE-22": "HIGH", "CWE-502": "HIGH", "CWE-798": "HIGH"}, "MEDIUM"),
    "B": ({"CWE-89": "CRITICAL", "CWE-78": "CRITICAL", "CWE-94": "CRITICAL",
           "CWE-79": "HIGH", "CWE-22": "HIGH", "CWE-502": "HIGH", "CWE-611": "HIGH",
           "CWE-798": "HIGH", "CWE-327": "MEDIUM", "CWE-352": "MEDIUM"}, "MEDIUM"),
    "C": ({"CWE-89": "CRITICAL", "CWE-78": "CRITICAL", "CWE-94": "CRITICAL", "CWE-502": "CRITICAL",
           "CWE-79": "HIGH", "CWE-22": "HIGH", "CWE-798": "HIGH", "CWE-611": "HIGH",
           "CWE-327": "MEDIUM", "CWE-352": "MEDIUM"}, "LOW"),
}

# Weakness names per profile, with the profile's name for unlisted ids.
NAME_PROFILES = {
    "A": ({"CWE-89": "SQL Injection", "CWE-78": "Command Injection",
           "CWE-79": "Cross-Site Scripting (XSS)", "CWE-22": "Path Traversal",
           "CWE-798": "Hard-coded Credentials", "CWE-327": "Weak Cryptography",
           "CWE-502": "Insecure Deserialization", "CWE-352": "Cross-Site Request Forgery (CSRF)",
           "CWE-611": "XML External Entity (XXE)", "CWE-94": "Code Injection"},
          "Unknown Vulnerability"),
    "B": ({"CWE-89": "SQL Injection", "CWE-78": "OS Command Injection",
           "CWE-79": "Cross-Site Scripting (XSS)", "CWE-22": "Path Traversal",
           "CWE-798": "Hard-coded Credentials", "CWE-327": "Broken Cryptography",
           "CWE-502": "Deserialization", "CWE-352": "CSRF", "CWE-611": "XXE",
           "CWE-94": "Code Injection"},
          "Unknown"),
    "C": ({"CWE-89": "SQL Injection", "CWE-78": "Command Injection",
           "CWE-79": "Cross-Site Scripting (XSS)", "CWE-22": "Path Traversal",
           "CWE-798": "Hard-coded Credentials", "CWE-327": "Weak Cryptography",
           "CWE-502": "Insecure Deserialization", "CWE-352": "CSRF", "CWE-611": "XXE Injection",
           "CWE-94": "Code Injection"},
          "Potential Vulnerability"),
}


def _lookup(table: dict, default: str, key):
    m = F.create_map(*[F.lit(x) for kv in table.items() for x in kv])
    return F.coalesce(m[key], F.lit(default))


def profile_severity(profile: str, cwe):
    table, default = SEVERITY_PROFILES[profile]
    return _lookup(table, default, cwe)


def profile_name(profile: str, cwe):
    table, default = NAME_PROFILES[profile]
    return _lookup(table, default, cwe)


def enrich_findings(findings: DataFrame, profiles=("A", "B", "C")) -> DataFrame:
    """One row per (finding, profile) with that profile's weakness name and severity."""
    per_profile = F.array(*[
        F.struct(F.lit(p).alias("profile"), profile_name(p, F.col("cwe_id")).alias("cwe_name"),
                 profile_severity(p, F.col("cwe_id")).alias("severity"))
        for p in profiles])
    return (findings.select("finding_id", "cwe_id", F.explode(per_profile).alias("e"))
            .select("finding_id", "e.profile", "cwe_id", "e.cwe_name", "e.severity"))
