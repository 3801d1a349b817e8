"""Scans of repositories with trained models, one function per scanning policy.

Each takes ``(spark, tables_dir)`` and, as ``model_dir``, the folder of a
trained model; without one, a model is trained from the labelled corpora in
``tables_dir`` once per session.  The policies themselves work on scored
chunks and are separate functions, so thresholds can be checked on fixed scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cwelake.functions.text import py_strip
from cwelake.operators import chunking as ch
from cwelake.operators import code_features as cf
from cwelake.operators import findings as fd
from cwelake.operators import rules
from cwelake.operators.line_rules import scan_line_rules
from cwelake.operators.metrics import RISK_PRESETS, risk_band
from cwelake.plans import model_training as mt
from cwelake.plans.code_analysis import c_files, tree
from cwelake.session import run_dir

PLACE = ["repo", "path", "chunk_index", "line_start", "line_end"]
#: Output calls that make cross-site scripting plausible in a chunk.
XSS_SINKS = r"(?i)innerHTML|document\.write|response\.getWriter|out\.print|\.html\("


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


# ------------------------------------------------------------ policies on scored chunks

def named_findings(scored: DataFrame, threshold: float, profile: str, name_above: float | None = None) -> DataFrame:
    """Chunks whose ``p`` reaches ``threshold``, with CWE, weakness name and severity by ``profile``.

    ``scored`` has the likeliest CWE ``cwe`` and its probability ``q``.  With
    ``name_above`` the CWE is given only if ``q`` is greater, else CWE-Unknown.
    """
    cwe = F.col("cwe") if name_above is None else F.when(F.col("q") > name_above, F.col("cwe")).otherwise("CWE-Unknown")
    return scored.where(F.col("p") >= threshold).withColumn("cwe_id", cwe).select(
        *PLACE, "cwe_id", fd.profile_name(profile, F.col("cwe_id")).alias("type"),
        fd.profile_severity(profile, F.col("cwe_id")).alias("severity"), F.col("p").alias("confidence"),
        F.lit("model").alias("method"))


def averaged_findings(scored: DataFrame, threshold: float, profile: str, name_above: float) -> DataFrame:
    """``named_findings`` whose confidence is the mean of both models' where the CWE is named."""
    sure = scored.where(F.col("p") >= threshold).withColumn(
        "p", F.when(F.col("q") > name_above, (F.col("p") + F.col("q")) / 2).otherwise(F.col("p")))
    return named_findings(sure, 0.0, profile, name_above)


def typed_findings(scored: DataFrame, threshold: float) -> DataFrame:
    """Chunks whose ``p`` reaches ``threshold``, with a weakness type read off the code and a risk band."""
    found = cf.with_code(scored.where(F.col("p") >= threshold), "code")
    return found.select(*PLACE, rules.vulnerability_type(F.col("code"), dict(cf.features_16_columns())).alias("type"),
                        risk_band(F.col("p"), *RISK_PRESETS["hybrid"]).alias("severity"), F.col("p").alias("confidence"))


def rules_then_model(scored: DataFrame, skip: Column, verdict: Column, threshold: float, profile: str) -> DataFrame:
    """Skipped chunks give nothing, a rule's verdict comes first, and the model decides the rest."""
    rows = scored.withColumn("skip", skip).withColumn("verdict", verdict).where(F.col("skip").isNull())
    by_rule = rows.where(F.col("verdict").isNotNull()).select(
        *PLACE, "verdict.cwe_id", "verdict.type", fd.profile_severity(profile, F.col("verdict.cwe_id")).alias("severity"),
        "verdict.confidence", F.lit("rule").alias("method"))
    return by_rule.unionAll(named_findings(rows.where(F.col("verdict").isNull()), threshold, profile))


def plausible_xss(code: Column, q: Column, sure: float) -> Column:
    """Whether a cross-site scripting verdict stands: the chunk has an output call, or ``q`` is at least ``sure``."""
    return code.rlike(XSS_SINKS) | (q >= sure)


def one_per_file_and_cwe(found: DataFrame, best: bool) -> DataFrame:
    """The most confident finding of each file and CWE, or the first; earlier chunks win ties."""
    order = F.struct(F.col("confidence") if best else F.lit(0.0), -F.col("chunk_index"))
    rest = [c for c in found.columns if c not in ("repo", "path", "cwe_id")]
    kept = found.groupBy("repo", "path", "cwe_id").agg(F.max_by(F.struct(*rest), order).alias("kept"))
    return kept.select("repo", "path", "cwe_id", "kept.*").select(*found.columns)


def file_findings(scored: DataFrame, threshold: float = 0.7) -> DataFrame:
    """One whole-file finding (line 0) for each file whose ``p`` reaches ``threshold``, banded by ``p``."""
    return scored.where(F.col("p") >= threshold).select(
        "repo", "path", F.lit(0).alias("line"), F.lit("model").alias("method"), F.lit(None).cast("string").alias("rule_id"),
        F.lit("CWE-Unknown").alias("cwe_id"), risk_band(F.col("p"), *RISK_PRESETS["ci"]).alias("severity"),
        F.col("p").alias("confidence"))


# ------------------------------------------------------------ scans

def _two_stage(spark, tables_dir, chunks: DataFrame, model_dir, feature_set: str = "28") -> DataFrame:
    """``chunks`` with ``p``, the detector's probability, and the likeliest CWE ``cwe`` with its probability ``q``."""
    folder = model_dir or mt.model_folder(spark, tables_dir, mt.train_two_stage_model, feature_set=feature_set)
    detector, namer = mt.load_two_stage(spark, folder)
    columns = [*PLACE, "code"]
    found = detector.score(chunks.select(*columns)).select(*columns, F.get("probs", F.lit(1)).alias("p"))
    return namer.score(found).select(*columns, "p", F.array_max("probs").alias("q"), F.col("predicted").alias("cwe"))


def scan_c_repository(spark: SparkSession, tables_dir: str, output_dir: str | None = None, threshold: float = 0.65,
                      model_dir: str | None = None) -> DataFrame:
    """Score C function chunks with the selected code model; report confident findings with CWE tags.

    Written beside the findings: findings per CWE, top files, and per repository
    the files scanned, files with findings, findings and distinct CWEs.
    """
    out = output_dir or run_dir(spark, "scan-c-repository")
    model = mt.selected_classifier(
        spark, model_dir or mt.model_folder(spark, tables_dir, mt.train_code_classifier, folds=0))
    files = c_files(spark, tables_dir)
    chunks = ch.chunk_c_functions(files).where(F.length(py_strip(F.col("code"))) >= 50)
    scored = model.score(chunks).withColumn("confidence", F.get("probs", F.lit(1)))
    found = _written(scored.where((F.col("predicted") == "VULNERABLE") & (F.col("confidence") > threshold)).select(
        *PLACE, "confidence", rules.c_weakness_tags(F.col("code")).alias("probable_cwes"),
        ch.relevant_snippet(chunks).alias("snippet")), f"{out}/findings")
    tags = found.select("repo", "path", F.explode("probable_cwes").alias("cwe_id"))
    fd.findings_by_cwe(tags).write.parquet(f"{out}/by_cwe")
    fd.top_vulnerable_files(found).write.parquet(f"{out}/top_files")
    hits = found.groupBy("repo").agg(F.count_distinct("path").alias("files_with_findings"), F.count("*").alias("findings"))
    cwes = tags.groupBy("repo").agg(F.count_distinct("cwe_id").alias("distinct_cwes"))
    (files.groupBy("repo").agg(F.count("*").alias("scanned_files")).join(hits, "repo", "left").join(cwes, "repo", "left")
     .fillna(0).write.parquet(f"{out}/statistics"))
    return found


def scan_ci_repository(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                       model_dir: str | None = None) -> DataFrame:
    """Line-rule findings plus one finding for each file that the file model finds vulnerable; report and gate written."""
    out = output_dir or run_dir(spark, "scan-ci-repository")
    model = mt.load_file_model(spark, model_dir or mt.model_folder(spark, tables_dir, mt.train_file_model))
    files = tree(spark, tables_dir)
    by_rule = scan_line_rules(files).select(
        "repo", "path", F.col("line").cast("int"), F.lit("rule").alias("method"), "rule_id", "cwe_id", "severity",
        F.col("confidence").cast("double"))
    scored = model.score(files.select("repo", "path", F.col("content").alias("code"))) \
        .withColumn("p", F.get("probs", F.lit(1)))
    by_rule.unionByName(file_findings(scored)).write.json(f"{out}/findings")
    found = spark.read.schema("repo string, path string, line int, method string, rule_id string, cwe_id string, "
                              "severity string, confidence double").json(f"{out}/findings")
    clean = files.select("repo").distinct().withColumn("severity", F.lit(None).cast("string"))
    fd.ci_gate(found.select("repo", "severity").unionByName(clean)).write.json(f"{out}/gate")
    return found


def scan_two_stage(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """20-line chunks that the detector gives at least 0.5, with their likeliest CWE."""
    return named_findings(_two_stage(spark, tables_dir, ch.chunk_line_windows(tree(spark, tables_dir), 20, 20), model_dir),
                          0.5, "A")


def scan_gated_cwe(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Marker chunks at 0.7 by the wide features; the CWE is named only above 0.5."""
    chunks = ch.chunk_markers(tree(spark, tables_dir))
    return named_findings(_two_stage(spark, tables_dir, chunks, model_dir, "25"), 0.7, "C", name_above=0.5)


def scan_recall_then_classify(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Marker chunks at 0.7 by the thirteen plain features; above 0.4 the CWE is named and both confidences averaged."""
    chunks = ch.chunk_markers(tree(spark, tables_dir))
    return averaged_findings(_two_stage(spark, tables_dir, chunks, model_dir, "13"), 0.7, "C", 0.4)


def scan_single_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Python-style definitions of at least 20 characters that the snippet model gives 0.7, with type and risk band."""
    model = mt.load_snippet_model(spark, model_dir or mt.model_folder(spark, tables_dir, mt.train_snippet_model))
    chunks = ch.chunk_python_defs(tree(spark, tables_dir)).where(F.length(py_strip(F.col("code"))) >= 20)
    scored = model.score(chunks.select(*PLACE, "code")).select(*PLACE, "code", F.get("probs", F.lit(1)).alias("p"))
    return typed_findings(scored, 0.7)


def scan_context_aware(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """30-line chunks: harmless contexts skipped, two injection rules, else the model at 0.7."""
    scored = _two_stage(spark, tables_dir, ch.chunk_line_windows(tree(spark, tables_dir), 30, 30), model_dir)
    code = F.col("code")
    return rules_then_model(scored, rules.context_reason(code), rules.cascade_verdict(code, "context"), 0.7, "A")


def scan_balanced(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """30/15-line chunks: trivial code skipped, the pattern cascade, else the model at 0.5; first per file and CWE."""
    scored = _two_stage(spark, tables_dir, ch.chunk_line_windows(tree(spark, tables_dir), 30, 15), model_dir)
    code = F.col("code")
    scored = scored.where((F.col("cwe") != "CWE-79") | plausible_xss(code, F.col("q"), 0.8) | rules.cascade_verdict(code).isNotNull())
    found = rules_then_model(scored, rules.trivial_reason(code), rules.cascade_verdict(code), 0.5, "B")
    return one_per_file_and_cwe(found, best=False)


def scan_model_only(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """50/16-line chunks by the model alone at 0.4; doubtful cross-site scripting dropped; best per file and CWE."""
    chunks = ch.chunk_line_windows(tree(spark, tables_dir), 50, 16)
    bare = F.regexp_replace("code", r"[\s{}();]", "")
    scored = _two_stage(spark, tables_dir, chunks.where((F.length(py_strip(F.col("code"))) >= 5) & (bare != "")), model_dir)
    scored = scored.where((F.col("cwe") != "CWE-79") | plausible_xss(F.col("code"), F.col("q"), 0.6))
    return one_per_file_and_cwe(named_findings(scored, 0.4, "B"), best=True)


def scan_multiclass(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
                    min_confidence: float = 0.5) -> DataFrame:
    """60/30-line chunks whose likeliest class is a CWE, with all class probabilities; best per file and CWE."""
    model = mt.selected_classifier(
        spark, model_dir or mt.model_folder(spark, tables_dir, mt.train_mined_classifier, folds=0))
    chunks = ch.chunk_line_windows(tree(spark, tables_dir), 60, 30).where(F.length(py_strip(F.col("code"))) >= 20)
    scored = model.score(chunks).withColumn("p", F.array_max("probs")).where(F.col("predicted") != "SAFE")
    found = scored.where(F.col("p") >= min_confidence).select(
        *PLACE, F.col("predicted").alias("cwe_id"), fd.profile_severity("B", F.col("predicted")).alias("severity"),
        F.col("p").alias("confidence"), F.map_from_arrays(F.array(*map(F.lit, model.labels)), "probs").alias("probabilities"))
    return one_per_file_and_cwe(found, best=True)
