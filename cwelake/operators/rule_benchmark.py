"""How well rule packs find the weaknesses of labelled functions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cwelake.operators import rules
from cwelake.operators.line_rules import LINE_RULES, TYPE_CWE, scan_line_rules

#: The CWEs that each rule pack can report.
PACKS = {
    "line_rules": sorted({TYPE_CWE[kind] for kind, _, _ in LINE_RULES if kind in TYPE_CWE}),
    "c_tags": ["CWE-787", "CWE-416", "CWE-190", "CWE-476", "CWE-78", "CWE-134", "CWE-20"],
    "chunk_labels": [cwe for cwe, *_ in rules.CHUNK_LABEL_RULES],
    "file_labels": ["CWE-89", "CWE-78", "CWE-22", "CWE-79", "CWE-798", "CWE-502"],
}


def rule_pack_benchmark(samples: DataFrame) -> DataFrame:
    """Precision, recall and F1 per pack and CWE over ``samples(sample_id, code, label, vulnerable)``.

    A repeated ``sample_id`` counts once.  The row with a null CWE tells
    whether a pack reports anything for vulnerable functions and nothing for
    safe ones; functions of unknown weakness count there only.
    """
    once = samples.dropDuplicates(["sample_id"]).select(
        "sample_id", "label", "vulnerable", F.regexp_replace("code", "\r\n?", "\n").alias("code"))
    by_line = (scan_line_rules(once.select(F.lit("").alias("repo"), F.col("sample_id").alias("path"), F.col("code").alias("content")))
               .groupBy(F.col("path").alias("sample_id")).agg(F.collect_set("cwe_id").alias("line_rules")))
    code = F.col("code")
    reports = {"line_rules": F.coalesce("line_rules", F.array().cast("array<string>")),
               "c_tags": F.array_remove(rules.c_weakness_tags(code), "CWE-Unknown"),
               "chunk_labels": rules.chunk_weak_labels(code), "file_labels": rules.file_weak_labels(code)}
    packs = F.array(*[F.struct(F.lit(name).alias("pack"), F.array(F.lit(None).cast("string"), *map(F.lit, PACKS[name])).alias("cwes"),
                               F.array_sort(found).alias("found")) for name, found in reports.items()])
    alike = (once.join(by_line, "sample_id", "left").select("label", "vulnerable", F.explode(packs).alias("p"))
             .groupBy("label", "vulnerable", "p").agg(F.count(F.lit(1)).alias("n")))
    cwe = F.col("cwe_id")
    cells = alike.select("label", "vulnerable", "n", "p.pack", "p.found", F.explode("p.cwes").alias("cwe_id")).select(
        "pack", "cwe_id", F.when(cwe.isNull() | (F.col("label") != "CWE-Unknown"), F.col("n")).otherwise(0).alias("n"),
        F.when(cwe.isNull(), F.col("vulnerable")).otherwise(F.col("label") == cwe).alias("truth"),
        F.when(cwe.isNull(), F.size("found") > 0).otherwise(F.array_contains("found", cwe)).alias("reported"))

    def total(truth: str, reported: str, name: str):
        return F.sum(F.when(F.expr(f"{truth} and {reported}"), F.col("n")).otherwise(0)).alias(name)

    def share(part, whole):
        return F.when(whole == 0, 0.0).otherwise(part / whole)

    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    counts = cells.groupBy("pack", "cwe_id").agg(total("truth", "reported", "tp"), total("not truth", "reported", "fp"),
                                                 total("truth", "not reported", "fn"))
    return counts.select("pack", "cwe_id", "tp", "fp", "fn", share(tp, tp + fp).alias("precision"),
                         share(tp, tp + fn).alias("recall"), share(2 * tp, 2 * tp + fp + fn).alias("f1"))
