"""Labelled sample sets: corpus readers, balancing, caps, splits, weights and label indexes.

"First N rows of a class" is defined by an explicit order (``sample_id``,
then ``code``) and computed with ``mark_first``, which ranks keys across many
tasks and leaves the code where it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cwelake.functions.text import md5_hex_key
from cwelake.operators.advisory_features import stratified_split
from cwelake.operators.ranking import mark_first

SAMPLE_COLUMNS = ["sample_id", "code", "label", "vulnerable", "language", "source", "project"]


def _samples(code, label, vulnerable, source, project) -> list:
    src = F.lit(source)
    return [md5_hex_key(src, code, label, project).alias("sample_id"), code.alias("code"), label.alias("label"),
            vulnerable.alias("vulnerable"), F.lit("c").alias("language"), src.alias("source"),
            project.alias("project")]


def function_corpus_samples(functions: DataFrame) -> DataFrame:
    """Labelled C functions of at least 50 characters: SAFE, CWE-<n> or CWE-Unknown."""
    digits = F.regexp_extract(F.coalesce(F.col("cwe"), F.lit("")), r"(\d+)", 1)
    label = (F.when(F.col("target") == 0, F.lit("SAFE"))
             .when(digits != "", F.concat(F.lit("CWE-"), digits)).otherwise(F.lit("CWE-Unknown")))
    return (functions.where(F.length("func") >= 50)
            .select(*_samples(F.col("func"), label, F.col("target") == 1, "DiverseVul", F.col("project"))))


def summary_samples(changes: DataFrame) -> DataFrame:
    """Advisory summaries longer than 100 characters as vulnerable samples labelled by CWE."""
    digits = F.regexp_extract(F.coalesce(F.col("cwe_id"), F.lit("")), r"CWE-(\d+)", 1)
    label = F.when(digits != "", F.concat(F.lit("CWE-"), digits)).otherwise(F.lit("CWE-Unknown"))
    return (changes.where(F.length("summary") > 100)
            .select(*_samples(F.col("summary"), label, F.lit(True), "BigVul", F.lit(None).cast("string"))))


def changed_function_samples(changes: DataFrame) -> DataFrame:
    """Fix-commit functions over 50 characters: vulnerable keep a CWE- id, others are SAFE."""
    cwe = F.col("cwe_id")
    label = (F.when(F.col("vul") == 0, F.lit("SAFE"))
             .when(F.coalesce(cwe.startswith("CWE-"), F.lit(False)), cwe).otherwise(F.lit("CWE-Unknown")))
    return (changes.where(F.length("func_before") > 50)
            .select(*_samples(F.col("func_before"), label, F.col("vul") == 1, "BigVul", F.lit(None).cast("string"))))


def first_per_class(df: DataFrame, class_col: str, limit_col) -> DataFrame:
    """Rows among the first ``limit_col`` of their class by (sample_id, code)."""
    return mark_first(df, class_col, ["sample_id", "code"], lambda _: limit_col, "_first").where("_first").drop("_first")


def balance_classes(samples: DataFrame, max_samples: int | None = None) -> DataFrame:
    """Equal vulnerable and safe counts: the first m rows of each class, m the smaller class size (none if a class is absent)."""
    m = samples.agg(F.least(F.count_if("vulnerable"), F.count_if(~F.col("vulnerable")))).scalar()
    if max_samples is not None:
        m = F.least(m, F.lit(max_samples // 2))
    return first_per_class(samples, "vulnerable", m)


def cap_negative_ratio(samples: DataFrame, ratio: int = 3) -> DataFrame:
    """All positives and at most ``ratio`` negatives per positive (first by sample_id, code)."""
    pos = samples.where(F.col("vulnerable"))
    neg = samples.where(~F.col("vulnerable"))
    cap = pos.agg(F.count(F.lit(1)) * ratio).scalar()
    return pos.unionByName(first_per_class(neg, "vulnerable", cap))


def drop_rare_classes(samples: DataFrame, min_rows: int = 5) -> DataFrame:
    """Rows of labels with at least ``min_rows`` rows (a class of 4 disappears, one of 5 stays)."""
    counts = samples.groupBy("label").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_rows)
    return samples.join(F.broadcast(counts.select("label")), "label", "left_semi").select(*samples.columns)  # one row per label


def split_samples(samples: DataFrame, class_col: str = "label", test_share: float = 0.2, seed: int = 42,
                  group_col: str | None = None) -> DataFrame:
    """Seeded stratified split on ``sample_id`` within each class."""
    return stratified_split(samples, class_col, F.col("sample_id"), test_share, seed, group_col)


def class_weights(train: DataFrame, mode: str = "balanced", label_col: str = "label") -> DataFrame:
    """Per-class weights: 'balanced' n / (k * n_class); 'other_share' the other class's share."""
    c = train.groupBy(label_col).agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy()
    n = F.sum("rows").over(w)
    if mode == "balanced":
        weight = n / (F.count(F.lit(1)).over(w) * F.col("rows"))
    else:
        weight = (n - F.col("rows")) / n
    return c.select(F.col(label_col).alias("label"), F.col("rows").cast("long"), weight.cast("double").alias("weight"))


def encode_labels(samples: DataFrame, label_col: str = "label") -> DataFrame:
    """Distinct labels sorted by code point, indexed from 0."""
    labels = samples.select(F.col(label_col).alias("label")).where(F.col("label").isNotNull()).distinct()
    return labels.select("label", (F.row_number().over(Window.orderBy("label")) - 1).cast("int").alias("label_index"))


def label_distribution(samples: DataFrame, label_col: str = "label") -> DataFrame:
    """Count, share and rank (largest first, ties by label) per label."""
    c = samples.groupBy(F.col(label_col).alias("label")).agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy()
    return c.select("label", "count", (F.col("count") / F.sum("count").over(w)).alias("share"),
                    F.row_number().over(Window.orderBy(F.desc("count"), F.asc("label"))).cast("int").alias("rank"))


def explode_labels(chunks: DataFrame) -> DataFrame:
    """One row per weak label (vulnerable) or one SAFE row for a chunk without labels."""
    return chunks.select("repo", "path", "chunk_index", "language", "code", F.col("labels").alias("cwes"),
                         F.explode(F.when(F.size("labels") > 0, F.col("labels"))
                                   .otherwise(F.array(F.lit("SAFE")))).alias("label")) \
        .select("repo", "path", "chunk_index", "label", (F.col("label") != "SAFE").alias("vulnerable"),
                "language", "code", "cwes")
