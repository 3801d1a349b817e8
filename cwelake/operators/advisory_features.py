"""Per-advisory features over the unified advisory table.

All features are column expressions evaluated in one projection; learned
pieces (median fill, CWE vocabulary, scaler statistics) are scalar
subqueries or small aggregates joined back, never collected row data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cwelake.functions.text import flag, word_count
from cwelake.operators.profile import cvss_band, top_cwes
from cwelake.operators.ranking import mark_first

KEY = ["source", "vulnerability_id"]

# Security keywords flagged in descriptions (column has_<keyword with '_' for spaces>).
TEXT_KEYWORDS = ["injection", "xss", "csrf", "buffer overflow", "sql injection", "authentication",
                 "authorization", "encryption", "vulnerability", "exploit", "remote code execution",
                 "privilege escalation", "denial of service", "memory", "overflow", "leak"]
# Urgency phrases; the score counts how many occur.
URGENCY_PHRASES = ["critical", "severe", "dangerous", "actively exploited", "zero-day"]
# Weaknesses counted as dangerous.
DANGEROUS_CWES = ["CWE-79", "CWE-89", "CWE-20", "CWE-78", "CWE-22", "CWE-352", "CWE-434", "CWE-798",
                  "CWE-94", "CWE-287"]


def text_feature_columns(desc_col="description"):
    d = F.coalesce(F.col(desc_col), F.lit(""))
    low = F.lower(d)
    cols = [F.length(d).cast("int").alias("desc_length"), word_count(d).cast("int").alias("desc_word_count")]
    urgency = sum((flag(low.contains(p)) for p in URGENCY_PHRASES), F.lit(0))
    cols.append(urgency.cast("int").alias("urgency_score"))
    cols += [flag(low.contains(k)).alias("has_" + k.replace(" ", "_")) for k in TEXT_KEYWORDS]
    return cols


def text_features(adv: DataFrame) -> DataFrame:
    """Length, word count, urgency count and sixteen keyword flags per advisory."""
    return adv.select(*KEY, *text_feature_columns())


def days_since(ts, as_of) -> "F.Column":
    """Whole days from ``ts`` to ``as_of``, rounded toward negative infinity."""
    micros = F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros(ts)
    return F.floor(micros / F.lit(86400 * 1000000)).cast("long")


def temporal_feature_columns(as_of):
    ts = F.col("published_date")
    days = days_since(ts, as_of)
    return [F.year(ts).alias("publish_year"), F.month(ts).alias("publish_month"),
            F.quarter(ts).alias("publish_quarter"), F.weekday(ts).alias("publish_day_of_week"),
            days.alias("days_since_publication"), flag(days <= 30).alias("is_recent")]


def temporal_features(adv: DataFrame, as_of) -> DataFrame:
    """Calendar parts, age in whole days at ``as_of`` and the recent flag."""
    return adv.select(*KEY, *temporal_feature_columns(as_of))


def cvss_feature_columns(adv: DataFrame):
    med = adv.agg(F.percentile("cvss_score", 0.5)).scalar()
    filled = F.coalesce(F.col("cvss_score"), med)
    return [filled.alias("cvss_filled"), cvss_band(filled).alias("cvss_category"),
            flag(filled >= 7.0).alias("is_high_cvss"), flag(filled >= 9.0).alias("is_critical_cvss"),
            (filled * filled).alias("cvss_squared")]


def cvss_features(adv: DataFrame) -> DataFrame:
    """Median-filled score, its band, high and critical flags and its square."""
    return adv.select(*KEY, *cvss_feature_columns(adv))


def cwe_feature_columns():
    n = F.coalesce(F.size("cwes"), F.lit(0))
    n = F.when(n < 0, 0).otherwise(n)
    dangerous = F.exists(F.coalesce(F.col("cwes"), F.array()), lambda c: c.isin(DANGEROUS_CWES))
    return [n.cast("int").alias("cwe_count"), flag(n > 0).alias("has_cwe"), flag(dangerous).alias("has_dangerous_cwe")]


def cwe_features(adv: DataFrame) -> DataFrame:
    """CWE count, any-CWE flag and dangerous-CWE flag per advisory."""
    return adv.select(*KEY, *cwe_feature_columns())


def cwe_vocabulary(adv: DataFrame, top_n: int = 20) -> DataFrame:
    """The ``top_n`` most mentioned CWEs with their feature column names."""
    return top_cwes(adv, top_n).select(
        "rank", "cwe_id", F.concat(F.lit("cwe_"), F.replace(F.lower("cwe_id"), F.lit("-"), F.lit("_"))).alias("column_name"))


def cwe_multi_hot(adv: DataFrame, vocabulary: DataFrame | None = None) -> DataFrame:
    """One flag per (advisory, vocabulary CWE); the vocabulary (at most 20 ids) is a scalar array."""
    vocab = vocabulary if vocabulary is not None else cwe_vocabulary(adv)
    arr = vocab.agg(F.collect_list(F.struct("cwe_id", "column_name"))).scalar()
    x = adv.select(*KEY, "cwes", F.explode(arr).alias("v"))
    return x.select(*KEY, F.col("v.column_name").alias("column_name"),
                    flag(F.array_contains(F.coalesce("cwes", F.array().cast("array<string>")), F.col("v.cwe_id")))
                    .alias("flag"))


SEVERITY_CODES = {"UNKNOWN": 0, "LOW": 1, "MEDIUM": 2, "HIGH": 3, "CRITICAL": 4}
RISK_CODES = {"LOW": 0, "MEDIUM": 1, "HIGH": 2, "CRITICAL": 3}


def _code(mapping, col):
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(m[col], F.lit(0)).cast("int")


def severity_target_columns():
    sev = F.upper(F.col("severity"))
    vuln = sev.isin("HIGH", "CRITICAL") | (F.col("cvss_score") >= 7.0)
    return [_code(SEVERITY_CODES, sev).alias("severity_encoded"), flag(vuln).alias("is_vulnerable"),
            _code(RISK_CODES, sev).alias("risk_level")]


def severity_targets(adv: DataFrame) -> DataFrame:
    """Severity code, vulnerable target and risk level per advisory."""
    return adv.select(*KEY, *severity_target_columns())


def numeric_features(adv: DataFrame, as_of) -> DataFrame:
    """Every numeric advisory feature in one projection, nulls filled with 0."""
    cols = (text_feature_columns() + temporal_feature_columns(as_of) + cvss_feature_columns(adv)
            + cwe_feature_columns() + severity_target_columns())
    wide = adv.select(*KEY, *cols).drop("cvss_category")
    names = [c for c in wide.columns if c not in KEY]
    return wide.select(*KEY, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in names])


def stratified_split(rows: DataFrame, label_col: str, id_col, test_share: float = 0.2, seed: int = 42,
                     group_col: str | None = None) -> DataFrame:
    """Add ``split``: per label, rows ordered by md5(seed|id); the first round(n * share) are test.

    With ``group_col`` every row of a group takes the split of the group's
    smallest-hash row.  Only hashes are shuffled, so rows may be wide.
    """
    x = rows.withColumn("_h", F.md5(F.concat(F.lit(f"{seed}|"), id_col.cast("string"))))
    out = mark_first(x, label_col, ["_h"], lambda n: F.round(n * test_share), "_test").withColumn(
        "split", F.when(F.col("_test"), "test").otherwise("train"))
    if group_col is not None:
        g = out.groupBy(group_col).agg(F.min_by("split", "_h").alias("_gsplit"))
        out = out.join(g, group_col).withColumn("split", F.col("_gsplit")).drop("_gsplit")
    return out.drop("_h", "_test")


def scaled_columns(features: DataFrame, names: list[str], split_col: str = "split") -> list:
    """Z-scores of the columns ``names`` by mean and population deviation of train rows; 0 where these give none."""
    train = features.where(F.col(split_col) == "train")
    stats = train.agg(*[f(F.col(c).cast("double")) for c in names for f in (F.avg, F.stddev_pop)]).first()
    return [F.coalesce((F.col(c).cast("double") - mean) / std, F.lit(0.0)) if std else F.lit(0.0)
            for c, mean, std in zip(names, stats[::2], stats[1::2])]


def standardize(features: DataFrame, split_col: str = "split", key=KEY) -> DataFrame:
    """Long (key, feature, value, scaled): z-scores with population std of train rows (0 if std is 0)."""
    names = [c for c in features.columns if c not in list(key) + [split_col]]
    long = features.select(*key, split_col, F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in names])).alias("f"))
    long = long.select(*key, split_col, "f.feature", "f.value")
    stats = (long.where(F.col(split_col) == "train").groupBy("feature")
             .agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("std")))
    scaled = F.when(F.col("std") == 0, F.lit(0.0)).otherwise((F.col("value") - F.col("mean")) / F.col("std"))
    return (long.join(F.broadcast(stats), "feature", "left")
            .select(*key, "feature", "value", F.coalesce(scaled, F.lit(0.0)).alias("scaled")))
