"""Advisory profiling, features and text mining over the unified advisory table.

Each public function takes ``(spark, tables_dir)``.  Features that depend on
the date of the run take ``as_of``; the default is a fixed instant after the
last publication date so that results are reproducible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cwelake.operators import advisory_features as af
from cwelake.operators import mining
from cwelake.operators import profile as pf
from cwelake.plans.advisory_ingest import ghsa_table, unified
from cwelake.sources import advisories as adv
from cwelake.sources.tables import read_table

AS_OF = dt.datetime(2026, 7, 1)


def severity_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share per severity and source, the five standard levels always present."""
    return pf.severity_distribution(unified(spark, tables_dir))


def top_cwes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen most mentioned CWE ids across advisories."""
    return pf.top_cwes(unified(spark, tables_dir))


def top_ecosystems(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten ecosystems with most affected packages in GitHub advisories."""
    return pf.top_ecosystems(ghsa_table(spark, tables_dir))


def advisory_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts, distinct ids, date range and CVSS statistics per source and overall."""
    return pf.advisory_summary(unified(spark, tables_dir))


def cvss_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thirty equal-width bins of CVSS scores."""
    return pf.cvss_histogram(unified(spark, tables_dir))


def cvss_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles, whiskers and outliers of CVSS scores."""
    return pf.cvss_box_stats(unified(spark, tables_dir))


def cvss_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian kernel density of CVSS scores on a 1,000-point grid."""
    return pf.cvss_density(unified(spark, tables_dir))


def cvss_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advisory counts in the Low, Medium, High and Critical CVSS ranges."""
    return pf.cvss_bands(unified(spark, tables_dir))


def monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advisories published per calendar month."""
    return pf.monthly_trend(unified(spark, tables_dir))


def approx_cvss_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate CVSS quantiles per source in one pass."""
    return pf.approx_cvss_quantiles(unified(spark, tables_dir))


def approx_distinct_packages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct package names per ecosystem over every fetched advisory row."""
    return pf.approx_distinct_packages(read_table(spark, tables_dir, "ghsa_advisories"))


def correlation_features(a: DataFrame, as_of=AS_OF) -> DataFrame:
    """The six numeric features whose pairwise correlations are reported."""
    cv = af.cvss_feature_columns(a)[0].alias("cvss_score")
    t = af.text_feature_columns()
    return a.select(cv, t[0], t[1], t[2], af.cwe_feature_columns()[0],
                    af.temporal_feature_columns(as_of)[4])


CORRELATED = ["cvss_score", "desc_length", "desc_word_count", "urgency_score", "cwe_count",
              "days_since_publication"]


def correlation_of(features: DataFrame, names=CORRELATED) -> DataFrame:
    """Pearson r for every ordered pair (one aggregation of all pairs); null when undefined."""
    pairs = [(a, b) for a in names for b in names]
    aggs = [F.corr(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"{i}") for i, (a, b) in enumerate(pairs)]
    wide = features.agg(*aggs)
    arr = F.array(*[F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"),
                             F.when(F.isnan(F.col(f"{i}")), None).otherwise(F.col(f"{i}")).alias("r"))
                    for i, (a, b) in enumerate(pairs)])
    return wide.select(F.explode(arr).alias("e")).select("e.feature_a", "e.feature_b", "e.r")


def correlation_matrix(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Pairwise Pearson correlation between the numeric advisory features."""
    return correlation_of(correlation_features(unified(spark, tables_dir), as_of))


def text_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Description length, word count, urgency and keyword flags per advisory."""
    return af.text_features(unified(spark, tables_dir))


def temporal_features(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Calendar parts, age in days and recent flag per advisory."""
    return af.temporal_features(unified(spark, tables_dir), as_of)


def cvss_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median-filled CVSS score and derived band and flags."""
    return af.cvss_features(unified(spark, tables_dir))


def cwe_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CWE count and flags per advisory."""
    return af.cwe_features(unified(spark, tables_dir))


def cwe_multi_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flags of the twenty most mentioned CWEs per advisory."""
    return af.cwe_multi_hot(unified(spark, tables_dir))


def severity_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severity code, vulnerable target and risk level per advisory."""
    return af.severity_targets(unified(spark, tables_dir))


def with_split(advisories: DataFrame, as_of=AS_OF) -> DataFrame:
    """Numeric features of ``advisories`` with the seeded stratified train/test split on is_vulnerable."""
    key = F.concat_ws("|", "source", "vulnerability_id")
    return af.stratified_split(af.numeric_features(advisories, as_of), "is_vulnerable", key)


def split_features(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Numeric features and split of all advisories."""
    return with_split(unified(spark, tables_dir), as_of)


def standardize(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Z-scores of every numeric advisory feature with train-only mean and population std."""
    return af.standardize(split_features(spark, tables_dir, as_of).checkpoint())


def cve_records_with_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest CVE records keeping the English description and raw metrics."""
    parsed, _ = adv.parse_cve_files(read_table(spark, tables_dir, "cve_files"))
    cols = [c for c in adv.CVE_COLUMNS if c != "cve_id"] + ["en_description", "metrics"]
    return adv.latest_by(parsed, ["cve_id"], F.struct("modified_at", "path"), cols)


def cwe_top_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fifteen most frequent descriptive words per primary CWE of legacy records."""
    return mining.cwe_top_keywords(adv.legacy_records(read_table(spark, tables_dir, "legacy_cve_files")))


def cwe_knowledge_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per catalogue CWE: advisories, sample descriptions, keywords found and mean CVSS."""
    return mining.cwe_knowledge_base(unified(spark, tables_dir))


def keyword_type_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword to vulnerability types and CWEs whose advisories use it."""
    return mining.keyword_type_index(mining.cwe_knowledge_base(unified(spark, tables_dir)))


def tag_cwe_by_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per catalogue CWE: CVE files whose English description holds one of its keywords."""
    parsed, _ = adv.parse_cve_files(read_table(spark, tables_dir, "cve_files"))
    return mining.tag_cwe_by_keywords(parsed)


def topic_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CVE records with a CWE sorted into capped keyword topics with excerpts."""
    return mining.topic_buckets(cve_records_with_text(spark, tables_dir))


def cwe_catalog_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advisories per first CWE for the ten target weaknesses, by v3 severity."""
    return mining.cwe_catalog_counts(cve_records_with_text(spark, tables_dir))
