"""Profiles of the unified advisory table: distributions, summaries, CVSS statistics.

Whole-table statistics (min, max, median, bandwidth) are computed once as
scalar subqueries and broadcast to the row-level step, so every operator is
a map over rows followed by one aggregation with map-side partial counts.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cwelake.functions.text import py_strip

SEVERITY_LEVELS = ("CRITICAL", "HIGH", "MEDIUM", "LOW", "UNKNOWN")


def severity_distribution(adv: DataFrame) -> DataFrame:
    """Count and share per (source, severity), five standard levels always present, plus ALL."""
    sev = F.upper(py_strip(F.col("severity")))
    sev = F.when(sev.isNull() | (sev == ""), "UNKNOWN").otherwise(sev)
    x = adv.select(F.explode(F.array(F.col("source"), F.lit("ALL"))).alias("source"), sev.alias("severity"))
    counts = x.groupBy("source", "severity").agg(F.count(F.lit(1)).alias("count"))
    totals = counts.groupBy("source").agg(F.sum("count").alias("rows"))
    levels = F.array(*[F.lit(s) for s in SEVERITY_LEVELS])
    zero = (totals.select("source", F.explode(levels).alias("severity"))
            .join(counts, ["source", "severity"], "left_anti").withColumn("count", F.lit(0).cast("long")))
    return (counts.unionByName(zero).join(totals, "source")
            .select("source", "severity", F.col("count").cast("long"),
                    (F.col("count") / F.col("rows")).alias("share")))


def top_cwes(adv: DataFrame, top_n: int = 15) -> DataFrame:
    """The ``top_n`` most mentioned CWE ids (each array element is one mention)."""
    per = (adv.select(F.explode("cwes").alias("cwe_id")).where(F.col("cwe_id").isNotNull())
           .groupBy("cwe_id").agg(F.count(F.lit(1)).alias("mentions")))
    w = Window.orderBy(F.desc("mentions"), F.asc("cwe_id"))
    top = per.orderBy(F.desc("mentions"), F.asc("cwe_id")).limit(top_n)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "cwe_id", "mentions")


def top_ecosystems(ghsa: DataFrame, top_n: int = 10) -> DataFrame:
    """Ecosystems with the most affected packages (each package element counts once)."""
    per = (ghsa.select(F.explode("packages").alias("p")).where(F.col("p.ecosystem").isNotNull())
           .groupBy(F.col("p.ecosystem").alias("ecosystem")).agg(F.count(F.lit(1)).alias("packages")))
    w = Window.orderBy(F.desc("packages"), F.asc("ecosystem"))
    top = per.orderBy(F.desc("packages"), F.asc("ecosystem")).limit(top_n)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "ecosystem", "packages")


def advisory_summary(adv: DataFrame) -> DataFrame:
    """Rows, distinct ids, date range and CVSS mean/median/std/min/max per source and ALL."""
    s = F.col("cvss_score")
    agg = (adv.rollup("source").agg(
        F.grouping_id().alias("g"), F.count(F.lit(1)).alias("rows"),
        F.countDistinct("vulnerability_id").alias("distinct_ids"),
        F.min("published_date").alias("first_published"), F.max("published_date").alias("last_published"),
        F.avg(s).alias("cvss_mean"), F.percentile(s, 0.5).alias("cvss_median"),
        F.stddev_samp(s).alias("cvss_std"), F.min(s).alias("cvss_min"), F.max(s).alias("cvss_max")))
    return agg.select(F.when(F.col("g") == 1, F.lit("ALL")).otherwise(F.col("source")).alias("source"),
                      "rows", "distinct_ids", "first_published", "last_published", "cvss_mean",
                      "cvss_median", "cvss_std", "cvss_min", "cvss_max")


def cvss_histogram(adv: DataFrame, bins: int = 30) -> DataFrame:
    """``bins`` equal-width bins from min to max score; the last bin also holds the max."""
    scores = adv.select(F.col("cvss_score").alias("x")).where(F.col("x").isNotNull())
    stats = scores.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    lo = stats.select(F.when(F.col("hi") == F.col("lo"), F.col("lo") - 0.5).otherwise(F.col("lo"))).scalar()
    hi = stats.select(F.when(F.col("hi") == F.col("lo"), F.col("hi") + 0.5).otherwise(F.col("hi"))).scalar()
    w = (hi - lo) / bins
    raw = F.floor((F.col("x") - lo) / w).cast("int")
    # Correct the float estimate against the bin's own edges, then clamp.
    adj = (F.when(F.col("x") < lo + raw * w, raw - 1)
           .when(F.col("x") >= lo + (raw + 1) * w, raw + 1).otherwise(raw))
    b = F.least(F.greatest(adj, F.lit(0)), F.lit(bins - 1))
    counts = scores.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = scores.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(counts, "bin", "left")
            .select("bin", (lo + F.col("bin") * w).alias("lower"), (lo + (F.col("bin") + 1) * w).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def cvss_box_stats(adv: DataFrame) -> DataFrame:
    """Quartiles (linear interpolation), 1.5 IQR whiskers and outlier count of CVSS scores."""
    scores = adv.select(F.col("cvss_score").alias("x")).where(F.col("x").isNotNull())
    q = scores.agg(F.percentile("x", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"))
    q1, med, q3 = (q.select(F.col("q")[i]).scalar() for i in range(3))
    iqr = q3 - q1
    lo_f, hi_f = q1 - 1.5 * iqr, q3 + 1.5 * iqr
    x = F.col("x")
    out = scores.agg(
        F.count(F.lit(1)).alias("n"), F.min(F.when(x >= lo_f, x)).alias("lower_whisker"),
        F.max(F.when(x <= hi_f, x)).alias("upper_whisker"))
    lw = out.select("lower_whisker").scalar()
    uw = out.select("upper_whisker").scalar()
    outliers = scores.agg(F.count_if((x < lw) | (x > uw))).scalar()
    return out.select("n", q1.alias("q1"), med.alias("median"), q3.alias("q3"), iqr.alias("iqr"),
                      "lower_whisker", "upper_whisker", outliers.alias("outliers"))


def cvss_density(adv: DataFrame, points: int = 1000) -> DataFrame:
    """Gaussian KDE of CVSS scores on ``points`` grid points over [min - r/2, max + r/2].

    Scores are first counted per distinct value; each distinct value then
    contributes to every grid point (a generator, not a join), and the
    contributions are summed per grid point with partial aggregation.
    """
    scores = adv.select(F.col("cvss_score").alias("x")).where(F.col("x").isNotNull())
    st = scores.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("x").alias("s"),
                    F.min("x").alias("lo"), F.max("x").alias("hi"))
    n = st.select("n").scalar()
    h = st.select(F.col("s") * F.pow(F.col("n"), F.lit(-0.2))).scalar()
    start = st.select(F.col("lo") - 0.5 * (F.col("hi") - F.col("lo"))).scalar()
    step = st.select(2.0 * (F.col("hi") - F.col("lo")) / (points - 1)).scalar()
    per = scores.groupBy("x").agg(F.count(F.lit(1)).alias("c"))
    g = start + F.col("i") * step
    contrib = (per.select("x", "c", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"))
               .select("i", (F.col("c") * F.exp(-0.5 * F.pow((g - F.col("x")) / h, 2))).alias("k")))
    norm = n * h * math.sqrt(2 * math.pi)
    return (contrib.groupBy("i").agg(F.sum("k").alias("k"))
            .select(F.col("i").cast("int").alias("point_index"), (start + F.col("i") * step).alias("score"),
                    (F.col("k") / norm).alias("density")))


# CVSS bands, left-open and right-closed: (0, 3.9], (3.9, 6.9], (6.9, 8.9], (8.9, 10].
CVSS_BANDS = (("Low", 0.0, 3.9), ("Medium", 3.9, 6.9), ("High", 6.9, 8.9), ("Critical", 8.9, 10.0))


def cvss_band(score):
    out = None
    for name, lo, hi in CVSS_BANDS:
        cond = (score > lo) & (score <= hi)
        out = F.when(cond, name) if out is None else out.when(cond, name)
    return out


def cvss_bands(adv: DataFrame) -> DataFrame:
    """Advisory counts in the four CVSS bands, always four rows."""
    counts = (adv.select(cvss_band(F.col("cvss_score")).alias("band")).where(F.col("band").isNotNull())
              .groupBy("band").agg(F.count(F.lit(1)).alias("count")))
    names = adv.sparkSession.createDataFrame([(b[0],) for b in CVSS_BANDS], "band string")
    return names.join(counts, "band", "left").select("band", F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def monthly_trend(adv: DataFrame) -> DataFrame:
    """Advisories per UTC calendar month of publication (months with none are absent)."""
    return (adv.where(F.col("published_date").isNotNull())
            .groupBy(F.trunc(F.to_date("published_date"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("count")))


def approx_cvss_quantiles(adv: DataFrame, probs=(0.05, 0.25, 0.5, 0.75, 0.95),
                          accuracy: int = 10000) -> DataFrame:
    """Approximate score quantiles per source and ALL in one pass (rank error ~ n / accuracy)."""
    x = adv.where(F.col("cvss_score").isNotNull()).select(
        F.explode(F.array(F.col("source"), F.lit("ALL"))).alias("source"), "cvss_score")
    q = x.groupBy("source").agg(F.percentile_approx("cvss_score", list(probs), accuracy).alias("q"))
    p = F.array(*[F.lit(v) for v in probs])
    return (q.select("source", F.arrays_zip(p.alias("p"), F.col("q").alias("score")).alias("z"))
            .select("source", F.explode("z").alias("e")).select("source", "e.p", "e.score"))


def approx_distinct_packages(ghsa_raw: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct package names per ecosystem over every fetched row."""
    p = ghsa_raw.select(F.explode("vulnerabilities").alias("v")).select(
        F.col("v.package.ecosystem").alias("ecosystem"), F.col("v.package.name").alias("name"))
    return (p.where(F.col("ecosystem").isNotNull()).groupBy("ecosystem")
            .agg(F.approx_count_distinct("name", rsd).alias("distinct_packages")))
