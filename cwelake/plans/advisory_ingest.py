"""Advisory ingest: keyed CVE, NVD and GitHub tables, the unified table, and list extracts.

Ingest jobs merge what they read into a keyed table and return it.  Every merge
writes a new snapshot and never modifies an old one, so a rerun over the same
input leaves the table's rows as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cwelake.session import run_dir
from cwelake.sources import advisories as adv
from cwelake.sources.keyed_tables import upsert
from cwelake.sources.tables import read_table


def cve_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed, _ = adv.parse_cve_files(read_table(spark, tables_dir, "cve_files"))
    return adv.cve_records(parsed)


def nvd_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    items, _ = adv.parse_nvd_pages(read_table(spark, tables_dir, "nvd_pages"))
    return adv.nvd_records(items)


def ghsa_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return adv.ghsa_records(adv.normalize_ghsa(read_table(spark, tables_dir, "ghsa_advisories")))


def unified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven-column advisory table over all three sources (not materialised)."""
    return adv.unify_advisories(cve_table(spark, tables_dir), nvd_table(spark, tables_dir),
                                ghsa_table(spark, tables_dir))


def ingest_cve_records(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Parse CVE 5 files into one keyed row per CVE; write table, rejects and file counts."""
    out = output_dir or run_dir(spark, "ingest_cve_records")
    run = run_dir(spark, "runs", base=out)
    parsed, rejects = adv.parse_cve_files(read_table(spark, tables_dir, "cve_files"))
    parsed.select(*adv.CVE_COLUMNS, "modified_at").write.parquet(f"{run}/parsed")
    parsed = spark.read.parquet(f"{run}/parsed")
    rejects.write.parquet(f"{run}/rejects")
    kept = upsert(parsed, out, "cve_records")
    n = F.count(F.lit(1))
    (spark.read.parquet(f"{run}/rejects").agg(n.alias("failed"))
     .crossJoin(parsed.agg(n.alias("processed"), F.count_distinct("cve_id").alias("kept")))  # one row each
     .select("processed", (F.col("processed") - F.col("kept")).alias("skipped"), "failed").write.parquet(f"{run}/counts"))
    return kept


def ingest_nvd_pages(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Flatten saved NVD pages into one keyed row per CVE; write table and rejected pages."""
    out = output_dir or run_dir(spark, "ingest_nvd_pages")
    items, rejects = adv.parse_nvd_pages(read_table(spark, tables_dir, "nvd_pages"))
    rejects.write.parquet(run_dir(spark, "rejects", base=out))
    return upsert(items, out, "nvd_records")


def ingest_ghsa_advisories(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Normalise fetched GitHub advisories into one keyed row per advisory; latest fetch wins."""
    out = output_dir or run_dir(spark, "ingest_ghsa_advisories")
    return upsert(adv.normalize_ghsa(read_table(spark, tables_dir, "ghsa_advisories")), out, "ghsa_records")


def mine_legacy_cves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy NVD records that carry a CWE: primary CWE, English text, patch references."""
    return adv.legacy_records(read_table(spark, tables_dir, "legacy_cve_files"))


def unify_advisories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Union of CVE, NVD and GitHub advisories in the seven-column advisory table."""
    return unified(spark, tables_dir)


def select_advisories(advisories: DataFrame, ghsa: DataFrame | None = None, start=None, end=None,
                      last_days: int | None = None, as_of=None, ecosystem: str | None = None,
                      max_rows: int | None = None) -> DataFrame:
    """Publication range (inclusive) or the last ``last_days`` before ``as_of``; optional
    ecosystem (GitHub rows with a package of it, case-insensitive) and newest-first cap."""
    if last_days is not None:
        end = as_of
        start = as_of - dt.timedelta(days=last_days)
    out = advisories.where(F.col("published_date").isNotNull())
    if start is not None:
        out = out.where(F.col("published_date") >= F.lit(start))
    if end is not None:
        out = out.where(F.col("published_date") <= F.lit(end))
    if ecosystem is not None:
        eco = (ghsa.where(F.exists("packages", lambda p: F.lower(p["ecosystem"]) == ecosystem.lower()))
               .select(F.col("ghsa_id").alias("vulnerability_id"), F.lit("GitHub").alias("source")))
        out = out.join(eco, ["vulnerability_id", "source"], "left_semi")
    if max_rows is not None:
        out = out.orderBy(F.desc("published_date"), F.asc("vulnerability_id")).limit(max_rows)
    return out.select(*advisories.columns)


def filter_advisories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advisories published in 2020-2023 with an npm package."""
    return select_advisories(unified(spark, tables_dir), ghsa_table(spark, tables_dir),
                             start=dt.datetime(2020, 1, 1), end=dt.datetime(2023, 12, 31, 23, 59, 59),
                             ecosystem="npm")


def ordered_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parsed advisory row with its arrival time and the order its ingest keeps."""
    cve, _ = adv.parse_cve_files(read_table(spark, tables_dir, "cve_files"))
    nvd, _ = adv.parse_nvd_pages(read_table(spark, tables_dir, "nvd_pages"))
    gh = adv.normalize_ghsa(read_table(spark, tables_dir, "ghsa_advisories")).where(F.col("ghsa_id").isNotNull())
    null_ts = F.lit(None).cast("timestamp")
    a = cve.select(F.lit("CVE").alias("source"), F.col("cve_id").alias("vulnerability_id"), "description",
                   "cvss_score", "severity", "cwes", "published_date", F.col("modified_at").alias("arrived"),
                   F.struct(F.col("modified_at").alias("a"), null_ts.alias("b"), F.col("path").alias("c"),
                            F.lit(0).cast("long").alias("d")).alias("ord"))
    b = nvd.select(F.lit("NVD").alias("source"), F.col("cve_id").alias("vulnerability_id"), "description",
                   "cvss_score", "severity", "cwes", "published_date", F.col("fetched_at").alias("arrived"),
                   F.struct(F.col("last_modified").alias("a"), F.col("fetched_at").alias("b"),
                            F.col("page_file").alias("c"), F.col("position").cast("long").alias("d")).alias("ord"))
    c = gh.select(F.lit("GitHub").alias("source"), F.col("ghsa_id").alias("vulnerability_id"),
                  F.concat(F.coalesce("description", F.lit("")), F.lit(" "), F.coalesce("summary", F.lit(""))).alias("description"),
                  "cvss_score", "severity", "cwes", F.col("published_at").alias("published_date"),
                  F.col("fetched_at").alias("arrived"),
                  F.struct(F.col("fetched_at").alias("a"), null_ts.alias("b"), F.col("updated_at_text").alias("c"),
                           F.lit(0).cast("long").alias("d")).alias("ord"))
    return a.unionByName(b).unionByName(c)


UPSERT_COLUMNS = ["source", "vulnerability_id", "description", "cvss_score", "severity", "cwes", "published_date"]


def merge_snapshot(snapshot: DataFrame, batch: DataFrame) -> DataFrame:
    """Last write wins per (source, vulnerability_id) by each row's ingest order; idempotent."""
    cols = [c for c in UPSERT_COLUMNS if c not in ("source", "vulnerability_id")] + ["ord"]
    return adv.latest_by(snapshot.unionByName(batch), ["source", "vulnerability_id"], F.col("ord"), cols)


def upsert_advisories(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                      cutoff=dt.datetime(2021, 1, 1)) -> DataFrame:
    """Build a snapshot from rows that arrived before ``cutoff``, merge the rest as a batch.

    Each snapshot is a new folder; the merge reads the old snapshot and
    writes the next one, so a failed merge leaves the old snapshot intact.
    """
    out = output_dir or run_dir(spark, "upsert_advisories")
    rows = ordered_candidates(spark, tables_dir)
    keep = UPSERT_COLUMNS + ["ord"]
    before = F.col("arrived") < F.lit(cutoff)
    cols = [c for c in keep if c not in ("source", "vulnerability_id")]
    first = adv.latest_by(rows.where(before).select(*keep), ["source", "vulnerability_id"], F.col("ord"), cols)
    first.write.mode("errorifexists").parquet(f"{out}/snapshot_0")
    old = spark.read.parquet(f"{out}/snapshot_0")
    batch = rows.where(~F.coalesce(before, F.lit(False))).select(*keep)
    merge_snapshot(old, batch).write.mode("errorifexists").parquet(f"{out}/snapshot_1")
    return spark.read.parquet(f"{out}/snapshot_1").select(*UPSERT_COLUMNS)


def extract_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Affected vendor, product and versions per CVE record, one row per affected entry."""
    return (cve_table(spark, tables_dir)
            .select("cve_id", F.posexplode("products").alias("position", "p"))
            .select("cve_id", F.col("position").cast("int"), "p.vendor", "p.product", "p.versions"))


def extract_packages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Affected packages of GitHub advisories with vulnerable and patched versions."""
    return (ghsa_table(spark, tables_dir)
            .select("ghsa_id", F.posexplode("packages").alias("position", "p"))
            .select("ghsa_id", F.col("position").cast("int"), "p.ecosystem", "p.name", "p.vulnerable_versions",
                    "p.patched_versions", "p.first_patched"))


def extract_cpes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vulnerable CPE criteria per NVD CVE with part, vendor, product and version fields."""
    x = (nvd_table(spark, tables_dir).select("cve_id", F.posexplode("cpes").alias("position", "criteria"))
         .withColumn("f", F.split("criteria", ":", -1)))
    return x.select("cve_id", F.col("position").cast("int"), "criteria",
                    F.get("f", 2).alias("part"), F.get("f", 3).alias("vendor"),
                    F.get("f", 4).alias("product"), F.get("f", 5).alias("version"))


def extract_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reference URLs per advisory of every source, flagging likely patch links."""
    cve = cve_table(spark, tables_dir).select(F.lit("CVE").alias("source"),
                                              F.col("cve_id").alias("vulnerability_id"), "references")
    nvd = nvd_table(spark, tables_dir).select(F.lit("NVD").alias("source"),
                                              F.col("cve_id").alias("vulnerability_id"), "references")
    gh = ghsa_table(spark, tables_dir).select(F.lit("GitHub").alias("source"),
                                              F.col("ghsa_id").alias("vulnerability_id"), "references")
    u = F.col("url")
    return (cve.unionByName(nvd).unionByName(gh)
            .select("source", "vulnerability_id", F.posexplode("references").alias("position", "url"))
            .select("source", "vulnerability_id", F.col("position").cast("int"), "url",
                    (u.contains("github.com") | u.contains("commit") | u.contains("patch")).alias("is_patch")))
