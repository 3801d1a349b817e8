"""Advisory sources: CVE 5 records, NVD 2.0 result pages, GitHub advisories, legacy NVD.

Every raw document is parsed with ``from_json`` against an explicit schema
that names only the fields used, so parsing is JVM-side and column pruning
reaches the nested fields.  A document that is not valid JSON is caught by a
corrupt-record column and routed to a rejects table instead of being dropped
silently.  Keyed tables keep the latest delivery per key with ``max_by``
over an ordering struct: one hash aggregation with map-side partial
aggregation, so repeated deliveries of a hot key are reduced before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CORRUPT = "_corrupt_record"


def _ddl(schema: str) -> str:
    """Schemas stay DDL text so that importing this module needs no session."""
    return schema


CVE5_SCHEMA = _ddl(
    "cveMetadata struct<cveId:string, datePublished:string, dateUpdated:string>, "
    "containers struct<cna:struct<"
    "descriptions:array<struct<lang:string, value:string>>, "
    "metrics:array<struct<cvssV3_1:struct<baseScore:double, baseSeverity:string>, "
    "cvssV3_0:struct<baseScore:double, baseSeverity:string>, cvssV2_0:struct<baseScore:double>>>, "
    "affected:array<struct<vendor:string, product:string, versions:array<struct<version:string>>>>, "
    "references:array<struct<url:string>>, "
    "problemTypes:array<struct<descriptions:array<struct<cweId:string>>>>>>, "
    f"{CORRUPT} string")

_CVSS_DATA = "array<struct<cvssData:struct<baseScore:double, baseSeverity:string, vectorString:string>>>"
NVD_PAGE_SCHEMA = _ddl(
    "totalResults long, vulnerabilities array<struct<cve:struct<"
    "id:string, published:string, lastModified:string, vulnStatus:string, "
    "descriptions:array<struct<lang:string, value:string>>, "
    f"metrics:struct<cvssMetricV31:{_CVSS_DATA}, cvssMetricV30:{_CVSS_DATA}, cvssMetricV2:{_CVSS_DATA}>, "
    "weaknesses:array<struct<description:array<struct<lang:string, value:string>>>>, "
    "configurations:array<struct<nodes:array<struct<cpeMatch:array<struct<vulnerable:boolean, criteria:string>>>>>>, "
    "references:array<struct<url:string>>>>>, "
    f"{CORRUPT} string")

LEGACY_SCHEMA = _ddl(
    "cve struct<CVE_data_meta:struct<ID:string>, "
    "problemtype:struct<problemtype_data:array<struct<description:array<struct<value:string>>>>>, "
    "description:struct<description_data:array<struct<lang:string, value:string>>>, "
    "references:struct<reference_data:array<struct<url:string>>>>, "
    f"{CORRUPT} string")

PRODUCT_TYPE = "array<struct<vendor:string,product:string,versions:array<string>>>"
PACKAGE_TYPE = ("array<struct<ecosystem:string,name:string,vulnerable_versions:string,"
                "patched_versions:string,first_patched:string>>")


def parse_json(content: Column, schema: str) -> Column:
    """Parse JSON text; ``_corrupt_record`` is set when the text is not valid JSON."""
    return F.from_json(content, schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})


def _ts(text: Column) -> Column:
    """ISO-8601 date or date-time (zone optional, UTC default) as a timestamp, else null."""
    s = F.when(text.rlike(r"\A\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?(Z|[+-]\d{2}:?\d{2})?\z"), text)
    return s.try_cast("timestamp")


def v2_band(score: Column) -> Column:
    """CVSS v2 severity from its score: >= 7 HIGH, >= 4 MEDIUM, else LOW."""
    return F.when(score >= 7.0, "HIGH").when(score >= 4.0, "MEDIUM").otherwise("LOW")


def file_stem(path: Column) -> Column:
    name = F.element_at(F.split(path, "/", -1), -1)
    return F.regexp_replace(name, r"\.json\z", "")


# ---------------------------------------------------------------- CVE 5 records

def parse_cve_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed, rejects) from ``files(path, content, modified_at)``.

    parsed: one row per readable file with every field of the keyed CVE table
    plus ``modified_at``; rejects: ``(path, reason)`` of unreadable files.
    """
    j = files.select("path", "modified_at", parse_json(F.col("content"), CVE5_SCHEMA).alias("j"))
    bad = F.col(f"j.{CORRUPT}").isNotNull() | F.col("j").isNull()
    rejects = j.where(bad).select("path", F.lit("invalid JSON").alias("reason"))
    ok = j.where(~bad)
    cna = F.col("j.containers.cna")
    chosen = F.get(F.filter(cna["metrics"], lambda m: m["cvssV3_1"].isNotNull() | m["cvssV3_0"].isNotNull()
                            | m["cvssV2_0"].isNotNull()), 0)
    score = (F.when(chosen.isNull(), F.lit(0.0))
             .when(chosen["cvssV3_1"].isNotNull(), F.coalesce(chosen["cvssV3_1"]["baseScore"], F.lit(0.0)))
             .when(chosen["cvssV3_0"].isNotNull(), F.coalesce(chosen["cvssV3_0"]["baseScore"], F.lit(0.0)))
             .otherwise(F.coalesce(chosen["cvssV2_0"]["baseScore"], F.lit(0.0))))
    v2score = F.coalesce(chosen["cvssV2_0"]["baseScore"], F.lit(0.0))
    severity = (F.when(chosen.isNull(), F.lit("UNKNOWN"))
                .when(chosen["cvssV3_1"].isNotNull(), F.upper(F.coalesce(chosen["cvssV3_1"]["baseSeverity"], F.lit("UNKNOWN"))))
                .when(chosen["cvssV3_0"].isNotNull(), F.upper(F.coalesce(chosen["cvssV3_0"]["baseSeverity"], F.lit("UNKNOWN"))))
                .otherwise(v2_band(v2score)))
    cwes = F.filter(F.flatten(F.transform(F.coalesce(cna["problemTypes"], F.array()),
                                          lambda p: F.transform(F.coalesce(p["descriptions"], F.array()),
                                                                lambda d: d["cweId"]))),
                    lambda c: c.isNotNull() & (c != ""))
    products = F.transform(F.coalesce(cna["affected"], F.array()), lambda a: F.struct(
        F.coalesce(a["vendor"], F.lit("Unknown")).alias("vendor"),
        F.coalesce(a["product"], F.lit("Unknown")).alias("product"),
        F.transform(F.coalesce(a["versions"], F.array()),
                    lambda v: F.coalesce(v["version"], F.lit("Unknown"))).alias("versions")))
    refs = F.filter(F.transform(F.coalesce(cna["references"], F.array()), lambda r: r["url"]),
                    lambda u: u.isNotNull())
    meta = F.col("j.cveMetadata")
    cve_id = F.coalesce(F.when(meta["cveId"] != "", meta["cveId"]), file_stem(F.col("path")))
    parsed = ok.select(
        cve_id.alias("cve_id"),
        F.coalesce(F.get(cna["descriptions"], 0)["value"], F.lit("")).alias("description"),
        score.cast("double").alias("cvss_score"), severity.alias("severity"),
        cwes.alias("cwes"), products.cast(PRODUCT_TYPE).alias("products"), refs.alias("references"),
        _ts(meta["datePublished"]).alias("published_date"), _ts(meta["dateUpdated"]).alias("updated_date"),
        "path", "modified_at",
        F.get(F.filter(cna["descriptions"], lambda d: d["lang"] == "en"), 0)["value"].alias("en_description"),
        cna["metrics"].alias("metrics"))
    return parsed, rejects


CVE_COLUMNS = ["cve_id", "description", "cvss_score", "severity", "cwes", "products", "references",
               "published_date", "updated_date", "path"]


def latest_by(df: DataFrame, keys, order: Column, cols) -> DataFrame:
    """Keep, per key, the row greatest in ``order`` (a struct compared field by field).

    Each column is an aggregate of its own, so Spark leaves out those that later steps don't read.
    """
    return df.groupBy(*keys).agg(*[F.max_by(c, order).alias(c) for c in cols])


def cve_records(parsed: DataFrame) -> DataFrame:
    """One row per cve_id: the latest delivery by modified_at, ties to the larger path."""
    cols = [c for c in CVE_COLUMNS if c != "cve_id"]
    return latest_by(parsed, ["cve_id"], F.struct("modified_at", "path"), cols)


# ---------------------------------------------------------------- NVD 2.0 pages

def parse_nvd_pages(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(items, rejects) from ``pages(page_file, fetched_at, content)``; one item per CVE entry."""
    j = pages.select("page_file", "fetched_at", parse_json(F.col("content"), NVD_PAGE_SCHEMA).alias("j"))
    bad = F.col(f"j.{CORRUPT}").isNotNull() | F.col("j").isNull()
    rejects = j.where(bad).select("page_file", F.lit("invalid JSON").alias("reason"))
    items = (j.where(~bad)
             .select("page_file", "fetched_at", F.posexplode("j.vulnerabilities").alias("position", "v"))
             .select("page_file", "fetched_at", "position", F.col("v.cve").alias("c"))
             .where(F.col("c").isNotNull()))
    c = F.col("c")
    m = c["metrics"]
    best = (F.when(F.size(m["cvssMetricV31"]) > 0, F.struct(F.lit(3).alias("v"), F.get(m["cvssMetricV31"], 0)["cvssData"].alias("d")))
            .when(F.size(m["cvssMetricV30"]) > 0, F.struct(F.lit(3).alias("v"), F.get(m["cvssMetricV30"], 0)["cvssData"].alias("d")))
            .when(F.size(m["cvssMetricV2"]) > 0, F.struct(F.lit(2).alias("v"), F.get(m["cvssMetricV2"], 0)["cvssData"].alias("d"))))
    score = F.when(best.isNull(), F.lit(0.0)).otherwise(F.coalesce(best["d"]["baseScore"], F.lit(0.0)))
    severity = (F.when(best.isNull(), F.lit("UNKNOWN"))
                .when(best["v"] == 3, F.coalesce(best["d"]["baseSeverity"], F.lit("UNKNOWN")))
                .otherwise(v2_band(score)))
    cwes = F.filter(F.flatten(F.transform(F.coalesce(c["weaknesses"], F.array()), lambda w: F.transform(
        F.filter(F.coalesce(w["description"], F.array()), lambda d: d["lang"] == "en"), lambda d: d["value"]))),
        lambda v: v.startswith("CWE-"))
    cpes = F.filter(F.flatten(F.flatten(F.transform(F.coalesce(c["configurations"], F.array()), lambda cf: F.transform(
        F.coalesce(cf["nodes"], F.array()), lambda n: F.transform(
            F.filter(F.coalesce(n["cpeMatch"], F.array()), lambda x: F.coalesce(x["vulnerable"], F.lit(False))),
            lambda x: x["criteria"]))))), lambda s: s.isNotNull() & (s != ""))
    refs = F.filter(F.transform(F.coalesce(c["references"], F.array()), lambda r: r["url"]), lambda u: u.isNotNull())
    out = items.select(
        c["id"].alias("cve_id"),
        F.get(F.filter(c["descriptions"], lambda d: d["lang"] == "en"), 0)["value"].alias("description"),
        score.cast("double").alias("cvss_score"), severity.alias("severity"),
        F.when(best.isNotNull(), best["d"]["vectorString"]).alias("cvss_vector"),
        cwes.alias("cwes"), cpes.alias("cpes"), refs.alias("references"),
        F.coalesce(c["vulnStatus"], F.lit("Unknown")).alias("status"),
        _ts(c["published"]).alias("published_date"), _ts(c["lastModified"]).alias("last_modified"),
        F.lit("NVD").alias("source"), "page_file", "fetched_at", "position")
    return out.where(F.col("cve_id").isNotNull()), rejects


NVD_COLUMNS = ["cve_id", "description", "cvss_score", "severity", "cvss_vector", "cwes", "cpes",
               "references", "status", "published_date", "last_modified", "source"]


def nvd_records(items: DataFrame) -> DataFrame:
    """One row per cve_id: latest lastModified, then later fetch, larger page file, later position."""
    cols = [c for c in NVD_COLUMNS if c != "cve_id"]
    return latest_by(items, ["cve_id"], F.struct("last_modified", "fetched_at", "page_file", "position"), cols)


# ---------------------------------------------------------------- GitHub advisories

def _reference_url(r: Column) -> Column:
    """A plain URL as is; a JSON object text gives its url; anything else null."""
    t = F.trim(r)
    return F.when(t.startswith("{"), F.get_json_object(r, "$.url")).when(t.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://\S+$"), r)


def normalize_ghsa(rows: DataFrame) -> DataFrame:
    """GitHub advisories as fetched, normalised; one row per fetch (keeps fetched_at)."""
    pk = F.transform(F.coalesce(F.col("vulnerabilities"), F.array()), lambda v: F.struct(
        v["package"]["ecosystem"].alias("ecosystem"), v["package"]["name"].alias("name"),
        v["vulnerable_version_range"].alias("vulnerable_versions"),
        v["patched_versions"].alias("patched_versions"),
        v["first_patched_version"].alias("first_patched")))
    cwes = F.filter(F.transform(F.coalesce(F.col("cwes"), F.array()), lambda c: c["cwe_id"]),
                    lambda c: c.isNotNull() & (c != ""))
    refs = F.filter(F.transform(F.coalesce(F.col("references"), F.array()), _reference_url),
                    lambda u: u.isNotNull())
    return rows.select(
        "ghsa_id", "cve_id", "summary", "description",
        F.coalesce(F.upper(F.col("severity")), F.lit("UNKNOWN")).alias("severity"),
        F.coalesce(F.col("cvss.score"), F.lit(0.0)).cast("double").alias("cvss_score"),
        F.coalesce(F.col("cvss.vector_string"), F.lit("")).alias("cvss_vector"),
        cwes.alias("cwes"), pk.cast(PACKAGE_TYPE).alias("packages"), refs.alias("references"),
        _ts(F.col("published_at")).alias("published_at"), _ts(F.col("updated_at")).alias("updated_at"),
        _ts(F.col("withdrawn_at")).alias("withdrawn_at"), F.lit("GitHub").alias("source"),
        "fetched_at", F.col("updated_at").alias("updated_at_text"))


GHSA_COLUMNS = ["ghsa_id", "cve_id", "summary", "description", "severity", "cvss_score", "cvss_vector",
                "cwes", "packages", "references", "published_at", "updated_at", "withdrawn_at", "source"]


def ghsa_records(normalized: DataFrame) -> DataFrame:
    """One row per ghsa_id: the latest fetch, ties to the greater updated_at text."""
    cols = [c for c in GHSA_COLUMNS if c != "ghsa_id"]
    return latest_by(normalized.where(F.col("ghsa_id").isNotNull()), ["ghsa_id"],
                     F.struct("fetched_at", "updated_at_text"), cols)


# ---------------------------------------------------------------- legacy NVD files

def legacy_records(files: DataFrame) -> DataFrame:
    """Legacy NVD JSON 1.x files with at least one CWE; one row per readable file."""
    j = files.select("path", parse_json(F.col("content"), LEGACY_SCHEMA).alias("j"))
    ok = j.where(F.col(f"j.{CORRUPT}").isNull() & F.col("j").isNotNull())
    cve = F.col("j.cve")
    cwes = F.filter(F.flatten(F.transform(F.coalesce(cve["problemtype"]["problemtype_data"], F.array()),
                                          lambda p: F.transform(F.coalesce(p["description"], F.array()),
                                                                lambda d: d["value"]))),
                    lambda v: v.startswith("CWE-"))
    refs = F.filter(F.transform(F.coalesce(cve["references"]["reference_data"], F.array()), lambda r: r["url"]),
                    lambda u: u.isNotNull())
    desc = F.get(F.filter(cve["description"]["description_data"], lambda d: d["lang"] == "en"), 0)["value"]
    out = ok.select(cve["CVE_data_meta"]["ID"].alias("cve_id"), cwes.alias("cwes"),
                    F.coalesce(desc, F.lit("")).alias("description"), refs.alias("references"), "path")
    patch = F.filter(F.col("references"), lambda u: u.contains("github.com") | u.contains("commit") | u.contains("patch"))
    return (out.where(F.size("cwes") > 0)
            .select("cve_id", F.get(F.col("cwes"), 0).alias("primary_cwe"), "cwes", "description",
                    "references", patch.alias("patch_references"), "path"))


# ---------------------------------------------------------------- unified table

UNIFIED_COLUMNS = ["vulnerability_id", "description", "cvss_score", "severity", "cwes",
                   "published_date", "source"]


def unify_advisories(cve: DataFrame, nvd: DataFrame, ghsa: DataFrame) -> DataFrame:
    """UNION ALL of the three keyed tables in the seven-column advisory shape."""
    a = cve.select(F.col("cve_id").alias("vulnerability_id"), "description", "cvss_score", "severity",
                   "cwes", "published_date", F.lit("CVE").alias("source"))
    b = nvd.select(F.col("cve_id").alias("vulnerability_id"), "description", "cvss_score", "severity",
                   "cwes", "published_date", F.lit("NVD").alias("source"))
    c = ghsa.select(F.col("ghsa_id").alias("vulnerability_id"),
                    F.concat(F.coalesce("description", F.lit("")), F.lit(" "),
                             F.coalesce("summary", F.lit(""))).alias("description"),
                    "cvss_score", "severity", "cwes", F.col("published_at").alias("published_date"),
                    F.lit("GitHub").alias("source"))
    return a.unionByName(b).unionByName(c)
