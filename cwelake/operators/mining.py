"""Text mining over advisories: per-CWE keywords, a CWE knowledge base, tags and topics.

Catalogues are small fixed lists; they enter plans as literal arrays or tiny
DataFrames.  Per-CWE top-k lists use a rank filter, which Spark turns into a
per-task group limit before the shuffle, so a CWE with a third of all
advisories never collects its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Words dropped from the top-30 keyword lists before keeping 15.
KEYWORD_STOP_WORDS = ["that", "this", "with", "from", "have", "been", "allows", "could", "would", "through"]


def cwe_top_keywords(legacy: DataFrame, top: int = 30, keep: int = 15) -> DataFrame:
    """Per primary CWE, the most frequent lower-case words of 4+ letters a-z.

    Takes the ``top`` words (ties by word), drops the stop words, keeps ``keep``.
    """
    words = legacy.select("primary_cwe", F.explode(F.regexp_extract_all(
        F.lower(F.col("description")), F.lit(r"(?U)\b[a-z]{4,}\b"), 0)).alias("word"))
    counts = words.groupBy("primary_cwe", "word").agg(F.count(F.lit(1)).alias("occurrences"))
    w = Window.partitionBy("primary_cwe").orderBy(F.desc("occurrences"), F.asc("word"))
    top_words = (counts.withColumn("r", F.row_number().over(w)).where(F.col("r") <= top)
                 .where(~F.col("word").isin(KEYWORD_STOP_WORDS)))
    w2 = Window.partitionBy("primary_cwe").orderBy("r")
    return (top_words.withColumn("rank", F.row_number().over(w2).cast("int")).where(F.col("rank") <= keep)
            .select("primary_cwe", "rank", "word", "occurrences"))


# CWE catalogue of the knowledge base: id and vulnerability type.
KNOWLEDGE_CWES = [
    ("CWE-79", "XSS"), ("CWE-89", "SQL Injection"), ("CWE-78", "Command Injection"),
    ("CWE-22", "Path Traversal"), ("CWE-94", "Code Injection"), ("CWE-95", "Eval Injection"),
    ("CWE-434", "File Upload"), ("CWE-502", "Deserialization"), ("CWE-798", "Hardcoded Credentials"),
    ("CWE-327", "Weak Crypto"), ("CWE-326", "Weak Encryption"), ("CWE-759", "Password Hash"),
    ("CWE-319", "Cleartext Transmission"), ("CWE-200", "Information Exposure"), ("CWE-611", "XXE"),
    ("CWE-918", "SSRF"), ("CWE-601", "Open Redirect"), ("CWE-77", "Command Injection"),
    ("CWE-917", "OGNL Injection"), ("CWE-915", "Dynamic Code"), ("CWE-829", "Untrusted Control"),
    ("CWE-470", "Unsafe Reflection"), ("CWE-676", "Dangerous Function"),
]

# Keywords looked for (as lower-case substrings) in descriptions of the knowledge base.
KNOWLEDGE_KEYWORDS = [
    "eval", "exec", "system", "shell", "command", "query", "sql",
    "inject", "deserialize", "unserialize", "pickle", "yaml.load",
    "password", "secret", "api.key", "token", "credential",
    "md5", "sha1", "des", "rc4", "ecb",
    "file.read", "file.write", "path.join", "open(",
    "request.", "input", "param", "user.supplied",
    "concatenat", "format.string", "template",
    "reflection", "dynamic.code", "unsafe",
    "xxe", "xml.parse", "entity",
    "redirect", "forward", "sendredirect",
]


def _catalogue(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def cwe_knowledge_base(adv: DataFrame, samples: int = 10) -> DataFrame:
    """Per catalogue CWE: advisories, sample descriptions, keywords found, mean CVSS score."""
    spark = adv.sparkSession
    cat = _catalogue(spark, KNOWLEDGE_CWES, "cwe_id string, type string")
    member = (adv.select("vulnerability_id", "source", "description", "cvss_score",
                         F.explode(F.array_distinct("cwes")).alias("cwe_id"))
              .join(F.broadcast(cat.select("cwe_id")), "cwe_id", "left_semi"))
    low = F.lower(F.coalesce("description", F.lit("")))
    # Keywords found are a 42-bit mask per row, OR-ed per CWE: fixed-size state per group.
    mask = sum((F.when(F.instr(low, k) > 0, F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
                for i, k in enumerate(KNOWLEDGE_KEYWORDS)), F.lit(0).cast("long"))
    stats = member.groupBy("cwe_id").agg(
        F.count(F.lit(1)).alias("advisories"), F.avg("cvss_score").alias("mean_cvss"),
        F.bit_or(mask).alias("mask"))
    kws = F.array(*[F.lit(k) for k in KNOWLEDGE_KEYWORDS])
    stats = stats.withColumn("keywords", F.array_sort(F.filter(
        kws, lambda k, i: F.floor(F.col("mask") / F.pow(F.lit(2.0), i)) % 2 == 1))).drop("mask")
    w = Window.partitionBy("cwe_id").orderBy("vulnerability_id", "source")
    top = member.withColumn("r", F.row_number().over(w)).where(F.col("r") <= samples)
    picked = top.groupBy("cwe_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("r", "description"))), lambda s: s["description"])
        .alias("samples"))
    empty = F.array().cast("array<string>")
    return (cat.join(stats, "cwe_id", "left").join(picked, "cwe_id", "left")
            .select("cwe_id", F.coalesce("advisories", F.lit(0)).cast("long").alias("advisories"),
                    F.coalesce("samples", empty).alias("samples"), F.coalesce("keywords", empty).alias("keywords"),
                    "mean_cvss"))


def keyword_type_index(kb: DataFrame) -> DataFrame:
    """Inverted index: keyword to the sorted distinct types and CWEs whose advisories use it."""
    cat = _catalogue(kb.sparkSession, KNOWLEDGE_CWES, "cwe_id string, type string")
    x = kb.select("cwe_id", F.explode("keywords").alias("keyword")).join(cat, "cwe_id")
    return x.groupBy("keyword").agg(F.array_sort(F.collect_set("type")).alias("types"),
                                    F.array_sort(F.collect_set("cwe_id")).alias("cwes"))


# CWE keyword lists for tagging English descriptions (substring match on lower-case text).
TAG_CATALOGUE = [
    ("CWE-89", ["sql injection", "sql", "query", "select", "insert", "update", "delete", "drop", "union"]),
    ("CWE-78", ["command injection", "command execution", "system", "exec", "shell", "execute"]),
    ("CWE-79", ["xss", "cross-site scripting", "script injection", "html injection"]),
    ("CWE-22", ["path traversal", "directory traversal", "file inclusion", "../"]),
    ("CWE-798", ["hardcoded", "hard-coded", "password", "credential", "secret", "api key", "token"]),
    ("CWE-327", ["md5", "sha1", "des", "weak crypto", "weak hash", "insecure hash"]),
    ("CWE-502", ["deserialization", "unserialize", "pickle", "unmarshal"]),
    ("CWE-352", ["csrf", "cross-site request forgery", "state changing operation"]),
    ("CWE-611", ["xxe", "xml external entity", "xml parsing"]),
    ("CWE-94", ["code injection", "eval", "dynamic code"]),
]


def tag_cwe_by_keywords(records: DataFrame) -> DataFrame:
    """Per catalogue CWE: records whose English description holds a keyword, and the quota."""
    spark = records.sparkSession
    text = F.lower(F.col("en_description"))
    tags = F.array(*[F.when(F.exists(F.array(*[F.lit(k) for k in kws]), lambda k: F.instr(text, k) > 0), F.lit(c))
                     for c, kws in TAG_CATALOGUE])
    hits = (records.where(F.col("en_description").isNotNull() & (F.col("en_description") != ""))
            .select(F.explode(F.filter(tags, lambda t: t.isNotNull())).alias("cwe_id"))
            .groupBy("cwe_id").agg(F.count(F.lit(1)).alias("matches")))
    cat = spark.createDataFrame([(c,) for c, _ in TAG_CATALOGUE], "cwe_id string")
    m = F.coalesce(F.col("matches"), F.lit(0)).cast("long")
    return (cat.join(hits, "cwe_id", "left")
            .select("cwe_id", m.alias("matches"),
                    F.least(F.greatest(F.floor(m / 10), F.lit(50)), F.lit(200)).cast("int").alias("quota")))


# Topic keywords (substrings of the lower-case English description) and per-topic caps.
TOPICS = [
    ("sql", ["sql", "injection"], 50),
    ("exec", ["exec", "command", "eval"], 50),
    ("hardcoded", ["password", "credential", "secret"], None),
    ("crypto", ["md5", "sha1", "weak"], 30),
    ("file", ["path", "directory", "traversal"], 30),
]


def topic_buckets(records: DataFrame) -> DataFrame:
    """CVE records with a CWE and English text, in overlapping keyword topics, capped per topic."""
    text = F.lower(F.col("en_description"))
    topics = F.array(*[F.when(F.exists(F.array(*[F.lit(k) for k in kws]), lambda k: F.instr(text, k) > 0),
                              F.lit(name)) for name, kws, _ in TOPICS])
    x = (records.where((F.size("cwes") > 0) & F.col("en_description").isNotNull())
         .select("cve_id", F.get(F.col("cwes"), 0).alias("cwe_id"), F.substring(text, 1, 200).alias("excerpt"),
                 F.explode(F.filter(topics, lambda t: t.isNotNull())).alias("topic")))
    capped = {name: cap for name, _, cap in TOPICS if cap is not None}
    caps = F.create_map(*[F.lit(v) for kv in capped.items() for v in kv])
    w = Window.partitionBy("topic").orderBy("cve_id")
    # A literal rank bound lets Spark keep only the first rows per topic in each task.
    ranked = (x.where(F.col("topic").isin(list(capped))).withColumn("r", F.row_number().over(w))
              .where(F.col("r") <= max(capped.values())).where(F.col("r") <= caps[F.col("topic")]))
    free = x.where(~F.col("topic").isin(list(capped)))
    cols = ["topic", "cve_id", "cwe_id", "excerpt"]
    return ranked.select(*cols).unionByName(free.select(*cols))


# Target weaknesses of the CVE catalogue counts.
TARGET_CWES = ["CWE-89", "CWE-78", "CWE-79", "CWE-22", "CWE-798", "CWE-327", "CWE-502", "CWE-352",
               "CWE-611", "CWE-94"]


def cwe_catalog_counts(records: DataFrame) -> DataFrame:
    """Per target CWE (zero-filled): records whose first CWE it is, and counts by v3 severity.

    ``records`` need ``cwes``, ``en_description`` and the raw ``metrics``
    array; severity is the first v3.1 or v3.0 baseSeverity, else MEDIUM.
    """
    first_cwe = F.get(F.filter("cwes", lambda c: c.startswith("CWE-")), 0)
    v3 = F.get(F.filter("metrics", lambda m: m["cvssV3_1"].isNotNull() | m["cvssV3_0"].isNotNull()), 0)
    sev = (F.when(v3.isNull(), F.lit("MEDIUM"))
           .when(v3["cvssV3_1"].isNotNull(), F.coalesce(v3["cvssV3_1"]["baseSeverity"], F.lit("MEDIUM")))
           .otherwise(F.coalesce(v3["cvssV3_0"]["baseSeverity"], F.lit("MEDIUM"))))
    x = (records.where(F.col("en_description").isNotNull() & (F.col("en_description") != ""))
         .select(first_cwe.alias("cwe_id"), sev.alias("sev")).where(F.col("cwe_id").isNotNull()))
    counts = x.groupBy("cwe_id").agg(
        F.count(F.lit(1)).alias("advisories"),
        *[F.count_if(F.col("sev") == s).alias(s.lower()) for s in ("CRITICAL", "HIGH", "MEDIUM", "LOW")])
    cat = records.sparkSession.createDataFrame([(c,) for c in TARGET_CWES], "cwe_id string")
    cols = ["advisories", "critical", "high", "medium", "low"]
    return cat.join(counts, "cwe_id", "left").select(
        "cwe_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])
