"""Structured Streaming versions of the keyed jobs.

Each stream reads its input folder with the file source and publishes its
table as snapshots: a new one per micro-batch, so readers always find a whole
table and a crash loses none.  Offsets live in the checkpoint folder; after a
stop, a restart skips no file, and a repeated micro-batch changes nothing.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cwelake.operators import findings as fo
from cwelake.sources import advisories as adv
from cwelake.sources.keyed_tables import current, publish, upsert


def _run(stream: DataFrame, out: str, name: str, write: Callable[[DataFrame], object], mode: str = "append") -> DataFrame:
    """Give every waiting micro-batch to ``write``, then return table ``name``."""
    (stream.writeStream.outputMode(mode).foreachBatch(lambda batch, _: write(batch))
     .option("checkpointLocation", f"{out}/_checkpoint_{name}").trigger(availableNow=True).start().awaitTermination())
    return current(stream.sparkSession, out, name)


def _source(spark: SparkSession, path: str, schema, max_files: int | None) -> DataFrame:
    """Stream the Parquet files at ``path``: a folder of files, or one file (its folder, filtered by name)."""
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    folder, name = os.path.split(path.rstrip("/"))
    if name.endswith(".parquet") and not os.path.isdir(path):
        return r.option("pathGlobFilter", name).parquet(folder)
    return r.parquet(path)


def findings_gate_stream(spark: SparkSession, findings_path: str, out: str, max_files: int | None = None) -> DataFrame:
    """Per-repository CRITICAL counts and verdict, maintained from findings files as they land."""
    schema = spark.read.parquet(findings_path).schema
    stream = fo.normalize_findings(_source(spark, findings_path, schema, max_files))
    counts = stream.groupBy("repo").agg(F.count_if(F.col("severity") == "CRITICAL").alias("critical"))
    table = _run(counts, out, "gate", lambda batch: publish(batch, out, "gate"), "complete")
    return table.select("repo", "critical", F.when(F.col("critical") > 0, "fail").otherwise("pass").alias("verdict"))


GHSA_STREAM_COLUMNS = ["cve_id", "severity", "cvss_score", "cwes", "updated_at", "source"]


def ghsa_feed_stream(spark: SparkSession, feed_path: str, out: str, max_files: int | None = None) -> DataFrame:
    """Keyed GitHub advisory table kept current from the fetched-advisory feed.

    The latest fetch per advisory wins (ties to the greater updated_at
    text) whatever the arrival order, so a late, older row changes nothing.
    """
    schema = spark.read.parquet(feed_path).schema
    rows = adv.normalize_ghsa(_source(spark, feed_path, schema, max_files))
    table = _run(rows, out, "ghsa_records", lambda batch: upsert(batch, out, "ghsa_records"))
    return table.select("ghsa_id", *GHSA_STREAM_COLUMNS)


NVD_STREAM_COLUMNS = ["cvss_score", "severity", "cwes", "status", "last_modified"]


def nvd_page_stream(spark: SparkSession, pages_path: str, out: str, max_files: int | None = None) -> DataFrame:
    """Keyed NVD table from saved pages as they land; each unparsable page is listed once in a rejects table."""
    schema = spark.read.parquet(pages_path).schema
    items, rejects = adv.parse_nvd_pages(_source(spark, pages_path, schema, max_files))
    listed = (rejects.writeStream.format("parquet").option("path", f"{out}/rejects")
              .option("checkpointLocation", f"{out}/_checkpoint_rejects").trigger(availableNow=True).start())
    table = _run(items, out, "nvd_records", lambda batch: upsert(batch, out, "nvd_records"))
    listed.awaitTermination()
    return table.select("cve_id", *NVD_STREAM_COLUMNS)
