"""Tables that change by whole snapshots: each write makes a new one and logs it, none is modified."""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cwelake.session import run_dir
from cwelake.sources import advisories as adv

#: Keyed tables: their key, their columns, and what orders the deliveries of a key.
KEYED = {
    "cve_records": ("cve_id", adv.CVE_COLUMNS, ["modified_at", "path"]),
    "nvd_records": ("cve_id", adv.NVD_COLUMNS, ["last_modified", "fetched_at", "page_file", "position"]),
    "ghsa_records": ("ghsa_id", adv.GHSA_COLUMNS, ["fetched_at", "updated_at_text"]),
}


def current(spark: SparkSession, out: str, name: str) -> DataFrame | None:
    """The last complete snapshot of table ``name`` under ``out``, None before the first."""
    try:
        log = spark.read.schema("version long, path string").json(f"{out}/{name}-log")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    path = log.agg(F.max_by("path", "version")).first()[0]
    return spark.read.parquet(path) if path else None


def publish(table: DataFrame, out: str, name: str) -> DataFrame:
    """Write ``table`` as the next snapshot of ``name``; readers see it once it is complete."""
    spark, path = table.sparkSession, run_dir(table.sparkSession, name, base=out)
    table.write.parquet(path)
    version = F.lit(time.time_ns()).alias("version")
    spark.range(1).select(version, F.lit(path).alias("path")).write.mode("append").json(f"{out}/{name}-log")
    return spark.read.parquet(path)


def upsert(rows: DataFrame, out: str, name: str) -> DataFrame:
    """Merge ``rows`` into the keyed table ``name`` under ``out``; the latest delivery of each key wins.

    A merge that fails leaves the table as it was, and one that is repeated changes nothing.
    """
    key, columns, order = KEYED[name]
    stored = list(dict.fromkeys([*columns, *order]))
    last, batch = current(rows.sparkSession, out, name), rows.where(F.col(key).isNotNull()).select(*stored)
    if last is not None:
        batch = batch.unionByName(last)
    merged = adv.latest_by(batch, [key], F.struct(*order), [c for c in stored if c != key])
    return publish(merged, out, name).select(*columns)
