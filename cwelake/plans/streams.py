"""Streaming jobs over the input folder; each returns the keyed table it maintains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cwelake.session import run_dir
from cwelake.streaming import keyed_streams as ks


def findings_gate_stream(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per-repository gate verdicts maintained from findings arriving as a stream."""
    out = output_dir or run_dir(spark, "findings_gate_stream")
    return ks.findings_gate_stream(spark, f"{tables_dir.rstrip('/')}/scan_findings.parquet", out)


def ghsa_feed_stream(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """GitHub advisory table kept current from the advisory feed read as a stream."""
    out = output_dir or run_dir(spark, "ghsa_feed_stream")
    return ks.ghsa_feed_stream(spark, f"{tables_dir.rstrip('/')}/ghsa_advisories.parquet", out)


def nvd_page_stream(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """NVD table maintained from saved pages as they land, with rejected pages kept aside."""
    out = output_dir or run_dir(spark, "nvd_page_stream")
    return ks.nvd_page_stream(spark, f"{tables_dir.rstrip('/')}/nvd_pages.parquet", out)
