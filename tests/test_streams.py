"""Streaming jobs equal their batch versions, also after a restart on the same checkpoint."""

import os
import shutil

from pyspark.sql import functions as F

from cwelake.plans import advisory_ingest, streams
from cwelake.sources import advisories
from cwelake.sources.tables import read_table
from cwelake.streaming import keyed_streams as ks


def test_ghsa_stream_equals_ingest(spark, sf_mid, out_dir):
    got = sorted(tuple(r) for r in streams.ghsa_feed_stream(spark, sf_mid, output_dir=out_dir + "/g").collect())
    cols = ["ghsa_id"] + ks.GHSA_STREAM_COLUMNS
    exp = sorted(tuple(r) for r in advisory_ingest.ghsa_table(spark, sf_mid).select(*cols).collect())
    assert got == exp


def test_nvd_stream_equals_ingest(spark, sf_mid, out_dir):
    got = sorted(tuple(r) for r in streams.nvd_page_stream(spark, sf_mid, output_dir=out_dir + "/n").collect())
    cols = ["cve_id"] + ks.NVD_STREAM_COLUMNS
    exp = sorted(tuple(r) for r in advisory_ingest.nvd_table(spark, sf_mid).select(*cols).collect())
    assert got == exp


def test_restarted_streams_take_up_new_files(spark, sf_mid, out_dir):
    for run, name, table, key in ((ks.ghsa_feed_stream, "ghsa_advisories", advisory_ingest.ghsa_table, "ghsa_id"),
                                  (ks.nvd_page_stream, "nvd_pages", advisory_ingest.nvd_table, "cve_id")):
        feed, state = os.path.join(out_dir, name), os.path.join(out_dir, name + "-state")
        rows = read_table(spark, sf_mid, name)
        early = F.xxhash64("fetched_at") % 2 == 0
        rows.where(~early).write.parquet(feed)
        first = run(spark, feed, state).count()
        rows.where(early).write.mode("append").parquet(feed)
        latest = run(spark, feed, state)
        expected = table(spark, sf_mid).select(*latest.columns)
        assert first < latest.count() == expected.count() and latest.exceptAll(expected).isEmpty()
        assert latest.select(key).distinct().count() == latest.count()
    _, rejects = advisories.parse_nvd_pages(read_table(spark, sf_mid, "nvd_pages"))
    assert spark.read.parquet(os.path.join(out_dir, "nvd_pages-state", "rejects")).count() == rejects.count()
