"""Repeated ingests into one keyed table, against plain Python over the fetched rows."""

import duckdb
import pytest

from cwelake.plans import advisory_ingest as ingest


@pytest.mark.parametrize("job", [ingest.ingest_cve_records, ingest.ingest_nvd_pages, ingest.ingest_ghsa_advisories])
def test_a_second_ingest_changes_nothing(spark, sf_small, out_dir, job):
    first = job(spark, sf_small, out_dir).toJSON().collect()
    second = job(spark, sf_small, out_dir).toJSON().collect()
    assert first and sorted(first) == sorted(second)


def test_latest_delivery_wins_in_any_order(spark, sf_mid, out_dir):
    rows = ingest.adv.normalize_ghsa(ingest.read_table(spark, sf_mid, "ghsa_advisories"))
    late = rows.selectExpr("max(fetched_at)").first()[0].replace(month=1, day=1)
    ingest.upsert(rows.where(rows.fetched_at >= late), out_dir, "ghsa_records")
    merged = ingest.upsert(rows.where(rows.fetched_at < late), out_dir, "ghsa_records")
    latest = {}
    fetched = duckdb.sql(f"select ghsa_id, fetched_at, updated_at, summary from '{sf_mid}/ghsa_advisories.parquet'").fetchall()
    for key, *order, summary in fetched:
        latest[key] = max(latest.get(key, (order, summary)), (order, summary), key=lambda x: x[0])
    assert {r.ghsa_id: r.summary for r in merged.collect()} == {key: summary for key, (_, summary) in latest.items()}


def test_profiles_read_only_the_columns_they_need(spark, sf_small):
    scores = ingest.unified(spark, sf_small).select("cvss_score")
    plan = scores._jdf.queryExecution().optimizedPlan().toString()
    aggregates = [line for line in plan.splitlines() if "Aggregate" in line]
    assert aggregates and not any("max_by(description" in line or "max_by(products" in line for line in aggregates)
