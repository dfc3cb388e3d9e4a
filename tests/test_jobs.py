"""Stored-report and ingest jobs: what they store equals the reports they are built from."""

from __future__ import annotations

import os
import re

from pyspark.sql import functions as F

from leadscope.plans import cohorts, jobs, scorecards
from leadscope.sinks.reports import read_reports
from leadscope.sources.tables import read_source, tables_of
from tests.compare import normalise


def as_dict(rows):
    return {(r["report"], r["period"], r["row_key"], r["metric"]): (r["value_num"], r["value_text"]) for r in rows}


def test_regional_scorecard_job_stores_both_cards(spark, sf001, scratch_dir):
    store = os.path.join(scratch_dir, "reports")
    out = as_dict(jobs.regional_scorecard_job(spark, sf001, "2026-06", store).collect())
    assert len(out) == 2 * 20 * 28
    card = {r["region"]: r for r in scorecards.region_scorecard_month(spark, sf001, "2026-06").collect()}
    for region, r in card.items():
        assert out[("scorecard_month", "2026-06", region, "q_leads")] == (float(r["q_leads"]), None)
        assert out[("scorecard_month", "2026-06", region, "spend_usd_band")] == (None, r["spend_usd_band"])
    ytd = {r["region"]: r for r in scorecards.region_scorecard_ytd(spark, sf001, "2026-06").collect()}
    for region, r in ytd.items():
        assert out[("scorecard_ytd", "2026-06", region, "all_convs_prior")] == (float(r["all_convs_prior"]), None)


def test_jobs_share_one_store_and_rerun_cleanly(spark, sf001, scratch_dir):
    store = os.path.join(scratch_dir, "reports")
    jobs.cohort_report_job(spark, sf001, store)
    jobs.family_scorecard_job(spark, sf001, "2026-06", store)
    jobs.family_scorecard_job(spark, sf001, "2026-06", store)
    stored = read_reports(spark, store)
    counts = {r["report"]: r["count"] for r in stored.groupBy("report").count().collect()}
    assert counts == {"conversion_cohorts": 21 * 7, "family_scorecard": 40 * 28}
    grid = {(r["country"], r["yr"]): r for r in cohorts.conversion_cohort_matrix(spark, sf001).collect()}
    cells = as_dict(stored.where(F.col("report") == "conversion_cohorts").collect())
    for (c, y), r in grid.items():
        assert cells[("conversion_cohorts", "2024-2026", f"{c}|{y}", "leads")] == (float(r["leads"]), None)
        assert cells[("conversion_cohorts", "2024-2026", f"{c}|{y}", "rate_90d")] == (r["rate_90d"], None)


def test_write_report_long_reads_back_the_report(spark, sf001, scratch_dir):
    store = os.path.join(scratch_dir, "reports")
    out = as_dict(jobs.write_report_long(spark, sf001, "2026-07", store).collect())
    rep = scorecards.family_by_region(spark, sf001, "2026-07").collect()
    assert len(out) == 4 * len(rep)
    for r in rep:
        assert out[("family_by_region", "2026-07", r["region"], "siem_convs")] == (float(r["siem_convs"]), None)


def test_country_deep_dive_stores_every_report(spark, sf001, scratch_dir):
    store = os.path.join(scratch_dir, "reports")
    stored = jobs.country_deep_dive_pass1(spark, sf001, "Italy", store)
    reports = {r["report"] for r in stored.select("report").distinct().collect()}
    # A report with no rows for the country stores nothing; every stored one is a pass-1 report.
    assert reports <= set(jobs.PASS1_SPEND + jobs.PASS1_FUNNEL)
    assert len(reports) >= 15
    assert {r["period"] for r in stored.select("period").distinct().collect()} == {"Italy"}


def test_ingest_themes_keeps_distinct_valid_rows(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "themes")
    table = jobs.ingest_themes_table(spark, sf001, out)
    quarantine = spark.read.parquet(jobs.ingest_paths(out)[1])
    first = normalise(table.collect())
    assert len(first) + quarantine.count() == read_source(spark, sf001, "themes").distinct().count()
    assert table.where(F.col("ym") != F.substring("date_text", 1, 7)).count() == 0
    again = jobs.ingest_themes_table(spark, sf001, out)
    assert normalise(again.collect()) == first


def test_ingest_ad_tables_keeps_every_distinct_row(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "ads")
    table = jobs.ingest_ad_tables_to(spark, sf001, out)
    assert table.count() == read_source(spark, sf001, "ad_stats").distinct().count()
    orphans = spark.read.parquet(f"{out}/orphan_ad_groups")
    assert table.where(F.col("ad_group_name").isNull()).select("ad_group_id").distinct().count() >= orphans.count()


def test_reports_over_a_materialised_current_state_agree(spark, sf001, scratch_dir):
    from leadscope.plans import country

    tables = jobs.build_current_leads(spark, sf001, os.path.join(scratch_dir, "current"))
    a = normalise(country.paid_funnel_by_engine_brand(spark, tables).collect())
    b = normalise(country.paid_funnel_by_engine_brand(spark, sf001).collect())
    assert a == b
    plan = country.channel_profile(spark, tables)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" not in plan


def test_month_partitioned_current_state_prunes_and_agrees(spark, sf001, scratch_dir):
    tables = jobs.build_current_leads(spark, sf001, os.path.join(scratch_dir, "current-by-month"))
    a = normalise(scorecards.region_scorecard_ytd(spark, tables, "2026-06").collect())
    b = normalise(scorecards.region_scorecard_ytd(spark, sf001, "2026-06").collect())
    assert a == b
    assert normalise(scorecards.family_mix(spark, tables).collect()) == normalise(scorecards.family_mix(spark, sf001).collect())
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = scorecards.region_scorecard_month(spark, tables, "2026-06")._jdf.queryExecution().sparkPlan().toString()
    assert re.search(r"PartitionFilters: \[created_ym#\d+ IN \(2025-06,2026-06\)\]", plan)


def test_reports_over_merged_snapshots_agree(spark, sf001, scratch_dir):
    from leadscope.plans import country
    from leadscope.sinks.snapshots import read_lead_snapshots, upsert_lead_snapshots
    from leadscope.sources.schemas import to_canonical
    from leadscope.sources.tables import TableSet

    exports = read_source(spark, sf001, "leads")
    target = os.path.join(scratch_dir, "snapshots")
    for part in exports.randomSplit([0.5, 0.5], seed=7):
        upsert_lead_snapshots(part, target)
    merged = to_canonical(read_lead_snapshots(spark, target), "leads")
    tables = TableSet(spark, sf001).with_frame("leads", merged)
    a = normalise(country.channel_mix_first_touch(spark, tables).collect())
    assert a == normalise(country.channel_mix_first_touch(spark, sf001).collect())


def test_country_report_without_rows_loses_its_old_ones(spark, sf001, scratch_dir):
    store = os.path.join(scratch_dir, "reports")
    before = {r["report"] for r in jobs.country_deep_dive_pass1(spark, sf001, "Italy", store).select("report").distinct().collect()}
    assert {"google_nonbrand_spend", "channel_profile"} <= before
    tables = tables_of(spark, sf001)
    jobs.country_deep_dive_pass1(spark, tables.with_frame("themes", tables.themes().where("false")), "Italy", store)
    after = {r["report"] for r in read_reports(spark, store).select("report").distinct().collect()}
    assert after == before - set(jobs.PASS1_SPEND)
