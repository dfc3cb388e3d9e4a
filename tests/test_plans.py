"""Physical plans: no Python in the hot path, no Expand for distinct counts, pushdown and pruning reach the scan."""

from __future__ import annotations

import re

import pytest

from leadscope.plans import ads, audits, cohorts, columns, country, journeys, scorecards


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_text(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


MODULES = (country, ads, cohorts, scorecards, audits, columns, journeys)
NAMES = [(m, n) for m in MODULES for n in getattr(m, "REFERENCE_SQL", {})]


@pytest.mark.parametrize("module,name", NAMES, ids=[n for _, n in NAMES])
def test_no_python_udf(spark, sf001, module, name):
    text = optimized_text(getattr(module, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert node not in text


@pytest.mark.parametrize(
    "fn", [country.paid_funnel_by_engine_brand, cohorts.conversion_cohorts, scorecards.region_scorecard_month]
)
def test_distinct_counts_plan_without_expand(spark, sf001, fn):
    assert "Expand" not in optimized_text(fn(spark, sf001))


def test_spend_filters_reach_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    text = optimized_text(country.google_nonbrand_spend(spark, sf001))
    assert "EqualTo(CampaignCountry,Italy)" in text
    assert "EqualTo(Lead_Type,All Leads)" in text


def test_lead_scan_reads_only_needed_columns(spark, sf001):
    text = optimized_text(country.channel_profile(spark, sf001))
    assert "FIRST_SRC_URL_CLEANED" not in text
    assert "ReadSchema: struct<ID:bigint,Email:string" in text


def test_dedup_limits_rows_before_the_shuffle(spark, sf001):
    text = optimized_text(country.channel_profile(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text


def shuffles(df) -> int:
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.count("Exchange hashpartitioning") + text.count("Exchange SinglePartition")


@pytest.mark.parametrize(
    "fn,most",
    [
        (country.google_nonbrand_spend, 2),
        (country.paid_funnel_by_engine_brand, 3),
        (country.top_landing_pages, 2),
        (cohorts.conversion_cohorts, 3),
        (ads.ad_stats_monthly, 2),
    ],
)
def test_shuffle_budget(spark, sf001, fn, most):
    assert shuffles(fn(spark, sf001)) <= most


def test_lead_reports_stay_in_whole_stage_codegen(spark, sf001):
    df = country.paid_funnel_by_engine_brand(spark, sf001)
    df.collect()
    text = plan_text(df).split("== Initial Plan ==")[0]
    # Fused stages print as "*(n) Operator"; the filters, projections and aggregates all sit inside them.
    assert "*(" in text
    for op in ("Filter (", "HashAggregate("):
        lines = [ln for ln in text.splitlines() if re.search(r"(^|\+- |: )(\*\(\d+\) )?" + re.escape(op), ln.strip())]
        assert lines and all("*(" in ln for ln in lines), op


def test_components_of_a_family_match_its_scorecard(spark, sf001):
    card = {r["region"]: r for r in scorecards.family_scorecard(spark, sf001).where("family = 'SIEM'").collect()}
    for report, column, measure in (
        (scorecards.region_qualified_funnel, "leads", "q_leads"),
        (scorecards.region_all_funnel, "convs", "all_convs"),
        (scorecards.region_paid_conversions, "sem_convs", "sem_convs"),
    ):
        found = {r["region"]: r[column] for r in report(spark, sf001, family="SIEM").collect()}
        assert found and {k: found.get(k, 0) for k in card} == {k: r[measure] for k, r in card.items()}
    keys = {r["themes_key"]: r["region"] for r in scorecards.tables_of(spark, sf001).roster().collect()}
    for report, measure in ((scorecards.region_paid_spend, "spend_usd"), (scorecards.region_paid_leads, "sem_leads")):
        found = {keys[r["country"]]: r[measure] for r in report(spark, sf001, family="SIEM").collect() if r["country"] in keys}
        assert found and {k: found.get(k) or 0 for k in card} == {k: r[measure] for k, r in card.items()}
