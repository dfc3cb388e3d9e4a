"""Laws the reports must satisfy on the sf0.01 tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from leadscope.plans import ads, cohorts, country, scorecards
from leadscope.sources.tables import TableSet
from leadscope.streaming.leads import region_month_funnel


def test_cohort_horizons_are_nested(spark, sf001):
    for r in cohorts.conversion_cohorts(spark, sf001).unionByName(cohorts.conversion_cohorts_total(spark, sf001)).collect():
        assert 0 <= r["convs_30d"] <= r["convs_60d"] <= r["convs_90d"] <= r["leads"]


def test_base_hygiene_counts_at_least_qualified(spark, sf001):
    q = {r["region"]: r for r in scorecards.region_qualified_funnel(spark, sf001).collect()}
    a = {r["region"]: r for r in scorecards.region_all_funnel(spark, sf001).collect()}
    for region, r in q.items():
        assert a[region]["leads"] >= r["leads"] and a[region]["convs"] >= r["convs"]


def test_family_mix_totals_add_up(spark):
    import os

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = scorecards.family_mix(spark, root).collect()
    groups = [r for r in rows if r["subgroup"] is not None]
    for fam in {r["family"] for r in groups}:
        sub = [r for r in rows if r["family"] == fam and r["subgroup"] is None][0]
        assert sub["leads"] == sum(r["leads"] for r in groups if r["family"] == fam)
    total = [r for r in rows if r["family"] is None][0]
    assert total["leads"] == sum(r["leads"] for r in groups)


def test_all_country_funnel_equals_country_report(spark, sf001):
    all_c = funnel_rows(country.funnel_summary_all_countries(spark, sf001).where(F.col("country") == "italy").drop("country"))
    one = funnel_rows(country.paid_funnel_by_engine_brand(spark, sf001))
    assert all_c == one


def funnel_rows(df):
    return sorted(tuple(r) for r in df.select("yr", "engine", "brand_flag", "total_leads", "convs").collect())


def test_all_country_spend_equals_country_reports(spark, sf001):
    summary = country.spend_summary_all_countries(spark, sf001).where(F.col("country") == "Italy")
    parts = []
    for name, channel, flag in (
        ("google_nonbrand_spend", "google / cpc", "Non-Brand"),
        ("google_brand_spend", "google / cpc", "Brand"),
        ("bing_nonbrand_spend", "bing / cpc", "Non-Brand"),
        ("bing_brand_spend", "bing / cpc", "Brand"),
    ):
        for r in getattr(country, name)(spark, sf001).collect():
            parts.append((channel, flag, r["yr"], r["leads"], r["spend_usd"]))
    got = sorted((r["channel"], r["brand_flag"], r["yr"], r["leads"], r["spend_usd"]) for r in summary.collect())
    assert got == sorted(parts)


def test_monthly_stats_sum_to_filtered_totals(spark, sf001):
    monthly = ads.ad_stats_monthly(spark, sf001).agg(F.sum("clicks"), F.sum("cost_micros")).first()
    stats = TableSet(spark, sf001).ad_stats()
    direct = ads.search_stats(stats).agg(F.sum("clicks"), F.sum("cost_micros")).first()
    assert tuple(monthly) == tuple(direct)


def test_scorecard_has_twenty_zero_rows_on_empty_input(spark, sf001):
    t = TableSet(spark, sf001)
    card = scorecards.scorecard(t.leads().limit(0), t.themes().limit(0), t.roster(), t.roster_countries(), "2026-06")
    rows = card.collect()
    assert len(rows) == 20
    assert all(r["q_leads"] == 0 and r["spend_usd_prior"] == 0 and r["q_leads_band"] is None for r in rows)


def test_lag_quantiles_within_rank_tolerance(spark, sf001):
    t = TableSet(spark, sf001)
    est = {r["country"]: r for r in cohorts.conversion_lag_quantiles(spark, sf001).collect()}
    lags = {}
    df = t.leads().where(
        (F.col("junk") == "false") & (F.col("portfolio") == "AD_GROUP") & (F.col("email_status") == "Non Junk Email")
        & F.col("user_type").isin("new", "adcs", "mecs", "inactive customer", "inactive lead")
    ).select("country", cohorts.conversion_lag(cohorts.DEFAULT_RULES).alias("lag")).where("lag >= 0")
    for r in df.collect():
        lags.setdefault(r["country"], []).append(r["lag"])
    for c, values in lags.items():
        values.sort()
        n = len(values)
        assert est[c]["n"] == n
        for q, col in ((0.5, "lag_p50"), (0.9, "lag_p90")):
            target = math.ceil(q * n)
            slack = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == est[c][col]]
            assert any(abs(rank - target) <= slack for rank in ranks), (c, col)


def test_approximate_counts_within_five_percent(spark, sf001):
    t = TableSet(spark, sf001)
    exact = {(r["region"], r["ym"]): r for r in region_month_funnel(t.leads(), t.roster_countries()).collect()}
    approx = {(r["region"], r["ym"]): r for r in scorecards.approx_region_month_leads(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for k, r in exact.items():
        for e, a in (("leads", "approx_leads"), ("convs", "approx_convs")):
            if r[e] == 0:
                assert approx[k][a] == 0
            else:
                assert abs(approx[k][a] - r[e]) <= 0.05 * r[e]


def test_recounted_total_at_most_additive_total(spark, sf001):
    from leadscope.operators import frames

    leads = TableSet(spark, sf001).leads()
    base = cohorts.cohort_leads(leads)
    ms = {"leads": F.lit(True)}
    out = frames.distinct_totals(base, ["country", "yr"], ["country"], "clean_email", ms, "All")
    rows = out.collect()
    for yr in {r["yr"] for r in rows}:
        total = [r["leads"] for r in rows if r["yr"] == yr and r["country"] == "All"][0]
        parts = sum(r["leads"] for r in rows if r["yr"] == yr and r["country"] != "All")
        assert total <= parts


def test_repeated_dimension_rows_change_no_ad_sums(spark, sf001):
    t = TableSet(spark, sf001)
    once = ads.ad_performance_by_month(t.ad_stats(), t.ad_groups(), t.campaigns(), t.themes()).collect()
    twice = ads.ad_performance_by_month(
        t.ad_stats(), t.ad_groups().unionByName(t.ad_groups()), t.campaigns().unionByName(t.campaigns()), t.themes()
    ).collect()
    assert sorted(map(tuple, once)) == sorted(map(tuple, twice))


def test_identity_counts_are_consistent(spark, sf001):
    from leadscope.plans import audits

    for r in audits.identity_key_comparison(spark, sf001).collect():
        assert r["by_email_folded"] <= r["by_email"] <= r["by_id"]
        for k in ("id", "email", "clean_email", "email_folded"):
            assert 0 <= r[f"conv_by_{k}"] <= r[f"by_{k}"]


def test_quality_profile_is_consistent(spark, sf001):
    from leadscope.plans import audits

    r = audits.lead_quality_profile(spark, sf001).first()
    t = TableSet(spark, sf001)
    assert r["rows"] == t.lead_exports().count()
    assert r["ids"] == t.leads().count()
    assert r["exact_repeats"] >= 0 and r["superseded"] >= 0
    assert r["qualified"] <= r["ids"] and r["no_email"] <= r["ids"] and r["bad_created"] <= r["ids"]


def test_laws_hold_on_odd_rows(spark, odd_dir):
    for r in cohorts.conversion_cohort_matrix(spark, odd_dir).collect():
        assert 0 <= r["convs_30d"] <= r["convs_60d"] <= r["convs_90d"] <= r["leads"]
    q = {r["region"]: r for r in scorecards.region_qualified_funnel(spark, odd_dir).collect()}
    a = {r["region"]: r for r in scorecards.region_all_funnel(spark, odd_dir).collect()}
    assert all(a[k]["leads"] >= v["leads"] and a[k]["convs"] >= v["convs"] for k, v in q.items())
    rows = scorecards.family_mix(spark, odd_dir).collect()
    groups = [r for r in rows if r["subgroup"] is not None]
    for fam in {r["family"] for r in groups}:
        sub = [r for r in rows if r["family"] == fam and r["subgroup"] is None][0]
        assert sub["convs"] == sum(r["convs"] for r in groups if r["family"] == fam)
    assert len(scorecards.region_scorecard_ytd(spark, odd_dir).collect()) == 20
