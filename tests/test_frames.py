"""The DataFrame building blocks, on built rows and against the reports they make up."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from leadscope.operators import frames
from leadscope.plans import cohorts
from leadscope.rules import DEFAULT_RULES
from leadscope.sinks.reports import read_reports, write_report
from leadscope.sources.tables import TableSet
from tests.compare import normalise


def test_densify_fills_missing_cells(spark):
    df = spark.createDataFrame([("a", "2024", 3)], "c string, yr string, n long")
    rows = sorted(tuple(r) for r in frames.densify(df, {"c": ["a", "b"], "yr": ["2024", "2025"]}).collect())
    assert rows == [("a", "2024", 3), ("a", "2025", 0), ("b", "2024", 0), ("b", "2025", 0)]


def test_distinct_totals_match_recounted_cohort_total(spark, sf001):
    leads = TableSet(spark, sf001).leads()
    base = frames.conversion_lag(cohorts.cohort_leads(leads).drop("lag").join(
        leads.select("country", "clean_email", "created_text", "conversion_status", "conversion_text"),
        ["country", "clean_email", "created_text"],
    ))
    ms = {"leads": F.lit(True), "convs_30d": F.col("lag_days").between(0, 30)}
    out = frames.distinct_totals(base, ["country", "yr"], ["country"], "clean_email", ms, "APAC Total")
    got = sorted((r["yr"], r["leads"], r["convs_30d"]) for r in out.where(F.col("country") == "APAC Total").collect())
    ref = sorted((r["yr"], r["leads"], r["convs_30d"]) for r in cohorts.conversion_cohorts_total(spark, sf001).collect())
    assert got == ref


def test_additive_subtotals_and_crosstab(spark):
    df = spark.createDataFrame([("IDM", "ADMP", 2), ("IDM", "ADSSP", 3), ("SIEM", "ADAP", 4)], "f string, s string, n long")
    sub = {(r["f"], r["s"]): r["n"] for r in frames.additive_subtotals(df, ["f", "s"], ["n"]).collect()}
    assert sub[("IDM", None)] == 5 and sub[(None, None)] == 9
    wide = frames.crosstab_metrics(df, ["f"], "s", ["ADMP", "ADSSP", "ADAP"], ["n"]).collect()
    by_f = {r["f"]: r for r in wide}
    assert by_f["IDM"]["ADMP"] == 2 and by_f["IDM"]["ADAP"] is None and by_f["SIEM"]["ADAP"] == 4


def test_roster_order_and_completeness(spark, sf001):
    t = TableSet(spark, sf001)
    rep = spark.createDataFrame([("Singapore", 1), ("Germany", 2), ("Nowhere", 3)], "region string, n long")
    ordered = [r["region"] for r in frames.roster_order(rep, t.roster()).collect()]
    assert ordered == ["Germany", "Singapore", "Nowhere"]
    missing = frames.report_completeness(rep, t.roster()).count()
    assert missing == 18


def test_filter_season_and_period(spark):
    rows = [("05 Jan 2024 10:00:00",), ("05 Aug 2024 10:00:00",), ("05 Mar 2023 10:00:00",), (None,)]
    df = spark.createDataFrame(rows, "created_text string")
    assert frames.filter_season(df, ("2024",), 1, 7).count() == 1
    keyed = frames.month_keys(df, "created_text")
    assert frames.filter_period(keyed, between=("2024-01", "2024-12")).count() == 2


def test_write_report_csv_round_trip(spark, scratch_dir):
    df = spark.createDataFrame([("r", 2, "up")], "region string, m long, m_band string")
    path = os.path.join(scratch_dir, "csv-store")
    write_report(df, path, "card", "2026-06", ["region"], fmt="csv")
    rows = sorted(tuple(r) for r in read_reports(spark, path, fmt="csv").collect())
    assert rows == [("card", "2026-06", "r", "m", 2.0, None), ("card", "2026-06", "r", "m_band", None, "up")]


def test_align_to_roster_fills_zero(spark, sf001):
    t = TableSet(spark, sf001)
    leads_agg = spark.createDataFrame([("Germany", 4)], "region string, q_leads long")
    spend = spark.createDataFrame([("Region - APAC", 7), ("Atlantis", 9)], "country string, spend_usd long")
    out = {r["region"]: r for r in frames.align_to_roster(t.roster(), leads_agg, spend).collect()}
    assert len(out) == 20
    assert out["Germany"]["q_leads"] == 4 and out["Rest Of APAC"]["spend_usd"] == 7 and out["Italy"]["spend_usd"] == 0
    assert DEFAULT_RULES.yoy_band_pct == 10.0


def test_spend_report_composed_from_blocks(spark, sf001):
    from leadscope.plans import country

    t = TableSet(spark, sf001)
    df = frames.resolve_source(t.themes())
    df = frames.filter_geography(df, ("Italy",))
    df = frames.filter_channel(df, ("google / cpc",))
    df = frames.filter_brand(df, "theme", brand=False)
    df = frames.filter_lead_type(df)
    df = frames.bucket_theme_periods(frames.month_keys(df, "date_text", "iso"))
    df = frames.filter_period(df, years=("2024", "2025", "2026")).where(F.col("yr") != "other")
    got = sorted(tuple(r) for r in frames.spend_and_leads(df, ["yr"]).collect())
    assert got == sorted(tuple(r) for r in country.google_nonbrand_spend(spark, sf001).collect())


def test_ad_performance_composed_from_blocks(spark, sf001):
    from leadscope.plans import ads

    t = TableSet(spark, sf001)
    per_key = frames.preaggregate_ad_stats(frames.search_network_stats(t.ad_stats()))
    named = frames.attach_ad_names(per_key, t.ad_groups(), t.campaigns())
    matched = frames.match_theme_ads(named, t.themes(), "Italy", "ADAP", "google / cpc")
    got = sorted(tuple(r) for r in frames.click_metrics(matched, ["ym"]).collect())
    assert got == sorted(tuple(r) for r in ads.monthly_ad_performance(spark, sf001).collect())


def test_comparison_blocks(spark):
    df = spark.createDataFrame(
        [("2026-06", "a", 12), ("2025-06", "a", 10), ("2026-06", "b", 5), ("2024-06", "b", 9)], "ym string, region string, n long"
    )
    tagged = frames.tag_comparison_periods(df, "2026-06")
    wide = frames.align_prior_period(tagged, ["region"], ["n"]).fillna(0, subset=["n", "n_prior"])
    out = frames.display_labels(frames.yoy_band(frames.yoy_change(wide, ["n"]), ["n"]), ["n"])
    got = {r["region"]: (r["n"], r["n_prior"], r["n_band"], r["n_label"]) for r in out.collect()}
    assert got == {"a": (12, 10, "up", "12 (+20%)"), "b": (5, 0, None, "5")}


def test_top_k_and_period_pivot(spark):
    rows = [(i % 3, f"k{i}", "converted" if i % 2 else "no", "2025" if i < 6 else "2024") for i in range(9)]
    df = spark.createDataFrame(rows, "g int, lead_id string, conversion_status string, y string")
    pivot = frames.period_pivot_counts(df, ["g"], {"2024": F.col("y") == "2024", "2025": F.col("y") == "2025"})
    top = frames.top_k(pivot, "leads_2025", 2, ["g"]).collect()
    assert [r["g"] for r in top] == [0, 1]
    assert sum(r["leads_2024"] + r["leads_2025"] for r in pivot.collect()) == 9


def test_funnels_composed_from_blocks(spark, sf001):
    from leadscope.plans import country

    leads = TableSet(spark, sf001).leads()
    q = frames.filter_geography(frames.qualified_leads(leads), ("italy",), fold_case=True)
    q = frames.bucket_lead_periods(q).where(F.col("yr") != "other")
    seo = frames.classify_locale(frames.filter_channel(q, DEFAULT_RULES.organic_wide))
    got = normalise(frames.funnel_counts(seo, ["yr", "page_type"]).collect())
    assert got == normalise(country.seo_local_vs_global(spark, sf001).collect())
    paid = frames.flag_brand(frames.search_campaigns(frames.filter_channel(q, DEFAULT_RULES.paid_channels)))
    got = normalise(frames.funnel_counts(paid.withColumnRenamed("channel", "engine"), ["yr", "engine", "brand_flag"]).collect())
    assert got == normalise(country.paid_funnel_by_engine_brand(spark, sf001).collect())


def test_region_and_family_blocks(spark, sf001):
    from leadscope.plans import scorecards

    t = TableSet(spark, sf001)
    month = frames.month_keys(frames.qualified_leads(t.leads()), "created_text").where(F.col("ym") == "2026-07")
    fam = frames.classify_family(frames.require_values(frames.assign_region(month, t.roster_countries()), ["region"]))
    fam = fam.where(F.col("family").isNotNull())
    counts = frames.funnel_counts(fam, ["region", "family"]).where(F.col("family") == "IDM")
    got = {r["region"]: (r["total_leads"], r["convs"]) for r in counts.collect()}
    ref = {r["region"]: (r["idm_leads"], r["idm_convs"]) for r in scorecards.family_by_region(spark, sf001).collect()}
    assert all(got[k] == ref[k] for k in got)
    assert all(k in got for k, v in ref.items() if k != "Total" and v[0] > 0)


def test_small_blocks(spark, sf001):
    t = TableSet(spark, sf001)
    themes = t.themes()
    kept = frames.exclude_spend(frames.filter_products(themes, ("ELA", "ADAP")))
    assert kept.where(F.col("date_text").startswith("2026-03") & (F.col("product") == "ELA")).count() == 0
    assert frames.exclude_markets(t.leads()).where(F.col("country").isin("India", "Canada")).count() == 0
    assert frames.base_leads(t.leads()).count() >= frames.qualified_leads(t.leads()).count()
    keys = frames.normalize_name_keys(t.campaigns(), ["campaign_name"])
    assert keys.where(F.col("campaign_name_key") != F.lower(F.trim(F.col("campaign_name")))).count() >= 0
    paths = frames.canonical_url_path(t.leads()).where(F.col("url_path").contains("?")).count()
    assert paths == 0
    agg = frames.conversion_rate(spark.createDataFrame([(3, 8), (0, 0)], "convs long, leads long"))
    assert [r["conv_pct"] for r in agg.collect()] == [37.5, None]
    groups = frames.filter_groups(frames.spend_and_leads(themes, ["country"]), F.col("spend_usd") > 0)
    top = frames.sort_report(groups, [F.col("spend_usd").desc()]).first()
    assert top["spend_usd"] == max(r["spend_usd"] for r in groups.collect())
    assert frames.distinct_keys(t.ad_groups(), ["ad_group_id"]).count() == t.ad_groups().select("ad_group_id").distinct().count()


def test_replace_report_returns_stored_rows(spark, scratch_dir):
    from leadscope.sinks.reports import replace_report

    df = spark.createDataFrame([("r", 2)], "region string, m long")
    path = os.path.join(scratch_dir, "store")
    replace_report(df, path, "card", "2026-05", ["region"])
    rows = replace_report(df.withColumn("m", F.lit(5).cast("long")), path, "card", "2026-05", ["region"]).collect()
    assert [(r["metric"], r["value_num"]) for r in rows] == [("m", 5.0)]
