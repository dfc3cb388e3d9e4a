"""Column builders on small built rows, including malformed ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from leadscope.functions import dates
from leadscope.functions.classify import brand_flag, classify_family, classify_product, classify_subgroup, is_non_brand
from leadscope.functions.text import is_local_page, name_key, resolve_source, url_path
from leadscope.rules import DEFAULT_RULES, FIVE_RULES, SEVEN_RULES


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_crm_dates_parse_only_valid_two_digit_days(spark):
    vals = ["01 Jan 2026 12:00:00", "31 Feb 2025 10:00:00", "", None, "2026-01-28 09:30:00", "1 Jan 2026 10:00:00"]
    got = one_col(spark, vals, dates.parse_crm_date)
    assert got == [dt.date(2026, 1, 1), None, None, None, None, None]


def test_month_key_reads_text_without_validation(spark):
    vals = ["31 Feb 2025 10:00:00", "05 jan 2025 10:00:00", "", None, "2026-01-28 09:30:00", "12 Dec 2024"]
    assert one_col(spark, vals, dates.crm_month_key) == ["2025-02", None, None, None, None, "2024-12"]
    assert one_col(spark, vals, dates.crm_year) == ["2025", "2025", "", None, "-28 ", "2024"]


def test_lead_period_prefers_half_year_then_year_text(spark):
    vals = ["15 Mar 2026 10:00:00", "15 Aug 2026 10:00:00", "31 Feb 2025 10:00:00", "01 Jan 2024 00:00:00", None]
    got = one_col(spark, vals, lambda c: dates.lead_period(c, DEFAULT_RULES.periods))
    assert got == ["H12026", "other", "2025", "2024", "other"]


def test_theme_period(spark):
    vals = ["2026-06-30", "2026-07-01", "2025-12-31", "2023-12-31", None]
    got = one_col(spark, vals, lambda c: dates.theme_period(c, DEFAULT_RULES.periods))
    assert got == ["H12026", "other", "2025", "other", "other"]


def test_url_path_cuts_query_fragment_and_one_slash(spark):
    vals = ["/IT/Products/?x=1", "/", "/a//", "example.com/x", "/a#frag/", None, "/a?b#c"]
    assert one_col(spark, vals, url_path) == ["/it/products", "", "/a/", None, "/a", None, "/a"]


def test_local_page_needs_slash_or_end_after_prefix(spark):
    vals = ["/it", "/it/", "/IT/x", "/it?x=1", "/items", "/latam/a", None, "/uk\n"]
    got = one_col(spark, vals, lambda c: is_local_page(c, DEFAULT_RULES.locale_prefixes))
    assert got == [True, True, True, False, False, True, False, False]


def test_name_key_strips_spaces_and_tabs(spark):
    vals = ["\tBrand Campaign  ", "X", None, " \t "]
    assert one_col(spark, vals, name_key) == ["brand campaign", "x", None, ""]


def test_resolve_source_keeps_empty_string(spark):
    df = spark.createDataFrame([("", "google / cpc"), (None, "bing / cpc"), (None, None)], "p string, f string")
    got = [r[0] for r in df.select(resolve_source("p", "f")).collect()]
    assert got == ["", "bing / cpc", None]


def test_brand_flag_and_non_brand(spark):
    vals = ["Branding", "Branding ", "BRANDING", None, "ADAP Generic"]
    assert one_col(spark, vals, lambda c: brand_flag(c, DEFAULT_RULES)) == [
        "Brand", "Non-Brand", "Non-Brand", "Non-Brand", "Non-Brand"
    ]
    assert one_col(spark, vals, lambda c: is_non_brand(c, DEFAULT_RULES)) == [False, True, True, False, True]


def test_product_rules_first_match_and_word_ela(spark):
    vals = ["ad audit plus", "Telamon", "ela siem", "AD+ tools", "password reset", "adap admp", "Other theme", None]
    seven = one_col(spark, vals, lambda c: classify_product(c, SEVEN_RULES))
    five = one_col(spark, vals, lambda c: classify_product(c, FIVE_RULES))
    assert seven == ["ADAP", "Telamon", "ELA", "ADPlus", "SPMP", "ADAP", "Other theme", None]
    assert five == ["ADAP", "Telamon", "ELA", "AD+ tools", "password reset", "ADAP", "Other theme", None]


def test_family_and_subgroup(spark):
    vals = ["ADAP ADMP", "endpoint central", "log360 cloud", "ad self service", "generic", None]
    assert one_col(spark, vals, classify_family) == ["IDM", "SIEM", "SIEM", "IDM", "OTHER", "OTHER"]
    assert one_col(spark, vals, classify_subgroup) == ["ADMP", "ELA/LOG360", "ELA/LOG360", "ADSSP", "OTHER", "OTHER"]
