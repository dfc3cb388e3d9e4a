"""Pacing, conversion curve, channel pairs, the cohort sheet and the restated history, on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from leadscope.plans import cohorts, history, journeys
from leadscope.sources.schemas import canonical_schema


def leads(spark, *rows):
    """Made-up qualified leads for the tests; each row gives the fields that matter."""
    base = {
        "junk": "false", "portfolio": "AD_GROUP", "email_status": "Non Junk Email", "user_type": "new", "country": "Italy",
        "modified_at": dt.datetime(2026, 1, 1),
    }
    schema = canonical_schema("leads")
    full = [{**base, "lead_id": i, **row} for i, row in enumerate(rows)]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in full], schema)


def test_curve_counts_open_leads_only_while_they_are_at_risk(spark):
    won = {"conversion_status": "converted"}
    df = leads(
        spark,
        {"created_text": "01 Jan 2026", "conversion_text": "03 Jan 2026", **won},
        {"created_text": "01 Jan 2026", "conversion_text": "09 Jan 2026", **won},
        {"created_text": "10 Jan 2026"},  # one day old on the 11th: never at risk on day 2
        {"created_text": "01 Jan 2026"},
        {"created_text": "05 Jan 2026", "conversion_text": "01 Jan 2026", **won},  # converted before it was created
    )
    rows = [tuple(r) for r in journeys.curve(df, "2026-01-11").orderBy("day").collect()]
    assert [r[:4] for r in rows] == [("2026", 2, 3, 1), ("2026", 8, 2, 1)]
    assert [r[4] for r in rows] == pytest.approx([100 / 3, 100 * (1 - 2 / 3 * 1 / 2)])


def test_channels_of_a_person_ignore_case_and_spaces_of_the_address(spark):
    df = leads(
        spark,
        {"email": "a@example.test", "created_text": "01 Jan 2026", "channel": "organic"},
        {"email": " A@Example.test ", "created_text": "05 Jan 2026", "channel": None, "conversion_status": "converted"},
        {"email": "b@example.test", "created_text": "05 Jan 2026", "channel": "organic"},
        {"email": " ", "created_text": "05 Jan 2026", "channel": "organic", "conversion_status": "converted"},
    )
    assert [tuple(r) for r in journeys.assists(df).collect()] == [("organic", None, 1, 1, 4.0)]


def test_a_week_is_compared_with_the_one_364_days_before(spark):
    df = leads(
        spark,
        {"clean_email": "a", "created_text": "06 Jan 2025"},
        {"clean_email": "b", "created_text": "12 Jan 2025"},
        {"clean_email": "a", "created_text": "05 Jan 2026", "conversion_status": "converted"},
    )
    roster = spark.createDataFrame([("South",)], "region string")
    countries = spark.createDataFrame([("Italy", "South")], "country string, region string")
    rows = journeys.weekly_pacing(df, roster, countries, "2026-01-05", "2026-01-12").orderBy("week").collect()
    assert [tuple(r)[2:] for r in rows] == [(1, 2, -50.0, 1, 0, None), (0, 0, None, 0, 0, None)]


def test_sheet_rounds_halves_to_even(spark):
    rows = [("Vietnam", "2024", 2000, 1, 3, 2000), ("Vietnam", "2025", 0, 0, 0, 0), ("APAC Total", "2024", 7, 0, 1, 2)]
    grid = spark.createDataFrame(rows, "country string, yr string, leads long, convs_30d long, convs_60d long, convs_90d long")
    cells = {(r["metric"], r["yr"]): (r["vietnam"], r["apac_total"]) for r in cohorts.report_sheet(grid).collect()}
    assert cells["Leads", "2024"] == ("2000", "7") and cells["Leads", "2025"][0] == "0"
    assert cells["30d Convs", "2024"] == ("1 (0.0%)", "0 (0.0%)") and cells["30d Convs", "2025"][0] == "—"
    assert cells["60d Convs", "2024"] == ("3 (0.2%)", "1 (14.3%)")
    assert cells["90d Convs", "2024"] == ("2000 (100.0%)", "2 (28.6%)")


def test_history_is_restated_where_it_changed(spark, sf001, scratch_dir):
    """Months as known at the last refresh, then updated: equal to a full recount, and stable when run again."""
    store = os.path.join(scratch_dir, "history")
    tables = history.tables_of(spark, sf001)
    counts = history.counts_around(tables.lead_exports(), tables.roster_countries(), "2026-07-01T00:00:00Z").cache()
    old = counts.select("region", "ym", F.col("leads_before").alias("leads"), F.col("convs_before").alias("convs"))
    history.update_history(old, store)
    changed = {tuple(r)[:2] for r in history.restate_region_history(spark, sf001, store=store).collect()}
    assert changed
    now = counts.where("leads_after > 0").select("region", "ym", "leads_after", "convs_after")
    stored = history.read_history(spark, store)
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, now.collect()))
    files = sorted(stored.inputFiles())
    history.restate_region_history(spark, sf001, store=store)
    assert sorted(history.read_history(spark, store).inputFiles()) == files


def test_a_month_that_lost_all_its_people_leaves_the_history(spark, scratch_dir):
    store = os.path.join(scratch_dir, "history")
    schema = "region string, ym string, leads long, convs long"
    history.update_history(spark.createDataFrame([("South", "2026-01", 3, 1), ("South", "2026-02", 2, 0)], schema), store)
    history.update_history(spark.createDataFrame([("South", "2026-02", 2, 0)], schema), store)
    assert [tuple(r) for r in history.read_history(spark, store).collect()] == [("South", "2026-02", 2, 0)]
