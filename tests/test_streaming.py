"""Streaming jobs on built export files: retraction, late rows, re-deliveries and restart."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from leadscope.sources.schemas import source_schema
from leadscope.streaming import leads as lead_streams
from leadscope.streaming import spend as spend_streams
from leadscope.sinks.snapshots import read_lead_snapshots, upsert_lead_snapshots


def export(i, created, minute, email, conversion="not converted"):
    # Made-up lead export rows for the test.
    return (
        i, email, email, created, conversion, None, "false", "new", "Non Junk Email", "AD_GROUP", "admp",
        "Italy", "EMEA", "google / cpc", "Paid Search", "ADMP", None, "/it/", dt.datetime(2026, 1, 1, 10, minute),
    )


def write_file(spark, rows, folder, table="leads"):
    spark.createDataFrame(rows, source_schema(table)).coalesce(1).write.mode("append").parquet(folder)


def test_region_funnel_retracts_moved_people_across_restart(spark, sf001, scratch_dir):
    src, state, result, ckpt = (os.path.join(scratch_dir, n) for n in ("src", "state", "result", "ckpt"))
    regions = spark.read.parquet(os.path.join(sf001, "roster_countries.parquet"))
    write_file(spark, [export(1, "05 Mar 2026 10:00:00", 0, "a@example.test"), export(2, "07 Mar 2026 10:00:00", 5, "b@example.test")], src)
    lead_streams.start_region_funnel(spark, src, regions, state, result, ckpt).awaitTermination()
    first = {(r["ym"], r["leads"]) for r in lead_streams.read_region_funnel(spark, result).collect()}
    assert first == {("2026-03", 2)}
    # After a restart: a newer export moves lead 1 to April and converts it; a late, older export of lead 2
    # (exported before the one already seen) must not win.
    write_file(spark, [export(1, "02 Apr 2026 10:00:00", 30, "a@example.test", "converted")], src)
    write_file(spark, [export(2, "09 Feb 2026 10:00:00", 2, "b@example.test")], src)
    lead_streams.start_region_funnel(spark, src, regions, state, result, ckpt, max_files=1).awaitTermination()
    final = {(r["ym"], r["leads"], r["convs"]) for r in lead_streams.read_region_funnel(spark, result).collect()}
    assert final == {("2026-04", 1, 1), ("2026-03", 1, 0)}
    current = {r["ID"]: r["Created_Time"] for r in read_lead_snapshots(spark, state).collect()}
    assert current == {1: "02 Apr 2026 10:00:00", 2: "07 Mar 2026 10:00:00"}


def test_region_funnel_is_right_after_a_stop_between_merge_and_count(spark, sf001, scratch_dir):
    src, state, result, ckpt = (os.path.join(scratch_dir, n) for n in ("src", "state", "result", "ckpt"))
    regions = spark.read.parquet(os.path.join(sf001, "roster_countries.parquet"))
    write_file(spark, [export(1, "05 Mar 2026 10:00:00", 0, "a@example.test")], src)
    lead_streams.start_region_funnel(spark, src, regions, state, result, ckpt).awaitTermination()
    moved = [export(1, "02 Apr 2026 10:00:00", 30, "a@example.test")]
    upsert_lead_snapshots(spark.createDataFrame(moved, source_schema("leads")), state)  # as far as the stopped batch came
    write_file(spark, moved, src)
    lead_streams.start_region_funnel(spark, src, regions, state, result, ckpt).awaitTermination()
    assert [(r["ym"], r["leads"]) for r in lead_streams.read_region_funnel(spark, result).collect()] == [("2026-04", 1)]


def test_daily_spend_counts_redelivered_rows_once(spark, scratch_dir):
    src, result, ckpt = (os.path.join(scratch_dir, n) for n in ("src", "result", "ckpt"))
    day = dt.date(2025, 5, 1)
    rows = [(day, 7, 70, "SEARCH", 2, 10, 1_000_000), (day, 7, 71, "CONTENT", 1, 5, 500_000)]
    write_file(spark, rows, src, "ad_stats")
    spend_streams.start_daily_spend(spark, src, result, ckpt).awaitTermination()
    # The same file delivered again, plus a late row for an earlier day.
    write_file(spark, rows, src, "ad_stats")
    write_file(spark, [(dt.date(2025, 4, 30), 7, 70, "SEARCH", 4, 8, 2_000_000)], src, "ad_stats")
    spend_streams.start_daily_spend(spark, src, result, ckpt).awaitTermination()
    got = {(r["date"], r["campaign_id"]): (r["clicks"], r["impressions"], r["cost_micros"]) for r in spend_streams.read_daily_spend(spark, result).collect()}
    assert got == {(day, 7): (3, 15, 1_500_000), (dt.date(2025, 4, 30), 7): (4, 8, 2_000_000)}


def test_a_new_checkpoint_continues_the_tables_it_finds(spark, scratch_dir):
    first, second, state, result = (os.path.join(scratch_dir, n) for n in ("first", "second", "state", "result"))
    write_file(spark, [export(1, "05 Mar 2026 10:00:00", 0, "a@example.test")], first)
    write_file(spark, [export(2, "07 Mar 2026 10:00:00", 5, "b@example.test")], second)
    stats, more = os.path.join(scratch_dir, "stats"), os.path.join(scratch_dir, "more")
    write_file(spark, [(dt.date(2025, 5, 1), 7, 70, "SEARCH", 2, 10, 1_000_000)], stats, "ad_stats")
    write_file(spark, [(dt.date(2025, 5, 1), 7, 71, "SEARCH", 1, 5, 500_000)], more, "ad_stats")
    for n, (leads, days) in enumerate(((first, stats), (second, more))):
        lead_streams.start_lead_state(spark, leads, state, os.path.join(scratch_dir, f"leads-{n}")).awaitTermination()
        spend_streams.start_daily_spend(spark, days, result, os.path.join(scratch_dir, f"days-{n}")).awaitTermination()
    assert {r["ID"] for r in read_lead_snapshots(spark, state).collect()} == {1, 2}
    assert [tuple(r)[2:] for r in spend_streams.read_daily_spend(spark, result).collect()] == [(3, 15, 1_500_000)]


def test_a_batch_reads_only_the_periods_it_touches(spark, scratch_dir):
    store = os.path.join(scratch_dir, "rows")
    rows = spark.createDataFrame([(dt.date(2025, 5, d), d) for d in (1, 2, 3)], "date date, clicks long")
    spend_streams.touched_rows(rows, rows["date"], store)
    one = spend_streams.touched_rows(rows.where("clicks = 2"), rows["date"], store)
    assert one.count() == 1
    assert "PartitionFilters: [isnotnull(period" in one._jdf.queryExecution().sparkPlan().toString()
    assert spend_streams.touched_rows(rows.limit(0), rows["date"], store) is None


def test_missing_and_empty_months_keep_apart(spark, scratch_dir):
    src, result, ckpt = (os.path.join(scratch_dir, n) for n in ("src", "result", "ckpt"))
    for date in (None, "", "2025-05-01"):
        write_file(spark, [(date, "Italy", None, None, "T", "ELA", "All Leads", "c", "g", Decimal(1), Decimal(2))], src, "themes")
        spend_streams.start_monthly_spend(spark, src, result, ckpt).awaitTermination()
    found = {r["ym"]: r["spend_usd"] for r in spend_streams.read_monthly_spend(spark, result).collect()}
    assert found == {None: 1, "": 1, "2025-05": 1}
