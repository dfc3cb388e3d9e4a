"""The long-form report store and the snapshot merge, on small built rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from leadscope.sinks.reports import EmptyReportError, read_reports, to_long, write_reports
from leadscope.sinks import snapshots
from leadscope.sinks.snapshots import SOURCE_COLUMNS, read_lead_snapshots, replaced_folders, upsert_lead_snapshots
from leadscope.sources.schemas import source_schema
from leadscope.sources.tables import latest_per_key


def report(spark, value: int):
    rows = [("IDM", "ADMP", value, 1.5), ("IDM", None, value, None)]
    return spark.createDataFrame(rows, "family string, subgroup string, leads long, conv_pct double")


def stored(spark, store):
    return sorted(tuple(r) for r in read_reports(spark, store).collect())


def test_long_form_rows(spark):
    rows = sorted(tuple(r) for r in to_long(report(spark, 3), "mix", "2026-06", ["family", "subgroup"]).collect())
    assert rows == [
        ("mix", "2026-06", "IDM|", "conv_pct", None, None),
        ("mix", "2026-06", "IDM|", "leads", 3.0, None),
        ("mix", "2026-06", "IDM|ADMP", "conv_pct", 1.5, None),
        ("mix", "2026-06", "IDM|ADMP", "leads", 3.0, None),
    ]


def test_text_columns_go_to_value_text(spark):
    df = spark.createDataFrame([("r1", 5, "up")], "region string, m long, m_band string")
    rows = {r["metric"]: r for r in to_long(df, "card", "2026-06", ["region"]).collect()}
    assert rows["m"]["value_num"] == 5.0 and rows["m"]["value_text"] is None
    assert rows["m_band"]["value_num"] is None and rows["m_band"]["value_text"] == "up"


def test_replace_keeps_other_partitions_and_is_idempotent(spark, scratch_dir):
    store = os.path.join(scratch_dir, "store")
    write_reports(to_long(report(spark, 1), "mix", "2026-06", ["family", "subgroup"]), store)
    write_reports(to_long(report(spark, 2), "mix", "2026-07", ["family", "subgroup"]), store)
    write_reports(to_long(report(spark, 9), "mix", "2026-06", ["family", "subgroup"]), store)
    once = stored(spark, store)
    write_reports(to_long(report(spark, 9), "mix", "2026-06", ["family", "subgroup"]), store)
    assert stored(spark, store) == once
    by_period = {(r[1], r[3]): r[4] for r in once if r[2] == "IDM|ADMP"}
    assert by_period == {("2026-06", "leads"): 9.0, ("2026-06", "conv_pct"): 1.5, ("2026-07", "leads"): 2.0, ("2026-07", "conv_pct"): 1.5}
    assert all(isinstance(r[1], str) for r in once)


def test_empty_report_is_refused_and_changes_nothing(spark, scratch_dir):
    store = os.path.join(scratch_dir, "store")
    write_reports(to_long(report(spark, 1), "mix", "2026-06", ["family", "subgroup"]), store)
    before = stored(spark, store)
    with pytest.raises(EmptyReportError):
        write_reports(to_long(report(spark, 1).limit(0), "mix", "2026-06", ["family", "subgroup"]), store)
    assert stored(spark, store) == before


def lead(i, minute, conversion):
    # Made-up lead export rows for the test.
    return (
        i, f"p{i}@example.test", None, "01 Jan 2026 10:00:00", conversion, None, "false", "new", "Non Junk Email",
        "AD_GROUP", "admp", "Italy", "EMEA", "google / cpc", "Paid Search", "ADMP", None, "/it/",
        dt.datetime(2026, 1, 1, 10, minute),
    )


def test_snapshot_merge_newest_wins_in_any_order(spark, scratch_dir):
    schema = source_schema("leads")
    old = spark.createDataFrame([lead(1, 0, "not converted"), lead(2, 0, "not converted")], schema)
    new = spark.createDataFrame([lead(1, 30, "converted"), lead(1, 30, "converted")], schema)
    target = os.path.join(scratch_dir, "snap")
    upsert_lead_snapshots(new, target)
    upsert_lead_snapshots(old, target)
    before = sorted(read_lead_snapshots(spark, target).inputFiles())
    assert upsert_lead_snapshots(new, target) == upsert_lead_snapshots(old, target) == 0
    assert sorted(read_lead_snapshots(spark, target).inputFiles()) == before
    rows = [(r["ID"], r["Conversion"]) for r in read_lead_snapshots(spark, target).collect()]
    assert sorted(rows) == [(1, "converted"), (2, "not converted")]
    assert read_lead_snapshots(spark, target).columns == SOURCE_COLUMNS


def test_every_merge_leaves_one_stored_row_per_lead(spark, scratch_dir):
    schema = source_schema("leads")
    target = os.path.join(scratch_dir, "snap")
    assert read_lead_snapshots(spark, target).count() == 0
    first = [lead(i, 0, "state 0") for i in range(40)] + [lead(None, 0, "state 0")]
    assert upsert_lead_snapshots(spark.createDataFrame(first, schema), target, buckets=8) == 8
    expected = {i: "state 0" for i in [None, *range(40)]}
    for minute, ids in ((10, [3, None]), (5, [3, 4]), (20, [50])):
        batch = spark.createDataFrame([lead(i, minute, f"state {minute}") for i in ids], schema)
        assert upsert_lead_snapshots(batch, target) <= len(ids)
        expected |= {i: f"state {minute}" for i in ids if not (minute == 5 and i == 3)}
        stored = spark.read.schema(schema).parquet(*{os.path.dirname(f) for f in read_lead_snapshots(spark, target).inputFiles()})
        rows = [(r["ID"], r["Conversion"]) for r in stored.collect()]
        assert len(rows) == len(expected) and dict(rows) == expected
    assert replaced_folders(spark, target)


def test_whole_rows_move_once_into_files_of_even_size(spark, scratch_dir, monkeypatch):
    schema = source_schema("leads")
    target = os.path.join(scratch_dir, "snap")
    monkeypatch.setattr(snapshots, "FILE_ROWS", 20)
    monkeypatch.setattr(snapshots, "latest_per_key", lambda *given: plans.append(latest_per_key(*given)) or plans[-1])
    for minute in (0, 10):
        plans = []
        batch = spark.createDataFrame([lead(i, minute, f"state {minute}") for i in range(minute, 200)], schema)
        upsert_lead_snapshots(batch, target, buckets=1)
        assert [p._jdf.queryExecution().executedPlan().toString().count("Exchange ") for p in plans] == [1]
    assert read_lead_snapshots(spark, target).groupBy("Conversion").count().count() == 2
    assert read_lead_snapshots(spark, target).count() == 200
    # A lead exported more often than a file has rows is cut down first.
    often = spark.createDataFrame([lead(7, 20 + k % 30, f"state {20 + k % 30}") for k in range(60)], schema)
    upsert_lead_snapshots(often, target)
    assert [r["Conversion"] for r in read_lead_snapshots(spark, target).where("ID = 7").collect()] == ["state 49"]


def test_every_file_of_a_merge_has_its_own_task(spark, scratch_dir, monkeypatch):
    schema = source_schema("leads")
    monkeypatch.setattr(snapshots, "FILE_ROWS", 50)
    merged = []
    monkeypatch.setattr(snapshots, "latest_per_key", lambda *given: merged.append(latest_per_key(*given)) or merged[-1])
    batch = spark.createDataFrame([lead(i, 0, "state 0") for i in range(1600)], schema)
    upsert_lead_snapshots(batch, os.path.join(scratch_dir, "snap"), buckets=8)
    tasks = merged[0].groupBy(F.spark_partition_id()).count().collect()
    # 8 buckets of about 200 leads, each in 4 files or more: no task gets the leads of two files.
    assert len(tasks) >= 32 and max(r["count"] for r in tasks) < 100


def test_an_interrupted_merge_changes_nothing(spark, scratch_dir):
    schema = source_schema("leads")
    target = os.path.join(scratch_dir, "snap")
    upsert_lead_snapshots(spark.createDataFrame([lead(1, 0, "old")], schema), target, buckets=1)
    new = spark.createDataFrame([lead(1, 9, "new")], schema)
    # What a merge leaves behind when it stops before its end: files without the mark of a finished write.
    half = f"{target}/buckets=1/merge=000000002"
    new.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{half}/bucket=0")
    assert [r["Conversion"] for r in read_lead_snapshots(spark, target).collect()] == ["old"]
    assert upsert_lead_snapshots(new, target) == 1
    assert [r["Conversion"] for r in read_lead_snapshots(spark, target).collect()] == ["new"]
    assert f"{half}/bucket=0" in replaced_folders(spark, target)


def test_write_reports_names_the_partitions_it_wrote(spark, scratch_dir):
    store = os.path.join(scratch_dir, "store")
    first = to_long(report(spark, 1), "mix", "2026-06", ["family", "subgroup"]).unionByName(
        to_long(report(spark, 1), "other", "2026-06", ["family", "subgroup"])
    )
    assert write_reports(first, store) == [("mix", "2026-06"), ("other", "2026-06")]
    assert write_reports(to_long(report(spark, 2), "mix", "2026-07", ["family", "subgroup"]), store) == [("mix", "2026-07")]
