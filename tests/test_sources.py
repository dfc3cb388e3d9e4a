"""Reading tables that grow, periods of unreadable dates, and rounding."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from leadscope.functions.dates import theme_period
from leadscope.operators.measures import ratio
from leadscope.plans import country, jobs
from leadscope.rules import DEFAULT_RULES
from leadscope.session import shared_dir
from leadscope.sources.tables import read_source


def test_files_added_in_nested_folders_are_read(spark, scratch_dir):
    path = os.path.join(scratch_dir, "themes.parquet")
    spark.range(1).write.parquet(f"{path}/y=1/m=1")
    assert read_source(spark, scratch_dir, "themes").count() == 1
    spark.range(2).write.mode("append").parquet(f"{path}/y=1/m=1")
    assert read_source(spark, scratch_dir, "themes").count() == 3


def test_whole_years_need_no_readable_month(spark):
    rows = spark.createDataFrame([("2025/03/01",), ("2024",), ("2026-02-03",), ("2026",), (None,)], "d string")
    got = [r[0] for r in rows.select(theme_period("d", DEFAULT_RULES.periods)).collect()]
    assert got == ["2025", "2024", "H12026", "other", "other"]


@pytest.mark.parametrize(
    ("num", "den", "places", "expected"),
    [(4_999, 99_980_001, 2, 0.0), (1, 8, 1, 12.5), (5, 1_000, 0, 1.0), (-5, 1_000, 0, -1.0), (1, 0, 2, None), (None, 3, 2, None)],
)
def test_ratio_rounds_once(spark, num, den, places, expected):
    row = spark.createDataFrame([(num, den)], "n long, d long").select(ratio(F.col("n"), F.col("d"), 100, places)).first()
    assert row[0] == expected


def test_landing_pages_of_one_country_match_the_report_of_all(spark, sf001):
    every = country.country_landing_pages(spark, sf001)
    italy = every.where("country = 'italy'").drop("country")
    one = country.top_landing_pages(spark, sf001)
    assert sorted(map(str, italy.select(*one.columns).collect())) == sorted(map(str, one.collect()))
    local = [r[0] for r in every.where("country = 'germany' AND page_type <> 'Global'").select("page_type").distinct().collect()]
    assert set(local) <= {"Local /de/"}


def test_empty_text_is_an_identity_of_its_own(spark):
    found = spark.createDataFrame([("",), ("a",)], "e string").agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), "e"))))
    assert found.first()[0] == 2


def test_default_outputs_are_new_for_each_run(spark):
    first, second = jobs.default_output(spark, "leads"), jobs.default_output(spark, "leads")
    assert first != second and first.startswith(shared_dir(spark))
    assert jobs.default_store(spark) == jobs.default_store(spark)


def test_ingest_with_only_bad_rows_gives_an_empty_table(spark, sf001, scratch_dir):
    bad = read_source(spark, sf001, "themes").limit(5).withColumn("Date", F.lit("no date"))
    bad.write.parquet(os.path.join(scratch_dir, "themes.parquet"))
    assert jobs.ingest_themes_table(spark, scratch_dir, os.path.join(scratch_dir, "out")).count() == 0
