"""Operators on small built rows: distinct counts, sums, ratios, comparison columns and labels."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from leadscope.operators.compare import yoy_band, yoy_label, yoy_pct
from leadscope.operators.measures import count_identities, funnel_counts, ratio, rounded_sums
from leadscope.sources.tables import latest_per_key


def test_funnel_counts_distinct_identities_and_converters(spark):
    rows = [
        ("a", "x@e", "converted"),
        ("a", "x@e", "not converted"),
        ("a", "y@e", None),
        ("a", None, "converted"),
        ("b", None, "converted"),
    ]
    df = spark.createDataFrame(rows, "g string, email string, status string")
    out = {r["g"]: (r["total_leads"], r["convs"]) for r in funnel_counts(df, ["g"], "email", F.col("status") == "converted").collect()}
    # Group b has rows but no identity: it shows zeros.
    assert out == {"a": (2, 1), "b": (0, 0)}


def test_repeating_rows_changes_no_count(spark):
    rows = [("a", "x", True), ("a", "y", False)]
    df = spark.createDataFrame(rows, "g string, k string, c boolean")
    once = count_identities(df, ["g"], "k", {"n": F.lit(True), "c": F.col("c")}).collect()
    twice = count_identities(df.unionByName(df), ["g"], "k", {"n": F.lit(True), "c": F.col("c")}).collect()
    assert once == twice


def test_rounded_sums_round_halves_away_from_zero(spark):
    rows = [("a", Decimal("1.25")), ("a", Decimal("1.25")), ("b", Decimal("-2.50"))]
    df = spark.createDataFrame(rows, "g string, v decimal(18,2)")
    got = {r["g"]: r["s"] for r in rounded_sums(df, ["g"], {"s": F.col("v")}).collect()}
    assert got == {"a": 3, "b": -3}


def test_ratio_is_exact_at_halves_and_null_on_zero(spark):
    df = spark.createDataFrame([(1, 32), (1, 0), (None, 5), (1, 8)], "n long, d long")
    got = [r[0] for r in df.select(ratio(F.col("n"), F.col("d"), 100, 2)).collect()]
    assert got == [3.13, None, None, 12.5]


def test_latest_per_key_keeps_newest_row(spark):
    rows = [(1, 1, "old"), (1, 3, "new"), (1, 2, "mid"), (2, 5, "only"), (2, 5, "only")]
    df = spark.createDataFrame(rows, "id long, t long, v string")
    got = sorted((r["id"], r["v"]) for r in latest_per_key(df, "id", "t").collect())
    assert got == [(1, "new"), (2, "only")]


def test_yoy_percent_band_boundaries(spark):
    rows = [(110, 100), (90, 100), (109, 100), (5, 0), (0, 10)]
    df = spark.createDataFrame(rows, "c long, p long")
    pct = yoy_pct(F.col("c"), F.col("p"))
    got = [(r[0], r[1]) for r in df.select(pct, yoy_band(pct)).collect()]
    assert got == [(10.0, "up"), (-10.0, "down"), (9.0, "flat"), (None, None), (-100.0, "down")]


def test_labels(spark):
    rows = [(1234, 1000), (0, 10), (7, 0), (996, 1000), (1000, 1000)]
    df = spark.createDataFrame(rows, "c long, p long")
    pct = yoy_pct(F.col("c"), F.col("p"))
    plain = [r[0] for r in df.select(yoy_label(F.col("c"), F.col("p"), pct)).collect()]
    money = [r[0] for r in df.select(yoy_label(F.col("c"), F.col("p"), pct, "$")).collect()]
    assert plain == ["1,234 (+23%)", "—", "7", "996 (-0%)", "1,000 (+0%)"]
    assert money[0] == "$1,234 (+23%)"
