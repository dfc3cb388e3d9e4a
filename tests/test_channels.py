"""Channel reports, shifts and intervals against brute force, on leads made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadscope.plans import channels, naming, shifts
from tests.test_journeys import leads


def test_removal_effect_of_a_case_solved_by_hand(spark):
    won = {"conversion_status": "converted"}
    df = leads(
        spark,
        {"email": "a@example.test", "created_text": "01 Jan 2026", "channel": "x"},
        {"email": " A@example.test", "created_text": "02 Jan 2026", "channel": "y", **won},
        {"email": "a@example.test", "created_text": "03 Jan 2026", "channel": "z"},  # after the conversion
        {"email": "b@example.test", "created_text": "01 Jan 2026", "channel": "x"},
        {"email": "c@example.test", "created_text": "01 Jan 2026", "channel": None, **won},
        {"email": "", "created_text": "01 Jan 2026", "channel": "x", **won},
    )
    found = {r["channel"]: tuple(r)[1:] for r in channels.removal_effect(df).collect()}
    # start: x 2/3, none 1/3; x: y 1/2, lost 1/2; y and none: won. In all 2/3 are won, 1/3 without x, y or none.
    assert found == {c: (n, pytest.approx(0.5), pytest.approx(2 / 3)) for c, n in (("x", 2), ("y", 1), (None, 1))}
    lost = channels.removal_effect(df.where("lead_id = 3")).collect()
    assert [tuple(r) for r in lost] == [("x", 1, None, 0.0)]
    assert channels.removal_effect(df.limit(0)).count() == 0


def test_journeys_match_a_walk_through_each_person(spark):
    draw = random.Random(2)
    day = dt.date(2026, 1, 1)
    rows = [(f"p{draw.randrange(40) if k % 3 else 0}", day + dt.timedelta(draw.randrange(20)), k, draw.choice(["a", "b", None]), draw.random() < 0.05) for k in range(500)]
    frame = spark.createDataFrame(rows, "person string, created date, lead_id long, channel string, won boolean")
    found = {(tuple(r["source"]), tuple(r["target"])): r["steps"] for r in channels.journey_steps(frame).collect()}
    expected, at = {}, {}
    for person, _, _, channel, won in sorted(rows, key=lambda r: r[:3]):
        before = at.get(person, ("start", None))
        if before[0] != "won":
            for step in [(before, ("channel", channel))] + ([(("channel", channel), ("won", None))] if won else []):
                expected[step] = expected.get(step, 0) + 1
            at[person] = ("won", None) if won else ("channel", channel)
    for last in at.values():
        if last[0] != "won":
            expected[last, ("lost", None)] = expected.get((last, ("lost", None)), 0) + 1
    assert found == expected


def test_audiences_from_stored_months(spark, duck, sf001, scratch_dir):
    store = f"{scratch_dir}/audiences"
    found = channels.audience_overlap_job(spark, sf001, store=store).collect()
    expected = duck.execute(channels.AUDIENCE_OVERLAP_SQL).fetchall()
    assert [tuple(r)[:2] for r in sorted(found)] == [r[:2] for r in sorted(expected)]
    for row, (_, _, a, b, both) in zip(sorted(found), sorted(expected)):
        assert row["people_a"] == pytest.approx(a, rel=0.05) and row["people_b"] == pytest.approx(b, rel=0.05)
        assert abs(row["people_both"] - both) <= 0.05 * (a + b - both)
    one = channels.audience_overlap(spark.read.parquet(store), "2026-01", "2026-01").collect()
    assert sum(r["people_a"] for r in one) < sum(r["people_a"] for r in found)


def test_cuts_match_every_way_to_cut():
    draw = np.random.default_rng(6)
    for n in (6, 13, 14, 22, 29, 33):
        for _ in range(6):
            days = np.repeat(draw.integers(0, 4, 5) * 10.0, 7)[:n] + draw.integers(0, 3, n)
            penalty = np.log(n) * np.mean(np.diff(days) ** 2)
            ways = [c for k in range(4) for c in combinations(range(1, n), k) if all(b - a >= 7 for a, b in zip((0, *c), (*c, n)))] or [()]

            def total(cuts):
                return sum(np.var(days[a:b]) * (b - a) + penalty for a, b in zip((0, *cuts), (*cuts, n)))

            least = min(map(total, ways))
            best = min((c for c in ways if total(c) <= least * (1 + 1e-9)), key=lambda c: (len(c), c))
            assert shifts.cut_series(days) == [0, *best]
    assert shifts.cut_series(np.full(50, 3.7)) == [0]


def test_runs_fill_days_without_spend(spark):
    rows = [(1, dt.date(2026, 1, 1) + dt.timedelta(k), v) for k, v in enumerate([2_000_000] * 10 + [None] * 10 + [6_000_000] * 10) if v] + [(2, dt.date(2026, 1, 5), 3)]
    frame = spark.createDataFrame(rows, "campaign_id long, date date, cost_micros long")
    found = [tuple(r) for r in shifts.level_runs(frame).orderBy("campaign_id", "start_date").collect()]
    assert [r[3:] for r in found] == [(2.0, None), (0.0, -100.0), (6.0, None), (3e-6, None)]
    assert found[1][1:3] == (dt.date(2026, 1, 11), dt.date(2026, 1, 20))


def test_interval_matches_resampled_people():
    draw, now, prior, both = np.random.default_rng(1), 60, 45, 20
    times = draw.poisson(1, (40_000, now + prior - both))
    a, b = times[:, :now].sum(1), times[:, now - both :].sum(1)
    low, high = shifts.change_interval(now, prior, both)
    inner, outer = np.quantile((a - b) / b * 100, [0.01, 0.05, 0.95, 0.99]).reshape(2, 2)
    assert inner[0] < low < inner[1] and outer[0] < high < outer[1]


def test_region_intervals_count_as_the_scorecard_does(spark, duck, sf001):
    found = {r["region"]: r for r in shifts.region_yoy_intervals(spark, sf001).collect()}
    for region, now, prior in duck.execute(shifts.REGION_YEARS_SQL).fetchall():
        row = found.pop(region)
        assert (row["leads"], row["leads_prior"]) == (now, prior)
        assert row["yoy_pct"] == (pytest.approx((now - prior) / prior * 100) if prior else None)
        assert prior == 0 or row["low_pct"] <= row["yoy_pct"] <= row["high_pct"]
    assert not found


def test_names_are_those_of_the_day(spark):
    def day(d):
        return dt.date(2026, 1, d)

    names = spark.createDataFrame(
        [(1, "old", day(3)), (1, None, day(5)), (1, " New\t", day(7)), (1, " New\t", day(9)), (1, "old", day(11)), (1, "old", day(11)), (2, None, day(1))],
        "campaign_id long, campaign_name string, snapshot_date date",
    )
    stats = spark.createDataFrame([(1, day(d)) for d in range(1, 13)] + [(2, day(4)), (3, day(4))], "campaign_id long, date date")
    found = naming.with_names_on_day(stats, names, "campaign_id", "campaign_name").orderBy("campaign_id", "date")
    assert [r["campaign_name"] for r in found.collect()] == [None] * 2 + ["old"] * 4 + [" New\t"] * 4 + ["old"] * 2 + [None] * 2
    later = names.union(spark.createDataFrame([(1, "latest", day(12))], names.schema))
    again = naming.with_names_on_day(stats.where(F.col("date") < day(12)), later, "campaign_id", "campaign_name")
    assert sorted(map(str, again.collect())) == sorted(map(str, found.where(F.col("date") < day(12)).collect()))
