"""Forecasts and conversion scores, on leads made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from leadscope.plans import forecasts, scoring
from tests.test_journeys import leads

START = dt.date(2026, 7, 6)


def series(spark, regions):
    rows = [(name, weeks) for name, weeks in regions.items()]
    return spark.createDataFrame(rows, "region string, people map<date,bigint>")


def plain_forecast(weeks, start):
    """The same forecast worked out in a loop."""
    day, first = dt.timedelta(1), min(weeks)

    def level(at, smoothing):
        pairs = [((1 - smoothing) ** k, weeks.get(at - 7 * k * day, 0)) for k in range(1, 53) if at - 7 * k * day >= first]
        return sum(w * n for w, n in pairs) / sum(w for w, _ in pairs) if pairs else 0

    def expected(at, smoothing, seasonal):
        return [(1 - seasonal) * level(at, smoothing) + seasonal * weeks.get(at + (7 * h - 364) * day, 0) for h in range(8)]

    def error(smoothing, seasonal):
        starts = [start - 56 * k * day for k in range(1, 7)]
        return sum((weeks.get(at + 7 * h * day, 0) - e) ** 2 for at in starts for h, e in enumerate(expected(at, smoothing, seasonal)))

    _, seasonal, smoothing = min((error(a, b), b, a) for a in forecasts.SMOOTHING for b in forecasts.SEASONAL)
    return expected(start, smoothing, seasonal)


def test_forecast_equals_a_plain_loop_and_ignores_later_weeks(spark):
    draw = random.Random(4)
    regions = {
        name: {START + dt.timedelta(7 * k): draw.randint(0, top) + (k % 52) // 4 for k in range(-length, 8) if draw.random() < 0.9}
        for name, length, top in (("long", 130, 9), ("short", 20, 40), ("level", 80, 1))
    }
    rows = forecasts.weekly_forecast(series(spark, regions | {"none": {}}), str(START)).orderBy("region", "week").collect()
    found = {name: [r for r in rows if r["region"] == name] for name in [*regions, "none"]}
    for name, weeks in regions.items():
        assert [r["forecast"] for r in found[name]] == pytest.approx(plain_forecast(weeks, START))
        assert [r["actual"] for r in found[name]] == [weeks.get(START + dt.timedelta(7 * h), 0) for h in range(8)]
    assert [tuple(r)[2:] for r in found["none"]] == [(0.0, 0, 0)] * 8
    before = {name: {week: n for week, n in weeks.items() if week < START} for name, weeks in regions.items()}
    again = forecasts.weekly_forecast(series(spark, before), str(START)).orderBy("region", "week").collect()
    assert [r["forecast"] for r in again] == [r["forecast"] for r in rows if r["region"] != "none"]


def text(day):
    return day.strftime("%d %b %Y")


def made_up_leads(spark):
    draw, rows = random.Random(5), []
    for _ in range(3000):
        created = dt.date(2025, 1, 1) + dt.timedelta(draw.randrange(600))
        channel = draw.choice(["often", "seldom", None])
        won = draw.random() < {"often": 0.5, "seldom": 0.1}.get(channel, 0.3)
        closed = created + dt.timedelta(draw.randrange(90))
        rows.append({"created_text": text(created), "channel": channel} | ({"conversion_status": "converted", "conversion_text": text(closed)} if won else {}))
    return leads(spark, *rows)


def test_scores_learn_only_from_the_past(spark, scratch_dir):
    df = made_up_leads(spark)
    model = scoring.fit_conversion_model(df, "2026-01-01")
    scores = scoring.score_leads(df, model, "2026-01-01", "2026-07-31").persist()
    mean = {r["channel"]: r["s"] for r in scores.join(df, F.col("ID") == df["lead_id"]).groupBy("channel").agg(F.mean("score").alias("s")).collect()}
    assert mean["seldom"] < 0.2 < mean[None] < 0.4 < mean["often"]
    assert scores.where("outcome IS NULL AND date_add(created, 90) <= '2026-07-31'").count() == 0

    # What happens from the start on changes no score.
    created = F.try_to_date("created_text", "dd MMM yyyy")
    later = df.withColumn("conversion_status", F.when(created >= "2025-12-01", "converted").otherwise(F.col("conversion_status")))
    path = os.path.join(scratch_dir, "model")
    scoring.fit_conversion_model(later, "2026-01-01").save(path)
    again = scoring.score_leads(later, PipelineModel.load(path), "2026-01-01", "2026-07-31")
    both = scores.join(again.select("ID", F.col("score").alias("other")), "ID")
    assert both.count() == scores.count() > 0 and both.where("abs(score - other) > 1e-6").count() == 0


def test_report_equals_a_count_over_all_pairs(spark):
    draw = random.Random(6)
    rows = [(draw.randrange(20) / 20, draw.choice([True, False, False, None])) for _ in range(300)]
    found = scoring.score_report(spark.createDataFrame(rows, "score double, outcome boolean")).first()
    won, lost = [s for s, o in rows if o], [s for s, o in rows if o is False]
    assert found["leads"] == len(won) + len(lost)
    assert found["won_pct"] == pytest.approx(100 * len(won) / found["leads"])
    assert found["expected_pct"] == pytest.approx(100 * sum(won + lost) / found["leads"])
    assert found["ranking"] == pytest.approx(sum((a > b) + (a == b) / 2 for a in won for b in lost) / len(won) / len(lost))


def test_no_leads_and_one_sided_outcomes(spark):
    none = leads(spark, {"created_text": "01 Jan 2025"})
    model = scoring.fit_conversion_model(none, "2026-01-01")
    assert model is None
    assert scoring.score_leads(none, model, "2025-01-01", "2025-12-31").first()["score"] == 0
    assert tuple(scoring.score_report(scoring.score_leads(none.limit(0), model, "2025-01-01", "2025-12-31")).first()) == (0, None, None, None)
