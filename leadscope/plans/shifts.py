"""What changed and what only looks like it: shifts in daily spend, and how certain year-over-year changes are."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadscope.functions import dates
from leadscope.operators import filters as flt
from leadscope.operators.measures import count_identities
from leadscope.plans import sqlparts as q
from leadscope.rules import DEFAULT_RULES, Rules, comparison_months
from leadscope.sources.tables import tables_of

SHORTEST_RUN = 7


# ------------------------------------------------------------ shifts in daily spend


def cut_series(days: np.ndarray, shortest: int = SHORTEST_RUN) -> list[int]:
    """First days of the runs into which a series falls, each of ``shortest`` days or more.

    The cuts make the squared distances of all days from the mean of their run, plus a penalty per run, as small as
    possible; the penalty is the logarithm of the length times the mean squared step from day to day. Every cut is tried,
    from the end backwards. Of equal totals the one with fewer runs counts, then the one cut earlier.
    """
    n = len(days)
    if n < 2 * shortest:
        return [0]
    apart = days - days[0]  # a level series then has distance 0 exactly
    total, squares = np.append(0, np.cumsum(apart)), np.append(0, np.cumsum(apart * apart))
    penalty = np.log(n) * np.mean(np.diff(days) ** 2)
    best, runs, cut = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    best[n] = 0
    for i in range(n - shortest, -1, -1):
        ends = np.arange(i + shortest, n + 1)
        spread = squares[ends] - squares[i] - (total[ends] - total[i]) ** 2 / (ends - i)
        cost = np.maximum(spread, 0) + penalty + best[ends]
        ties = ends[cost <= cost.min() * (1 + 1e-9)]
        cut[i] = ties[np.lexsort((ties, runs[ties]))[0]]
        best[i], runs[i] = cost[cut[i] - i - shortest], runs[cut[i]] + 1
    out = [0]
    while cut[out[-1]] < n:
        out.append(int(cut[out[-1]]))
    return out


def level_runs(daily: DataFrame) -> DataFrame:
    """Runs of days on one level for every campaign, from rows campaign_id, date and cost_micros.

    A campaign's series has one number per day, so it is as long as the calendar, whatever the number of statistics.
    """

    def runs(own: pd.DataFrame) -> pd.DataFrame:
        series = own.set_index("date")["cost_micros"]
        series.index = pd.to_datetime(series.index)
        series = series.groupby(level=0).sum().asfreq("D", fill_value=0)
        micros = series.to_numpy(np.int64)
        starts = cut_series(micros / 1e6)
        ends = [*starts[1:], len(micros)]
        level = [int(micros[a:b].sum()) / 1e6 / (b - a) for a, b in zip(starts, ends)]
        change = [None] + [(b - a) / a * 100 if a else None for a, b in zip(level, level[1:])]
        return pd.DataFrame({
            "campaign_id": own["campaign_id"].iloc[0],
            "start_date": series.index[starts].date,
            "end_date": series.index[[b - 1 for b in ends]].date,
            "daily_inr": level,
            "change_pct": pd.Series(change, dtype="Float64"),
        })

    schema = "campaign_id long, start_date date, end_date date, daily_inr double, change_pct double"
    return daily.groupBy("campaign_id").applyInPandas(runs, schema)


def spend_shifts(spark: SparkSession, root) -> DataFrame:
    """When the daily spend of each campaign moved to a new level, and by how much, over all networks."""
    stats = tables_of(spark, root).ad_stats()
    return level_runs(stats.groupBy("campaign_id", "date").agg(F.sum("cost_micros").alias("cost_micros")))


# ------------------------------------------------------------ certainty of yearly changes


def change_interval(now: int, prior: int, both: int, draws: int = 100_000) -> tuple[float, float]:
    """The 2.5 % and 97.5 % quantiles of the change in percent if each person counted a random number of times.

    The number is drawn from a Poisson distribution with mean 1. Sums of such numbers are Poisson numbers themselves, so
    it is enough to draw for the people of one month only, of the other only, and of both, whatever their number.
    """
    draw = np.random.default_rng(0)
    shared = draw.poisson(both, draws)
    a, b = draw.poisson(now - both, draws) + shared, draw.poisson(prior - both, draws) + shared
    low, high = np.quantile((a[b > 0] - b[b > 0]) / b[b > 0] * 100, [0.025, 0.975])
    return float(low), float(high)


def yoy_intervals(leads: DataFrame, roster: DataFrame, roster_countries: DataFrame, month: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct qualified people per report region in a month and a year earlier, and the 95 % interval of the change."""
    (this,), (before,) = comparison_months(month)
    ym = dates.crm_month_key("created_text")
    people = leads.where(flt.qualified_lead(rules) & ym.isin(this, before) & F.col("clean_email").isNotNull())
    people = people.join(roster_countries.select("country", "region"), "country").groupBy("region", "clean_email").agg(
        F.max((ym == this).cast("int")).alias("now"), F.max((ym == before).cast("int")).alias("prior")
    )
    counts = count_identities(
        people, ["region"], "clean_email", {"leads": F.col("now") == 1, "leads_prior": F.col("prior") == 1, "both": F.col("now") + F.col("prior") == 2}
    )
    rows = roster.select("region").join(counts, "region", "left").na.fill(0, ["leads", "leads_prior", "both"])

    def intervals(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [change_interval(a, b, c) if b else (None, None) for a, b, c in zip(frame["leads"], frame["leads_prior"], frame["both"])]
            yield frame[["region", "leads", "leads_prior"]].assign(
                yoy_pct=[(a - b) / b * 100 if b else None for a, b in zip(frame["leads"], frame["leads_prior"])],
                low_pct=[low for low, _ in found],
                high_pct=[high for _, high in found],
            )

    return rows.mapInPandas(intervals, "region string, leads long, leads_prior long, yoy_pct double, low_pct double, high_pct double")


def region_yoy_intervals(spark: SparkSession, root, month: str = "2026-06", rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Which year-over-year changes of the regional scorecard are real: an interval that holds 0 may be chance."""
    t = tables_of(spark, root)
    return yoy_intervals(t.leads(), t.roster(), t.roster_countries(), month, rules)


# The counts of the intervals, without the intervals themselves.
REGION_YEARS_SQL = f"""
WITH {q.CURRENT_LEADS},
f AS (
  SELECT roster_countries.region, {q.crm_ym()} AS ym, NON_JUNK_EMAIL AS e
  FROM cur JOIN roster_countries ON country = COMMON_COUNTRY_NAME WHERE {q.QUALIFIED})
SELECT region, count(DISTINCT e) FILTER (ym = '2026-06') AS leads, count(DISTINCT e) FILTER (ym = '2025-06') AS leads_prior
FROM region_roster LEFT JOIN f USING (region) GROUP BY 1
"""
