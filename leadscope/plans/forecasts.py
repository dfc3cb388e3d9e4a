"""Weekly forecasts of qualified leads per report region, by exponential smoothing chosen in a back-test."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadscope.functions import dates
from leadscope.operators import filters as flt
from leadscope.operators.measures import count_identities
from leadscope.plans.journeys import YEAR_OF_WEEKS
from leadscope.rules import DEFAULT_RULES, Rules
from leadscope.sources.tables import tables_of

WEEKS_AHEAD = 8
HISTORY_WEEKS = 52
BACK_TESTS = 6
# How fast older weeks lose weight, and how much of the forecast comes from the same week a year earlier.
SMOOTHING = (0.05, 0.1, 0.2, 0.4)
SEASONAL = (0.0, 0.25, 0.5)


def weekly_series(leads: DataFrame, roster: DataFrame, roster_countries: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per roster region with ``people``: a map from each week's Monday to its distinct qualified people."""
    week = F.trunc(dates.parse_crm_date("created_text"), "week")
    people = leads.where(flt.qualified_lead(rules)).withColumn("week", week).where(F.col("week").isNotNull())
    people = people.join(roster_countries.select("country", "region"), "country")
    counts = count_identities(people, ["region", "week"], "clean_email", {"n": F.lit(True)})
    series = counts.groupBy("region").agg(F.map_from_entries(F.collect_list(F.struct("week", "n"))).alias("people"))
    none = F.create_map().cast("map<date,bigint>")
    return roster.select("region").join(series, "region", "left").withColumn("people", F.coalesce("people", none))


def people_in(week: Column) -> Column:
    return F.coalesce(F.try_element_at("people", week), F.lit(0).cast("bigint"))


def _level(start: Column, smoothing: Column) -> Column:
    """The smoothed weekly count just before ``start``, over the weeks since the region's first lead."""
    first = F.array_min(F.map_keys("people"))
    weeks = F.filter(F.sequence(F.lit(1), F.lit(HISTORY_WEEKS)), lambda k: F.date_sub(start, k * 7) >= first)

    def weighted(value) -> Column:
        return F.aggregate(weeks, F.lit(0.0), lambda total, k: total + F.pow(1 - smoothing, k) * value(k))

    return F.coalesce(F.try_divide(weighted(lambda k: people_in(F.date_sub(start, k * 7))), weighted(lambda k: F.lit(1.0))), F.lit(0.0))


def _expected(level: Column, seasonal: Column, week: Column) -> Column:
    return (1 - seasonal) * level + seasonal * people_in(F.date_sub(week, YEAR_OF_WEEKS))


def chosen_smoothing(series: DataFrame, first_week: str) -> DataFrame:
    """Per region, the ``smoothing`` and ``seasonal`` share with the least squared error over the weeks before ``first_week``.

    Each back-test forecasts eight weeks from the weeks before them.
    """
    starts = [F.date_sub(F.lit(first_week).cast("date"), 7 * WEEKS_AHEAD * k) for k in range(1, BACK_TESTS + 1)]
    tried = series.select("*", F.explode(F.array(*starts)).alias("start"))
    tried = tried.select("*", F.explode(F.array(*map(F.lit, SMOOTHING))).alias("smoothing"))
    tried = tried.withColumn("level", _level(F.col("start"), F.col("smoothing")))
    tried = tried.select("*", F.explode(F.array(*map(F.lit, SEASONAL))).alias("seasonal"))

    def squared(total: Column, k: Column) -> Column:
        week = F.date_add("start", k * 7)
        return total + F.pow(people_in(week) - _expected(F.col("level"), F.col("seasonal"), week), F.lit(2))

    error = F.aggregate(F.sequence(F.lit(0), F.lit(WEEKS_AHEAD - 1)), F.lit(0.0), squared)
    errors = tried.groupBy("region", "smoothing", "seasonal").agg(F.sum(error).alias("error"))
    best = F.min(F.struct("error", "seasonal", "smoothing")).alias("best")
    return errors.groupBy("region").agg(best).select("region", "best.smoothing", "best.seasonal")


def weekly_forecast(series: DataFrame, first_week: str) -> DataFrame:
    """Expected, last year's and actual people of each region in the eight weeks from the Monday ``first_week`` on.

    The forecast reads only weeks before ``first_week``. A region without leads is expected to have none.
    """
    start = F.lit(first_week).cast("date")
    rows = series.join(chosen_smoothing(series, first_week), "region").withColumn("level", _level(start, F.col("smoothing")))
    weeks = F.sequence(start, F.date_add(start, 7 * (WEEKS_AHEAD - 1)), F.expr("interval 7 days"))
    rows = rows.select("*", F.explode(weeks).alias("week"))
    return rows.select(
        "region", "week",
        _expected(F.col("level"), F.col("seasonal"), F.col("week")).alias("forecast"),
        people_in(F.date_sub("week", YEAR_OF_WEEKS)).alias("last_year"),
        people_in(F.col("week")).alias("actual"),
    )


def lead_forecast_job(spark: SparkSession, root, first_week: str = "2026-07-06", rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Forecast each region's weekly qualified leads, beside last year's and, where known, the actual ones.

    The lead table is reduced to one row per region once; that small table is checkpointed for the back-test.
    """
    t = tables_of(spark, root)
    series = weekly_series(t.leads(), t.roster(), t.roster_countries(), rules).checkpoint()
    return weekly_forecast(series, first_week)
