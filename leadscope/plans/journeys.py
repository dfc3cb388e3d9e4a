"""How leads come in and convert over time: weekly pacing, the conversion curve, and channels that open and close.

The lead table is reduced to counts per week, day or channel pair before any
ordering or comparison, so what the later steps read is bounded by the
calendar and the list of channels, not by the number of leads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadscope.functions import dates
from leadscope.operators import filters as flt
from leadscope.operators.compare import yoy_pct
from leadscope.operators.measures import count_identities
from leadscope.plans import sqlparts as q
from leadscope.rules import DEFAULT_RULES, Rules
from leadscope.sources.tables import flag, tables_of

# A year earlier in whole weeks, so that a Monday is compared with a Monday.
YEAR_OF_WEEKS = 364


def weekly_pacing(
    leads: DataFrame, roster: DataFrame, roster_countries: DataFrame, first_week: str, last_week: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Qualified people and converters per roster region and week (Monday to Sunday), beside the week 364 days earlier.

    Each weekly count is laid out twice, once for its own week and once for the
    week it is the prior of, so leads are counted once.
    """
    week = F.trunc(dates.parse_crm_date("created_text"), "week")
    people = leads.where(flt.qualified_lead(rules)).withColumn("week", week)
    first, last = F.lit(first_week).cast("date"), F.lit(last_week).cast("date")
    people = people.where(F.col("week").between(F.date_sub(first, YEAR_OF_WEEKS), last))
    people = people.join(roster_countries.select("country", "region"), "country")
    counts = count_identities(people, ["region", "week"], "clean_email", {"n": F.lit(True), "c": flt.converted(rules)})
    zero = F.lit(0).cast("bigint")

    def side(week, *values):
        names = ("leads", "convs", "leads_prior", "convs_prior")
        return F.struct(week.alias("week"), *[v.alias(name) for v, name in zip(values, names)])

    sides = F.array(
        side(F.col("week"), F.col("n"), F.col("c"), zero, zero),
        side(F.date_add("week", YEAR_OF_WEEKS), zero, zero, F.col("n"), F.col("c")),
    )
    measures = ("leads", "leads_prior", "convs", "convs_prior")
    laid = counts.select("region", F.explode(sides).alias("s")).select("region", "s.*")
    laid = laid.groupBy("region", "week").agg(*[F.sum(m).alias(m) for m in measures])
    weeks = F.sequence(first, last, F.expr("interval 7 days"))
    grid = roster.select("region", F.explode(weeks).alias("week"))
    out = grid.join(laid, ["region", "week"], "left").na.fill(0, list(measures))
    return out.select(
        "region", "week",
        "leads", "leads_prior", yoy_pct(F.col("leads"), F.col("leads_prior")).alias("leads_yoy_pct"),
        "convs", "convs_prior", yoy_pct(F.col("convs"), F.col("convs_prior")).alias("convs_yoy_pct"),
    )


def curve(leads: DataFrame, as_of: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The Kaplan-Meier estimate of the share of leads converted by each day after creation, per creation year.

    A lead not converted by ``as_of`` leaves the group at risk at its age on
    that day, so young leads don't pull the rate down. Converted leads without
    a usable conversion date are left out.
    """
    created, closed = dates.parse_crm_date("created_text"), dates.parse_crm_date("conversion_text")
    end = F.lit(as_of).cast("date")
    df = leads.where(flt.qualified_lead(rules)).select(
        created.alias("created"), closed.alias("closed"), (flag(flt.converted(rules)) == 1).alias("won")
    )
    df = df.withColumn("yr", F.year("created").cast("string"))
    df = df.where((F.col("created") <= end) & F.col("yr").isin(*rules.report_years))
    df = df.where(~F.col("won") | F.coalesce(F.col("closed") >= F.col("created"), F.lit(False)))
    seen = F.col("won") & (F.col("closed") <= end)
    days = df.select(
        "yr", F.datediff(F.when(seen, F.col("closed")).otherwise(end), "created").alias("day"), flag(seen).alias("seen")
    )
    # One row per year and day from here on.
    days = days.groupBy("yr", "day").agg(F.count("*").alias("ended"), F.sum("seen").alias("converted"))
    by_day = Window.partitionBy("yr").orderBy("day")
    days = days.withColumn("at_risk", F.sum("ended").over(by_day.rowsBetween(0, Window.unboundedFollowing)))
    kept = F.product(1 - F.col("converted") / F.col("at_risk")).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    return days.withColumn("rate_pct", 100 * (1 - kept)).where(F.col("converted") > 0).select(
        "yr", "day", "at_risk", "converted", "rate_pct"
    )


def assists(leads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Converted people by the channel of their first lead and the channel of their first converted lead."""
    person = F.lower(F.trim("email"))
    df = leads.where(flt.qualified_lead(rules) & (person != "")).select(
        person.alias("person"),
        F.struct(dates.parse_crm_date("created_text").alias("created"), "lead_id", "channel").alias("lead"),
        flt.converted(rules).alias("won"),
    )
    people = df.where(F.col("lead.created").isNotNull()).groupBy("person").agg(
        F.min("lead").alias("opening"), F.min(F.when(F.col("won"), F.col("lead"))).alias("closing")
    )
    return people.where(F.col("closing").isNotNull()).groupBy(
        F.col("opening.channel").alias("opening_channel"), F.col("closing.channel").alias("closing_channel")
    ).agg(
        F.count("*").alias("people"),
        F.sum(flag(F.col("opening.lead_id") != F.col("closing.lead_id"))).alias("returning"),
        F.avg(F.datediff("closing.created", "opening.created")).alias("avg_days"),
    )


# ------------------------------------------------------------ named reports


def weekly_lead_pacing(
    spark: SparkSession, root, first_week: str = "2023-09-25", last_week: str = "2026-09-28", rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Week-by-week qualified people and converters per region against the same week a year earlier."""
    t = tables_of(spark, root)
    return weekly_pacing(t.leads(), t.roster(), t.roster_countries(), first_week, last_week, rules)


def conversion_curve(spark: SparkSession, root, as_of: str = "2026-07-31", rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Share of leads converted by each day after creation, per creation year, as known on ``as_of``."""
    return curve(tables_of(spark, root).leads(), as_of, rules)


def channel_assist_matrix(spark: SparkSession, root, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Which channel first brought converted people in, and which brought the enquiry that converted."""
    return assists(tables_of(spark, root).leads(), rules)


# ------------------------------------------------------------ reference SQL (DuckDB)

WEEKLY_LEAD_PACING_SQL = f"""
WITH {q.CURRENT_LEADS},
f AS (
  SELECT rc.region, CAST(date_trunc('week', {q.parsed('Created_Time')}) AS DATE) AS week, NON_JUNK_EMAIL AS e, Conversion
  FROM cur JOIN roster_countries rc ON rc.country = cur.COMMON_COUNTRY_NAME WHERE {q.QUALIFIED}
),
n AS (
  SELECT region, week, COUNT(DISTINCT e) AS leads, COUNT(DISTINCT CASE WHEN {q.CONVERTED} THEN e END) AS convs
  FROM f GROUP BY ALL
),
g AS (
  SELECT region, CAST(w AS DATE) AS week FROM region_roster,
    (SELECT unnest(generate_series(DATE '2023-09-25', DATE '2026-09-28', INTERVAL 7 DAY)) AS w)
),
j AS (
  SELECT g.region, g.week, COALESCE(n.leads, 0) AS leads, COALESCE(p.leads, 0) AS leads_prior,
         COALESCE(n.convs, 0) AS convs, COALESCE(p.convs, 0) AS convs_prior
  FROM g LEFT JOIN n ON n.region = g.region AND n.week = g.week
         LEFT JOIN n p ON p.region = g.region AND p.week = g.week - 364
)
SELECT region, week, leads, leads_prior, {q.pct('leads', 'leads_prior')} AS leads_yoy_pct,
       convs, convs_prior, {q.pct('convs', 'convs_prior')} AS convs_yoy_pct
FROM j
"""

CONVERSION_CURVE_SQL = f"""
WITH {q.CURRENT_LEADS},
d AS (
  SELECT {q.parsed('Created_Time')} AS created, {q.parsed('ConversionDate')} AS closed,
         COALESCE({q.CONVERTED}, false) AS won
  FROM cur WHERE {q.QUALIFIED}
),
e AS (
  SELECT CAST(year(created) AS VARCHAR) AS yr, won AND closed <= DATE '2026-07-31' AS seen,
         CASE WHEN won AND closed <= DATE '2026-07-31' THEN closed ELSE DATE '2026-07-31' END - created AS day
  FROM d WHERE created BETWEEN DATE '2024-01-01' AND DATE '2026-07-31' AND (NOT won OR closed >= created)
),
c AS (SELECT yr, day, count(*) AS converted FROM e WHERE seen GROUP BY ALL),
r AS (
  SELECT c.yr, c.day, c.converted, (SELECT count(*) FROM e WHERE e.yr = c.yr AND e.day >= c.day) AS at_risk FROM c
)
SELECT yr, CAST(day AS INTEGER) AS day, at_risk, converted,
       100 * (1 - product(1 - converted / at_risk) OVER (PARTITION BY yr ORDER BY day)) AS rate_pct
FROM r
"""

CHANNEL_ASSIST_MATRIX_SQL = f"""
WITH {q.CURRENT_LEADS},
f AS (
  SELECT lower(trim(Email)) AS person, {q.parsed('Created_Time')} AS created, ID, FIRST_SRC_GRP AS channel, Conversion
  FROM cur WHERE {q.QUALIFIED} AND trim(Email) <> '' AND {q.parsed('Created_Time')} IS NOT NULL
),
o AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY person ORDER BY created, ID) = 1),
c AS (SELECT * FROM f WHERE {q.CONVERTED} QUALIFY row_number() OVER (PARTITION BY person ORDER BY created, ID) = 1)
SELECT o.channel AS opening_channel, c.channel AS closing_channel, count(*) AS people,
       count(*) FILTER (WHERE o.ID <> c.ID) AS returning, avg(c.created - o.created) AS avg_days
FROM o JOIN c USING (person) GROUP BY ALL
"""

REFERENCE_SQL = {
    "weekly_lead_pacing": WEEKLY_LEAD_PACING_SQL,
    "conversion_curve": CONVERSION_CURVE_SQL,
    "channel_assist_matrix": CHANNEL_ASSIST_MATRIX_SQL,
}
