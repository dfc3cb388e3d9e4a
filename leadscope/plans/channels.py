"""How channels work together: shared audiences from stored summaries, and what each one adds to conversions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadscope.functions import dates
from leadscope.operators import filters as flt
from leadscope.plans import sqlparts as q
from leadscope.plans.jobs import default_output
from leadscope.rules import DEFAULT_RULES, Rules
from leadscope.sources.tables import tables_of

# 2 ** 14 entries: sizes are within about 2 % and shared parts within 2 % of the joint size, at most 128 kB a summary.
SKETCH_SIZE = 14


def person() -> Column:
    """The person behind a lead: the address in lower case without outer spaces."""
    return F.lower(F.trim("email"))


# ------------------------------------------------------------ audiences


def store_audiences(leads: DataFrame, path: str, rules: Rules = DEFAULT_RULES) -> None:
    """Write one summary of the qualified people per channel and creation month: a mergeable sketch, not their addresses."""
    rows = leads.where(flt.qualified_lead(rules) & F.col("channel").isNotNull() & (person() != ""))
    rows = rows.select("channel", dates.crm_month_key("created_text").alias("ym"), person().alias("person"))
    summaries = rows.where(F.col("ym").isNotNull()).groupBy("ym", "channel").agg(F.theta_sketch_agg("person", SKETCH_SIZE).alias("people"))
    summaries.write.mode("overwrite").parquet(path)


def audience_overlap(summaries: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """People of every two channels and those whom both reached, in any of the months, from stored summaries alone.

    Each channel has one row once its months are merged, so the pairs are as few as the result has rows.
    """
    months = summaries.where(F.col("ym").between(first_month, last_month))
    merged = months.groupBy("channel").agg(F.theta_union_agg("people", SKETCH_SIZE).alias("people"))
    everyone = merged.agg(F.array_sort(F.collect_list(F.struct("channel", "people"))).alias("all"))
    later = F.transform("all", lambda a, i: F.transform(F.slice("all", i + 2, F.size("all")), lambda b: F.struct(a.alias("a"), b.alias("b"))))

    def size(sketch: Column) -> Column:
        return F.theta_sketch_estimate(sketch).cast("double")

    return everyone.select(F.explode(F.flatten(later)).alias("p")).select(
        F.col("p.a.channel").alias("channel_a"),
        F.col("p.b.channel").alias("channel_b"),
        size(F.col("p.a.people")).alias("people_a"),
        size(F.col("p.b.people")).alias("people_b"),
        size(F.theta_intersection("p.a.people", "p.b.people")).alias("people_both"),
    )


def audience_overlap_job(
    spark: SparkSession, root, first_month: str = "2025-07", last_month: str = "2026-06", store: str | None = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Store the monthly audience summaries, then answer from them how many people any two channels share.

    Later questions, for any range of months, need only ``audience_overlap`` over the stored table.
    """
    store = store or default_output(spark, "audiences")
    store_audiences(tables_of(spark, root).leads(), store, rules)
    return audience_overlap(spark.read.parquet(store), first_month, last_month)


# ------------------------------------------------------------ removal effect


def journey_steps(leads: DataFrame) -> DataFrame:
    """Every step of people's journeys: source and target (structs of kind and channel), with the number of steps.

    ``leads`` has person, created, lead_id, channel and won. A journey runs from ``start`` through the channels of the
    person's leads and ends in ``won`` right after the first converted one, else in ``lost``. Leads are put in order day by
    day, and then the days of a person, so nobody's leads are ever sorted together, however many there are.
    """
    closing = leads.where("won").groupBy("person").agg(F.min(F.struct("created", "lead_id")).alias("closing"))
    kept = leads.join(closing, "person", "left").where(F.col("closing").isNull() | (F.struct("created", "lead_id") <= F.col("closing")))

    def at(kind: str, channel: Column | None = None) -> Column:
        return F.struct(F.lit(kind).alias("kind"), (F.lit(None).cast("string") if channel is None else channel).alias("channel"))

    in_day = Window.partitionBy("person", "created").orderBy("lead_id")
    within = kept.select(at("channel", F.col("channel")).alias("source"), F.lead(at("channel", F.col("channel"))).over(in_day).alias("target"))
    lead = F.struct("lead_id", "channel")
    days = kept.groupBy("person", "created").agg(F.min(lead).alias("first"), F.max(lead).alias("last"), F.max(F.col("won").cast("int")).alias("won"))
    in_time = Window.partitionBy("person").orderBy("created")
    days = days.select(
        F.lag("created").over(in_time).isNull().alias("opens"),
        at("channel", F.col("first.channel")).alias("first"),
        at("channel", F.col("last.channel")).alias("last"),
        F.when(F.col("won") == 1, at("won")).otherwise(F.coalesce(F.lead(at("channel", F.col("first.channel"))).over(in_time), at("lost"))).alias("next"),
    )
    start, onward = F.struct(at("start").alias("source"), F.col("first").alias("target")), F.struct(F.col("last").alias("source"), F.col("next").alias("target"))
    across = days.select(F.explode(F.when(F.col("opens"), F.array(start, onward)).otherwise(F.array(onward))).alias("step"))
    steps = within.where(F.col("target").isNotNull()).union(across.select("step.*"))
    return steps.groupBy("source", "target").agg(F.count("*").alias("steps"))


def removal_effects(steps: list[tuple]) -> dict[str | None, float | None]:
    """The share of won journeys lost without each channel, from (source, target, steps) with (kind, channel) places.

    The chance to win from each place solves one linear equation per place. Taking a channel out sends every step into
    it to ``lost``. None where nothing was won.
    """
    places = sorted({s for s, _, _ in steps}, key=lambda p: (p[0] != "start", p[1] is not None, p[1] or ""))
    at = {place: k for k, place in enumerate(places)}
    moves, wins = np.zeros((len(places), len(places))), np.zeros(len(places))
    for source, target, count in steps:
        if target[0] == "channel":
            moves[at[source], at[target]] += count
        elif target[0] == "won":
            wins[at[source]] += count
    total = np.bincount([at[s] for s, _, _ in steps], [n for _, _, n in steps], len(places))
    moves, wins = moves / total[:, None], wins / total

    def chance(removed: int | None = None) -> float:
        open_ = moves.copy()
        if removed is not None:
            open_[:, removed] = 0
        return float(np.linalg.solve(np.eye(len(places)) - open_, wins)[0])

    now = chance()
    return {channel: 1 - chance(k) / now if now > 0 else None for (kind, channel), k in at.items() if kind == "channel"}


def removal_effect(leads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Conversions shared among channels by how many would be lost without each one.

    The journeys are reduced to the number of steps between any two channels; only these reach the driver, which solves
    an equation per channel. Returns channel (NULL is one), people (whose journey has it), removal_effect and credit.
    """
    rows = leads.where(flt.qualified_lead(rules) & (person() != "")).select(
        person().alias("person"), dates.parse_crm_date("created_text").alias("created"), "lead_id", "channel",
        F.coalesce(flt.converted(rules), F.lit(False)).alias("won"),
    )
    rows = rows.where(F.col("created").isNotNull()).checkpoint()
    steps = [((r["source"]["kind"], r["source"]["channel"]), (r["target"]["kind"], r["target"]["channel"]), r["steps"]) for r in journey_steps(rows).collect()]
    effects = removal_effects(steps) if steps else {}
    won, whole = sum(n for _, target, n in steps if target[0] == "won"), sum(e or 0 for e in effects.values())
    shares = [(c, e, won * e / whole if whole else 0.0) for c, e in effects.items()]
    credit = rows.sparkSession.createDataFrame(shares, "_channel string, removal_effect double, credit double")

    closing = rows.where("won").groupBy("person").agg(F.min(F.struct("created", "lead_id")).alias("closing"))
    first = rows.groupBy("person", "channel").agg(F.min(F.struct("created", "lead_id")).alias("first"))
    reached = first.join(closing, "person", "left").where(F.col("closing").isNull() | (F.col("first") <= F.col("closing")))
    people = reached.groupBy("channel").agg(F.count("*").alias("people"))
    return people.join(credit, F.col("channel").eqNullSafe(F.col("_channel"))).select("channel", "people", "removal_effect", "credit")


def channel_removal_effect(spark: SparkSession, root, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """What each first-touch channel adds to all conversions, beyond crediting the first touch alone."""
    return removal_effect(tables_of(spark, root).leads(), rules)


AUDIENCE_OVERLAP_SQL = f"""
WITH {q.CURRENT_LEADS},
f AS (
  SELECT DISTINCT FIRST_SRC_GRP AS channel, lower(trim(Email)) AS person FROM cur
  WHERE {q.QUALIFIED} AND FIRST_SRC_GRP IS NOT NULL AND trim(Email) <> '' AND {q.crm_ym()} BETWEEN '2025-07' AND '2026-06'),
n AS (SELECT channel, count(*) AS people FROM f GROUP BY 1),
b AS (SELECT x.channel AS a, y.channel AS b, count(*) AS shared FROM f x JOIN f y USING (person) GROUP BY ALL)
SELECT x.channel AS channel_a, y.channel AS channel_b, x.people AS people_a, y.people AS people_b, coalesce(shared, 0) AS people_both
FROM n x JOIN n y ON x.channel < y.channel LEFT JOIN b ON b.a = x.channel AND b.b = y.channel
"""
