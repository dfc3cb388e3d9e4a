"""The stored monthly history of each report region, brought up to date when later exports change old leads.

A lead export can arrive long after its creation month was published: the lead
converts, moves to another country or turns out to be junk. The job recounts
every region and month, lists the published counts that no longer hold, and
replaces only the months that differ from what is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadscope.functions import dates
from leadscope.operators import filters as flt
from leadscope.operators.measures import count_identities
from leadscope.plans import sqlparts as q
from leadscope.plans.jobs import materialise
from leadscope.rules import DEFAULT_RULES, Rules
from leadscope.session import shared_dir
from leadscope.sinks.snapshots import has_table
from leadscope.sources.tables import latest_per_key, tables_of

HISTORY_SCHEMA = "region string, leads long, convs long, ym string"


def counts_around(exports: DataFrame, roster_countries: DataFrame, refreshed_at: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Qualified people and converters per region and month, as the exports up to ``refreshed_at`` told them and as all do.

    One pass over the export log: an id keeps its newest export of each side of
    ``refreshed_at``, so at most two rows an id are compared.
    """
    late = F.col("modified_at") > F.lit(refreshed_at).cast("timestamp")
    states = latest_per_key(exports.withColumn("late", late), ["lead_id", "late"], "modified_at")
    newest = F.col("late") == F.max("late").over(Window.partitionBy("lead_id"))
    people = states.withColumn("after", newest).where(flt.qualified_lead(rules))
    people = people.withColumn("ym", dates.crm_month_key("created_text")).where(F.col("ym").isNotNull())
    people = people.join(roster_countries.select("country", "region"), "country")
    before, after, won = ~F.col("late"), F.col("after"), flt.converted(rules)
    return count_identities(
        people, ["region", "ym"], "clean_email",
        {"leads_before": before, "convs_before": before & won, "leads_after": after, "convs_after": after & won},
    )


def read_history(spark: SparkSession, store: str) -> DataFrame:
    """The stored counts; regions and months without people have no row."""
    rows = spark.read.schema(HISTORY_SCHEMA).parquet(store)
    return rows.where(F.col("leads") > 0).select("region", "ym", "leads", "convs")


def update_history(counts: DataFrame, store: str) -> None:
    """Replace the stored months that differ from ``counts`` (region, ym, leads, convs); leave the others as they are.

    A region that has lost all its people in a month is stored with zeros, so
    that a month without any people still replaces its old rows.
    """
    spark = counts.sparkSession
    stored = read_history(spark, store) if has_table(spark, store) else spark.createDataFrame([], HISTORY_SCHEMA)
    old = stored.select("region", "ym", F.col("leads").alias("old_leads"), F.col("convs").alias("old_convs"))
    both = counts.join(old, ["region", "ym"], "full").na.fill(0)
    differs = (F.col("leads") != F.col("old_leads")) | (F.col("convs") != F.col("old_convs"))
    stale = F.max(differs).over(Window.partitionBy("ym"))
    changes = materialise(both.withColumn("stale", stale).where("stale").select("region", "leads", "convs", "ym"))
    if not changes.isEmpty():
        changes.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ym").parquet(store)


def restate_region_history(
    spark: SparkSession, root, refreshed_at: str = "2026-07-01T00:00:00Z", store: str | None = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Update the stored history and return every monthly count that changed since ``refreshed_at``."""
    t = tables_of(spark, root)
    counts = materialise(counts_around(t.lead_exports(), t.roster_countries(), refreshed_at, rules))
    now = counts.select("region", "ym", F.col("leads_after").alias("leads"), F.col("convs_after").alias("convs"))
    update_history(now, store or f"{shared_dir(spark)}/leadscope/region_history")
    changed = (F.col("leads_before") != F.col("leads_after")) | (F.col("convs_before") != F.col("convs_after"))
    return counts.where(changed)


# ------------------------------------------------------------ reference SQL (DuckDB)


def _counts_sql(where: str) -> str:
    return f"""
  SELECT rc.region, {q.crm_ym()} AS ym, COUNT(DISTINCT NON_JUNK_EMAIL) AS leads,
         COUNT(DISTINCT CASE WHEN {q.CONVERTED} THEN NON_JUNK_EMAIL END) AS convs
  FROM (SELECT * FROM leads WHERE {where} QUALIFY row_number() OVER (PARTITION BY ID ORDER BY Modified_Time DESC) = 1) s
  JOIN roster_countries rc ON rc.country = s.COMMON_COUNTRY_NAME
  WHERE {q.QUALIFIED} AND {q.crm_ym()} IS NOT NULL GROUP BY ALL"""


RESTATE_REGION_HISTORY_SQL = f"""
WITH b AS ({_counts_sql("Modified_Time <= TIMESTAMP '2026-07-01 00:00:00'")}),
a AS ({_counts_sql("true")}),
j AS (
  SELECT region, ym, COALESCE(b.leads, 0) AS leads_before, COALESCE(b.convs, 0) AS convs_before,
         COALESCE(a.leads, 0) AS leads_after, COALESCE(a.convs, 0) AS convs_after
  FROM b FULL JOIN a USING (region, ym)
)
SELECT * FROM j WHERE leads_before <> leads_after OR convs_before <> convs_after
"""

REFERENCE_SQL = {"restate_region_history": RESTATE_REGION_HISTORY_SQL}
