"""Jobs that compute reports and store them, and the ingest jobs that build canonical tables.

Every job writes only under paths it is given, or, by default, under the
cluster's shared folder (``spark.checkpoint.dir``). Intermediate results that
several reports read (the current leads of one country, say) are cut from
their lineage with a reliable ``checkpoint()`` into that folder, so a lost
executor costs a re-read of the checkpoint rather than a recomputation of the
whole export log.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadscope.functions import dates
from leadscope.functions.text import resolve_source
from leadscope.plans import ads, cohorts, country, scorecards
from leadscope.rules import DEFAULT_RULES, Rules, comparison_months
from leadscope.session import shared_dir
from leadscope.sinks.reports import partition_marks, read_report, read_reports, to_long, write_reports
from leadscope.sources.schemas import LEADS_COLUMNS, canonical_schema, check_schema, to_canonical
from leadscope.sources.tables import CREATED_MONTH, TableSet, latest_per_key, read_source, tables_of


def default_store(spark: SparkSession) -> str:
    return f"{shared_dir(spark)}/leadscope/reports"


def default_output(spark: SparkSession, name: str) -> str:
    """A new folder for each run, so that results read from an earlier run's table stay readable."""
    return f"{shared_dir(spark)}/leadscope/tables/{name}/{uuid.uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage."""
    return df.checkpoint(eager=True)


def _key_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if not isinstance(f.dataType, T.NumericType)]


def _store_and_read(spark, long: DataFrame, store: str) -> DataFrame:
    """Write the long rows and read back exactly the partitions this write replaced."""
    parts = write_reports(long, store)
    stored = read_reports(spark, store)
    cond = None
    for report, period in parts:
        c = (F.col("report") == report) & (F.col("period") == period)
        cond = c if cond is None else cond | c
    return stored.where(cond)


# ------------------------------------------------------------ scorecards


def regional_scorecard_job(
    spark: SparkSession, root, month: str = "2026-06", store: str | None = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Month and year-to-date regional scorecards, stored in long form for ``month``."""
    t = tables_of(spark, root)
    store = store or default_store(spark)
    cards = scorecards.scorecard_set(
        t.leads(),
        t.themes(),
        t.roster(),
        t.roster_countries(),
        {"scorecard_month": comparison_months(month), "scorecard_ytd": comparison_months(month, ytd=True)},
        rules=rules,
    )
    long = to_long(cards["scorecard_month"], "scorecard_month", month, ["region"], ("position", "owner")).unionByName(
        to_long(cards["scorecard_ytd"], "scorecard_ytd", month, ["region"], ("position", "owner"))
    )
    return _store_and_read(spark, long, store)


def family_scorecard_job(
    spark: SparkSession, root, month: str = "2026-06", store: str | None = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """IDM and SIEM family scorecards of ``month``, stored in long form."""
    t = tables_of(spark, root)
    store = store or default_store(spark)
    card = scorecards.scorecard(t.leads(), t.themes(), t.roster(), t.roster_countries(), month, False, True, rules)
    long = to_long(card, "family_scorecard", month, ["family", "region"], ("position", "owner"))
    return _store_and_read(spark, long, store)


def cohort_report_job(spark: SparkSession, root, store: str | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The APAC conversion cohort grid, stored in long form."""
    t = tables_of(spark, root)
    store = store or default_store(spark)
    grid = cohorts.cohort_grid(t.leads(), rules)
    period = f"{rules.cohort_years[0]}-{rules.cohort_years[-1]}"
    long = to_long(grid, "conversion_cohorts", period, ["country", "yr"])
    return _store_and_read(spark, long, store)


def write_report_long(
    spark: SparkSession, root, month: str = "2026-07", store: str | None = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """The family-by-region report of ``month`` in the shared long schema, read back from the store."""
    t = tables_of(spark, root)
    store = store or default_store(spark)
    rep = scorecards.family_region_counts(t.leads(), t.roster_countries(), month, rules)
    write_reports(to_long(rep, "family_by_region", month, ["region"]), store)
    return read_report(spark, store, "family_by_region", month)


# ------------------------------------------------------------ country deep dives

PASS1_SPEND = (
    "google_nonbrand_spend",
    "google_nonbrand_spend_by_product",
    "google_brand_spend",
    "google_brand_spend_by_product",
    "bing_nonbrand_spend",
    "bing_nonbrand_spend_by_product",
    "bing_brand_spend",
)
PASS1_FUNNEL = (
    "paid_funnel_by_engine_brand",
    "google_nonbrand_funnel_by_product",
    "google_brand_funnel_by_product",
    "bing_nonbrand_funnel_by_product",
    "bing_brand_funnel",
    "channel_mix_first_touch",
    "seo_local_vs_global",
    "channel_profile",
    "top_paid_themes",
    "channel_mix_traffic_group",
)
PASS2 = (
    "google_nonbrand_monthly_funnel",
    "bing_nonbrand_monthly_funnel",
    "monthly_product_spend",
    "top_landing_pages",
)


def _country_tables(spark: SparkSession, root, name: str) -> TableSet:
    """The tables with this country's current leads and distinct spend rows materialised once."""
    t = tables_of(spark, root)
    leads = _as_table(t.leads().where(F.lower(F.col("country")) == name.lower()), "country_leads")
    themes = _as_table(t.themes().where(F.col("country") == name), "country_themes")
    return t.with_frame("leads", leads).with_frame("themes", themes)


def _as_table(df: DataFrame, name: str) -> DataFrame:
    """Write rows that several reports read as Parquet, so that each reads only its columns."""
    path = default_output(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _run_reports(spark, tables: TableSet, names, name: str) -> DataFrame:
    long = None
    for report in names:
        own = {"prefix": DEFAULT_RULES.country_prefixes.get(name.lower(), "")} if report == "top_landing_pages" else {}
        df = getattr(country, report)(spark, tables, country=name, **own)
        part = to_long(df, report, name, _key_columns(df))
        long = part if long is None else long.unionByName(part)
    return long


def country_deep_dive_pass1(
    spark: SparkSession, root, country_name: str = country.DEFAULT_COUNTRY, store: str | None = None
) -> DataFrame:
    """The seventeen spend and funnel reports of one country, stored with the country as period.

    A report that has no rows any more loses its old ones.
    """
    store = store or default_store(spark)
    t = _country_tables(spark, root, country_name)
    long = _run_reports(spark, t, PASS1_SPEND + PASS1_FUNNEL, country_name)
    marks = partition_marks(spark, [*PASS1_SPEND, *PASS1_FUNNEL], country_name)
    return _store_and_read(spark, long.unionByName(marks), store)


def country_deep_dive_pass2(
    spark: SparkSession, root, country_name: str = country.DEFAULT_COUNTRY, store: str | None = None
) -> DataFrame:
    """Monthly ad performance, monthly funnels, product spend and landing pages of one country, stored."""
    store = store or default_store(spark)
    t = _country_tables(spark, root, country_name)
    long = _run_reports(spark, t, PASS2, country_name)
    perf = ads.ad_performance_by_month(t.ad_stats(), t.ad_groups(), t.campaigns(), t.themes(), country_name)
    perf = perf.select("ym", "clicks", "impressions", "spend_inr", "avg_cpc_inr", "ctr_pct")
    long = long.unionByName(to_long(perf, "monthly_ad_performance", country_name, ["ym"]))
    marks = partition_marks(spark, [*PASS2, "monthly_ad_performance"], country_name)
    return _store_and_read(spark, long.unionByName(marks), store)


# ------------------------------------------------------------ ingest


def build_current_leads(spark: SparkSession, root: str, out: str) -> TableSet:
    """Write each lead id's newest export (source columns) to ``out`` once, and return tables reading it.

    The table is partitioned by creation month (``created_ym``, the text month
    key; NULL for rows without one). Reports over the returned
    :class:`TableSet` skip the de-duplication of the export log, and reports
    filtered to months (scorecards, family mixes) read only those folders.
    """
    raw = read_source(spark, root, "leads")
    check_schema(raw, "leads")
    src = [s for s, _, _ in LEADS_COLUMNS]
    current = latest_per_key(raw.select(*src), "ID", "Modified_Time")
    (
        current.withColumn(CREATED_MONTH, dates.crm_month_key("Created_Time"))
        .hint("rebalance", F.col(CREATED_MONTH))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(CREATED_MONTH)
        .parquet(out)
    )
    return TableSet(spark, root, leads_current=True, paths={"leads": out})



def _write_table(df: DataFrame, path: str, partition: str) -> None:
    rows = df.hint("rebalance", F.col(partition))  # large months get several tasks, small ones aren't scattered
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(partition).parquet(path)


def ingest_paths(out: str) -> tuple[str, str]:
    """The accepted table and the quarantine of an ingest output folder.

    Both halves are written in one pass, partitioned by acceptance and month;
    the accepted half is itself a table partitioned by ``ym``.
    """
    return f"{out}/rows/accepted=true", f"{out}/rows/accepted=false"


def _write_split(df: DataFrame, accepted, reason, out: str) -> None:
    """One pass over the input: accepted rows and quarantined rows (with a reason) side by side."""
    (
        df.withColumn("reason", F.when(~accepted, reason))
        .withColumn("accepted", accepted)
        .hint("rebalance", F.col("accepted"), F.col("ym"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("accepted", "ym")
        .parquet(f"{out}/rows")
    )


def _accepted(spark: SparkSession, schema: T.StructType, out: str) -> DataFrame:
    """The accepted rows; none if every row is in quarantine."""
    both = T.StructType([*schema.fields, T.StructField("accepted", T.BooleanType())])
    return spark.read.schema(both).parquet(f"{out}/rows").where("accepted").select(*schema.names)


def ingest_leads_table(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Validate, de-duplicate and rename the lead exports; quarantine rows without a creation month."""
    raw = read_source(spark, root, "leads")
    check_schema(raw, "leads")
    df = to_canonical(raw, "leads").distinct()
    ym = dates.crm_month_key("created_text")
    df = df.select(
        "*",
        dates.parse_crm_date("created_text").alias("created_date"),
        dates.parse_crm_date("conversion_text").alias("conversion_date"),
        ym.alias("ym"),
    )
    year_ok = F.coalesce(dates.crm_year("created_text").rlike(r"^[0-9]{4}\z"), F.lit(False))
    good = F.col("ym").isNotNull() & year_ok
    reason = F.when(F.col("ym").isNull(), F.lit("no creation month")).otherwise(F.lit("creation year not four digits"))
    _write_split(df, good, reason, out)
    schema = T.StructType(
        canonical_schema("leads").fields
        + [
            T.StructField("created_date", T.DateType()),
            T.StructField("conversion_date", T.DateType()),
            T.StructField("ym", T.StringType()),
        ]
    )
    return _accepted(spark, schema, out)


def ingest_leads(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Canonical, month-partitioned lead exports (exact repeats once), read back from the written table."""
    return ingest_leads_table(spark, root, out or default_output(spark, "leads"))


def ingest_themes_table(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Validate, de-duplicate and rename the spend rows; resolve the channel; quarantine rows without a valid date."""
    raw = read_source(spark, root, "themes")
    check_schema(raw, "themes")
    df = to_canonical(raw, "themes").distinct()
    df = df.select(
        "*",
        resolve_source("source_primary", "source_fallback").alias("channel"),
        F.substring("date_text", 1, 7).alias("ym"),
    )
    valid = F.coalesce(
        F.col("date_text").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}")
        & F.try_to_date(F.substring("date_text", 1, 10), "yyyy-MM-dd").isNotNull(),
        F.lit(False),
    )
    _write_split(df, valid, F.lit("no valid date"), out)
    schema = T.StructType(
        canonical_schema("themes").fields
        + [T.StructField("channel", T.StringType()), T.StructField("ym", T.StringType())]
    )
    return _accepted(spark, schema, out)


def ingest_themes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Canonical, month-partitioned spend rows (re-deliveries once), read back from the written table."""
    return ingest_themes_table(spark, root, out or default_output(spark, "themes"))


def latest_names(dim: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """Per id, the name in its latest snapshot that has one."""
    return dim.where(F.col(name_col).isNotNull()).groupBy(id_col).agg(
        F.max_by(name_col, "snapshot_date").alias(name_col)
    )


def ingest_ad_tables_to(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Distinct statistics with the latest names attached; distinct dimension snapshots; orphan ad groups."""
    raw_stats, raw_groups, raw_campaigns = (read_source(spark, root, n) for n in ("ad_stats", "ad_groups", "campaigns"))
    check_schema(raw_stats, "ad_stats")
    check_schema(raw_groups, "ad_groups")
    check_schema(raw_campaigns, "campaigns")
    stats = to_canonical(raw_stats, "ad_stats").distinct()
    groups = to_canonical(raw_groups, "ad_groups")
    camps = to_canonical(raw_campaigns, "campaigns")
    groups.select("ad_group_id", "ad_group_name", "snapshot_date").distinct().write.mode("overwrite").parquet(
        f"{out}/ad_group_names"
    )
    camps.select("campaign_id", "campaign_name", "snapshot_date").distinct().write.mode("overwrite").parquet(
        f"{out}/campaign_names"
    )
    named = (
        stats.withColumn("ym", dates.date_month_key("date"))
        .join(latest_names(camps, "campaign_id", "campaign_name"), "campaign_id", "left")
        .join(latest_names(groups, "ad_group_id", "ad_group_name"), "ad_group_id", "left")
    )
    known = groups.select("ad_group_id").distinct()
    stats.select("ad_group_id").distinct().join(known, "ad_group_id", "left_anti").write.mode("overwrite").parquet(
        f"{out}/orphan_ad_groups"
    )
    cols = ["date", "campaign_id", "ad_group_id", "network", "clicks", "impressions", "cost_micros", "campaign_name", "ad_group_name", "ym"]
    _write_table(named.select(*cols), f"{out}/ad_stats", "ym")
    schema = T.StructType(
        [
            T.StructField("date", T.DateType()),
            T.StructField("campaign_id", T.LongType()),
            T.StructField("ad_group_id", T.LongType()),
            T.StructField("network", T.StringType()),
            T.StructField("clicks", T.LongType()),
            T.StructField("impressions", T.LongType()),
            T.StructField("cost_micros", T.LongType()),
            T.StructField("campaign_name", T.StringType()),
            T.StructField("ad_group_name", T.StringType()),
            T.StructField("ym", T.StringType()),
        ]
    )
    out_df = spark.read.schema(schema).parquet(f"{out}/ad_stats")
    return out_df.select(
        "date", "campaign_id", "ad_group_id", "network", "clicks", "impressions", "cost_micros", "ym",
        "campaign_name", "ad_group_name",
    )


def ingest_ad_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Canonical ad statistics with names attached, read back from the written table."""
    return ingest_ad_tables_to(spark, root, out or default_output(spark, "ads"))
