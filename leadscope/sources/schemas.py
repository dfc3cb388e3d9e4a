"""Declared schemas of the source tables and their canonical column names.

Source files keep the CRM and ad-platform column names. Scans check that every
declared column is present with its declared type and rename it to a canonical
snake_case name, so the operators never depend on source spelling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# (source column, canonical column, type) in source order.
LEADS_COLUMNS: tuple[tuple[str, str, T.DataType], ...] = (
    ("ID", "lead_id", T.LongType()),
    ("Email", "email", T.StringType()),
    ("NON_JUNK_EMAIL", "clean_email", T.StringType()),
    ("Created_Time", "created_text", T.StringType()),
    ("Conversion", "conversion_status", T.StringType()),
    ("ConversionDate", "conversion_text", T.StringType()),
    ("Junk", "junk", T.StringType()),
    ("User_Type", "user_type", T.StringType()),
    ("isHaveToBeRemoved", "email_status", T.StringType()),
    ("PRODUCT_GROUP", "portfolio", T.StringType()),
    ("PRODUCT", "product", T.StringType()),
    ("COMMON_COUNTRY_NAME", "country", T.StringType()),
    ("Region", "crm_region", T.StringType()),
    ("FIRST_SRC_GRP", "channel", T.StringType()),
    ("NEW_TRAFFIC_SRC_GRP", "traffic_group", T.StringType()),
    ("FIRST_SRC_THEME", "theme", T.StringType()),
    ("FIRST_SRC_CAMPAIGN_TYPE", "campaign_type", T.StringType()),
    ("FIRST_SRC_URL_CLEANED", "landing_url", T.StringType()),
    ("Modified_Time", "modified_at", T.TimestampType()),
)

THEMES_COLUMNS: tuple[tuple[str, str, T.DataType], ...] = (
    ("Date", "date_text", T.StringType()),
    ("CampaignCountry", "country", T.StringType()),
    ("Source_Medium", "source_primary", T.StringType()),
    ("Source___Medium", "source_fallback", T.StringType()),
    ("Theme", "theme", T.StringType()),
    ("Product", "product", T.StringType()),
    ("Lead_Type", "lead_type", T.StringType()),
    ("CampaignName", "campaign_name", T.StringType()),
    ("AdGroupName", "ad_group_name", T.StringType()),
    ("Cost", "cost_usd", T.DecimalType(18, 2)),
    ("Valid_Sales_Leads_First_Source", "attributed_leads", T.DecimalType(18, 2)),
)

AD_STATS_COLUMNS: tuple[tuple[str, str, T.DataType], ...] = (
    ("segments_date", "date", T.DateType()),
    ("campaign_id", "campaign_id", T.LongType()),
    ("ad_group_id", "ad_group_id", T.LongType()),
    ("segments_ad_network_type", "network", T.StringType()),
    ("metrics_clicks", "clicks", T.LongType()),
    ("metrics_impressions", "impressions", T.LongType()),
    ("metrics_cost_micros", "cost_micros", T.LongType()),
)

AD_GROUPS_COLUMNS: tuple[tuple[str, str, T.DataType], ...] = (
    ("ad_group_id", "ad_group_id", T.LongType()),
    ("ad_group_name", "ad_group_name", T.StringType()),
    ("campaign_id", "campaign_id", T.LongType()),
    ("ad_group_status", "ad_group_status", T.StringType()),
    ("snapshot_date", "snapshot_date", T.DateType()),
)

CAMPAIGNS_COLUMNS: tuple[tuple[str, str, T.DataType], ...] = (
    ("campaign_id", "campaign_id", T.LongType()),
    ("campaign_name", "campaign_name", T.StringType()),
    ("campaign_status", "campaign_status", T.StringType()),
    ("advertising_channel_type", "advertising_channel_type", T.StringType()),
    ("snapshot_date", "snapshot_date", T.DateType()),
)

ROSTER_COLUMNS: tuple[tuple[str, str, T.DataType], ...] = (
    ("position", "position", T.IntegerType()),
    ("region", "region", T.StringType()),
    ("owner", "owner", T.StringType()),
    ("themes_key", "themes_key", T.StringType()),
)

ROSTER_COUNTRIES_COLUMNS: tuple[tuple[str, str, T.DataType], ...] = (
    ("country", "country", T.StringType()),
    ("region", "region", T.StringType()),
)

TABLE_COLUMNS: dict[str, tuple[tuple[str, str, T.DataType], ...]] = {
    "leads": LEADS_COLUMNS,
    "themes": THEMES_COLUMNS,
    "ad_stats": AD_STATS_COLUMNS,
    "ad_groups": AD_GROUPS_COLUMNS,
    "campaigns": CAMPAIGNS_COLUMNS,
    "region_roster": ROSTER_COLUMNS,
    "roster_countries": ROSTER_COUNTRIES_COLUMNS,
}


class SchemaError(ValueError):
    """A source lacks a declared column or holds it under another type."""


def source_schema(table: str) -> T.StructType:
    """The declared source schema of a table, in source order."""
    return T.StructType([T.StructField(src, typ, True) for src, _, typ in TABLE_COLUMNS[table]])


def canonical_schema(table: str) -> T.StructType:
    return T.StructType([T.StructField(canon, typ, True) for _, canon, typ in TABLE_COLUMNS[table]])


def _same_type(found: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.TimestampType):
        return isinstance(found, (T.TimestampType, T.TimestampNTZType))
    return found == declared


def check_schema(df: DataFrame, table: str) -> None:
    """Raise :class:`SchemaError` unless every declared column is present and typed as declared."""
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for src, _, typ in TABLE_COLUMNS[table]:
        if src not in found:
            problems.append(f"missing column {src}")
        elif not _same_type(found[src], typ):
            problems.append(f"column {src} is {found[src].simpleString()}, expected {typ.simpleString()}")
    if problems:
        raise SchemaError(f"{table}: " + "; ".join(problems))


def to_canonical(df: DataFrame, table: str, keep: list[str] | None = None) -> DataFrame:
    """Check the schema and select the declared columns under their canonical names (plus ``keep`` as they are)."""
    check_schema(df, table)
    return df.select([df[src].alias(canon) for src, canon, _ in TABLE_COLUMNS[table]] + [df[k] for k in keep or []])
