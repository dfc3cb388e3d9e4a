"""DuckDB SQL fragments shared by the reference SQL of the reports.

The reference SQL states each report directly (``COUNT(DISTINCT ...)``,
window de-duplication), independently of the Spark plans, and runs over the
source tables registered as views under their own names. Tests compare each
report with its reference SQL.
"""

from __future__ import annotations

from leadscope.rules import DEFAULT_RULES, MONTH_ABBREVIATIONS


def sql_list(values) -> str:
    return "(" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + ")"


R = DEFAULT_RULES

BRAND = sql_list(R.brand_themes)
USER_TYPES = sql_list(R.user_types)
PAID = sql_list(R.paid_channels)
ORGANIC_WIDE = sql_list(R.organic_wide)
ORGANIC_NARROW = sql_list(R.organic_narrow)
EXCLUDED = sql_list(R.excluded_markets)

# Each lead id's newest export.
CURRENT_LEADS = (
    "cur AS (SELECT * FROM leads QUALIFY row_number() OVER (PARTITION BY ID ORDER BY Modified_Time DESC) = 1)"
)
DISTINCT_THEMES = "dth AS (SELECT DISTINCT * FROM themes)"
DISTINCT_STATS = "dst AS (SELECT DISTINCT * FROM ad_stats)"

BASE = "Junk = 'false' AND PRODUCT_GROUP = 'AD_GROUP'"
QUALIFIED = f"{BASE} AND isHaveToBeRemoved = 'Non Junk Email' AND User_Type IN {USER_TYPES}"
SEARCH_TYPE = "(FIRST_SRC_CAMPAIGN_TYPE IS NULL OR FIRST_SRC_CAMPAIGN_TYPE NOT IN ('Display', 'Performance Max'))"
NON_BRAND_LEAD = f"(FIRST_SRC_THEME IS NOT NULL AND FIRST_SRC_THEME NOT IN {BRAND})"
NON_BRAND_THEME = f"(Theme IS NOT NULL AND Theme NOT IN {BRAND})"
CHANNEL = "COALESCE(Source_Medium, Source___Medium)"
CONVERTED = "Conversion = 'converted'"


def parsed(col: str) -> str:
    return f"CAST(try_strptime(substr({col}, 1, 11), '%d %b %Y') AS DATE)"


def crm_ym(col: str = "Created_Time") -> str:
    cases = " ".join(f"WHEN '{m}' THEN '{i + 1:02d}'" for i, m in enumerate(MONTH_ABBREVIATIONS))
    return f"(substr({col}, 8, 4) || '-' || (CASE substr({col}, 4, 3) {cases} END))"


LEAD_PERIOD = (
    f"CASE WHEN {parsed('Created_Time')} BETWEEN DATE '2026-01-01' AND DATE '2026-06-30' THEN 'H12026' "
    "WHEN substr(Created_Time, 8, 4) IN ('2025', '2024') THEN substr(Created_Time, 8, 4) END"
)
THEME_PERIOD = (
    "CASE WHEN substr(Date, 1, 7) BETWEEN '2026-01' AND '2026-06' THEN 'H12026' "
    "WHEN substr(Date, 1, 4) IN ('2025', '2024') THEN substr(Date, 1, 4) END"
)
LEAD_YEARS = "substr(Created_Time, 8, 4) IN ('2024', '2025', '2026')"
THEME_YEARS = "substr(Date, 1, 4) IN ('2024', '2025', '2026')"


def rounded(expr: str) -> str:
    return f"CAST(round(sum({expr}), 0) AS BIGINT)"


def spend_sql(country: str, channel: str, brand: bool, by_product: bool) -> str:
    theme = f"Theme IN {BRAND}" if brand else NON_BRAND_THEME
    prod = ", Product AS product" if by_product else ""
    prod_g = ", product" if by_product else ""
    return f"""
WITH {DISTINCT_THEMES},
f AS (
  SELECT {THEME_PERIOD} AS yr{prod}, Valid_Sales_Leads_First_Source AS l, Cost AS c
  FROM dth
  WHERE CampaignCountry = '{country}' AND {CHANNEL} = '{channel}' AND {theme}
    AND Lead_Type = 'All Leads' AND {THEME_YEARS}
)
SELECT yr{prod_g}, {rounded('l')} AS leads, {rounded('c')} AS spend_usd
FROM f WHERE yr IS NOT NULL GROUP BY yr{prod_g}
"""


def funnel_sql(
    where: str,
    groups: dict[str, str],
    identity: str = "Email",
    leads_name: str = "total_leads",
    country: str | None = "italy",
    period: bool = True,
) -> str:
    """Distinct identities and converters of qualified current leads by period and groups."""
    g_sel = "".join(f", {expr} AS {name}" for name, expr in groups.items())
    g_names = "".join(f", {name}" for name in groups)
    ctry = f" AND lower(COMMON_COUNTRY_NAME) = '{country}'" if country else ""
    yr_sel = f"{LEAD_PERIOD} AS yr" if period else "1 AS yr"
    keys = ("yr" + g_names) if period else g_names.lstrip(", ")
    return f"""
WITH {CURRENT_LEADS},
f AS (
  SELECT {yr_sel}{g_sel}, {identity} AS ident, Conversion
  FROM cur WHERE {QUALIFIED}{ctry} AND {where}
)
SELECT {keys}, CAST(COUNT(DISTINCT ident) AS BIGINT) AS {leads_name},
       CAST(COUNT(DISTINCT CASE WHEN {CONVERTED} THEN ident END) AS BIGINT) AS convs
FROM f WHERE yr IS NOT NULL GROUP BY {keys}
"""


def product_case(rule_set, col: str = "FIRST_SRC_THEME", otherwise: str | None = None) -> str:
    """DuckDB CASE for an ordered product rule set over upper(theme)."""
    parts = []
    for rule in rule_set:
        conds = []
        for t in rule.terms:
            if t.whole_word:
                conds.append(f"regexp_matches(upper({col}), '\\b{t.text}\\b')")
            else:
                conds.append(f"contains(upper({col}), '{t.text}')")
        parts.append(f"WHEN {' OR '.join(conds)} THEN '{rule.label}'")
    other = col if otherwise is None else otherwise
    return "CASE " + " ".join(parts) + f" ELSE {other} END"


LOCAL_ANY = "regexp_matches(lower(FIRST_SRC_URL_CLEANED), '^/(" + "|".join(R.locale_prefixes) + ")(/|$)')"


def exact_ratio(num: str, den: str, scale: int = 1, places: int = 0) -> str:
    """``num / den * scale`` rounded to ``places`` with halves away from zero, in integer arithmetic.

    ``num`` and ``den`` must be whole numbers; the result is a DOUBLE, NULL when ``den`` is 0.
    """
    p = 10**places
    v = f"(CAST({num} AS HUGEINT) * {scale * p})"
    d = f"CAST({den} AS HUGEINT)"
    return (
        f"(CASE WHEN {d} = 0 THEN NULL ELSE "
        f"CAST(sign({v}) * sign({d}) * ((2 * abs({v}) + abs({d})) // (2 * abs({d}))) AS DOUBLE) / {p} END)"
    )


def name_key(col: str) -> str:
    """Lower-cased name without leading or trailing spaces and tabs."""
    return f"lower(trim({col}, ' ' || chr(9)))"


SEARCH_STATS = "segments_ad_network_type IN ('SEARCH', 'SEARCH_PARTNERS') AND segments_date >= DATE '2024-01-01'"


def click_metric_cols(clicks: str = "sum(metrics_clicks)", impressions: str = "sum(metrics_impressions)",
                      micros: str = "sum(metrics_cost_micros)") -> str:
    return (
        f"CAST({exact_ratio(micros, '1000000', 1, 0)} AS BIGINT) AS spend_inr, "
        f"{exact_ratio(micros, f'{clicks} * 1000000', 1, 0)} AS avg_cpc_inr, "
        f"{exact_ratio(clicks, impressions, 100, 2)} AS ctr_pct"
    )


COHORT_BASE = f"""
{CURRENT_LEADS},
f AS (
  SELECT COMMON_COUNTRY_NAME AS country, substr(Created_Time, 8, 4) AS yr, NON_JUNK_EMAIL AS e, Created_Time,
         CASE WHEN {CONVERTED} THEN date_diff('day', {parsed('Created_Time')}, {parsed('ConversionDate')}) END AS lag
  FROM cur
  WHERE {QUALIFIED} AND Region = 'APAC' AND substr(Created_Time, 8, 4) IN ('2024', '2025', '2026')
    AND substr(Created_Time, 4, 3) IN {sql_list(R.cohort_months)}
)"""

COHORT_COUNTS = """CAST(COUNT(DISTINCT e) AS BIGINT) AS leads,
  CAST(COUNT(DISTINCT CASE WHEN lag BETWEEN 0 AND 30 THEN e END) AS BIGINT) AS convs_30d,
  CAST(COUNT(DISTINCT CASE WHEN lag BETWEEN 0 AND 60 THEN e END) AS BIGINT) AS convs_60d,
  CAST(COUNT(DISTINCT CASE WHEN lag BETWEEN 0 AND 90 THEN e END) AS BIGINT) AS convs_90d"""

COHORT_COUNTRIES = sql_list(R.cohort_countries)

DUPLICATE_SPEND = (
    "(substr(Date, 1, 7) BETWEEN '2026-01' AND '2026-06' AND (Product IS NULL OR Product IN ('ELA', 'LOG360', 'LOG360CLOUD')))"
)
PAID_LEAD = f"{QUALIFIED} AND FIRST_SRC_GRP IN {PAID} AND {NON_BRAND_LEAD} AND {SEARCH_TYPE}"


def lead_family_case() -> str:
    parts = " ".join(f"WHEN lower(PRODUCT) IN {sql_list(v)} THEN '{k}'" for k, v in R.lead_family_products.items())
    return f"CASE {parts} END"


def spend_family_case() -> str:
    parts = " ".join(f"WHEN Product IN {sql_list(v)} THEN '{k}'" for k, v in R.spend_family_products.items())
    return f"CASE {parts} END"


def pct(cur: str, prior: str) -> str:
    return f"CASE WHEN {prior} = 0 THEN NULL ELSE CAST({cur} - {prior} AS DOUBLE) / CAST({prior} AS DOUBLE) * 100 END"


def band(p: str) -> str:
    return f"CASE WHEN {p} IS NULL THEN NULL WHEN {p} >= 10 THEN 'up' WHEN {p} <= -10 THEN 'down' ELSE 'flat' END"


SCORECARD_MEASURES = ("q_leads", "q_convs", "all_leads", "all_convs", "spend_usd", "sem_leads", "sem_convs")
LEAD_SIDE = ("q_leads", "q_convs", "all_leads", "all_convs", "sem_convs")


def scorecard_sql(cur_months, prior_months, family: bool = False) -> str:
    """The roster scorecard: lead measures by region, spend by themes key, current against prior."""
    side_lead = f"CASE WHEN {crm_ym()} IN {sql_list(cur_months)} THEN 'cur' WHEN {crm_ym()} IN {sql_list(prior_months)} THEN 'prior' END"
    side_spend = (
        f"CASE WHEN substr(Date, 1, 7) IN {sql_list(cur_months)} THEN 'cur' "
        f"WHEN substr(Date, 1, 7) IN {sql_list(prior_months)} THEN 'prior' END"
    )
    fam_sel_l = f", {lead_family_case()} AS family" if family else ""
    fam_sel_s = f", {spend_family_case()} AS family" if family else ""
    fam_g = ", family" if family else ""
    fam_where_l = " AND family IS NOT NULL" if family else ""
    if family:
        spend_where = f" AND family IS NOT NULL AND Lead_Type = 'All Leads' AND CampaignCountry IS NOT NULL AND CampaignCountry NOT IN {EXCLUDED}"
        spend_cost = "Cost"
        spend_leads = "l"
    else:
        spend_where = f" AND ch IN {PAID}"
        spend_cost = f"CASE WHEN NOT {DUPLICATE_SPEND} THEN Cost END"
        spend_leads = "CASE WHEN Lead_Type = 'All Leads' THEN l END"
    roster = "region_roster r"
    if family:
        roster = "(SELECT * FROM region_roster, (VALUES ('IDM'), ('SIEM')) fam(family)) r"
    jf = " AND {a}.family = r.family"
    joins = []
    for alias, side in (("c", "cur"), ("p", "prior")):
        joins.append(f"LEFT JOIN lm {alias} ON {alias}.region = r.region AND {alias}.side = '{side}'" + (jf.format(a=alias) if family else ""))
    for alias, side in (("sc", "cur"), ("sp", "prior")):
        joins.append(f"LEFT JOIN sm {alias} ON {alias}.k = r.themes_key AND {alias}.side = '{side}'" + (jf.format(a=alias) if family else ""))
    cols = []
    for m in SCORECARD_MEASURES:
        a, b = ("c", "p") if m in LEAD_SIDE else ("sc", "sp")
        cur = f"CAST(COALESCE({a}.{m}, 0) AS BIGINT)"
        pri = f"CAST(COALESCE({b}.{m}, 0) AS BIGINT)"
        cols.append(f"{cur} AS {m}, {pri} AS {m}_prior, {pct(cur, pri)} AS {m}_yoy_pct, {band(pct(cur, pri))} AS {m}_band")
    fam_out = "r.family, " if family else ""
    return f"""
WITH {CURRENT_LEADS}, {DISTINCT_THEMES},
lx AS (SELECT *, {side_lead} AS side{fam_sel_l} FROM cur),
lm AS (
  SELECT side{fam_g}, rc.region,
    COUNT(DISTINCT CASE WHEN {QUALIFIED} THEN NON_JUNK_EMAIL END) AS q_leads,
    COUNT(DISTINCT CASE WHEN {QUALIFIED} AND {CONVERTED} THEN NON_JUNK_EMAIL END) AS q_convs,
    COUNT(DISTINCT NON_JUNK_EMAIL) AS all_leads,
    COUNT(DISTINCT CASE WHEN {CONVERTED} THEN NON_JUNK_EMAIL END) AS all_convs,
    COUNT(DISTINCT CASE WHEN {PAID_LEAD} AND {CONVERTED} THEN NON_JUNK_EMAIL END) AS sem_convs
  FROM lx JOIN roster_countries rc ON rc.country = lx.COMMON_COUNTRY_NAME
  WHERE {BASE} AND side IS NOT NULL{fam_where_l}
  GROUP BY side{fam_g}, rc.region
),
sx AS (SELECT *, {CHANNEL} AS ch, Valid_Sales_Leads_First_Source AS l, {side_spend} AS side{fam_sel_s} FROM dth),
sm AS (
  SELECT side{fam_g}, CampaignCountry AS k,
    CAST(round(sum({spend_cost}), 0) AS BIGINT) AS spend_usd,
    CAST(round(sum({spend_leads}), 0) AS BIGINT) AS sem_leads
  FROM sx WHERE {NON_BRAND_THEME} AND side IS NOT NULL{spend_where}
  GROUP BY side{fam_g}, CampaignCountry
)
SELECT {fam_out}r.position, r.region, r.owner, {", ".join(cols)}
FROM {roster}
{chr(10).join(joins)}
"""
