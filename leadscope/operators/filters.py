"""Row filters of the reports, as predicates over canonical columns.

Each function returns a ``Column``; callers combine them in one ``where`` so
Catalyst pushes what it can (plain equality and ``IN`` lists) into the Parquet
scan. A predicate that evaluates to NULL drops the row, as in SQL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadscope.functions import dates
from leadscope.functions.classify import is_brand, is_non_brand
from leadscope.rules import Rules


def base_lead(rules: Rules) -> Column:
    """Base hygiene: not junk, and in the product portfolio."""
    return (F.col("junk") == rules.junk_pass) & (F.col("portfolio") == rules.portfolio)


def qualified_lead(rules: Rules) -> Column:
    """Base hygiene plus a clean email status and a sales-relevant user type."""
    return (
        base_lead(rules)
        & (F.col("email_status") == rules.email_status_pass)
        & F.col("user_type").isin(*rules.user_types)
    )


def converted(rules: Rules) -> Column:
    return F.col("conversion_status") == rules.converted


def search_campaign(rules: Rules) -> Column:
    """Not a display or performance-max first touch; an unknown type counts as search."""
    t = F.col("campaign_type")
    return t.isNull() | ~t.isin(*rules.non_search_campaign_types)


def lead_country_is(country: str) -> Column:
    """Country match on the lead table: lower-cased, not trimmed."""
    return F.lower(F.col("country")) == country.lower()


def theme_brand(brand: bool | None, rules: Rules, col: str = "theme") -> Column:
    """Brand themes, non-brand themes (non-NULL, outside the list), or every row for ``None``."""
    if brand is None:
        return F.lit(True)
    return is_brand(col, rules) if brand else is_non_brand(col, rules)


def lead_years(rules: Rules) -> Column:
    """Creation year text within the report years."""
    return dates.crm_year("created_text").isin(*rules.report_years)


def theme_years(rules: Rules) -> Column:
    return dates.iso_year("date_text").isin(*rules.report_years)


def theme_months(months: tuple[str, ...]) -> Column:
    return dates.iso_month_key("date_text").isin(*months)


def lead_season(rules: Rules) -> Column:
    """The cohort season: report years, and months at characters 4-6 in the season list."""
    return dates.crm_year("created_text").isin(*rules.cohort_years) & dates.crm_month_abbrev(
        "created_text"
    ).isin(*rules.cohort_months)


def not_excluded_market(col: str, rules: Rules) -> Column:
    """Drops the excluded markets, and NULL countries with them."""
    c = F.col(col)
    return c.isNotNull() & ~c.isin(*rules.excluded_markets)


def lead_products(products: tuple[str, ...]) -> Column:
    return F.lower(F.col("product")).isin(*products)


def theme_products(products: tuple[str, ...]) -> Column:
    return F.col("product").isin(*products)


def not_duplicate_spend(rules: Rules, ym: Column | None = None) -> Column:
    """Keeps spend outside the known duplicates: listed products (and NULL) in the affected months."""
    ym = dates.iso_month_key("date_text") if ym is None else ym
    affected = ym.isin(*rules.duplicate_spend_months())
    product = F.col("product")
    dup = affected & (product.isNull() | product.isin(*rules.duplicate_spend_products))
    return ~F.coalesce(dup, F.lit(False))


def search_network_stats(rules: Rules) -> Column:
    return F.col("network").isin(*rules.search_networks) & (F.col("date") >= F.lit(rules.stats_since).cast("date"))
