"""Business rules of the lead-funnel and spend reports.

Every report takes a :class:`Rules` value, so a team can change a list (a new
brand theme, another excluded market) in one place without touching the
operators. The defaults below are the rules the reports are defined by.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Term:
    """A product term: a substring of the upper-cased theme, or a whole word."""

    text: str
    whole_word: bool = False


@dataclass(frozen=True)
class ProductRule:
    """One labelled rule; it matches when any of its terms occurs in the theme."""

    label: str
    terms: tuple[Term, ...]


def _rule(label: str, *terms: str | Term) -> ProductRule:
    return ProductRule(label, tuple(t if isinstance(t, Term) else Term(t) for t in terms))


# Product rules in the order they are tried; the first match wins.
ADAP = _rule("ADAP", "ADAP", "AD AUDIT")
ADMP = _rule("ADMP", "ADMP", "AD MANAGER")
ADSSP = _rule("ADSSP", "ADSSP", "AD SELF")
ELA = _rule("ELA", Term("ELA", whole_word=True), "ENDPOINT")
LOG360 = _rule("LOG360", "LOG360")
ADPLUS = _rule("ADPlus", "ADPLUS", "AD+")
SPMP = _rule("SPMP", "SPMP", "PASSWORD")

SEVEN_RULES: tuple[ProductRule, ...] = (ADAP, ADMP, ADSSP, ELA, LOG360, ADPLUS, SPMP)
FIVE_RULES: tuple[ProductRule, ...] = (ADAP, ADMP, ADSSP, ELA, LOG360)

# Product families by theme: IDM is tried before SIEM; subgroups in this order.
FAMILY_RULES: tuple[ProductRule, ...] = (
    _rule("IDM", "ADMP", "AD MANAGER", "ADSSP", "AD SELF"),
    _rule("SIEM", "ADAP", "AD AUDIT", Term("ELA", whole_word=True), "ENDPOINT", "LOG360"),
)
SUBGROUP_RULES: tuple[ProductRule, ...] = (
    ADMP,
    ADSSP,
    ADAP,
    _rule("ELA/LOG360", Term("ELA", whole_word=True), "ENDPOINT", "LOG360"),
)


@dataclass(frozen=True)
class Period:
    """A reporting period: a label and an inclusive range of yyyy-MM months."""

    label: str
    first_month: str
    last_month: str

    @property
    def whole_year(self) -> bool:
        return self.first_month.endswith("-01") and self.last_month.endswith("-12") and (
            self.first_month[:4] == self.last_month[:4]
        )


@dataclass(frozen=True)
class Rules:
    """Default values of every business rule the reports use."""

    # Lead hygiene.
    junk_pass: str = "false"
    portfolio: str = "AD_GROUP"
    email_status_pass: str = "Non Junk Email"
    user_types: tuple[str, ...] = ("new", "adcs", "mecs", "inactive customer", "inactive lead")
    converted: str = "converted"

    # Brand keyword themes, matched exactly.
    brand_themes: tuple[str, ...] = (
        "AD360 - Branding",
        "AD360 Branding",
        "Branding",
        "Cloud Branding",
        "cloud branding",
        "ELA - Branding",
        "Log360 - Branding",
    )

    # Channels (source / medium values).
    google_paid: str = "google / cpc"
    bing_paid: str = "bing / cpc"
    organic_narrow: tuple[str, ...] = ("google / organic", "bing / organic")
    organic_wide: tuple[str, ...] = ("google / organic", "bing / organic", "organic / (not set)", "organic")
    non_search_campaign_types: tuple[str, ...] = ("Display", "Performance Max")

    lead_type: str = "All Leads"

    # Ad statistics.
    search_networks: tuple[str, ...] = ("SEARCH", "SEARCH_PARTNERS")
    stats_since: str = "2024-01-01"

    # Reporting periods of the country reports; the first one holding a month wins.
    periods: tuple[Period, ...] = (
        Period("H12026", "2026-01", "2026-06"),
        Period("2025", "2025-01", "2025-12"),
        Period("2024", "2024-01", "2024-12"),
    )
    report_years: tuple[str, ...] = ("2024", "2025", "2026")
    trend_first_month: str = "2024-01"
    trend_last_month: str = "2026-06"

    # Locale landing-page prefixes (a page is local when its path starts with one).
    # Landing-page prefix of each country (lower case) that has pages of its own.
    country_prefixes: dict[str, str] = field(
        default_factory=lambda: {
            "italy": "it", "saudi arabia": "sa", "germany": "de", "france": "fr", "spain": "es", "brazil": "br",
            "netherlands": "nl", "united kingdom": "uk", "india": "in", "australia": "au", "south africa": "za", "japan": "jp",
        }
    )
    locale_prefixes: tuple[str, ...] = ("au", "br", "de", "es", "fr", "in", "it", "jp", "latam", "nl", "uk", "za")

    # Large markets left out of the family reports.
    excluded_markets: tuple[str, ...] = ("Australia", "Canada", "India", "United Kingdom", "United States")

    # Known duplicate spend: these products (and a NULL product) in these months.
    duplicate_spend_products: tuple[str, ...] = ("ELA", "LOG360", "LOG360CLOUD")
    duplicate_spend_first_month: str = "2026-01"
    duplicate_spend_last_month: str = "2026-06"

    # Product families by product code: lead table (lower-cased) and spend table (exact).
    lead_family_products: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "IDM": ("admp", "rmp", "mmp", "spmp", "ad360", "adssp", "id360"),
            "SIEM": ("adap", "dsp", "erp", "ela", "log360", "log360cloud", "log360 mssp", "csp"),
        }
    )
    spend_family_products: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "IDM": ("ADMP", "ADSSP"),
            "SIEM": ("ADAP", "ELA", "LOG360", "LOG360CLOUD"),
        }
    )

    # Conversion cohorts.
    cohort_region: str = "APAC"
    cohort_countries: tuple[str, ...] = ("Vietnam", "Singapore", "Philippines", "Indonesia", "Malaysia", "Thailand")
    cohort_years: tuple[str, ...] = ("2024", "2025", "2026")
    cohort_months: tuple[str, ...] = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul")
    cohort_horizons: tuple[int, ...] = (30, 60, 90)
    cohort_total_label: str = "APAC Total"

    # Year-over-year band, in percent, inclusive at both ends.
    yoy_band_pct: float = 10.0

    @property
    def paid_channels(self) -> tuple[str, ...]:
        return (self.google_paid, self.bing_paid)

    def duplicate_spend_months(self) -> tuple[str, ...]:
        return months_between(self.duplicate_spend_first_month, self.duplicate_spend_last_month)


DEFAULT_RULES = Rules()

# English month abbreviations as they appear in CRM timestamps, January first.
MONTH_ABBREVIATIONS: tuple[str, ...] = (
    "Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec",
)


def months_between(first: str, last: str) -> tuple[str, ...]:
    """All yyyy-MM months from ``first`` to ``last`` inclusive."""
    y, m = int(first[:4]), int(first[5:7])
    ly, lm = int(last[:4]), int(last[5:7])
    out = []
    while (y, m) <= (ly, lm):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return tuple(out)


def shift_year(month: str, years: int) -> str:
    return f"{int(month[:4]) + years:04d}{month[4:]}"


def comparison_months(month: str, ytd: bool = False) -> tuple[tuple[str, ...], tuple[str, ...]]:
    """Current and prior month lists: the month (or January..month) and a year earlier."""
    current = months_between(month[:4] + "-01", month) if ytd else (month,)
    return current, tuple(shift_year(m, -1) for m in current)
