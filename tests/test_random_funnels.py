"""Random export logs: the distinct-count funnel equals a brute-force count in Python."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from leadscope.functions.classify import brand_flag
from leadscope.plans.country import lead_funnel
from leadscope.rules import DEFAULT_RULES
from leadscope.sources.schemas import source_schema, to_canonical
from leadscope.sources.tables import current_leads

# Creation texts with the period each falls in under the report periods (None: dropped).
CREATED = {
    "05 Mar 2026 10:00:00": "H12026",
    "31 Feb 2026 10:00:00": None,
    "05 Aug 2026 10:00:00": None,
    "10 Oct 2025 10:00:00": "2025",
    "31 Feb 2025 10:00:00": "2025",
    "01 Jan 2024 00:00:00": "2024",
    "": None,
    "2025-03-04 09:30:00": None,
}
EMAILS = [None, "a@example.test", "b@example.test", "A@example.test ", "spam@example.test"]
CONVERSIONS = ["converted", "not converted", None, "Converted"]
COUNTRIES = ["Italy", "italy", None, " Italy"]
CHANNELS = ["google / cpc", "bing / cpc", None, "organic"]
THEMES = [None, "Branding", "ADAP Generic"]
TYPES = [None, "Search", "Display"]
JUNK = ["false", "true", None]

row_state = st.tuples(
    st.sampled_from(EMAILS), st.sampled_from(sorted(CREATED)), st.sampled_from(CONVERSIONS),
    st.sampled_from(COUNTRIES), st.sampled_from(CHANNELS), st.sampled_from(THEMES), st.sampled_from(TYPES),
    st.sampled_from(JUNK),
)
# Each (id, export minute) has one state; some exports are sent twice.
logs = st.dictionaries(st.tuples(st.integers(1, 8), st.integers(0, 4)), row_state, min_size=1, max_size=25)


def source_row(key, state):
    # Made-up lead export rows for the test.
    (i, minute), (email, created, conv, country, channel, theme, ctype, junk) = key, state
    return (
        i, email, email, created, conv, None, junk, "new", "Non Junk Email", "AD_GROUP", "admp", country, "EMEA",
        channel, "Paid Search", theme, ctype, "/", dt.datetime(2026, 1, 1, 10, minute),
    )


def brute_force(log):
    newest = {}
    for (i, minute), state in log.items():
        if i not in newest or minute > newest[i][0]:
            newest[i] = (minute, state)
    groups = {}
    for _, (email, created, conv, country, channel, theme, ctype, junk) in newest.values():
        if junk != "false" or country is None or country.lower() != "italy":
            continue
        if channel not in ("google / cpc", "bing / cpc") or ctype == "Display":
            continue
        yr = CREATED[created]
        if yr is None:
            continue
        flag = "Brand" if theme in DEFAULT_RULES.brand_themes else "Non-Brand"
        g = groups.setdefault((yr, channel, flag), (set(), set()))
        if email is not None:
            g[0].add(email)
            if conv == "converted":
                g[1].add(email)
    return {k: (len(v[0]), len(v[1])) for k, v in groups.items()}


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(log=logs, copies=st.integers(1, 2))
def test_paid_funnel_matches_brute_force(spark, log, copies):
    rows = [source_row(k, v) for k, v in log.items()] * copies
    leads = current_leads(to_canonical(spark.createDataFrame(rows, source_schema("leads")), "leads"))
    out = lead_funnel(
        leads, "italy", DEFAULT_RULES.paid_channels, None, True,
        {"engine": F.col("channel"), "brand_flag": brand_flag("theme", DEFAULT_RULES)},
    )
    got = {(r["yr"], r["engine"], r["brand_flag"]): (r["total_leads"], r["convs"]) for r in out.collect()}
    assert got == brute_force(log)
