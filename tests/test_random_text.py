"""Random URLs and themes: the Spark expressions equal a plain Python reading of the rules."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from leadscope.functions.classify import classify_product
from leadscope.functions.text import is_local_page, url_path
from leadscope.rules import DEFAULT_RULES, SEVEN_RULES

urls = st.lists(st.text(alphabet="/?#itIUkx.\n ", max_size=8) | st.none(), min_size=1, max_size=30)
themes = st.lists(st.text(alphabet="ELAadpmsADPMSL+ 3609\t-", max_size=12) | st.none(), min_size=1, max_size=30)


def py_url_path(u):
    if u is None:
        return None
    u = u.lower()
    if not u.startswith("/"):
        return None
    head = re.split(r"[?#]", u, maxsplit=1)[0]
    return head[:-1] if head.endswith("/") else head


def py_is_local(u):
    if u is None:
        return False
    u = u.lower()
    for p in DEFAULT_RULES.locale_prefixes:
        if u == "/" + p or u.startswith("/" + p + "/"):
            return True
    return False


def py_product(t):
    if t is None:
        return None
    up = t.upper()
    for rule in SEVEN_RULES:
        for term in rule.terms:
            if term.whole_word:
                if re.search(r"(?<![A-Za-z0-9_])" + re.escape(term.text) + r"(?![A-Za-z0-9_])", up):
                    return rule.label
            elif term.text in up:
                return rule.label
    return t


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=urls)
def test_url_rules_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "u string")
    rows = df.select("u", url_path("u").alias("p"), is_local_page("u", DEFAULT_RULES.locale_prefixes).alias("l")).collect()
    for r in rows:
        assert r["p"] == py_url_path(r["u"]), r["u"]
        assert r["l"] == py_is_local(r["u"]), r["u"]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=themes)
def test_product_rules_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    for r in df.select("t", classify_product("t", SEVEN_RULES).alias("p")).collect():
        assert r["p"] == py_product(r["t"]), r["t"]
