"""Every report with reference SQL returns the same rows as DuckDB, on the sf0.01 tables and on odd rows."""

from __future__ import annotations

import pytest

from leadscope.plans import ads, audits, cohorts, columns, country, history, journeys, naming, scorecards, search, terms
from tests.compare import assert_same_rows

MODULES = (country, ads, cohorts, scorecards, audits, columns, search, journeys, history, naming, terms)
CASES = [(m, name) for m in MODULES for name in getattr(m, "REFERENCE_SQL", {})]


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_report_matches_reference_sql(spark, duck, sf001, module, name):
    df = getattr(module, name)(spark, sf001)
    expected = duck.execute(module.REFERENCE_SQL[name]).fetchall()
    cols = [d[0] for d in duck.description]
    assert cols == df.columns, f"{name}: columns {df.columns} vs reference {cols}"
    assert_same_rows(df.collect(), expected, name)


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_report_matches_reference_sql_on_odd_rows(spark, duck_odd, odd_dir, module, name):
    """The same comparison over tables with NULLs, repeated rows and repeated keys."""
    df = getattr(module, name)(spark, odd_dir)
    expected = duck_odd.execute(module.REFERENCE_SQL[name]).fetchall()
    assert_same_rows(df.collect(), expected, name)
