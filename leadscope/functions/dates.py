"""Column builders for the text dates of the CRM and spend tables.

CRM timestamps are text such as ``01 Jan 2026 12:00:00``. Two readings exist
and the reports use both on purpose:

* a *parsed* date, from the first 11 characters as ``dd MMM yyyy``; impossible
  dates (``31 Feb 2025``), other layouts and empty text give NULL;
* *text keys*, read by position without validation: the year is characters
  8-11 and the month is the abbreviation at characters 4-6, so ``31 Feb 2025``
  still has year ``2025`` and month ``2025-02``.

All builders are plain Spark expressions and stay inside whole-stage codegen.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadscope.rules import MONTH_ABBREVIATIONS, Period

CRM_DATE_PATTERN = "dd MMM yyyy"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_crm_date(c: str | Column) -> Column:
    """The first 11 characters parsed as ``dd MMM yyyy``; NULL when they do not parse."""
    return F.try_to_date(F.substring(_col(c), 1, 11), CRM_DATE_PATTERN)


def _month_numbers() -> Column:
    return F.create_map(
        *chain.from_iterable((F.lit(m), F.lit(f"{i + 1:02d}")) for i, m in enumerate(MONTH_ABBREVIATIONS))
    )


def crm_year(c: str | Column) -> Column:
    """Characters 8-11 of a CRM timestamp (NULL only for NULL text)."""
    return F.substring(_col(c), 8, 4)


def crm_month_abbrev(c: str | Column) -> Column:
    return F.substring(_col(c), 4, 3)


def crm_month_number(c: str | Column) -> Column:
    """Two-digit month of the abbreviation at characters 4-6 (exact case), else NULL."""
    return F.element_at(_month_numbers(), crm_month_abbrev(c))


def crm_month_key(c: str | Column) -> Column:
    """``yyyy-MM`` from the text, without checking that the day exists."""
    return F.concat(crm_year(c), F.lit("-"), crm_month_number(c))


def iso_year(c: str | Column) -> Column:
    return F.substring(_col(c), 1, 4)


def iso_month_key(c: str | Column) -> Column:
    return F.substring(_col(c), 1, 7)


def date_month_key(c: str | Column) -> Column:
    return F.date_format(_col(c), "yyyy-MM")


def month_start(month: str) -> Column:
    return F.to_date(F.lit(month + "-01"))


def month_end(month: str) -> Column:
    return F.last_day(month_start(month))


def theme_period(date_text: str | Column, periods: tuple[Period, ...]) -> Column:
    """First period holding the row's date, else ``other``.

    A whole calendar year is matched on the first four characters alone, so a
    row counts even where its month can't be read; a part of a year needs a
    ``yyyy-MM`` prefix inside it.
    """
    ym = iso_month_key(date_text)
    out = None
    for p in periods:
        cond = iso_year(date_text) == p.first_month[:4] if p.whole_year else ym.between(p.first_month, p.last_month)
        out = F.when(cond, F.lit(p.label)) if out is None else out.when(cond, F.lit(p.label))
    return out.otherwise(F.lit("other"))


def lead_period(created_text: str | Column, periods: tuple[Period, ...]) -> Column:
    """First period holding the lead's creation, else ``other``.

    A whole calendar year is matched on the year text alone; a part-year period
    needs a parsed date inside it.
    """
    year = crm_year(created_text)
    parsed = parse_crm_date(created_text)
    out = None
    for p in periods:
        if p.whole_year:
            cond = year == F.lit(p.first_month[:4])
        else:
            cond = parsed.between(month_start(p.first_month), month_end(p.last_month))
        out = F.when(cond, F.lit(p.label)) if out is None else out.when(cond, F.lit(p.label))
    return out.otherwise(F.lit("other"))
