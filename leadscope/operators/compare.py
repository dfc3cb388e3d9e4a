"""Year-over-year comparison columns and display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def yoy_pct(current: Column, prior: Column) -> Column:
    """(current - prior) / prior * 100 as a double; NULL when the prior is 0 or NULL."""
    return F.when(prior != 0, (current - prior).cast("double") / prior.cast("double") * F.lit(100.0))


def yoy_band(pct: Column, threshold: float = 10.0) -> Column:
    """``up`` at +threshold or more, ``down`` at -threshold or less, else ``flat``; NULL without a percent."""
    return (
        F.when(pct.isNull(), F.lit(None).cast("string"))
        .when(pct >= threshold, F.lit("up"))
        .when(pct <= -threshold, F.lit("down"))
        .otherwise(F.lit("flat"))
    )


def yoy_columns(name: str, current: Column, prior: Column, threshold: float = 10.0) -> list[Column]:
    """Value, prior, percent change and band of one measure, named ``m``, ``m_prior``, ``m_yoy_pct``, ``m_band``."""
    pct = yoy_pct(current, prior)
    return [
        current.alias(name),
        prior.alias(f"{name}_prior"),
        pct.alias(f"{name}_yoy_pct"),
        yoy_band(pct, threshold).alias(f"{name}_band"),
    ]


def thousands(value: Column) -> Column:
    """A whole number with comma thousands separators."""
    return F.format_number(value.cast("long"), 0)


def yoy_label(value: Column, prior: Column, pct: Column, currency: str = "") -> Column:
    """Cell text: an em dash for 0; the number alone without a prior; else ``n (+p%)``.

    ``p`` is the percent rounded to a whole number with halves to even; its
    sign comes from the unrounded percent, so -0.4 shows as ``-0``.
    """
    number = F.concat(F.lit(currency), thousands(value))
    sign = F.when(pct >= 0, F.lit("+")).otherwise(F.lit("-"))
    p = F.abs(F.bround(pct, 0)).cast("long").cast("string")
    with_pct = F.concat(number, F.lit(" ("), sign, p, F.lit("%)"))
    return (
        F.when(value == 0, F.lit("—"))
        .when(F.coalesce(prior, F.lit(0)) == 0, number)
        .otherwise(with_pct)
    )
