"""Aggregations: distinct identity counts, rounded sums and ratio metrics.

Distinct counts use two ordinary aggregates instead of ``COUNT(DISTINCT)``.
The first groups by (report keys, identity) and keeps, per condition, whether
any of the identity's rows meets it; the second counts identities per report
key. Spark would otherwise plan several distinct counts through ``Expand``,
which copies every input row once per distinct expression. Both levels are
hash aggregates with a partial step before their shuffle, so a frequent
identity (a shared spam address) or a hot report key is collapsed inside each
input task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadscope.sources.tables import flag


def _names(cols) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def count_identities(
    df: DataFrame,
    by: list[str],
    identity: str,
    measures: dict[str, Column],
    presence: dict[str, Column] | None = None,
) -> DataFrame:
    """Per ``by`` group, the number of distinct non-NULL identities with a row meeting each condition.

    A group whose rows all lack an identity still appears, with zeros.
    ``presence`` conditions give 0/1 columns telling whether the group has any
    row meeting them, identity or not.
    """
    by = _names(by)
    presence = presence or {}
    flags = {**measures, **presence}
    per_identity = df.groupBy(*by, identity).agg(*[F.max(flag(c)).alias(n) for n, c in flags.items()])
    has_identity = F.col(identity).isNotNull()
    return per_identity.groupBy(*by).agg(
        *[F.coalesce(F.sum(F.when(has_identity, F.col(n))), F.lit(0)).cast("bigint").alias(n) for n in measures],
        *[F.max(F.col(n)).cast("int").alias(n) for n in presence],
    )


def funnel_counts(
    df: DataFrame,
    by: list[str],
    identity: str,
    convert: Column,
    leads_name: str = "total_leads",
    convs_name: str = "convs",
) -> DataFrame:
    """Distinct identities, and those with any converted row."""
    return count_identities(df, by, identity, {leads_name: F.lit(True), convs_name: convert})


def round_whole(c: Column) -> Column:
    """Round to a whole number, halves away from zero, as a long."""
    return F.round(c, 0).cast("bigint")


def rounded_sums(df: DataFrame, by: list[str], measures: dict[str, Column]) -> DataFrame:
    """Per group, each measure summed exactly (decimals) and then rounded to a whole number."""
    return df.groupBy(*_names(by)).agg(*[round_whole(F.sum(c)).alias(n) for n, c in measures.items()])


def ratio(num: Column, den: Column, scale: int = 1, places: int | None = None, decimal_inputs: bool = False) -> Column:
    """``num / den * scale`` rounded to ``places`` (halves away from zero), as a double.

    The rounded quotient is a whole-number division of decimals, so it is
    rounded once and halves are exact. NULL when ``den`` is 0 or NULL.
    """
    n = num if decimal_inputs else num.cast("decimal(20,0)")
    d = F.nullif(den if decimal_inputs else den.cast("decimal(20,0)"), F.lit(0))
    if places is None:
        return (n * F.lit(scale).cast("decimal(10,0)") / d).cast("double")
    twice = F.abs(n) * F.lit(2 * scale * 10**places).cast("decimal(12,0)") + F.abs(d)
    units = F.call_function("div", twice, F.abs(d) * F.lit(2).cast("decimal(1,0)"))
    return F.signum(n).cast("int") * F.signum(d).cast("int") * units / F.lit(float(10**places))


def click_metrics(clicks: Column, impressions: Column, cost_micros: Column) -> dict[str, Column]:
    """Spend in whole currency units, cost per click and click-through rate in percent."""
    micros = cost_micros.cast("decimal(20,0)")
    return {
        "spend_inr": round_whole(micros / F.lit(1_000_000).cast("decimal(10,0)")),
        "avg_cpc_inr": ratio(cost_micros, clicks * F.lit(1_000_000), 1, 0),
        "ctr_pct": ratio(clicks, impressions, 100, 2),
    }
