"""Column builders that label themes: brand flag, product, family and subgroup."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadscope.rules import FAMILY_RULES, SUBGROUP_RULES, ProductRule, Rules, Term


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_brand(theme: str | Column, rules: Rules) -> Column:
    """True for a brand theme (exact match), false otherwise, NULL for a NULL theme."""
    return _col(theme).isin(*rules.brand_themes)


def is_non_brand(theme: str | Column, rules: Rules) -> Column:
    """A non-NULL theme outside the brand list."""
    t = _col(theme)
    return t.isNotNull() & ~t.isin(*rules.brand_themes)


def brand_flag(theme: str | Column, rules: Rules) -> Column:
    """``Brand`` or ``Non-Brand``; a NULL theme is ``Non-Brand``."""
    return F.when(_col(theme).isin(*rules.brand_themes), F.lit("Brand")).otherwise(F.lit("Non-Brand"))


def _term_matches(upper_theme: Column, term: Term) -> Column:
    if term.whole_word:
        return upper_theme.rlike(r"\b" + term.text + r"\b")
    return upper_theme.contains(term.text)


def rule_matches(theme: str | Column, rule: ProductRule) -> Column:
    upper = F.upper(_col(theme))
    cond = None
    for term in rule.terms:
        m = _term_matches(upper, term)
        cond = m if cond is None else cond | m
    return cond


def first_matching_label(theme: str | Column, rule_set: tuple[ProductRule, ...], otherwise: Column) -> Column:
    """Label of the first rule with a term in the upper-cased theme, else ``otherwise``."""
    out = None
    for rule in rule_set:
        cond = rule_matches(theme, rule)
        out = F.when(cond, F.lit(rule.label)) if out is None else out.when(cond, F.lit(rule.label))
    return out.otherwise(otherwise)


def classify_product(theme: str | Column, rule_set: tuple[ProductRule, ...]) -> Column:
    """Product label of a theme; a theme matching no rule keeps its own text."""
    return first_matching_label(theme, rule_set, _col(theme))


def classify_family(theme: str | Column, other: str | None = "OTHER") -> Column:
    """``IDM``, ``SIEM`` or ``other`` (NULL to drop the row later)."""
    return first_matching_label(theme, FAMILY_RULES, F.lit(other))


def classify_subgroup(theme: str | Column, other: str | None = "OTHER") -> Column:
    return first_matching_label(theme, SUBGROUP_RULES, F.lit(other))
