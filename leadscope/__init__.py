"""Spark-native lead-funnel and search-marketing spend analytics.

Reports are ``DataFrame -> DataFrame`` functions over canonical tables (see
``leadscope.sources``); business rules are parameters (``leadscope.rules``).
"""

from leadscope.rules import DEFAULT_RULES, Rules

__all__ = ["DEFAULT_RULES", "Rules"]
