"""Column builders for names, channels and landing URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_key(c: str | Column) -> Column:
    """Join key of a campaign or ad group name: lower-cased, leading and trailing spaces and tabs removed.

    Spark's ``trim`` leaves tabs, so both are stripped with one anchored pattern.
    """
    return F.lower(F.regexp_replace(_col(c), r"^[ \t]+|[ \t]+\z", ""))


def resolve_source(primary: str | Column, fallback: str | Column) -> Column:
    """The channel: the primary column unless it is NULL. An empty string is kept."""
    return F.coalesce(_col(primary), _col(fallback))


def url_path(url: str | Column) -> Column:
    """Canonical landing path of a URL.

    Lower-cased, cut at the first ``?`` or ``#``, one trailing ``/`` removed;
    ``/`` becomes the empty path and a URL without a leading ``/`` gives NULL.
    """
    head = F.regexp_substr(F.lower(_col(url)), F.lit(r"^/[^?#]*"))
    return F.regexp_replace(head, r"/\z", "")


def locale_pattern(prefixes: tuple[str, ...]) -> str:
    """Regex for a path that starts with ``/<prefix>`` followed by ``/`` or the end of the text."""
    return r"^/(" + "|".join(prefixes) + r")(/|\z)"


def is_local_page(url: str | Column, prefixes: tuple[str, ...]) -> Column:
    """True when the lower-cased, uncut URL starts with a locale prefix; NULL URL gives false."""
    return F.coalesce(F.lower(_col(url)).rlike(locale_pattern(prefixes)), F.lit(False))
