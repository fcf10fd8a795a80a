"""Small scalar helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNTRY_LOCATION = "Deutschland"
"""Location value meaning "no city given" (country level)."""

UNKNOWN_COMPANY = "Unknown"
"""Sentinel name for a posting without an employer."""

UNKNOWN_CATEGORY = "Unknown"
"""The source's own "no category" label."""


def pct(numerator: Column, denominator: Column) -> Column:
    """100 × numerator / denominator, unrounded; NULL when the denominator is 0."""
    return F.try_divide(F.lit(100.0) * numerator, denominator)


def written_date(created: Column) -> Column:
    """The date written in the first ten characters, if they form yyyy-mm-dd.

    Parsing the prefix, not the timestamp, keeps the calendar day the
    source wrote: '2026-07-09T23:30:00Z' stays 9 July in any time zone.
    """
    prefix = F.substring(created, 1, 10)
    return F.when(
        prefix.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
        F.try_to_date(prefix, "yyyy-MM-dd"),
    )


def numeric_flag(text: Column) -> Column:
    """True for text reading as a nonzero number, false for zero, else NULL."""
    written = text.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
    return F.when(written, text.try_cast("double") != 0)


def is_city(location: Column, country: str = COUNTRY_LOCATION) -> Column:
    """A real city: not NULL and not exactly the country-level value."""
    return location.isNotNull() & (location != F.lit(country))


def missing_skills(market: Column, company: Column) -> Column:
    """Market skills a company lacks, sorted by code point, never NULL."""
    empty = F.array().cast("array<string>")
    return F.sort_array(F.array_except(F.coalesce(market, empty), F.coalesce(company, empty)))
