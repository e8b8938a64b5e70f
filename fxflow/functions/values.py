"""Money, rate and label expressions shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(amount: Column) -> Column:
    """A double amount rounded to whole cents, exact halves upward, as decimal.

    Summing integral cents makes totals independent of partitioning and
    summation order; decimal(38,0) keeps very large totals from overflowing.
    """
    return F.floor(amount * 100 + 0.5).cast("decimal(38,0)")


def cents_to_amount(total_cents: Column) -> Column:
    """Back from a sum of cents to a double amount."""
    return total_cents.cast("double") / 100


def rounded_total(amount: Column) -> Column:
    """Aggregate: sum of cent-rounded amounts; null when all are null."""
    return cents_to_amount(F.sum(cents(amount)))


def country_key(country: Column) -> Column:
    """Grouping key of a country label: case ignored, trailing blanks ignored.

    Leading blanks, aliases and accents are significant; null stays null and
    forms its own group.
    """
    return F.lower(F.rtrim(country))


def age_band(age: Column) -> Column:
    """The decade an age lies in, by its first year; null for ages outside 0 to 120."""
    return F.when(age.between(0, 120), (F.floor(age / 10) * 10).cast("int"))


def normalized_label(country: Column) -> Column:
    """Label trimmed at both ends and lower-cased, for audits and mappings."""
    return F.lower(F.trim(country))


def relative_change(today: Column, later: Column, digits: int = 5) -> Column:
    """(today - later) / today, rounded half-even; positive when the rate falls."""
    return F.bround(F.try_divide(today - later, F.when(today != 0, today)), digits)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_midnight(d: Column) -> Column:
    """The instant 00:00 UTC of a date, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(d).cast("long") * 86400)
