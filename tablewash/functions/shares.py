"""Exact comparison of count ratios against thresholds. In floating point, 7 would be less than 7% of 100."""

from __future__ import annotations

from fractions import Fraction

from tablewash.functions.sql import Sql


def exact_fraction_of(total: int, fraction: float) -> Fraction:
    """Return ``fraction * total`` exactly, using the decimal representation of ``fraction``."""
    return Fraction(str(fraction)) * total


def ratio_at_most(count: Sql, total: Sql, threshold: float) -> Sql:
    """Return an exact predicate for ``count <= threshold * total``."""
    return _compare_ratio(count, "<=", total, threshold)


def ratio_at_least(count: Sql, total: Sql, threshold: float) -> Sql:
    """Return an exact predicate for ``count >= threshold * total``."""
    return _compare_ratio(count, ">=", total, threshold)


def _compare_ratio(count: Sql, operator: str, total: Sql, threshold: float) -> Sql:
    numerator, denominator = exact_fraction_of(1, threshold).as_integer_ratio()
    return f"({count} * {denominator}BD {operator} {total} * {numerator}BD)"
