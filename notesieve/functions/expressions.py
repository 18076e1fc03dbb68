"""Small general-purpose expression helpers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if ``body`` uses it inside an array lambda."""
    return F.transform(F.array(value), body)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so that it is evaluated once per row.

    Catalyst inlines a projected expression into every downstream predicate that references it, which
    repeats expensive text processing dozens of times. Generators are never inlined. Use one per ``select``.
    """
    return F.explode(F.array(value))


def safe_divide(
    numerator: Column | str, denominator: Column | str, default: float | None = None
) -> Column:
    """Divide, returning ``default`` when the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(default))


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows in a group that satisfy ``condition``, returning 0 if none do."""
    return F.sum(
        F.when(condition, F.col(value) if isinstance(value, str) else value).otherwise(
            0
        )
    )


def sql_string_literal(value: str) -> str:
    """Encode a string as a hex SQL literal, so that quoting rules and variable substitution cannot alter it."""
    return f"string(X'{value.encode().hex()}')"
