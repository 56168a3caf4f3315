"""Helpers for building SQL expression strings.

Feature tables are wide. Passing a projection as one SQL string takes a single Py4J call, whereas
building the same expression from ``Column`` objects takes thousands.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col

INFINITY = "double('Infinity')"

_TERMS_PER_METHOD = 24


def column(name: str) -> Column:
    """Return a column reference, escaping any special characters in the name."""
    return col(_quote_with_backticks(name))


def quoted(name: str) -> str:
    """Quote a column name for use in SQL, escaping any special characters."""
    return (
        f"IDENTIFIER({text_literal(_quote_with_backticks(name))})"
        if "${" in name
        else _quote_with_backticks(name)
    )


def text_literal(value: str) -> str:
    """Return a SQL string literal. ``$`` is octal-escaped because Spark expands ``${...}`` anywhere before parsing."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\044")
        + "'"
    )


def double_literal(value: float) -> str:
    return f"{float(value)!r}D"


def finite_or_null(value: str, data_type: str = "double") -> str:
    """Cast the value to double, replacing NaN and infinities with null."""
    if data_type in ("double", "float"):
        return f"IF(abs({value}) < {INFINITY}, double({value}), NULL)"
    return f"double({value})"


def zero_filled(value: str, data_type: str = "double") -> str:
    """Cast the value to double, replacing null, NaN and infinities with 0."""
    return f"coalesce({finite_or_null(value, data_type)}, 0D)"


def typed_array(items: Iterable[str], element_type: str) -> str:
    """Build an array expression that has the given element type even when empty."""
    return f"CAST(array({', '.join(items)}) AS array<{element_type}>)"


def double_array(items: Iterable[str]) -> str:
    return typed_array(items, "double")


def string_array(values: Iterable[str]) -> str:
    """Build an array of string literals."""
    return typed_array(map(text_literal, values), "string")


def balanced_sum(terms: Sequence[str]) -> str:
    """Sum the terms as a balanced binary tree, keeping the expression shallow even with hundreds of terms."""
    if len(terms) <= 1:
        return terms[0] if terms else "0D"
    mid = len(terms) // 2
    return f"({balanced_sum(terms[:mid])} + {balanced_sum(terms[mid:])})"


def compiled_total(terms: Sequence[str]) -> str:
    """Build a JIT-friendly ``balanced_sum`` for sums evaluated on every row of a large table.

    The JVM does not JIT-compile methods over 8 KB. A few long sums in one projection exceed that limit
    and run five to ten times slower. Spark's subexpression elimination moves a repeated expression into
    its own method and evaluates it once, so each chunk of terms is deliberately emitted twice.
    """
    partial_sums = [
        balanced_sum(terms[i : i + _TERMS_PER_METHOD])
        for i in range(0, len(terms), _TERMS_PER_METHOD)
    ]
    return balanced_sum(
        [f"greatest({partial_sum}, {partial_sum})" for partial_sum in partial_sums]
    )


def truncate_to_hour(timestamp: str) -> str:
    """Truncate a ``timestamp_ntz`` to the hour. Avoids ``date_trunc``, which would apply the session time zone."""
    return f"CAST(date({timestamp}) AS timestamp_ntz) + make_dt_interval(0, hour({timestamp}))"


def _quote_with_backticks(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
