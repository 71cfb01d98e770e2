"""Expressions that map source codes to business labels."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    nullif,
    trim,
    try_element_at,
    upper,
)

from smeltery.functions.quoting import literal


def bare_code(code: Column | str) -> Column:
    """Normalize a code by trimming spaces and converting to uppercase."""
    return upper(trim(code))


def map_codes(
    code: Column | str,
    labels: Mapping[str, str],
    default: Column | str,
    normalize: Callable[[Column | str], Column] = bare_code,
) -> Column:
    """Look up the label of a normalized code.

    Null and unmapped codes return ``default``, which can be a literal label or an expression.
    """
    entries = ", ".join(
        f"{literal(key)}, {literal(label)}" for key, label in labels.items()
    )
    return coalesce(
        try_element_at(expr(f"map({entries})"), normalize(code)), lit(default)
    )


def coalesce_sources(*sources: Column | str, unknown: str) -> Column:
    """Return the first value that is neither null nor ``unknown``, defaulting to ``unknown``."""
    placeholder = lit(unknown)
    return coalesce(*(nullif(source, placeholder) for source in sources), placeholder)
