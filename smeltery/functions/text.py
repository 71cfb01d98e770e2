"""String expressions for names and business keys. "Space" means U+0020, not other whitespace."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_replace,
    replace,
    rtrim,
    substr,
    substring,
    translate,
    trim,
    upper,
    when,
)


def match_key(text: Column | str) -> Column:
    """Normalize a key to compare as in the source systems, ignoring case and trailing spaces."""
    return upper(rtrim(text))


def letters_and_digits(text: Column | str) -> Column:
    """Uppercase a key and remove all non-alphanumeric characters."""
    return regexp_replace(upper(text), r"[^\p{L}\p{N}]", "")


def strip_prefix(text: Column, prefix: str) -> Column:
    """Remove one leading ``prefix``, matched case-insensitively."""
    has_prefix = upper(substring(text, 1, len(prefix))) == prefix.upper()
    return when(has_prefix, substr(text, lit(len(prefix) + 1))).otherwise(text)


def remove_chars(text: Column | str, chars: str) -> Column:
    """Remove all occurrences of each character in ``chars``."""
    for char in chars:
        text = replace(text, lit(char))
    return text


def split_key(key: Column | str, prefix_length: int) -> tuple[Column, Column]:
    """Split a composite key into its fixed-width prefix and the suffix after the separator."""
    return substring(key, 1, prefix_length), substr(key, lit(prefix_length + 2))


def has_outer_space(text: Column) -> Column:
    """Check for leading or trailing spaces."""
    return text != trim(text)


def shape(text: Column | str) -> Column:
    """Build an id's format mask by replacing ASCII digits with ``9`` and ASCII letters with ``A``."""
    placeholders = "9" * len(string.digits) + "A" * len(string.ascii_letters)
    return translate(text, string.digits + string.ascii_letters, placeholders)
