"""String helpers for whitespace and case normalization, email validation and keyword mapping."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from itertools import chain, count

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points with the Unicode property White_Space.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Valid email format: ASCII only, and deliberately permissive about dot placement.
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"

# Accepted string representations of true and false.
TRUE_VALUES = ("true", "yes", "on", "1")
FALSE_VALUES = ("false", "no", "off", "0")


def padded(pattern: str) -> str:
    """Return a regex that fully matches ``pattern``, allowing surrounding whitespace."""
    return rf"\A\p{{IsWhite_Space}}*+{pattern}\p{{IsWhite_Space}}*+\z"


def strip(text: Column) -> Column:
    """Remove Unicode whitespace from both ends; ``trim`` misses tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def normalize_text(text: Column) -> Column:
    """Trim and lowercase text for email and keyword comparisons."""
    return F.lower(strip(text))


def empty_to_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def is_email(text: Column) -> Column:
    """Return whether the entire string is a valid email address; false for null."""
    return F.coalesce(text.rlike(rf"\A{EMAIL_PATTERN}\z"), F.lit(False))


def standard_name(name: str) -> str:
    """Normalize a column name: trim, lowercase and replace each space with an underscore."""
    return name.strip(WHITESPACE).lower().replace(" ", "_")


def to_standard_name(text: Column) -> Column:
    """Apply the :func:`standard_name` normalization to a column's values."""
    return F.translate(normalize_text(text), " ", "_")


def make_names_unique(names: Iterable[str]) -> list[str]:
    """Suffix duplicate names with ``_2``, ``_3``, etc. Matching is case-insensitive, as in Spark."""
    unique_names: dict[str, str] = {}
    for name in names:
        candidates = chain([name], (f"{name}_{suffix}" for suffix in count(2)))
        unique_name = next(
            candidate
            for candidate in candidates
            if candidate.lower() not in unique_names
        )
        unique_names[unique_name.lower()] = unique_name
    return list(unique_names.values())


def map_keyword(keyword: Column, mapping: Mapping[str, object]) -> Column:
    """Look up ``keyword`` in ``mapping``, returning null if it is not found."""
    map_col = F.create_map(
        *(F.lit(part) for entry in mapping.items() for part in entry)
    )
    return F.try_element_at(map_col, keyword)


def _prefixes(words: tuple[str, ...]) -> set[str]:
    return {word[:length] for word in words for length in range(1, len(word) + 1)}


def to_boolean(text: Column) -> Column:
    """Parse a boolean string or an unambiguous prefix of one (``t`` or ``of``, but not ``o``)."""
    true_prefixes = _prefixes(TRUE_VALUES)
    false_prefixes = _prefixes(FALSE_VALUES)
    return map_keyword(
        normalize_text(text),
        {
            prefix: prefix in true_prefixes
            for prefix in sorted(true_prefixes ^ false_prefixes)
        },
    )
