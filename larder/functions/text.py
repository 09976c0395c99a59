"""Ingredient text normalisation and literal substring matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_text(column: Column | str) -> Column:
    """Full Unicode lower-case mapping with no locale.

    Spark's ``lower`` uses ICU root-locale case mapping for UTF8_BINARY
    strings, so ``İ`` becomes ``i`` plus U+0307, a word-final ``Σ`` becomes
    ``ς`` and fullwidth letters stay fullwidth. NULL stays NULL.
    """
    return F.lower(F.col(column) if isinstance(column, str) else column)


def words(text: Column) -> Column:
    """The words of a text in order, lower-cased: longest runs of letters and combining marks."""
    return F.regexp_extract_all(lower_text(text), F.lit(r"[\p{L}\p{M}]+"), F.lit(0))


def contains_term(text: Column, term: str | Column) -> Column:
    """True when ``text`` contains ``term`` literally (no LIKE wildcards).

    NULL text gives NULL, which a filter or ``count_if`` treats as no match,
    and lets Catalyst infer ``IsNotNull`` and push it into the scan. An empty
    term matches any non-NULL text.
    """
    term_col = F.lit(term) if isinstance(term, str) else term
    return text.contains(term_col)


# The only characters outside ASCII whose full lower-case mapping contains
# an ASCII character: U+0130 (capital I with dot above, lower-cased to "i"
# plus U+0307) and U+212A (Kelvin sign, lower-cased to "k").
ASCII_FROM_NON_ASCII = frozenset("ik")


def _java_regex_literal(text: str) -> str:
    # Java regex: a backslash before any non-alphabetic character is that
    # character literally.
    return "".join(c if c.isalnum() else "\\" + c for c in text)


def contains_ignoring_case(text: Column, term: str) -> Column:
    """``lower(text)`` contains ``lower(term)``, both under full Unicode mapping.

    When the term is ASCII and holds no ``i`` or ``k`` (in either case), only
    ASCII letters of the text can lower-case into its letters, so the test
    is the same as an ASCII case-insensitive search, ``rlike('(?i)...')``.
    That search skips building a lower-cased copy of every text, which is
    most of the cost of a beef filter over long ingredient lists. Other
    terms are matched on ``lower(text)``. NULL text gives NULL.
    """
    lowered = term.lower()
    if term.isascii() and not (set(lowered) & ASCII_FROM_NON_ASCII):
        return text.rlike("(?i)" + _java_regex_literal(lowered))
    return contains_term(lower_text(text), lower_text(F.lit(term)))
