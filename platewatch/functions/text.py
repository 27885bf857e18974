"""String functions for addresses, match keys and exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def address_tokens(addr: Column | str) -> Column:
    """Upper-cased whitespace-separated tokens of an address (newlines and tabs count as space)."""
    return F.regexp_extract_all(F.upper(_c(addr)), F.lit(r"\S+"), 0)


def replace_tokens(tokens: Column, mapping: Column) -> Column:
    """Replace each whole token found as a key of ``mapping`` once; others stay."""
    return F.transform(tokens, lambda w: F.coalesce(F.try_element_at(mapping, w), w))


def normalize_address(addr: Column | str, mapping: Column) -> Column:
    """Upper-case, split on white space, replace whole tokens by the dictionary once, join by one space.

    Punctuation is part of a token, so ``ST.`` is not expanded.  A null address
    stays null; an address of only white space becomes the empty string.
    """
    return F.array_join(replace_tokens(address_tokens(addr), mapping), " ")


def zip5(zip_code: Column | str) -> Column:
    """The text of a ZIP code before its first '-'."""
    return F.substring_index(_c(zip_code), "-", 1)


def last_zip_in(text: Column | str) -> Column:
    """The last run of exactly five digits in ``text``, or null."""
    runs = F.regexp_extract_all(_c(text), F.lit(r"(?<![0-9])[0-9]{5}(?![0-9])"), 0)
    return F.try_element_at(runs, F.lit(-1))


def match_key(*parts: Column | str) -> Column:
    """Parts joined by single spaces; null parts are skipped together with their space."""
    return F.concat_ws(" ", *[_c(p) for p in parts])


def sanitize_text(s: Column | str) -> Column:
    """Newline and comma become a space; double quote and semicolon are deleted."""
    return F.translate(_c(s), '\n,";', "  ")


def newlines_to_spaces(s: Column | str) -> Column:
    return F.translate(_c(s), "\n", " ")


def delimited_line(*cols: Column | str, sep: str = ";") -> Column:
    """Fields joined by ``sep``, unquoted and unescaped; a null field becomes the empty string."""
    return F.concat_ws(sep, *[F.coalesce(_c(c), F.lit("")) for c in cols])


def ascii_only(s: Column | str) -> Column:
    """``s`` with every non-ASCII character removed."""
    return F.regexp_replace(_c(s), r"[^\x00-\x7F]", "")


def letter_tokens(text: Column | str) -> Column:
    """Maximal runs of Unicode letters of the lower-cased text."""
    return F.regexp_extract_all(F.lower(_c(text)), F.lit(r"\p{L}+"), 0)
