"""Expressions over lists packed into strings and over wide counter rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F



def strip_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 only; tabs and no-break spaces stay."""
    return F.btrim(c, F.lit(" "))


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs, no-break spaces...)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def city_key(city: Column) -> Column:
    """Case- and white-space-insensitive city key used to group spellings."""
    return F.lower(strip_whitespace(city))


def pieces(packed: Column) -> Column:
    """Split a comma list without trimming or filtering ("a, b" -> ["a", " b"])."""
    return F.split(packed, ",")


def stripped_pieces(packed: Column) -> Column:
    """Split a comma list and strip U+0020 from each piece; empty pieces stay."""
    return F.transform(pieces(packed), strip_spaces)


def clean_pieces(packed: Column, placeholders: tuple[str, ...] = ()) -> Column:
    """Stripped pieces without empty ones or placeholder words such as 'None'."""
    keep = lambda p: (p != F.lit("")) & ~p.isin(*placeholders) if placeholders else p != F.lit("")
    return F.filter(stripped_pieces(packed), keep)


def packed_size(packed: Column) -> Column:
    """Number of raw comma pieces; a null list counts -1 (the established definition)."""
    return F.coalesce(F.size(pieces(packed)), F.lit(-1))


def packed_size_clean(packed: Column) -> Column:
    """Number of non-empty, non-'None' stripped pieces; a null list counts 0."""
    return F.coalesce(F.size(clean_pieces(packed, ("None",))), F.lit(0))


def row_sum(cols: list[Column]) -> Column:
    """Sum across a row; null as soon as any term is null."""
    return reduce(lambda a, b: a + b, cols)


def row_sum_nulls_zero(cols: list[Column]) -> Column:
    """Sum across a row, counting null terms as 0."""
    return reduce(lambda a, b: a + b, [F.coalesce(c, F.lit(0)) for c in cols])
