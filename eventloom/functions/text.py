"""String normalisation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hyphenated 8-4-4-4-12 hexadecimal UUID, either case.
_UUID = r"^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}\z"


def empty_to_null(c: Column) -> Column:
    """``''`` becomes NULL; anything else, white space included, is kept."""
    return F.when(c != F.lit(""), c)


def blank_to_null(c: Column) -> Column:
    """A value of spaces only (or empty) becomes NULL."""
    return F.when(F.trim(c) != F.lit(""), c)


def uuid_or_null(c: Column) -> Column:
    """A hyphenated UUID in lower case; anything else becomes NULL."""
    return F.when(c.rlike(_UUID), F.lower(c))


def int_or_null(c: Column) -> Column:
    """Narrow a bigint to int; a value outside the int range becomes NULL."""
    return F.when(c.between(-2147483648, 2147483647), c.cast("int"))
