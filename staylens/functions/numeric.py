"""Parsing numbers stored as text.

``try_cast`` alone is too lenient ('5d' would parse), so a regex guard decides
what counts as a number; everything else is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylens.functions.text import utrim

# Optional sign, digits, optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# Optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def parse_number(c: Column, absolute: bool = True, pattern: str = NUMBER_PATTERN) -> Column:
    """Trimmed text that is a number, as a double (absolute by default), else null."""
    t = utrim(c)
    value = F.when(t.rlike(pattern), t.try_cast("double"))
    return F.abs(value) if absolute else value


def parse_decimal(c: Column, absolute: bool = True) -> Column:
    """Like ``parse_number`` but without exponents: a plain decimal only."""
    return parse_number(c, absolute=absolute, pattern=DECIMAL_PATTERN)


def clip(c: Column, lo: float | None = None, hi: float | None = None) -> Column:
    """Clip into [lo, hi]; null stays null (least/greatest would skip it)."""
    out = c
    if lo is not None:
        out = F.greatest(out, F.lit(lo))
    if hi is not None:
        out = F.least(out, F.lit(hi))
    return F.when(c.isNotNull(), out)


def round_half_up(c: Column, digits: int) -> Column:
    """Half-up rounding of a double."""
    return F.round(c, digits)


def parse_request_flag(c: Column) -> Column:
    """A 0/1 flag of a request: yes/true 1, no/false 0, else the number parsed."""
    t = F.lower(utrim(c))
    return (F.when(t.isin("yes", "true"), F.lit(1.0))
            .when(t.isin("no", "false"), F.lit(0.0))
            .otherwise(parse_decimal(c, absolute=False)))
