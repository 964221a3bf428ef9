"""Numeric helpers for measures that arrive as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from geoharmony.functions.text import null_sentinels

# A decimal numeral: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent, outer white space allowed. Thousands separators,
# hexadecimal, ``Inf`` and type suffixes such as ``12d`` do not match.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal(c: Column | str) -> Column:
    """True when the text is a decimal numeral; null for null."""
    return _col(c).rlike(DECIMAL_PATTERN)


def parse_decimal(c: Column | str) -> Column:
    """Text to double; anything that is not a decimal numeral gives null."""
    c = _col(c)
    return F.when(is_decimal(c), F.trim(c).cast("double"))


def parse_number(c: Column | str) -> Column:
    """A measure to double: missing-value codes and blanks give null, as does bad text."""
    return parse_decimal(null_sentinels(c))


def strip_percent(c: Column | str) -> Column:
    """Remove every ``%`` sign."""
    return F.replace(_col(c), F.lit("%"), F.lit(""))


def parse_percent(c: Column | str) -> Column:
    """A percentage measure to double after removing ``%``: ``45%`` gives 45."""
    return parse_decimal(strip_percent(null_sentinels(c)))


def impute_suppressed(c: Column | str, code: str = "c") -> Column:
    """A count where the suppression code counts as zero; other bad text gives null."""
    c = _col(c)
    return F.when(c == code, F.lit(0.0)).otherwise(parse_decimal(c))


def per_capita(numerator: Column | str, denominator: Column | str) -> Column:
    """Ratio that never errors and never yields NaN.

    A positive or negative numerator over zero gives signed infinity, 0/0 and
    any null operand give null.
    """
    num = _col(numerator).cast("double")
    den = _col(denominator).cast("double")
    return (
        F.when(num.isNull() | den.isNull(), F.lit(None).cast("double"))
        .when(den != 0, F.try_divide(num, den))
        .when(num > 0, F.lit(float("inf")))
        .when(num < 0, F.lit(float("-inf")))
    )


def fixed_width_bin(c: Column | str, width: float = 10.0) -> Column:
    """``floor(x / width) + 1``, unclamped: with width 10, 10 gives 2 and 100 gives 11."""
    return F.floor(_col(c) / F.lit(width)) + F.lit(1)


def rescale_rank(c: Column | str, from_bins: int = 5, to_bins: int = 10) -> Column:
    """Rescale a rank on ``from_bins`` levels to ``to_bins`` levels (quintile x 2)."""
    return _col(c) * F.lit(to_bins / from_bins)
