"""Code lists and the column functions that interpret them.

The values below are the ones the published map relies on: the
missing-value codes of the national statistics releases, their meanings,
the A-level grade scale and the institution type labels of the English
post-16 destination file.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value codes used by the English and Welsh releases.
SENTINEL_CODES: tuple[str, ...] = ("NP", "NEW", "NE", "SUPP", "SP")

# Display meaning of each missing-value code.
NA_MEANINGS: dict[str, str] = {
    "NP": "Not Provided",
    "NEW": "New school",
    "NE": "New school",
    "SUPP": "Withheld for confidentiality",
    "SP": "Withheld for confidentiality",
}

# Average A-level grade scale, lowest first; a grade's rank is its position (1..15).
GRADE_LEVELS: tuple[str, ...] = (
    "E-", "E", "E+", "D-", "D", "D+", "C-", "C", "C+",
    "B-", "B", "B+", "A-", "A", "A+",
)

# Institution type codes of the post-16 destination file and their labels.
INSTITUTION_TYPES: dict[str, str] = {
    "AC": "Academy Sponsor Led",
    "ACC": "Academy Sponsor Led",
    "AC1619": "Academy Sponsor Led",
    "ACC1619": "Academy 16-19 Converter",
    "CY": "Community School",
    "SS": "Studio School",
    "VC": "Voluntary Controlled School",
    "VA": "Voluntary Aided School",
    "F1619": "Free School - 16-19",
    "FD": "Foundation School",
    "F": "Free School",
    "CTC": "City Technology College",
}

# Colours of a label line: grey for a missing value, black otherwise.
MISSING_COLOUR = "#A9A9A9"
PRESENT_COLOUR = "#000000"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def map_literal(mapping: Mapping[str, str]) -> Column:
    """A ``MapType`` literal built from a Python mapping, keys in given order."""
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items()))


def recode(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Replace known codes by their labels; unknown codes pass through, null stays null."""
    c = _col(c)
    return F.coalesce(F.try_element_at(map_literal(mapping), c), c)


def dictionary_lookup(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Look a key up in a dictionary; an unknown or null key gives null."""
    return F.try_element_at(map_literal(mapping), _col(c))


def flag_label(c: Column | str, yes: str = "Yes", no: str = "No") -> Column:
    """Code 1 gives ``yes``, any other code ``no``; a null code stays null."""
    c = _col(c)
    return F.when(c == 1, F.lit(yes)).when(c != 1, F.lit(no))


def flag_indicator(c: Column | str) -> Column:
    """Code 1 gives 1, any other code 0; a null code stays null."""
    c = _col(c)
    return F.when(c == 1, F.lit(1)).when(c != 1, F.lit(0))


def ordinal_encode(c: Column | str, levels: Sequence[str] = GRADE_LEVELS) -> Column:
    """1-based rank of the value among ``levels``; any other value or null gives null."""
    pos = F.array_position(F.array(*[F.lit(v) for v in levels]), _col(c)).cast("int")
    return F.nullif(pos, F.lit(0))


def keep_levels(c: Column | str, levels: Sequence[str] = GRADE_LEVELS) -> Column:
    """The value if it is exactly one of ``levels``, else null."""
    c = _col(c)
    return F.when(c.isin(list(levels)), c)
