"""Text helpers: header cleaning, missing-value handling, number printing and
HTML-safe formatting."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from geoharmony.functions.codes import (
    MISSING_COLOUR,
    NA_MEANINGS,
    PRESENT_COLOUR,
    SENTINEL_CODES,
    map_literal,
)

# Pattern printed by ``number_to_text``: no grouping, no exponent, at most 15
# fractional digits and no trailing zeros.
_PLAIN_NUMBER_PATTERN = "0.###############"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_name(name: str) -> str:
    """One header as snake_case ASCII.

    A capital after a lower-case letter starts a new word (one after a digit
    doesn't, so codes such as ``PTFSM6CLA1A`` stay whole), ``%`` is spelled ``percent``, ``#`` ``number``, every
    other run of punctuation or space becomes one underscore, accents are
    dropped and a leading digit gets an ``x`` prefix.
    """
    text = unicodedata.normalize("NFKD", name).encode("ascii", "ignore").decode("ascii")
    text = text.replace("%", " percent ").replace("#", " number ")
    text = re.sub(r"([a-z])([A-Z])", r"\1_\2", text)
    text = re.sub(r"([A-Z]+)([A-Z][a-z])", r"\1_\2", text)
    text = re.sub(r"[^A-Za-z0-9]+", "_", text).strip("_").lower()
    if not text:
        text = "x"
    if text[0].isdigit():
        text = "x" + text
    return text


def clean_names(names: Iterable[str]) -> list[str]:
    """Headers as unique snake_case names; repeats get ``_2``, ``_3``, ... suffixes."""
    seen: dict[str, int] = {}
    out: list[str] = []
    for name in names:
        base = clean_name(name)
        k = seen.get(base, 0) + 1
        seen[base] = k
        candidate = base if k == 1 else f"{base}_{k}"
        while candidate in seen and candidate != base:
            k += 1
            candidate = f"{base}_{k}"
        seen.setdefault(candidate, 1)
        out.append(candidate)
    return out


def null_sentinels(c: Column | str, codes: Sequence[str] = (*SENTINEL_CODES, "")) -> Column:
    """Null the listed codes (blank by default included); other values pass through."""
    c = _col(c)
    return F.when(~c.isin(list(codes)), c)


def coalesce_blank(c: Column | str, fallback: Column | str) -> Column:
    """The value unless it is null or empty, else the fallback."""
    return F.coalesce(F.nullif(_col(c), F.lit("")), _col(fallback))


def number_to_text(c: Column | str) -> Column:
    """A number as plain text: ``420.0`` gives ``420`` and ``1e7`` ``10000000``."""
    return F.call_function("format_number", _col(c).cast("double"), F.lit(_PLAIN_NUMBER_PATTERN))


def html_escape(c: Column | str) -> Column:
    """Escape ``& < > " '`` so text is safe inside HTML and attribute values."""
    out = _col(c)
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out


def escape_attribute(c: Column | str) -> Column:
    """Replace single quotes with ``&#39;`` for a single-quoted HTML attribute."""
    return F.replace(_col(c), F.lit("'"), F.lit("&#39;"))


def na_text(c: Column | str) -> Column:
    """Text for a template slot: null prints as ``NA``."""
    return F.coalesce(_col(c).cast("string"), F.lit("NA"))


def explain_missing(raw: Column | str) -> Column:
    """Display struct ``(value, is_na, colour)`` for one raw label value.

    Null and blank show ``NA``; a missing-value code shows ``NA (<meaning>)``;
    the literal text ``NA`` also counts as missing. Missing values are grey.
    """
    raw = _col(raw)
    is_na = raw.isNull() | raw.isin(["", "NA", *NA_MEANINGS])
    meaning = F.try_element_at(map_literal(NA_MEANINGS), raw)
    value = (
        F.when(raw.isNull() | (raw == ""), F.lit("NA"))
        .when(meaning.isNotNull(), F.format_string("NA (%s)", meaning))
        .otherwise(raw)
    )
    colour = F.when(is_na, F.lit(MISSING_COLOUR)).otherwise(F.lit(PRESENT_COLOUR))
    return F.struct(value.alias("value"), is_na.alias("is_na"), colour.alias("colour"))
