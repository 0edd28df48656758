"""Text cleansing rules for codes, names and countries."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions._util import as_col

# Value used when a code cannot be decoded.
UNKNOWN = "n/a"

# Source code -> label, matched after trimming spaces and upper-casing.
MARITAL_CODES = {"S": "Single", "M": "Married"}
GENDER_CODES = {"F": "Female", "M": "Male"}
PRODUCT_LINE_CODES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}

# ERP gender text -> label, matched after squeezing out whitespace and upper-casing.
GENDER_SYNONYMS = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}

# Country spellings -> standard name, matched after squeezing and upper-casing.
COUNTRY_RULE = {
    "DE": "Germany",
    "US": "United States",
    "USA": "United States",
    "UNITEDKINGDOM": "United Kingdom",
}

# Whitespace characters that hide in exported text: space, tab, CR, LF.
HIDDEN_WHITESPACE = " \t\r\n"


def trim_spaces(col: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and CR stay."""
    return F.trim(as_col(col))


def squeeze(col: Column | str) -> Column:
    """Delete every space, tab, CR and LF, inner ones too. NULL stays NULL."""
    return F.translate(as_col(col), HIDDEN_WHITESPACE, "")


def _lookup(key: Column, mapping: Mapping[str, str], default: str | None) -> Column:
    expr = None
    for code, label in mapping.items():
        cond = key == F.lit(code)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def decode(col: Column | str, mapping: Mapping[str, str], default: str = UNKNOWN) -> Column:
    """Decode a short code: trim spaces, upper-case, look up; NULL or unknown -> default."""
    return _lookup(F.upper(F.trim(as_col(col))), mapping, default)


def decode_synonyms(col: Column | str, mapping: Mapping[str, str], default: str = UNKNOWN) -> Column:
    """Decode free text: squeeze out whitespace, upper-case, look up; else default."""
    return _lookup(F.upper(squeeze(col)), mapping, default)


def normalize_country(col: Column | str) -> Column:
    """Standardise a country name.

    NULL stays NULL. Otherwise the value is squeezed; known codes map to names
    (compared ignoring case), an empty value becomes ``n/a``, a value starting
    with ``United`` gets a space after each ``United``, and anything else is the
    squeezed value itself.
    """
    raw = as_col(col)
    c = squeeze(raw)
    key = F.upper(c)
    expr = F.when(raw.isNull(), F.lit(None).cast("string"))
    for code, name in COUNTRY_RULE.items():
        expr = expr.when(key == F.lit(code), F.lit(name))
    return (
        expr.when(c == F.lit(""), F.lit(UNKNOWN))
        .when(F.left(key, F.lit(6)) == F.lit("UNITED"), F.regexp_replace(c, "(?i)united", "United "))
        .otherwise(c)
    )


def prefer(primary: Column | str, fallback: Column | str, unknown: str = UNKNOWN) -> Column:
    """The primary value unless it is unknown or NULL, then the fallback, then unknown."""
    return F.coalesce(F.nullif(as_col(primary), F.lit(unknown)), as_col(fallback), F.lit(unknown))
