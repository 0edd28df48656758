"""Column rules: pure functions from Columns to Columns, built only from Spark's
built-in expressions so they stay inside whole-stage code generation."""

from strata.functions.dates import int_to_date, null_if_after, years_between
from strata.functions.keys import category_id, product_number, strip_prefix, remove_chars
from strata.functions.measures import repair_price, repair_sales, truncated_avg, truncating_div
from strata.functions.text import (
    COUNTRY_RULE,
    GENDER_CODES,
    GENDER_SYNONYMS,
    MARITAL_CODES,
    PRODUCT_LINE_CODES,
    decode,
    decode_synonyms,
    normalize_country,
    prefer,
    squeeze,
    trim_spaces,
)

__all__ = [
    "COUNTRY_RULE",
    "GENDER_CODES",
    "GENDER_SYNONYMS",
    "MARITAL_CODES",
    "PRODUCT_LINE_CODES",
    "category_id",
    "decode",
    "decode_synonyms",
    "int_to_date",
    "normalize_country",
    "null_if_after",
    "prefer",
    "product_number",
    "remove_chars",
    "repair_price",
    "repair_sales",
    "squeeze",
    "strip_prefix",
    "trim_spaces",
    "truncated_avg",
    "truncating_div",
    "years_between",
]
