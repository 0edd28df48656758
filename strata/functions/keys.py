"""Business-key rules for product and customer identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions._util import as_col


def category_id(prd_key: Column | str) -> Column:
    """Characters 1-5 of a packed product key, with every '-' turned into '_'."""
    return F.replace(F.substring(as_col(prd_key), 1, 5), F.lit("-"), F.lit("_"))


def product_number(prd_key: Column | str) -> Column:
    """The packed product key from character 7 on; empty when the key is shorter."""
    return F.substring(as_col(prd_key), 7, 2147483647)


def strip_prefix(col: Column | str, prefix: str) -> Column:
    """Remove one leading ``prefix`` (any letter case) if present."""
    c = as_col(col)
    n = len(prefix)
    return F.when(
        F.upper(F.substring(c, 1, n)) == F.lit(prefix.upper()),
        F.substring(c, n + 1, 2147483647),
    ).otherwise(c)


def remove_chars(col: Column | str, chars: str) -> Column:
    """Delete every occurrence of each character in ``chars``."""
    return F.translate(as_col(col), chars, "")
