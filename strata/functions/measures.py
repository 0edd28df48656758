"""Measure rules: sales/price repair and integer averages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions._util import as_col


def truncating_div(num: Column | str, den: Column | str) -> Column:
    """64-bit integer division truncated toward zero; NULL when the divisor is 0 or NULL."""
    n = as_col(num).cast("long")
    d = as_col(den).cast("long")
    return F.call_function("div", n, F.nullif(d, F.lit(0).cast("long")))


def repair_sales(sales: Column | str, quantity: Column | str, price: Column | str) -> Column:
    """Sales amount after repair, as a 64-bit integer.

    When the amount is NULL, not positive, or differs from quantity times the
    absolute price, it is replaced by that product; a comparison with an unknown
    product keeps the amount.
    """
    s = as_col(sales).cast("long")
    expected = as_col(quantity).cast("long") * F.abs(as_col(price).cast("long"))
    return F.when(s.isNull() | (s <= 0) | (s != expected), expected).otherwise(s)


def repair_price(sales: Column | str, quantity: Column | str, price: Column | str) -> Column:
    """Unit price after repair, as a 64-bit integer.

    A NULL or non-positive price is replaced by the raw amount divided by the
    quantity, truncated toward zero (NULL when the quantity is 0). The raw
    amount is used, not the repaired one.
    """
    p = as_col(price).cast("long")
    derived = truncating_div(sales, quantity)
    return F.when(p.isNull() | (p <= 0), derived).otherwise(p)


def truncated_avg(col: Column | str) -> Column:
    """Average of integers truncated toward zero, as 64-bit; NULL when no value."""
    c = as_col(col).cast("long")
    return truncating_div(F.sum(c), F.count(c))
