"""Property tests: column rules against small pure-Python statements of the same rules."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from strata.functions import int_to_date, normalize_country, repair_price, repair_sales, squeeze

INT32 = st.integers(min_value=-(2**31), max_value=2**31 - 1)
SMALL = st.one_of(st.none(), st.integers(min_value=-1000, max_value=1000))


def expected_date(v):
    if v is None or v == 0 or len(str(v)) != 8:
        return None
    try:
        return dt.datetime.strptime(str(v), "%Y%m%d").date()
    except ValueError:
        return None


def trunc_div(a, b):
    if a is None or b is None or b == 0:
        return None
    q = abs(a) // abs(b)
    return q if (a >= 0) == (b > 0) or q == 0 else -q


def expected_repair(s, q, p):
    product = None if q is None or p is None else q * abs(p)
    if s is None or s <= 0 or (product is not None and s != product):
        new_sales = product
    else:
        new_sales = s
    new_price = trunc_div(s, q) if p is None or p <= 0 else p
    return new_sales, new_price


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.none(), INT32, st.integers(min_value=10000000, max_value=99999999)),
                min_size=1, max_size=200))
def test_int_to_date_matches_python_parsing(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v int")
    got = [r[0] for r in df.select(int_to_date("v")).collect()]
    assert got == [expected_date(v) for v in values]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(SMALL, SMALL, SMALL), min_size=1, max_size=200))
def test_repairs_match_rule(spark, rows):
    df = spark.createDataFrame(rows, "s int, q int, p int")
    got = [(r[0], r[1]) for r in df.select(repair_sales("s", "q", "p"), repair_price("s", "q", "p")).collect()]
    assert got == [expected_repair(*r) for r in rows]


TEXT = st.text(alphabet=st.sampled_from(list("aAdDeEsSuUnNiItTkKgGmMlLrRoO \t\r\n-")), max_size=20)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=200))
def test_country_rule_matches_statement(spark, values):
    def expected(v):
        if v is None:
            return None
        c = "".join(ch for ch in v if ch not in " \t\r\n")
        u = c.upper()
        if u == "DE":
            return "Germany"
        if u in ("US", "USA"):
            return "United States"
        if u == "UNITEDKINGDOM":
            return "United Kingdom"
        if c == "":
            return "n/a"
        if u.startswith("UNITED"):
            return re.sub("(?i)united", "United ", c)
        return c

    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(normalize_country("v"), squeeze("v")).collect()]
    assert got == [expected(v) for v in values]
