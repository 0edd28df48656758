"""Column rules and operators on small hand-built rows, with expected values worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from strata.functions import (
    GENDER_CODES,
    GENDER_SYNONYMS,
    MARITAL_CODES,
    PRODUCT_LINE_CODES,
    category_id,
    decode,
    decode_synonyms,
    int_to_date,
    normalize_country,
    null_if_after,
    prefer,
    product_number,
    remove_chars,
    repair_price,
    repair_sales,
    squeeze,
    strip_prefix,
    truncated_avg,
    years_between,
)
from strata.operators import keep_latest, next_start_minus_day, orphans, top_n, top_ranked


def one_column(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def apply(spark, values, rule, ddl="v string"):
    df = one_column(spark, values, ddl)
    return [r[0] for r in df.select(rule(F.col("v"))).collect()]


# (sales, quantity, price) -> (new sales, new price)
REPAIR_CASES = [
    ((20, 2, 10), (20, 10)),        # clean row
    ((None, 2, 10), (20, 10)),      # missing amount
    ((-20, 2, 10), (20, 10)),       # negative amount
    ((25, 2, 10), (20, 10)),        # price wins a mismatch
    ((25, 2, None), (25, 12)),      # unknown comparison keeps the amount; division truncates
    ((20, 2, -10), (20, 10)),       # negative price
    ((30, 2, -10), (20, 15)),       # new price uses the raw amount
    ((20, 2, 0), (0, 10)),          # zero price zeroes the amount
    ((None, 2, -10), (20, None)),   # the repairs do not see each other
    ((20, 0, None), (20, None)),    # division guard
    ((20, -2, 10), (-20, 10)),      # negative quantity is not fixed
    ((None, 2, None), (None, None)),
    ((-7, 2, None), (None, -3)),    # truncation toward zero
]


def test_sales_and_price_repair(spark):
    df = spark.createDataFrame([c for c, _ in REPAIR_CASES], "s int, q int, p int")
    got = df.select(repair_sales("s", "q", "p").alias("ns"), repair_price("s", "q", "p").alias("np")).collect()
    assert [(r.ns, r.np) for r in got] == [e for _, e in REPAIR_CASES]


def test_code_decoding(spark):
    assert apply(spark, [" s ", "M", "D", None], lambda c: decode(c, MARITAL_CODES)) == [
        "Single", "Married", "n/a", "n/a"]
    assert apply(spark, ["f", "Male", "F\r"], lambda c: decode(c, GENDER_CODES)) == ["Female", "n/a", "n/a"]
    assert apply(spark, ["R ", "s", None], lambda c: decode(c, PRODUCT_LINE_CODES)) == [
        "Road", "Other Sales", "n/a"]


def test_gender_synonyms(spark):
    got = apply(spark, ["F\r", " fe male", "M\t", "", None, "\r\n", "male "],
                lambda c: decode_synonyms(c, GENDER_SYNONYMS))
    assert got == ["Female", "Female", "Male", "n/a", "n/a", "n/a", "Male"]


def test_squeeze_removes_inner_whitespace(spark):
    assert apply(spark, [" Y es\r\n", None, "No\t"], squeeze) == ["Yes", None, "No"]


def test_product_key_split(spark):
    got = one_column(spark, ["AB-CD-EF-100", "AB-CD"]).select(
        category_id("v").alias("c"), product_number("v").alias("p")).collect()
    assert [(r.c, r.p) for r in got] == [("AB_CD", "EF-100"), ("AB_CD", "")]


def test_int_to_date(spark):
    values = [20120229, 20600101, 0, 5489, 2011013, None, 20110230, -2011013, 20231301, 20230431]
    got = apply(spark, values, int_to_date, "v int")
    assert got == [dt.date(2012, 2, 29), dt.date(2060, 1, 1), None, None, None, None, None, None, None, None]


def test_future_birth_dates_become_null(spark):
    as_of = dt.date(2025, 1, 1)
    got = apply(spark, [dt.date(2025, 1, 1), dt.date(1916, 2, 10), dt.date(2025, 1, 2), None],
                lambda c: null_if_after(c, as_of), "v date")
    assert got == [dt.date(2025, 1, 1), dt.date(1916, 2, 10), None, None]


def test_id_prefix_and_separators(spark):
    assert apply(spark, ["NASCU01", "nasCU01", "CU01", "NASNAS1"], lambda c: strip_prefix(c, "NAS")) == [
        "CU01", "CU01", "CU01", "NAS1"]
    assert apply(spark, ["CU-00-1"], lambda c: remove_chars(c, "-")) == ["CU001"]


def test_country_rule(spark):
    values = ["de", "USA\r", "United States", " ", None, "New Zealand", "United Arab Emirates",
              "United Kingdom\r", "UnitedKingdom", "France\r"]
    assert apply(spark, values, normalize_country) == [
        "Germany", "United States", "United States", "n/a", None, "NewZealand", "United ArabEmirates",
        "United Kingdom", "United Kingdom", "France"]


def test_prefer_gender(spark):
    df = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), ("n/a", None)], "a string, b string")
    assert [r[0] for r in df.select(prefer("a", "b")).collect()] == ["Male", "Female", "n/a"]


def test_truncated_average(spark):
    df = spark.createDataFrame([(1, 1), (1, 2), (2, -1), (2, -2), (3, None)], "g int, v int")
    got = {r.g: r.a for r in df.groupBy("g").agg(truncated_avg("v").alias("a")).collect()}
    assert got == {1: 1, 2: -1, 3: None}


def test_year_boundaries(spark):
    df = spark.createDataFrame([(dt.date(2010, 12, 31), dt.date(2011, 1, 1))], "a date, b date")
    assert df.select(years_between("a", "b")).first()[0] == 1


def test_keep_latest(spark):
    df = spark.createDataFrame(
        [(1, dt.date(2020, 1, 1), "a"), (1, dt.date(2020, 2, 1), "b"), (1, None, "c"), (None, None, "d")],
        "id bigint, d date, v string")
    got = keep_latest(df, "id", "d").collect()
    assert [(r.id, r.v) for r in got] == [(1, "b")]


def test_version_end_dates(spark):
    df = spark.createDataFrame(
        [("K", dt.datetime(2011, 7, 1), 1), ("K", dt.datetime(2012, 7, 1), 2), ("K", dt.datetime(2013, 7, 1), 3)],
        "k string, s timestamp_ntz, id int")
    got = df.select("id", next_start_minus_day("k", "s", ("id",)).alias("e")).orderBy("id").collect()
    assert [r.e for r in got] == [dt.date(2012, 6, 30), dt.date(2013, 6, 30), None]


def test_orphans_null_rules(spark):
    child = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    parent = spark.createDataFrame([(1,), (None,)], "k int")
    assert [r.k for r in orphans(child, child.k, parent, parent.k).collect()] == [2]
    assert orphans(child, child.k, parent, parent.k, null_aware=True).count() == 0
    empty = spark.createDataFrame([], "k int")
    assert orphans(child, child.k, empty, empty.k, null_aware=True).count() == 3
    no_nulls = spark.createDataFrame([(1,)], "k int")
    assert [r.k for r in orphans(child, child.k, no_nulls, no_nulls.k, null_aware=True).collect()] == [2]


def test_top_n_and_ranked(spark):
    df = spark.createDataFrame([(f"p{i}", v) for i, v in enumerate([9, 8, 7, 6, 5, 5, 1])], "n string, r bigint")
    assert [r.r for r in top_n(df, "r", 5).collect()] == [9, 8, 7, 6, 5]
    assert sorted(r.r for r in top_ranked(df, "r", 5).collect()) == [5, 5, 6, 7, 8, 9]
    assert [r.r for r in top_n(df, "r", 2, ascending=True).collect()] == [1, 5]


def test_fanout_and_key_violations(spark):
    from strata.operators import fanout, key_violations
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,), (3,)], "k int")
    assert sorted((r.k, r.n) for r in fanout(df, "k").collect() if r.k is not None) == [(1, 2)]
    got = {(r.k, r.n) for r in key_violations(df, "k").collect()}
    assert got == {(1, 2), (None, 2)}


def test_shuffle_partitions_for_target_size():
    from strata.session import TARGET_PARTITION_BYTES, shuffle_partitions_for
    assert shuffle_partitions_for(0) == 1
    assert shuffle_partitions_for(TARGET_PARTITION_BYTES) == 1
    assert shuffle_partitions_for(100 * 1024**4) == 409600
