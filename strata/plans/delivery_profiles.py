"""Compare deliveries of order lines by stored summaries of their measures.

A changed unit or a broken export shifts the values of a whole column. Each delivery leaves a few hundred
quantiles for each measure; the next one is compared with those, not with earlier rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.sources.warehouse import Warehouse

MEASURES = ("sls_sales", "sls_quantity", "sls_price")
#: Quantiles kept for each measure: shares of values are exact to one in so many.
QUANTILES = 400
#: Difference of two deliveries above which a measure has drifted.
DRIFTED = 0.1
TABLE = "delivery_profiles"


def delivery_profiles(lines: DataFrame, measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """One row for each ``delivery_date`` and measure: the share of NULLs, and evenly spaced quantiles of the
    other values (NULL if there are none)."""
    ranks = F.array(*(F.lit((i + 0.5) / QUANTILES) for i in range(QUANTILES)))
    profile = lambda c: F.struct(F.lit(c).alias("column_name"), F.avg(F.col(c).isNull().cast("int")).alias("null_share"),
                                 F.percentile_approx(F.col(c).cast("double"), ranks, F.lit(10 * QUANTILES)).alias("quantiles"))
    return lines.groupBy("delivery_date").agg(F.array(*map(profile, measures)).alias("profiles")).select("delivery_date", F.inline("profiles"))


def store_profiles(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Add the profiles of one or more raw deliveries to the stored ones, and return all. A delivery that was
    profiled before gets a new profile."""
    new = delivery_profiles(lines)
    if warehouse.exists("audit", TABLE):
        new = new.unionByName(warehouse.table("audit", TABLE).join(new.select("delivery_date").distinct(), "delivery_date", "left_anti"))
    warehouse.replace("audit", TABLE, new)
    return warehouse.table("audit", TABLE)


def delivery_drift(profiles: DataFrame) -> DataFrame:
    """Each delivery but the first against the latest before it, for each measure.

    ``drift`` is the largest difference between the shares of values up to any number: 0 for equal
    distributions, 1 for separate ones, NULL where either delivery has no values.
    """
    by_date = Window.partitionBy("column_name").orderBy("delivery_date")
    pairs = (profiles.select("*", F.lag("quantiles").over(by_date).alias("before"), F.row_number().over(by_date).alias("place"))
             .where("place > 1"))
    signed = lambda values, step: F.transform(values, lambda v: F.struct(v.alias("value"), F.lit(step).alias("step")))
    key = ["delivery_date", "column_name"]
    steps = (pairs.select(*key, F.inline(F.concat(signed("quantiles", 1), signed("before", -1))))
             .groupBy(*key, "value").agg(F.sum("step").alias("step")))
    up_to = F.sum("step").over(Window.partitionBy(*key).orderBy("value"))
    drift = steps.select(*key, F.abs(up_to).alias("apart")).groupBy(*key).agg((F.max("apart") / QUANTILES).alias("drift"))
    return pairs.join(drift, key, "left").select(*key, "null_share", "drift", (F.col("drift") > DRIFTED).alias("drifted"))
