"""Customer segments: RFM scores and how long customers keep ordering."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoreline.functions import rules as R

#: Scores run from 1 to this.
GRADES = 5


def _grade_limits(values: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> dict[str, list[float]]:
    """For each measure (columns measure, value) the values that must be passed for a higher grade, four at most.

    With N values, grade 1 + k needs at least k * N / GRADES smaller values, that is, more than the
    value at that place in ascending order. Equal values are counted together first, and counts are
    added up within ranges of values and then over the ranges, so no task sees all values.
    """
    counts = values.groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n"))
    # Stored, so that every row stays in the range that it was dealt to.
    ranged = keep(counts.repartitionByRange("measure", "value").withColumn("range", F.spark_partition_id()))
    sizes = ranged.groupBy("measure", "range").agg(F.sum("n").alias("n"))
    earlier = Window.partitionBy("measure").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy("measure")
    starts = sizes.select("measure", "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
                          F.sum("n").over(everything).alias("total"))
    inside = Window.partitionBy("measure", "range").orderBy("value")
    placed = ranged.withColumn("last", F.sum("n").over(inside)).join(starts, ["measure", "range"])
    last = F.col("before") + F.col("last")
    first = last - F.col("n") + 1
    # The places k * N / GRADES, rounded up, that fall among the copies of this value.
    places = F.transform(F.sequence(F.lit(1), F.lit(GRADES - 1)), lambda k: F.ceil(k * F.col("total") / GRADES))
    passed = F.filter(places, lambda p: (p >= first) & (p <= last))
    limits: dict[str, list[float]] = {}
    for row in placed.select("measure", F.explode(passed), "value").collect():
        limits.setdefault(row["measure"], []).append(row["value"])
    return limits


def rfm_scores(customers: DataFrame, orders: DataFrame, keep: Callable[[DataFrame], DataFrame],
               as_of: _dt.date | str = R.DEFAULT_AS_OF) -> DataFrame:
    """Grade customers from 1 to 5 by how recently, how often and for how much they ordered up to ``as_of``.

    A grade is one more than the number of whole fifths of the customers who do strictly worse.
    Customers without such an order are left out. ``keep`` stores a table and reads it back.
    """
    day = F.lit(as_of).cast("date")
    bought = (orders.where(F.col("order_date") <= day).groupBy("customer_id")
              .agg(F.datediff(day, F.max("order_date")).alias("days_since_order"), F.count(F.lit(1)).alias("total_orders"),
                   F.round(F.sum("amount"), 2).alias("order_total")))
    found = keep(customers.select("customer_id").join(bought, "customer_id"))
    # Higher is better in each.
    measures = {"recency": -F.col("days_since_order"), "frequency": F.col("total_orders"), "money": F.col("order_total")}
    values = found.select(F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), v.cast("double").alias("value"))
                                             for m, v in measures.items()])))
    limits = _grade_limits(values, keep)

    def grade(measure: str, value: Column) -> Column:
        passed = [(value > limit).cast("int") for limit in limits.get(measure, [])]
        return sum(passed, F.lit(1)).alias(f"{measure}_score")

    return found.select("*", *[grade(m, v) for m, v in measures.items()])


def order_retention(orders: DataFrame) -> DataFrame:
    """How many customers who first ordered in a month, its cohort, order in that month and in later ones.

    One row per cohort and month with orders: cohort_month, months_since, cohort_size,
    active_customers, retention (their share of the cohort), order_total.
    """
    month = F.trunc("order_date", "month").alias("month")
    active = orders.where("customer_id IS NOT NULL AND order_date IS NOT NULL").groupBy("customer_id", month) \
        .agg(F.sum("amount").alias("total"))
    # A customer has as many entries as months with orders.
    each = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"), F.collect_list(F.struct("month", "total")).alias("months"))
    spent = each.select("cohort_month", F.inline("months")).groupBy("cohort_month", "month") \
        .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("total").alias("order_total"))
    # Every member of a cohort orders in its first month.
    size = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return spent.withColumn("cohort_size", size).select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"), "cohort_size",
        "active_customers", (F.col("active_customers") / F.col("cohort_size")).alias("retention"), "order_total")
