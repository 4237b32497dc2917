"""What customers did over time: timelines, orders credited to sessions, orders settled by payments.

Customers can be very unequal (a guest account may hold a third of all rows), so nothing here
orders all rows of one customer in a single task. Rows are ordered within a day, or within a range
of a day's ids where the day is large, and only the totals of these, one row each, are ordered
within the customer.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoreline.functions import rules as R


#: Rows of one group that a single task may order.
ROWS_PER_TASK = 1_000_000


def running_total(rows: DataFrame, group: Sequence[str], order: str, value: Column, name: str,
                  keep: Callable[[DataFrame], DataFrame], most: int = ROWS_PER_TASK) -> DataFrame:
    """Add the sum of ``value`` over the group's earlier rows, 0 for the first.

    Groups of more than ``most`` rows are cut into ranges of ``order``. ``keep`` stores a table and
    reads it back, so that all readers see the same ranges. ``group`` columns must not be null.
    """
    def before(by: Sequence[str], order: str, value: Column) -> Column:
        earlier = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(value).over(earlier), F.lit(0))

    large = keep(rows.groupBy(*group).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > most).select(*group))
    if large.isEmpty():
        return rows.withColumn(name, before(group, order, value))
    ranges = keep(rows.join(large, group, "left_semi").repartitionByRange(*group, order)
                  .withColumn("_range", F.spark_partition_id()))
    totals = ranges.groupBy(*group, "_range").agg(F.sum(value).alias("_total")) \
        .select(*group, "_range", before(group, "_range", F.col("_total")).alias("_ranges_before"))
    cut = ranges.withColumn(name, before([*group, "_range"], order, value)).join(totals, [*group, "_range"]) \
        .withColumn(name, F.col(name) + F.col("_ranges_before")).select(*rows.columns, name)
    return rows.join(large, group, "left_anti").withColumn(name, before(group, order, value)).unionByName(cut)


def latest_by_day(asked: DataFrame, known: DataFrame, key: str, day: str, value: str) -> DataFrame:
    """The newest known value on or before each asked day.

    ``known`` has one row per ``key`` and ``day`` with a non-null ``value``. Returns one row for
    each distinct ``key`` and ``day`` of ``asked``; ``value`` is null where nothing is known yet.
    """
    nothing = F.lit(None).cast(known.schema[value].dataType)
    questions = asked.select(key, day).distinct().select(key, day, nothing.alias(value), F.lit(True).alias("_asked"))
    rows = known.select(key, day, value, F.lit(False).alias("_asked")).unionByName(questions)
    so_far = Window.partitionBy(key).orderBy(day).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    filled = rows.withColumn(value, F.last(value, ignorenulls=True).over(so_far))
    return filled.where("_asked").drop("_asked")


def attribute_orders(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Every clean order with the customer's last session on or before the order date.

    Among sessions of one day the greatest ``session_id`` counts. Orders without an earlier
    session keep null session columns.
    """
    session = F.struct("session_id", "session_time", "device_type")
    daily = sessions.where("session_time IS NOT NULL").groupBy("customer_id", F.col("session_time").alias("order_date")) \
        .agg(F.max_by(session, F.col("session_id")).alias("session"))
    credited = latest_by_day(orders, daily, "customer_id", "order_date", "session")
    return orders.join(credited, ["customer_id", "order_date"], "left").select(
        "order_id", "customer_id", "order_date", "amount", "session.*",
        F.date_diff("order_date", "session.session_time").alias("days_since_session"))


def settle_orders(orders: DataFrame, payments: DataFrame, keep: Callable[[DataFrame], DataFrame],
                  most: int = ROWS_PER_TASK) -> DataFrame:
    """What each customer's successful payments cover of its orders, oldest order first."""
    pools = payments.where(F.lower("payment_status") == "success").groupBy("customer_id") \
        .agg(F.sum("amount").alias("_pool"))
    earlier_days = Window.partitionBy("customer_id").orderBy("order_date").rowsBetween(Window.unboundedPreceding, -1)
    days = orders.groupBy("customer_id", "order_date").agg(F.sum("amount").alias("_total")) \
        .select("customer_id", "order_date", F.sum("_total").over(earlier_days).alias("_days_before"))
    placed = running_total(orders, ["customer_id", "order_date"], "order_id", F.col("amount"), "_day_before", keep, most) \
        .join(days, ["customer_id", "order_date"]).join(pools, "customer_id", "left")
    zero = F.lit(0.0)
    left = F.coalesce("_pool", zero) - F.coalesce("_days_before", zero) - F.col("_day_before")
    paid = F.least("amount", F.greatest(left, zero))
    return placed.select("order_id", "customer_id", "order_date", "amount", F.round(paid, 2).alias("paid_amount"),
                         F.round(F.col("amount") - paid, 2).alias("open_amount"))


def customer_timeline(customers: DataFrame, orders: DataFrame, payments: DataFrame, tickets: DataFrame,
                      sessions: DataFrame, keep: Callable[[DataFrame], DataFrame], most: int = ROWS_PER_TASK) -> DataFrame:
    """Orders, payments, tickets and sessions of known customers as one numbered history each.

    Events are ordered by date (unknown dates last), kind and id.
    """
    none, amount = F.lit(None).cast("string"), F.lit(None).cast("double")
    kinds = [("order", orders, "order_id", "order_date", F.col("status"), F.col("amount")),
             ("payment", payments, "payment_id", "payment_date", F.col("payment_status"), F.col("amount")),
             ("ticket", tickets, "ticket_id", "ticket_date", F.col("resolution_status"), amount),
             ("session", sessions, "session_id", "session_time", none, amount)]
    events = None
    for rank, (kind, facts, key, date, status, money) in enumerate(kinds):
        rows = facts.select("customer_id", F.lit(rank).alias("_rank"), F.lit(kind).alias("event_kind"),
                            F.col(key).cast("string").alias("event_id"), F.col(date).alias("event_date"),
                            status.alias("status"), money.alias("amount"))
        events = rows if events is None else events.unionByName(rows)
    # Unknown dates take the greatest day number, so they come last and join like any other day.
    events = events.join(customers.select("customer_id"), "customer_id", "left_semi") \
        .withColumn("_day", F.coalesce(F.unix_date("event_date"), F.lit(2**31 - 1)))
    batch = ["customer_id", "_day", "_rank"]
    in_order = Window.partitionBy("customer_id").orderBy("_day", "_rank")
    batches = events.groupBy(*batch).agg(F.count(F.lit(1)).alias("_n")).select(
        *batch, F.sum("_n").over(in_order.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
        F.lag("_day").over(in_order).alias("_last_day"))
    numbered = running_total(events, batch, "event_id", F.lit(1), "_earlier", keep, most)
    gap = F.when(F.col("_earlier") > 0, F.lit(0)).otherwise(F.col("_day") - F.col("_last_day"))
    return numbered.join(batches, batch).select(
        "customer_id", (F.coalesce("_before", F.lit(0)) + F.col("_earlier") + 1).cast("long").alias("position"),
        "event_kind", "event_id", "event_date", "status", "amount",
        F.when(F.col("event_date").isNotNull(), gap).cast("int").alias("days_since_previous"))


def place_orders(orders: DataFrame, homes: DataFrame, history: DataFrame, attrs: list[str]) -> DataFrame:
    """Orders of located customers with ``order_place``, the location's values on the order date.

    ``homes`` has one ``location_id`` per customer. A change counts from its (UTC) day on, and the
    last change of a day wins. ``order_place`` is null for orders before the first version.
    """
    daily = history.groupBy("location_id", R.utc_day("__START_AT").alias("order_date")) \
        .agg(F.max_by(F.struct(*attrs), F.col("__START_AT")).alias("order_place"))
    at_home = orders.join(homes.select("customer_id", "location_id"), "customer_id")
    places = latest_by_day(at_home, daily, "location_id", "order_date", "order_place")
    return at_home.join(places, ["location_id", "order_date"], "left").select(*orders.columns, "order_place")
