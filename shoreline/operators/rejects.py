"""Raw rows that the silver cleaners reject, with the columns at fault."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoreline.functions import rules as R


def _rejected(raw: DataFrame, feed: str, faults: dict[str, Column], columns: list[str]) -> DataFrame:
    """Rows of ``raw`` with a fault; ``faults`` maps a column to a condition that is never null."""
    found = F.array_compact(F.array(*[F.when(faults[c], F.lit(c)) for c in columns if c in faults]))
    values = F.array(*[F.col(c).cast("string") for c in columns])
    return raw.select(F.lit(feed).alias("feed"), values.alias("row_values"), found.alias("failed_columns")) \
        .where(F.size("failed_columns") > 0)


def _looked_up(raw: DataFrame, column: str, known: DataFrame, key: str) -> DataFrame:
    """``raw`` with ``_found``, true where ``column`` reads as an id among ``known``'s unique ones."""
    ids = known.select(F.col(key).alias("_id"), F.lit(True).alias("_found"))
    return raw.withColumn("_id", R.parse_id(column)).join(ids, "_id", "left")


def rejected_rows(customers: DataFrame, orders: DataFrame, payments: DataFrame, tickets: DataFrame,
                  sessions: DataFrame, current_locations: DataFrame, methods: DataFrame,
                  as_of: _dt.date | str = R.DEFAULT_AS_OF) -> DataFrame:
    """One row per rejected raw row, repeats included: feed, its values as text, the failing columns.

    Rows are judged one by one, so a row that loses against another copy of its key isn't listed.
    """
    no_customer = {"customer_id": R.parse_id("customer_id").isNull()}
    email = F.lower(F.trim("EMAIL"))
    parts = [
        _rejected(_looked_up(customers, "location_id", current_locations, "location_id"), "customers", no_customer | {
            "name": F.coalesce(R.clean_name("name"), F.lit("")) == "",
            "EMAIL": ~R.valid_email(email),
            "dob": ~R.plausible_birth(R.parse_birth_date("dob"), as_of),
            "location_id": F.col("_found").isNull(),
        }, customers.columns),
        _rejected(orders, "orders", no_customer | {
            "order_id": R.parse_id("order_id").isNull(),
            "order_date": R.parse_date("order_date").isNull(),
        }, orders.columns),
        _rejected(_looked_up(payments, "payment_method", methods, "payment_id"), "payments", no_customer | {
            "payment_id": F.col("payment_id").isNull(),
            "payment_method": F.col("_found").isNull(),
        }, payments.columns),
        _rejected(tickets, "tickets", no_customer | {"ticket_id": F.col("ticket_id").isNull()}, tickets.columns),
        _rejected(sessions, "sessions", no_customer | {"session_id": F.col("session_id").isNull()}, sessions.columns),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
