"""Silver cleaners: raw feeds (all text) to typed, validated, one-row-per-key tables.

Each cleaner is one projection, one filter and one keyed reduction
(:func:`shoreline.operators.dedupe.keep_first`), plus a dimension lookup where the
feed carries a dimension key. Rows are typed and validated *before* the
reduction, so a bad copy of a key never displaces a good one, and ``7`` and
``07`` are the same key.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoreline.functions import rules as R
from shoreline.operators.dedupe import keep_first

CUSTOMER_COLUMNS = ["customer_id", "name", "email", "gender", "dob", "city", "state", "country", "zipcode"]
LEGACY_CUSTOMER_COLUMNS = ["customer_id", "name", "email", "gender", "dob", "location"]
ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "amount", "status"]
PAYMENT_COLUMNS = ["payment_id", "customer_id", "payment_date", "payment_method", "payment_status", "amount"]
TICKET_COLUMNS = ["ticket_id", "customer_id", "issue_type", "ticket_date", "resolution_status"]
SESSION_COLUMNS = ["session_id", "customer_id", "page_viewed", "session_time", "device_type"]
LOCATION_ATTRS = ["city", "state", "country", "zipcode"]


def _not_null(*cols: str):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def clean_orders(raw: DataFrame) -> DataFrame:
    """One typed row per order id; rows without id, customer or a readable date are dropped."""
    typed = raw.select(
        R.parse_id("order_id").alias("order_id"),
        R.parse_id("customer_id").alias("customer_id"),
        R.parse_date("order_date").alias("order_date"),
        R.clean_amount("amount").alias("amount"),
        R.title_case("status").alias("status"),
    ).where(_not_null("order_id"))
    return keep_first(typed, ["order_id"], valid=_not_null("customer_id", "order_date"))


def _payments_typed(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("payment_id"),
        R.parse_id("customer_id").alias("customer_id"),
        R.parse_date("payment_date").alias("payment_date"),
        F.col("payment_method").alias("_method"),
        R.title_case(R.fill_label("payment_status", "Failed")).alias("payment_status"),
        R.clean_amount("amount").alias("amount"),
    )


def clean_payments(raw: DataFrame, methods: DataFrame) -> DataFrame:
    """One row per (payment_id, customer_id), the method code resolved to its label.

    ``methods`` holds one row per method code: ``payment_id`` (the code) and
    ``payment_method`` (its current label). Payments whose code is null or unknown
    are dropped. The dimension is small; Spark broadcasts it when its measured
    size is under the broadcast threshold and shuffles otherwise.
    """
    dim = methods.select(F.col("payment_id").alias("_code"), F.col("payment_method").alias("_label"))
    typed = _payments_typed(raw).withColumn("_code", R.parse_id("_method"))
    joined = typed.join(dim, "_code", "inner")
    out = joined.select(
        "payment_id", "customer_id", "payment_date",
        R.title_case("_label").alias("payment_method"),
        "payment_status", "amount",
    ).where(_not_null("payment_id", "customer_id"))
    return keep_first(out, ["payment_id", "customer_id"])


def clean_payments_legacy(raw: DataFrame, aliases: dict[str, str] = R.PAYMENT_METHOD_ALIASES) -> DataFrame:
    """Payments whose method is free text: known spellings map to a label, others are title-cased."""
    out = _payments_typed(raw).select(
        "payment_id", "customer_id", "payment_date",
        R.map_aliases("_method", aliases).alias("payment_method"),
        "payment_status", "amount",
    ).where(_not_null("payment_id", "customer_id"))
    return keep_first(out, ["payment_id", "customer_id"])


def clean_tickets(raw: DataFrame) -> DataFrame:
    """One row per (ticket_id, customer_id); ``na`` issues become Unknown."""
    out = raw.select(
        F.col("ticket_id"),
        R.parse_id("customer_id").alias("customer_id"),
        R.title_case(R.replace_sentinel("issue_type")).alias("issue_type"),
        R.parse_date("ticket_date").alias("ticket_date"),
        R.title_case("resolution_status").alias("resolution_status"),
    ).where(_not_null("ticket_id", "customer_id"))
    return keep_first(out, ["ticket_id", "customer_id"])


def clean_sessions(raw: DataFrame) -> DataFrame:
    """One row per (session_id, customer_id): one page view survives per session."""
    out = raw.select(
        F.col("session_id"),
        R.parse_id("customer_id").alias("customer_id"),
        F.lower("page_viewed").alias("page_viewed"),
        R.parse_date("session_time").alias("session_time"),
        R.title_case("device_type").alias("device_type"),
    ).where(_not_null("session_id", "customer_id"))
    return keep_first(out, ["session_id", "customer_id"])


def valid_customers(raw: DataFrame, as_of: _dt.date | str = R.DEFAULT_AS_OF) -> DataFrame:
    """Validated customers with their ``location_id``, one row per customer."""
    typed = raw.select(
        R.parse_id("customer_id").alias("customer_id"),
        R.clean_name("name").alias("name"),
        F.lower(F.trim(F.col("EMAIL"))).alias("email"),
        R.gender_strict("gender").alias("gender"),
        R.parse_birth_date("dob", trim=True).alias("dob"),
        R.parse_id("location_id").alias("location_id"),
    )
    valid = (_not_null("email", "name", "location_id")
             & (F.col("name") != F.lit(""))
             & R.valid_email("email")
             & R.plausible_birth("dob", as_of))
    return keep_first(typed.where(_not_null("customer_id")), ["customer_id"], valid=valid)


def clean_customers(raw: DataFrame, current_locations: DataFrame,
                    as_of: _dt.date | str = R.DEFAULT_AS_OF) -> DataFrame:
    """Validated customers with their current location, one row per customer.

    ``current_locations`` has one row per ``location_id`` with city, state,
    country and zipcode. Customers whose kept row points at no current location
    are dropped.
    """
    located = valid_customers(raw, as_of).join(current_locations.select("location_id", *LOCATION_ATTRS), "location_id", "inner")
    return located.select(*CUSTOMER_COLUMNS)


def _lenient_customer_columns() -> list:
    return [
        R.parse_id("customer_id").alias("customer_id"),
        R.title_case("name").alias("name"),
        F.lower(F.col("EMAIL")).alias("email"),
        R.gender_lenient("gender").alias("gender"),
        R.parse_birth_date("dob", trim=False).alias("dob"),
    ]


def clean_customers_legacy(raw: DataFrame) -> DataFrame:
    """Lenient cleaning for the free-text location shape; no validation."""
    typed = raw.select(*_lenient_customer_columns(), R.title_case("location").alias("location"))
    return keep_first(typed.where(_not_null("customer_id", "email", "name")), ["customer_id"])


def clean_customers_snapshot(raw: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Lenient cleaning, located by a full location snapshot (which may repeat a key).

    The match happens before the per-customer reduction, so a repeated snapshot
    key still yields one row per customer.
    """
    typed = raw.select(*_lenient_customer_columns(), R.parse_id("location_id").alias("location_id"))
    typed = typed.where(_not_null("customer_id", "email", "name"))
    located = typed.join(snapshot.select("location_id", *LOCATION_ATTRS), "location_id", "inner")
    return keep_first(located.select(*CUSTOMER_COLUMNS), ["customer_id"])


def flag_valid_email(raw: DataFrame, column: str = "EMAIL") -> DataFrame:
    """Every input row, unchanged, plus ``email_valid`` (null counts as invalid)."""
    return raw.withColumn("email_valid", R.valid_email(column))
