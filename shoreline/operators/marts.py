"""Marts over the wide customer table.

Two grains are offered:

* wide grain (the table's own definition): sums and row counts include the
  wide join's fan-out, so an order of a customer with 3 payments and 2 sessions
  counts 6 times. These functions take the wide table ``W``.
* fact grain: each order, payment and ticket counts once (per device where the
  mart is per device). These take the silver tables and never build ``W``.

``nd(x)`` below means an exact count of distinct non-null values.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoreline.functions import rules as R

PROFILE_KEYS = ["customer_id", "name", "email", "gender", "city", "state", "country"]
KPI_DISTINCT = [
    ("Total_Devices", "device_type"), ("Total_Cities", "city"), ("Total_States", "state"),
    ("Total_Countries", "country"), ("Total_Zipcodes", "zipcode"), ("Total_Tickets", "ticket_id"),
    ("Total_Issues", "issue_type"), ("Total_Sessions", "session_id"), ("Total_Pages", "page_viewed"),
]
# Weights of the five fraud indicators in the risk score, and the level bands.
RISK_WEIGHTS = {"high_value_order": 1, "payment_mismatch": 2, "failed_payment": 2,
                "unresolved_ticket": 1, "same_day_order_payment": 1}
RISK_HIGH, RISK_MEDIUM = 8, 4
# Amount at which an order counts as high value, and the tolerance for a payment mismatch.
HIGH_VALUE_AMOUNT = 1000.0
MISMATCH_TOLERANCE = 0.01
# SLA: resolved label, days allowed before an open ticket breaches.
RESOLVED_LABEL = "Resolved"
SLA_DAYS = 7


def nd(c: str | Column) -> Column:
    return F.count_distinct(F.col(c) if isinstance(c, str) else c)


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _status_is(c: str, value: str, exact_case: bool) -> Column:
    return (F.col(c) == F.lit(value)) if exact_case else (F.lower(F.col(c)) == F.lit(value.lower()))


def device_key(c: str = "device_type") -> Column:
    return F.coalesce(F.col(c), F.lit("Unknown"))


def risk_level(score: Column) -> Column:
    return (F.when(score >= RISK_HIGH, F.lit("High"))
            .when(score >= RISK_MEDIUM, F.lit("Medium"))
            .otherwise(F.lit("Low")))


def risk_score(high_value: Column, mismatch: Column, failed: Column, unresolved: Column, same_day: Column) -> Column:
    w = RISK_WEIGHTS
    return (high_value * w["high_value_order"] + mismatch * w["payment_mismatch"]
            + failed * w["failed_payment"] + unresolved * w["unresolved_ticket"]
            + same_day * w["same_day_order_payment"]).cast("bigint")


# ------------------------------------------------------------------ wide grain


def customer_profile(wide: DataFrame) -> DataFrame:
    """Lifetime value (with fan-out), order and ticket counts and recency per customer."""
    return wide.groupBy(*PROFILE_KEYS).agg(
        nd("order_id").alias("total_orders"),
        F.sum("order_amount").alias("lifetime_value"),
        F.max("order_date").alias("last_order_date"),
        F.max("session_time").alias("last_session_time"),
        nd("ticket_id").alias("ticket_count"),
    )


def executive_kpis(wide: DataFrame, exact_case: bool = False) -> DataFrame:
    """One row of fourteen headline measures.

    ``exact_case=True`` compares payment status with lower-case ``success`` /
    ``failed`` literally, which never matches title-cased silver statuses.
    """
    return wide.agg(
        nd("order_id").alias("Total_orders"),
        F.sum("order_amount").alias("Total_Amount"),
        F.sum("payment_amount").alias("Total_Payment"),
        _count_if(_status_is("payment_status", "success", exact_case)).alias("Total_success_payments"),
        _count_if(_status_is("payment_status", "failed", exact_case)).alias("Total_failed_payments"),
        *[nd(c).alias(name) for name, c in KPI_DISTINCT],
    )


def _device_ratios(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "avg_order_value", F.round(F.try_divide(F.col("total_order_amount"), F.col("total_orders")), 2)
    ).withColumn(
        "orders_per_session", F.round(F.try_divide(F.col("total_orders").cast("double"),
                                                   F.col("total_sessions").cast("double")), 2)
    )


DEVICE_COLUMNS = ["device_type", "total_customers", "total_sessions", "total_orders", "total_order_amount",
                  "total_payment_amount", "successful_payments", "failed_payments", "total_tickets",
                  "total_pages_viewed", "last_session_date", "avg_order_value", "orders_per_session"]


def device_analytics(wide: DataFrame) -> DataFrame:
    """Per-device activity, money (rounded sums) and ratio measures."""
    agg = wide.groupBy(device_key().alias("device_type")).agg(
        nd("customer_id").alias("total_customers"),
        nd("session_id").alias("total_sessions"),
        nd("order_id").alias("total_orders"),
        F.round(F.sum("order_amount"), 2).alias("total_order_amount"),
        F.round(F.sum("payment_amount"), 2).alias("total_payment_amount"),
        _count_if(_status_is("payment_status", "success", False)).alias("successful_payments"),
        _count_if(_status_is("payment_status", "failed", False)).alias("failed_payments"),
        nd("ticket_id").alias("total_tickets"),
        nd("page_viewed").alias("total_pages_viewed"),
        F.max("session_time").alias("last_session_date"),
    )
    return _device_ratios(agg).select(*DEVICE_COLUMNS)


RISK_INPUT = ["customer_id", "order_id", "payment_id", "ticket_id", "session_id", "device_type", "order_amount",
              "payment_amount", "payment_status", "order_date", "payment_date", "resolution_status"]


def high_value_flag(amount: Column) -> Column:
    return F.when(amount >= F.lit(HIGH_VALUE_AMOUNT), 1).otherwise(0)


def mismatch_flag(order_amount: Column, payment_amount: Column) -> Column:
    return F.when(order_amount.isNotNull() & payment_amount.isNotNull()
                  & (F.abs(order_amount - payment_amount) > F.lit(MISMATCH_TOLERANCE)), 1).otherwise(0)


def same_day_flag(order_date: Column, payment_date: Column) -> Column:
    return F.when(order_date.isNotNull() & payment_date.isNotNull() & (order_date == payment_date), 1).otherwise(0)


def unresolved_flag(ticket_id: Column, status: Column) -> Column:
    return F.when(ticket_id.isNotNull() & ~F.coalesce(F.lower(status) == F.lit("resolved"), F.lit(False)),
                  1).otherwise(0)


def risk_flags(wide: DataFrame) -> DataFrame:
    """Five 0/1 fraud indicators for each activity row; the wide table's five ids make these distinct."""
    rows = wide.select(*RISK_INPUT).select(
        *[c for c in RISK_INPUT if c not in ("device_type", "payment_status", "resolution_status")],
        device_key().alias("device_type"),
        F.coalesce(F.col("payment_status"), F.lit("unknown")).alias("payment_status"),
        F.coalesce(F.col("resolution_status"), F.lit("unknown")).alias("resolution_status"),
    ).select(*RISK_INPUT)
    return rows.select(
        "*",
        high_value_flag(F.col("order_amount")).alias("high_value_order_flag"),
        mismatch_flag(F.col("order_amount"), F.col("payment_amount")).alias("payment_mismatch_flag"),
        F.when(F.lower("payment_status") == "failed", 1).otherwise(0).alias("failed_payment_flag"),
        unresolved_flag(F.col("ticket_id"), F.col("resolution_status")).alias("unresolved_ticket_flag"),
        same_day_flag(F.col("order_date"), F.col("payment_date")).alias("same_day_order_payment_flag"),
    )


RISK_SCORE_COLUMNS = ["customer_id", "device_type", "total_orders", "total_payments", "total_sessions",
                      "total_tickets", "total_order_amount", "total_payment_amount", "high_value_order_events",
                      "payment_mismatch_events", "failed_payment_events", "unresolved_ticket_events",
                      "same_day_order_payment_events", "latest_order_date", "latest_payment_date",
                      "fraud_risk_score", "fraud_risk_level"]


def _scored(df: DataFrame) -> DataFrame:
    score = risk_score(F.col("high_value_order_events"), F.col("payment_mismatch_events"),
                       F.col("failed_payment_events"), F.col("unresolved_ticket_events"),
                       F.col("same_day_order_payment_events"))
    return df.withColumn("fraud_risk_score", score).withColumn(
        "fraud_risk_level", risk_level(F.col("fraud_risk_score"))).select(*RISK_SCORE_COLUMNS)


def risk_scores(flags: DataFrame) -> DataFrame:
    """Weighted fraud-risk score and level per customer and device."""
    agg = flags.groupBy("customer_id", "device_type").agg(
        nd("order_id").alias("total_orders"),
        nd("payment_id").alias("total_payments"),
        nd("session_id").alias("total_sessions"),
        nd("ticket_id").alias("total_tickets"),
        F.round(F.sum("order_amount"), 2).alias("total_order_amount"),
        F.round(F.sum("payment_amount"), 2).alias("total_payment_amount"),
        F.sum("high_value_order_flag").cast("bigint").alias("high_value_order_events"),
        F.sum("payment_mismatch_flag").cast("bigint").alias("payment_mismatch_events"),
        F.sum("failed_payment_flag").cast("bigint").alias("failed_payment_events"),
        F.sum("unresolved_ticket_flag").cast("bigint").alias("unresolved_ticket_events"),
        F.sum("same_day_order_payment_flag").cast("bigint").alias("same_day_order_payment_events"),
        F.max("order_date").alias("latest_order_date"),
        F.max("payment_date").alias("latest_payment_date"),
    )
    return _scored(agg)


def _is_resolved(resolved: str) -> Column:
    return F.when(F.col("resolution_status").isNull(), F.lit(None).cast("boolean")).otherwise(
        F.col("resolution_status") == F.lit(resolved))


def _days_open(as_of) -> Column:
    return F.datediff(R.date_lit(as_of), F.col("ticket_date"))


def sla_status(as_of: _dt.date | str = R.DEFAULT_AS_OF, resolved: str = RESOLVED_LABEL,
               days: int = SLA_DAYS) -> Column:
    """Met when resolved; else On Track within ``days`` of the ticket date; else Breached
    (a closed ticket, a missing ticket or a missing date all breach)."""
    return (F.when(_is_resolved(resolved), F.lit("Met"))
            .when(_days_open(as_of) <= F.lit(days), F.lit("On Track"))
            .otherwise(F.lit("Breached")))


def sla_columns(as_of: _dt.date | str = R.DEFAULT_AS_OF, resolved: str = RESOLVED_LABEL,
                days: int = SLA_DAYS) -> list[Column]:
    return [_is_resolved(resolved).alias("is_resolved"), _days_open(as_of).cast("int").alias("days_open"),
            sla_status(as_of, resolved, days).alias("sla_status"),
            F.year("ticket_date").alias("ticket_year"), F.month("ticket_date").alias("ticket_month")]


def support_sla(wide: DataFrame, as_of: _dt.date | str = R.DEFAULT_AS_OF) -> DataFrame:
    """Every wide row plus SLA columns; nothing is aggregated or dropped."""
    return wide.select("*", *sla_columns(as_of))


def sla_status_summary(sla: DataFrame) -> DataFrame:
    return sla.groupBy("sla_status").agg(F.count(F.lit(1)).alias("rows"))


def risk_level_summary(scores: DataFrame) -> DataFrame:
    return scores.groupBy("fraud_risk_level").agg(F.count(F.lit(1)).alias("groups"),
                                                  nd("customer_id").alias("customers"))


def kpi_distinct_approx(wide: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Headline distinct counts by HyperLogLog++ (one pass, no distinct shuffle)."""
    cols = [("Total_orders", "order_id"), *KPI_DISTINCT]
    return wide.agg(*[F.approx_count_distinct(c, rsd).cast("bigint").alias(name) for name, c in cols])
