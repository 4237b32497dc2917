"""Exploratory reports over a materialized wide customer table (and one over
silver customers).

Counts here are wide-row counts unless stated, so they include the join's
fan-out by design. A null grouping value forms its own group. The same reports
computed from silver tables, without building the wide table, are in
:mod:`shoreline.operators.summaries`; the jobs use those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoreline.operators.marts import KPI_DISTINCT, nd


def kpi_overview(wide: DataFrame) -> DataFrame:
    """One-row overview: the order total counts wide rows; statuses match title case exactly."""
    return wide.agg(
        F.count("customer_id").alias("Total_orders"),
        F.sum("order_amount").alias("Total_Amount"),
        F.sum("payment_amount").alias("Total_Payment"),
        F.count(F.when(F.col("payment_status") == "Success", 1)).alias("Total_success_payments"),
        F.count(F.when(F.col("payment_status") == "Failed", 1)).alias("Total_failed_payments"),
        *[nd(c).alias(name) for name, c in KPI_DISTINCT],
    )


def payments_by_method(wide: DataFrame) -> DataFrame:
    return (wide.groupBy("payment_method")
            .agg(F.count(F.lit(1)).alias("Total"), F.sum("payment_amount").alias("Total_Amount"))
            .orderBy(F.col("payment_method").asc_nulls_first()))


def payments_of_active_customers(customers: DataFrame, payments: DataFrame, sessions: DataFrame) -> DataFrame:
    """Payments per method, each counted once, of silver customers that have a session."""
    active = customers.select("customer_id").join(sessions.select("customer_id").distinct(), "customer_id", "left_semi")
    return (payments.join(active, "customer_id", "left_semi").groupBy("payment_method")
            .agg(F.count(F.lit(1)).alias("Total"), F.sum("amount").alias("Total_Amount"))
            .orderBy(F.col("payment_method").asc_nulls_first()))


def payments_by_device(wide: DataFrame) -> DataFrame:
    return (wide.groupBy("device_type")
            .agg(F.count(F.lit(1)).alias("Total"), F.count("order_id").alias("Total_orders"),
                 F.sum("payment_amount").alias("Total_Amount"))
            .orderBy(F.col("device_type").asc_nulls_first()))


def month_name(c: str):
    """English month name (January .. December)."""
    return F.date_format(F.col(c), "MMMM")


def revenue_by_month_day(wide: DataFrame) -> DataFrame:
    """Order revenue per month name and day of month, years merged, sorted by month name as text."""
    return (wide.groupBy(month_name("order_date").alias("month_name"),
                         F.dayofmonth("order_date").alias("day"))
            .agg(F.sum("order_amount").alias("total"))
            .orderBy(F.col("month_name").asc_nulls_first(), F.col("day").asc_nulls_first()))


def rows_by_gender(wide: DataFrame) -> DataFrame:
    return wide.groupBy("gender").agg(F.count(F.lit(1)).alias("Gender_wise_Total"))


def customers_by_state(customers: DataFrame) -> DataFrame:
    """A true customer count per state (silver customers, one row each)."""
    return customers.groupBy("state").agg(F.count(F.lit(1)).alias("State_wise_Total"))


def activity_by_state(wide: DataFrame) -> DataFrame:
    """Wide rows per state (not distinct customers)."""
    return wide.groupBy("state").agg(F.count("customer_id").alias("total_customers"))


def sales_by_order_status(wide: DataFrame) -> DataFrame:
    return wide.groupBy("order_status").agg(F.count("order_id").alias("total_orders"),
                                            F.sum("order_amount").alias("total_sales"))


def sales_by_birth_cohort(wide: DataFrame) -> DataFrame:
    return (wide.groupBy(F.year("dob").alias("birth_year"), F.month("dob").alias("birth_month"))
            .agg(F.sum("order_amount").alias("total")))


def tickets_by_issue_month(wide: DataFrame) -> DataFrame:
    return (wide.groupBy("issue_type", F.year("ticket_date").alias("Year"), month_name("ticket_date").alias("Month"))
            .agg(F.count("ticket_id").alias("total_tickets")))
