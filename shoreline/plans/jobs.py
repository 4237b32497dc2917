"""Runnable jobs: each takes a Spark session and the folder holding the raw
tables (``<name>.parquet``) and returns its result as a DataFrame.

Every job runs in its own fresh lakehouse under the session's shared folder, so
jobs never overwrite each other's tables, and every stage a job depends on
(dimensions, silver cleaners, the wide table) is written before it is read.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.operators import activity as A
from shoreline.operators import dimensions as D
from shoreline.operators import entities as E
from shoreline.operators import marts as M
from shoreline.operators import reports as RP
from shoreline.operators import segments as SG
from shoreline.operators import summaries as S
from shoreline.operators.identities import customer_identities as linked_customers
from shoreline.sources.io import spread
from shoreline.sources.layout import Lakehouse, lasting_root
from shoreline.streaming.drift import first_file_schema
from shoreline.plans.flows import (LOCATION_ATTRS, LOCATION_KEYS, LegacyFlow, SnapshotFlow, StandardFlow,
                                   rows_by_feed)


def _raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spread(spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet"))


# ----------------------------------------------------------------- cleaners


def clean_orders(spark, source_dir):
    return StandardFlow(spark, source_dir).orders()


def clean_payments(spark, source_dir):
    return StandardFlow(spark, source_dir).payments()


def clean_payments_legacy(spark, source_dir):
    return LegacyFlow(spark, source_dir, land=False).payments()


def clean_tickets(spark, source_dir):
    return StandardFlow(spark, source_dir).tickets()


def clean_sessions(spark, source_dir):
    return StandardFlow(spark, source_dir).sessions()


def clean_customers(spark, source_dir):
    return StandardFlow(spark, source_dir).customers()


def clean_customers_legacy(spark, source_dir):
    return LegacyFlow(spark, source_dir, land=False).customers()


def clean_customers_snapshot(spark, source_dir):
    return SnapshotFlow(spark, source_dir).customers()


def flag_valid_email(spark, source_dir):
    return E.flag_valid_email(_raw(spark, source_dir, "raw_customers"))


def cleaning_rejects(spark, source_dir):
    """Rows read, kept and dropped per feed by the validating cleaners."""
    flow = StandardFlow(spark, source_dir)
    rows_in = rows_by_feed({f: flow.raw(f"raw_{r}") for f, r in
                            [("customers", "customers"), ("orders", "orders"), ("payments", "payments"),
                             ("tickets", "tickets"), ("sessions", "sessions")]})
    rows_out = rows_by_feed({"customers": flow.customers(), "orders": flow.orders(), "payments": flow.payments(),
                             "tickets": flow.tickets(), "sessions": flow.sessions()})
    j = rows_in.withColumnRenamed("n", "rows_in").join(rows_out.withColumnRenamed("n", "rows_out"), "feed", "inner")
    return j.select("feed", "rows_in", "rows_out", (F.col("rows_in") - F.col("rows_out")).alias("rows_dropped"))


def quarantine_rejects(spark, source_dir):
    return StandardFlow(spark, source_dir).quarantine()


def customer_identities(spark, source_dir):
    return linked_customers(_raw(spark, source_dir, "raw_customers"), Lakehouse.fresh(spark).keep)


# ----------------------------------------------------------------- activity


def customer_timeline(spark, source_dir):
    flow, silver = _silver(spark, source_dir)
    return A.customer_timeline(*silver, flow.lake.keep)


def order_attribution(spark, source_dir):
    flow = StandardFlow(spark, source_dir)
    return A.attribute_orders(flow.orders(), flow.sessions())


def order_balances(spark, source_dir):
    flow = StandardFlow(spark, source_dir)
    return A.settle_orders(flow.orders(), flow.payments(), flow.lake.keep)


def rfm_scores(spark, source_dir):
    flow = StandardFlow(spark, source_dir)
    return SG.rfm_scores(flow.customers(), flow.orders(), flow.lake.keep, flow.as_of)


def order_retention(spark, source_dir):
    return SG.order_retention(StandardFlow(spark, source_dir).orders())


# --------------------------------------------------------------- dimensions


def method_current_from_changes(spark, source_dir):
    return StandardFlow(spark, source_dir).method_current()


def location_history_from_changes(spark, source_dir):
    return StandardFlow(spark, source_dir).location_history()


def location_history_compacted(spark, source_dir):
    """Location history without the versions that change nothing."""
    return D.compact_history(StandardFlow(spark, source_dir).location_history(), LOCATION_KEYS, LOCATION_ATTRS)


def current_locations(spark, source_dir):
    return StandardFlow(spark, source_dir).current_locations()


def method_scd1_merge(spark, source_dir):
    return SnapshotFlow(spark, source_dir).method_table()


def location_scd2_merge(spark, source_dir):
    return SnapshotFlow(spark, source_dir).location_table()


def location_history_from_snapshots(spark, source_dir):
    snaps = _raw(spark, source_dir, "location_snapshots")
    return D.scd2_from_snapshots(snaps, LOCATION_KEYS, LOCATION_ATTRS, "ingestion_ts")


def latest_location_snapshot(spark, source_dir):
    snaps = _raw(spark, source_dir, "location_snapshots")
    return D.latest_per_key_snapshot(snaps, LOCATION_KEYS, LOCATION_ATTRS, "ingestion_ts")


def location_snapshot_diff(spark, source_dir):
    snaps = _raw(spark, source_dir, "location_snapshots")
    return D.snapshot_diff(snaps, LOCATION_KEYS, LOCATION_ATTRS, "ingestion_ts")


# ------------------------------------------------------------------ landing


def land_feeds_batch(spark, source_dir):
    return LegacyFlow(spark, source_dir).land()


def land_location_snapshots(spark, source_dir):
    return SnapshotFlow(spark, source_dir).land_location_snapshots()


def land_method_snapshots(spark, source_dir):
    return SnapshotFlow(spark, source_dir).land_method_snapshots()


# --------------------------------------------------------------- wide table


def customer_wide(spark, source_dir):
    return StandardFlow(spark, source_dir).wide()


def customer_wide_all_customers(spark, source_dir):
    return StandardFlow(spark, source_dir).wide_all_customers()


def customer_wide_history(spark, source_dir):
    return StandardFlow(spark, source_dir).wide_history()


def customer_wide_legacy(spark, source_dir):
    return LegacyFlow(spark, source_dir, land=False).wide()


def customer_wide_snapshot(spark, source_dir):
    return SnapshotFlow(spark, source_dir).wide()


# -------------------------------------------------------------------- marts


def _silver(spark, source_dir):
    flow = StandardFlow(spark, source_dir)
    return flow, flow._wide_inputs()


def customer_profile(spark, source_dir):
    return StandardFlow(spark, source_dir).profile()


def customer_profile_fact_grain(spark, source_dir):
    return S.customer_profile(*_silver(spark, source_dir)[1], grain="fact")


def executive_kpis(spark, source_dir):
    return StandardFlow(spark, source_dir).kpis()


def executive_kpis_exact_case(spark, source_dir):
    return S.executive_kpis(*_silver(spark, source_dir)[1], exact_case=True)


def executive_kpis_fact_grain(spark, source_dir):
    return S.executive_kpis(*_silver(spark, source_dir)[1], grain="fact")


def device_analytics(spark, source_dir):
    return StandardFlow(spark, source_dir).devices()


def device_analytics_fact_grain(spark, source_dir):
    return S.device_analytics(*_silver(spark, source_dir)[1], grain="fact")


def risk_flags(spark, source_dir):
    return M.risk_flags(StandardFlow(spark, source_dir).wide_frame())


def risk_scores(spark, source_dir):
    return StandardFlow(spark, source_dir).risk()


def risk_scores_fact_grain(spark, source_dir):
    return S.risk_scores(*_silver(spark, source_dir)[1], grain="fact")


def risk_level_summary(spark, source_dir):
    return M.risk_level_summary(StandardFlow(spark, source_dir).risk())


def support_sla(spark, source_dir):
    return StandardFlow(spark, source_dir).sla()


def support_sla_fact_grain(spark, source_dir):
    flow, (c, _o, _p, t, s) = _silver(spark, source_dir)
    return S.support_sla_tickets(c, t, s, flow.as_of)


def sla_status_summary(spark, source_dir):
    flow, silver = _silver(spark, source_dir)
    return S.sla_status_summary(*silver, as_of=flow.as_of)


def kpi_distinct_approx(spark, source_dir):
    return S.kpi_distinct_approx(*_silver(spark, source_dir)[1])


# ------------------------------------------------------------------ reports


def kpi_overview(spark, source_dir):
    return S.kpi_overview(*_silver(spark, source_dir)[1])


def payments_by_method(spark, source_dir):
    return S.payments_by_method(*_silver(spark, source_dir)[1])


def payments_by_method_fact_grain(spark, source_dir):
    flow = StandardFlow(spark, source_dir)
    return RP.payments_of_active_customers(flow.customers(), flow.payments(), flow.sessions())


def payments_by_device(spark, source_dir):
    return S.payments_by_device(*_silver(spark, source_dir)[1])


def revenue_by_month_day(spark, source_dir):
    return S.revenue_by_month_day(*_silver(spark, source_dir)[1])


def rows_by_gender(spark, source_dir):
    return S.rows_by_gender(*_silver(spark, source_dir)[1])


def customers_by_state(spark, source_dir):
    return RP.customers_by_state(StandardFlow(spark, source_dir).customers())


def activity_by_state(spark, source_dir):
    return S.activity_by_state(*_silver(spark, source_dir)[1])


def sales_by_order_status(spark, source_dir):
    return S.sales_by_order_status(*_silver(spark, source_dir)[1])


def sales_by_birth_cohort(spark, source_dir):
    return S.sales_by_birth_cohort(*_silver(spark, source_dir)[1])


def tickets_by_issue_month(spark, source_dir):
    return S.tickets_by_issue_month(*_silver(spark, source_dir)[1])


# -------------------------------------------------------------- end to end


def refresh_gold(spark, source_dir):
    return StandardFlow(spark, source_dir).refresh_gold()


def batch_refresh(spark, source_dir):
    """Land the feeds from a manifest, clean leniently, build the legacy wide table."""
    return LegacyFlow(spark, source_dir, land=True).wide()


# ------------------------------------------------------------------- schemas

# Type hints applied to inferred feed schemas: (feed, column) -> type.
FEED_TYPE_HINTS = {("customers", "location_id"): "int"}


def infer_feed_schema(spark, source_dir):
    """Each feed's columns from its first file, with type hints, stored once and reused.

    The schema table lives in a folder named after the source, which later sessions
    find again: they read it instead of inferring, whatever files came in between.
    """
    digest = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:16]
    lake = Lakehouse(spark, f"{lasting_root(spark)}/feed_schemas/{digest}")
    return lake.stored("bronze", "feed_schemas",
                       lambda: first_file_schema(_raw(spark, source_dir, "feed_lines"), FEED_TYPE_HINTS))
