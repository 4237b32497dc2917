"""End-to-end flows: raw tables in, bronze/silver/gold tables out.

A flow object names the inputs (a folder of raw tables) and a lakehouse to
write into, and exposes each stage as a method. A stage runs once per flow:
it reads its inputs (earlier stages' *stored* tables), writes its own table,
and returns a DataFrame over what it wrote. Stages therefore communicate only
through storage, every write replaces its table, and a rerun reproduces the
same tables.

Three flows mirror the three ways the lakehouse is fed:

* :class:`StandardFlow` - change feeds define the dimensions (locations as an
  interval history, payment methods as a current-value table); customers are
  validated; gold has the wide table and five marts.
* :class:`LegacyFlow` - a manifest lands the five feeds; lenient cleaning; the
  customer's location is free text.
* :class:`SnapshotFlow` - dimensions are merged from full snapshots (flag-form
  SCD2 for locations, SCD1 with audit stamps for methods).
"""

from __future__ import annotations

import datetime as _dt
import functools
import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.functions import rules as R
from shoreline.operators import activity as A
from shoreline.operators import dimensions as D
from shoreline.operators import entities as E
from shoreline.operators import marts as M
from shoreline.operators import summaries as S
from shoreline.operators.rejects import rejected_rows
from shoreline.operators.wide import customer_wide
from shoreline.sources.io import spread
from shoreline.sources.layout import Lakehouse

RAW_FEEDS = ["raw_customers", "raw_orders", "raw_payments", "raw_tickets", "raw_sessions"]
LOCATION_KEYS, LOCATION_ATTRS = ["location_id"], ["city", "state", "country", "zipcode"]
METHOD_KEYS, METHOD_ATTRS = ["payment_id"], ["payment_method"]


def stage(fn):
    """Run a stage once per flow object, even if several threads ask for it, and remember its stored result."""
    @functools.wraps(fn)
    def run(self, *args, **kwargs):
        key = (fn.__name__, args, tuple(sorted(kwargs.items())))
        with self._running.setdefault(key, threading.RLock()):
            if key not in self._done:
                self._done[key] = fn(self, *args, **kwargs)
            return self._done[key]
    return run


def side_by_side(spark: SparkSession, *stages: Callable[[], DataFrame]) -> list[DataFrame]:
    """Run stages at the same time, so that cores left idle by the last tasks of one work on another."""
    with ThreadPoolExecutor(len(stages)) as pool:
        return [f.result() for f in [pool.submit(inheritable_thread_target(spark)(s)) for s in stages]]


class Flow:
    def __init__(self, spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None,
                 as_of: _dt.date | str = R.DEFAULT_AS_OF, source_format: str = "parquet"):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        self.lake = lakehouse or Lakehouse.fresh(spark)
        self.as_of = as_of
        self.source_format = source_format
        self._done: dict = {}
        self._running: dict = {}

    def raw(self, name: str) -> DataFrame:
        suffix = ".parquet" if self.source_format == "parquet" else ""
        return spread(self.spark.read.format(self.source_format).load(f"{self.source_dir}/{name}{suffix}"))

    # -- facts shared by every flow ------------------------------------------------
    def raw_feed(self, name: str) -> DataFrame:
        return self.raw(name)

    @stage
    def orders(self) -> DataFrame:
        return self.lake.write(E.clean_orders(self.raw_feed("raw_orders")), "silver", "orders")

    @stage
    def tickets(self) -> DataFrame:
        return self.lake.write(E.clean_tickets(self.raw_feed("raw_tickets")), "silver", "tickets")

    @stage
    def sessions(self) -> DataFrame:
        return self.lake.write(E.clean_sessions(self.raw_feed("raw_sessions")), "silver", "web_activities")

    def _wide_inputs(self):
        return side_by_side(self.spark, self.customers, self.orders, self.payments, self.tickets, self.sessions)

    def wide_frame(self) -> DataFrame:
        """The wide table over the stored silver tables, not itself stored: for
        jobs that only aggregate or extend it, so the fan-out is never written."""
        return customer_wide(*self._wide_inputs())

    @stage
    def wide(self) -> DataFrame:
        return self.lake.write(self.wide_frame(), "gold", "customer_wide")

    @stage
    def wide_all_customers(self) -> DataFrame:
        w = customer_wide(*self._wide_inputs(), session_join="left")
        return self.lake.write(w, "gold", "customer_wide_all_customers")


class StandardFlow(Flow):
    """Change-feed dimensions, validated customers, wide table and marts."""

    @stage
    def method_current(self) -> DataFrame:
        cur = D.scd1_from_changes(self.raw("method_changes"), METHOD_KEYS, "last_updated", METHOD_ATTRS)
        return self.lake.write(cur, "silver", "payment_methods")

    @stage
    def location_history(self) -> DataFrame:
        hist = D.scd2_from_changes(self.raw("location_changes"), LOCATION_KEYS, "last_updated", LOCATION_ATTRS)
        return self.lake.write(hist, "silver", "locations")

    def current_locations(self) -> DataFrame:
        return D.current_rows(self.location_history())

    @stage
    def customers(self) -> DataFrame:
        c = E.clean_customers(self.raw_feed("raw_customers"), self.current_locations(), self.as_of)
        return self.lake.write(c, "silver", "customers")

    @stage
    def payments(self) -> DataFrame:
        p = E.clean_payments(self.raw_feed("raw_payments"), self.method_current())
        return self.lake.write(p, "silver", "payments")

    @stage
    def quarantine(self) -> DataFrame:
        """Every raw row that the cleaners reject, replacing the earlier quarantine table."""
        rows = rejected_rows(*[self.raw_feed(f) for f in RAW_FEEDS], self.current_locations(), self.method_current(),
                             self.as_of)
        return self.lake.write(rows, "silver", "quarantine")

    # -- gold ------------------------------------------------------------------------
    @stage
    def wide_history(self) -> DataFrame:
        """The wide table with each order's row located as of the order date."""
        homes = E.valid_customers(self.raw_feed("raw_customers"), self.as_of)
        orders = A.place_orders(self.orders(), homes, self.location_history(), LOCATION_ATTRS)
        w = customer_wide(self.customers(), orders, self.payments(), self.tickets(), self.sessions(),
                          order_extras=["order_place"])
        then = {a: F.when(F.col("order_id").isNull(), F.col(a)).otherwise(F.col(f"order_place.{a}"))
                for a in LOCATION_ATTRS}
        return self.lake.write(w.withColumns(then).drop("order_place"), "gold", "customer_wide_history")

    def _facts(self) -> DataFrame | None:
        """Per-customer summaries if this flow already stored them (a full refresh does)."""
        key = ("customer_summary", (), ())
        return self._done.get(key)

    @stage
    def customer_summary(self) -> DataFrame:
        return self.lake.write(S.customer_facts(*self._wide_inputs(), pairs=True), "gold", "customer_summary")

    @stage
    def profile(self) -> DataFrame:
        m = S.customer_profile(*self._wide_inputs(), facts=self._facts())
        return self.lake.write(m, "gold", "customer_profile")

    @stage
    def kpis(self) -> DataFrame:
        m = S.executive_kpis(*self._wide_inputs(), facts=self._facts())
        return self.lake.write(m, "gold", "executive_kpis")

    @stage
    def devices(self) -> DataFrame:
        m = S.device_analytics(*self._wide_inputs(), facts=self._facts())
        return self.lake.write(m, "gold", "device_analytics")

    @stage
    def risk(self) -> DataFrame:
        m = S.risk_scores(*self._wide_inputs(), facts=self._facts())
        return self.lake.write(m, "gold", "risk_scores")

    @stage
    def sla(self) -> DataFrame:
        key = ("wide", (), ())
        wide = self._done[key] if key in self._done else self.wide_frame()
        return self.lake.write(M.support_sla(wide, self.as_of), "gold", "support_sla")

    def refresh_gold(self) -> DataFrame:
        """Materialize the wide table and the five marts; return the wide table."""
        # The SLA mart reads the stored wide table, the other marts the customers' summaries.
        wide, _ = side_by_side(self.spark, self.wide, self.customer_summary)
        side_by_side(self.spark, self.sla, self.profile, self.kpis, self.devices, self.risk)
        return wide


class LegacyFlow(Flow):
    """Manifest landing, lenient cleaning, free-text location."""

    def __init__(self, *args, land: bool = True, **kwargs):
        super().__init__(*args, **kwargs)
        self.landed = land

    def manifest(self) -> list[dict[str, str]]:
        return [{"source": f"{name}.parquet" if self.source_format == "parquet" else name,
                 "destination": name.replace("raw_", ""), "folder": "bronze", "feed": name}
                for name in RAW_FEEDS]

    @stage
    def land(self) -> DataFrame:
        from shoreline.sources.manifest import land_all
        summary = land_all(self.spark, self.manifest(), self.source_dir, self.lake.root, self.source_format)
        return self.lake.write(summary, "bronze", "_landing_summary")

    def raw_feed(self, name: str) -> DataFrame:
        if not self.landed:
            return self.raw(name)
        self.land()
        return self.lake.read("bronze", name.replace("raw_", ""))

    @stage
    def customers(self) -> DataFrame:
        return self.lake.write(E.clean_customers_legacy(self.raw_feed("raw_customers")), "silver", "customers")

    @stage
    def payments(self) -> DataFrame:
        return self.lake.write(E.clean_payments_legacy(self.raw_feed("raw_payments")), "silver", "payments")


class SnapshotFlow(Flow):
    """Dimensions merged from stacked full snapshots."""

    @stage
    def land_location_snapshots(self) -> DataFrame:
        snap = self.raw("location_snapshots").select("location_id", *LOCATION_ATTRS, "ingestion_ts")
        return self.lake.write(snap, "bronze", "location_snapshots", register=True)

    @stage
    def land_method_snapshots(self) -> DataFrame:
        snap = self.raw("method_snapshots").select("payment_id", "payment_method", "ingestion_ts")
        return self.lake.write(snap, "bronze", "method_snapshots", register=True)

    @stage
    def method_table(self) -> DataFrame:
        from shoreline.plans.merges import apply_snapshots_scd1
        return apply_snapshots_scd1(self.lake, self.land_method_snapshots(), METHOD_KEYS, METHOD_ATTRS,
                                    "ingestion_ts", "payment_methods_scd1")

    @stage
    def location_table(self) -> DataFrame:
        from shoreline.plans.merges import apply_snapshots_scd2
        return apply_snapshots_scd2(self.lake, self.land_location_snapshots(), LOCATION_KEYS, LOCATION_ATTRS,
                                    "ingestion_ts", "locations_scd2")

    @stage
    def customers(self) -> DataFrame:
        latest = D.latest_snapshot_rows(self.land_location_snapshots(), "ingestion_ts")
        c = E.clean_customers_snapshot(self.raw_feed("raw_customers"), latest)
        return self.lake.write(c, "silver", "customers")

    @stage
    def payments(self) -> DataFrame:
        p = E.clean_payments(self.raw_feed("raw_payments"), self.method_table().select(*METHOD_KEYS, *METHOD_ATTRS))
        return self.lake.write(p, "silver", "payments")

    @stage
    def wide(self) -> DataFrame:
        w = customer_wide(*self._wide_inputs())
        return self.lake.write(w, "gold", "customer_wide", register=True)


def rows_by_feed(counts: dict[str, DataFrame]) -> DataFrame:
    """Union of one-row counts per feed (used by data-quality reports)."""
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(feed).alias("feed"), "n")
             for feed, df in counts.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
