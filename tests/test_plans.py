"""Physical plans stay JVM-side, never pair rows without a key, and prune columns at the scan."""

import os

import pytest

from shoreline.operators import entities as E
from shoreline.operators import summaries as S
from shoreline.operators.wide import customer_wide, split_customers
from shoreline.plans.flows import StandardFlow

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def silver(spark, data_dir):
    flow = StandardFlow(spark, os.path.join(data_dir, "sf0.001"))
    return flow._wide_inputs()


def test_marts_and_wide_join_plans(silver):
    frames = {
        "wide": customer_wide(*silver),
        "wide_grid": customer_wide(*silver, salt_rows_per_task=3, hot_share_inverse=50),
        "split": split_customers(silver[0].select("customer_id"), {"order": silver[1], "session": silver[4]}, 3, 50),
        "profile": S.customer_profile(*silver),
        "kpis": S.executive_kpis(*silver),
        "devices": S.device_analytics(*silver),
        "risk": S.risk_scores(*silver),
        "reports": S.payments_by_method(*silver),
    }
    for name, df in frames.items():
        plan = _plan(df)
        for node in FORBIDDEN:
            assert node not in plan, f"{name} uses {node}"


def test_device_measures_hold_a_customer_once_for_all_facts(silver):
    """Joining a summary of each fact took one sort and one hash table of all customers per fact."""
    plan = S.customer_facts(*silver)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1 and plan.count("Aggregate ") == 1


def test_wide_table_moves_customers_and_facts_once(silver):
    """A chain of joins copied every wide row's columns at each join."""
    for how in ["inner", "left"]:
        plan = customer_wide(*silver, session_join=how)._jdf.queryExecution().optimizedPlan().toString()
        assert "Join " not in plan and plan.count("RepartitionByExpression") == 1


def test_cleaners_read_each_date_once(spark, data_dir):
    """A filter on a parsed date made Spark parse it a second time."""
    raw = os.path.join(data_dir, "sf0.001")
    orders = E.clean_orders(spark.read.parquet(f"{raw}/raw_orders.parquet"))
    customers = E.valid_customers(spark.read.parquet(f"{raw}/raw_customers.parquet"))
    for df in [orders, customers]:
        assert df._jdf.queryExecution().optimizedPlan().toString().count(r"^\d{4}/\d{2}/\d{2}\z") == 1


def test_cleaner_scan_reads_only_its_columns(spark, data_dir):
    raw = spark.read.parquet(os.path.join(data_dir, "sf0.001", "raw_customers.parquet"))
    plan = _plan(E.flag_valid_email(raw).select("customer_id", "email_valid"))
    assert "ReadSchema: struct<customer_id:string,EMAIL:string>" in \
        E.flag_valid_email(raw).select("customer_id", "email_valid")._jdf.queryExecution().simpleString() or \
        "struct<customer_id:string,EMAIL:string>" in plan
