"""The wide join's fan-out, salting, and marts from summaries against plain aggregation."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shoreline.operators import marts as M
from shoreline.operators import summaries as S
from shoreline.operators import wide as wide_table
from shoreline.operators.wide import customer_wide, customer_wide_plain, split_customers
from shoreline.plans.flows import StandardFlow
from tests.compare import assert_same_rows

CUST = "customer_id bigint, name string, email string, gender string, dob date, city string, state string, " \
       "country string, zipcode string"
ORD = "order_id bigint, customer_id bigint, order_date date, amount double, status string"
PAY = "payment_id string, customer_id bigint, payment_date date, payment_method string, payment_status string, " \
      "amount double"
TIX = "ticket_id string, customer_id bigint, issue_type string, ticket_date date, resolution_status string"
SES = "session_id string, customer_id bigint, page_viewed string, session_time date, device_type string"
D1 = dt.date(2024, 1, 1)


def _small(spark):
    # Customers, orders and activity below are made up for the test.
    c = spark.createDataFrame([(1, "Ann", "ann@x.example", "Female", None, "C", "S", "K", "1"),
                               (2, "Bob", "bob@x.example", "Male", None, "C", "S", "K", "1"),
                               (3, "Cy", "cy@x.example", "Male", None, "C", "S", "K", "1")], CUST)
    o = spark.createDataFrame([(10, 1, D1, 10.0, "Complete"), (11, 1, D1, 20.0, "Complete"),
                               (12, 2, D1, 1000.0, "Pending")], ORD)
    p = spark.createDataFrame([("P1", 1, D1, "Card", "Success", 10.0), ("P2", 1, D1, "Card", "Failed", 5.0),
                               ("P3", 1, None, "Card", "Success", 20.0)], PAY)
    t = spark.createDataFrame([("T1", 3, "Login", D1, None)], TIX)
    s = spark.createDataFrame([("S1", 1, "/a", D1, "Ios"), ("S2", 1, "/b", D1, None),
                               ("S3", 3, "/a", D1, "Ios")], SES)
    return c, o, p, t, s


def test_fan_out_and_fact_grain(spark):
    c, o, p, t, s = _small(spark)
    wide = customer_wide(c, o, p, t, s)
    assert wide.where("customer_id = 1").count() == 12          # 2 orders x 3 payments x 1 x 2 sessions
    assert wide.where("customer_id = 2").count() == 0           # no session
    assert wide.where("customer_id = 3").count() == 1
    prof = {r.customer_id: r.lifetime_value for r in S.customer_profile(c, o, p, t, s).collect()}
    fact = {r.customer_id: r.lifetime_value for r in S.customer_profile(c, o, p, t, s, grain="fact").collect()}
    assert prof == {1: 180.0, 3: None} and fact == {1: 30.0, 3: None}
    left = customer_wide(c, o, p, t, s, session_join="left")
    assert left.where("customer_id = 2").count() == 1


def test_customers_are_split_by_the_product_of_their_facts(spark):
    ids = spark.createDataFrame([(1,), (2,)], "customer_id bigint")
    # Customer 1 makes 4,000,000 wide rows of few facts; customer 3 isn't known.
    many = spark.range(2000).select(F.lit(1).cast("long").alias("customer_id"))
    one = ids.union(spark.range(5000).select(F.lit(3).cast("long")))
    facts = {"order": many, "payment": many, "ticket": one.where("customer_id = 3"),
             "session": one}
    got = split_customers(ids, facts, 1_000_000, 16384).collect()
    assert [tuple(r) for r in got] == [(1, 2, 2, 1, 1)]


def test_tasks_follow_the_rows_made(spark):
    # 200 made-up customers with 10 orders, 10 payments and 10 sessions each make 200,000 rows of small inputs.
    c, o, p, t, s = _small(spark)
    ids = spark.range(200, numPartitions=1)
    facts = spark.range(0, 2000, numPartitions=1).withColumn("customer_id", F.col("id") % 200)

    def filled(df, rows, **columns):
        return rows.select(*[columns.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in df.schema])

    key, number = F.col("customer_id"), F.col("id")
    wide = customer_wide(filled(c, ids, customer_id=number, email=F.lit("a@x.example")),
                         filled(o, facts, customer_id=key, order_id=number), filled(p, facts, customer_id=key, payment_id=number),
                         t.limit(0), filled(s, facts, customer_id=key, session_id=number))
    sizes = [r["count"] for r in wide.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 200_000 and len(sizes) > 1 and max(sizes) < 150_000


def test_salted_join_equals_plain(spark):
    c, o, p, t, s = _small(spark)
    salted = customer_wide(c, o, p, t, s, salt_rows_per_task=1, hot_share_inverse=2)
    plain = customer_wide_plain(c, o, p, t, s)
    assert_same_rows([tuple(r) for r in salted.collect()], [tuple(r) for r in plain.collect()], "salted")
    salted_left = customer_wide(c, o, p, t, s, session_join="left", salt_rows_per_task=1, hot_share_inverse=2)
    plain_left = customer_wide_plain(c, o, p, t, s, session_join="left")
    assert_same_rows([tuple(r) for r in salted_left.collect()], [tuple(r) for r in plain_left.collect()], "left")


def test_facts_of_nobody_and_repeated_customers(spark, monkeypatch):
    # Made-up facts of an unknown customer and of none, many enough to be left out beforehand in the second round.
    c, o, p, t, s = _small(spark)
    more = spark.range(40).select(F.when(F.col("id") % 2 == 0, F.lit(99)).cast("long").alias("customer_id"), "id")
    s = s.unionByName(more.select("customer_id", F.col("id").cast("string").alias("session_id")), allowMissingColumns=True)
    o = o.unionByName(more.select("customer_id", F.col("id").alias("order_id")), allowMissingColumns=True)
    c = c.unionByName(c.where("customer_id <> 3"))
    for limit in [50_000, 10]:
        monkeypatch.setattr(wide_table, "LEAST_ROWS_PER_TASK", limit)
        for how in ["inner", "left"]:
            assert_same_rows(_rows(customer_wide(c, o, p, t, s, session_join=how)),
                             _rows(customer_wide_plain(c, o, p, t, s, session_join=how)), how)


@pytest.fixture(scope="module")
def odd_silver(spark, data_dir):
    flow = StandardFlow(spark, os.path.join(data_dir, "sf0.001"))
    return flow.customers(), flow.orders(), flow.payments(), flow.tickets(), flow.sessions()


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_summaries_equal_plain_marts(spark, odd_silver):
    wide = customer_wide_plain(*odd_silver)
    assert_same_rows(_rows(S.customer_profile(*odd_silver)), _rows(M.customer_profile(wide)), "profile")
    assert_same_rows(_rows(S.executive_kpis(*odd_silver)), _rows(M.executive_kpis(wide)), "kpis")
    assert_same_rows(_rows(S.executive_kpis(*odd_silver, exact_case=True)),
                     _rows(M.executive_kpis(wide, exact_case=True)), "kpis exact")
    assert_same_rows(_rows(S.device_analytics(*odd_silver)), _rows(M.device_analytics(wide)), "devices")
    assert_same_rows(_rows(S.risk_scores(*odd_silver)), _rows(M.risk_scores(M.risk_flags(wide))), "risk")


def test_fact_grain_risk_counts_pairs_once(spark):
    c, o, p, t, s = _small(spark)
    r = {x.device_type: x for x in S.risk_scores(c, o, p, t, s, grain="fact").where("customer_id = 1").collect()}
    ios = r["Ios"]
    # orders 10, 20 vs payments 10, 5, 20: pairs differing by > 0.01 = 6 - 2; same-day pairs = 2 x 2 dated
    assert (ios.payment_mismatch_events, ios.same_day_order_payment_events) == (4, 4)
    assert (ios.failed_payment_events, ios.high_value_order_events, ios.fraud_risk_score) == (1, 0, 14)
    assert set(r) == {"Ios", "Unknown"}


def test_approx_distinct_within_five_percent(spark, odd_silver):
    wide = customer_wide_plain(*odd_silver)
    approx = M.kpi_distinct_approx(wide).first().asDict()
    exact = M.executive_kpis(wide).first().asDict()
    for name, value in approx.items():
        assert abs(value - exact[name]) <= 0.05 * exact[name], name
    doubled = M.kpi_distinct_approx(wide.unionByName(wide)).first().asDict()
    assert doubled == approx  # repeated rows do not change the estimates


def test_grid_split_on_real_tables_equals_plain(spark, odd_silver):
    split = customer_wide(*odd_silver, salt_rows_per_task=3, hot_share_inverse=50)
    plain = customer_wide_plain(*odd_silver)
    assert_same_rows(_rows(split), _rows(plain), "grid")
    split_left = customer_wide(*odd_silver, session_join="left", salt_rows_per_task=3, hot_share_inverse=50)
    plain_left = customer_wide_plain(*odd_silver, session_join="left")
    assert_same_rows(_rows(split_left), _rows(plain_left), "grid left")


def test_reports_from_summaries_equal_plain(spark, odd_silver):
    from shoreline.operators import reports as RP
    wide = customer_wide_plain(*odd_silver)
    for name in ["kpi_overview", "payments_by_method", "payments_by_device", "revenue_by_month_day",
                 "rows_by_gender", "activity_by_state", "sales_by_order_status", "sales_by_birth_cohort",
                 "tickets_by_issue_month"]:
        assert_same_rows(_rows(getattr(S, name)(*odd_silver)), _rows(getattr(RP, name)(wide)), name)
    assert_same_rows(_rows(S.sla_status_summary(*odd_silver)), _rows(M.sla_status_summary(M.support_sla(wide))),
                     "sla summary")


def test_approx_from_facts_within_five_percent(spark, odd_silver):
    approx = S.kpi_distinct_approx(*odd_silver).first().asDict()
    exact = M.executive_kpis(customer_wide_plain(*odd_silver)).first().asDict()
    for name, value in approx.items():
        assert abs(value - exact[name]) <= 0.05 * exact[name], name


def test_refresh_marts_from_stored_summary_equal_direct(spark, data_dir):
    flow = StandardFlow(spark, os.path.join(data_dir, "sf0.001"))
    flow.refresh_gold()
    silver = flow._wide_inputs()
    for table, direct in [("customer_profile", S.customer_profile(*silver)),
                          ("executive_kpis", S.executive_kpis(*silver)),
                          ("device_analytics", S.device_analytics(*silver)),
                          ("risk_scores", S.risk_scores(*silver))]:
        assert_same_rows(_rows(flow.lake.read("gold", table)), _rows(direct), table)


def test_marts_hold_very_large_money_and_counts(spark):
    # Made-up customer with one huge payment and so many facts that the product of the counts
    # exceeds a bigint: the money total must still come out as a double.
    c, o, p, t, s = _small(spark)
    huge = spark.createDataFrame([("P9", 1, D1, "Card", "Success", 1e18)], p.schema)
    facts = S.customer_facts(c, o, p.unionByName(huge), t, s, pairs=True)
    risk = S.risk_scores(c, o, p, t, s, facts=facts).collect()
    assert max(r.total_payment_amount or 0.0 for r in risk) >= 1e18
    many = facts.where("customer_id = 1").withColumn("p_n", F.lit(10**10)).withColumn("t_n", F.lit(10**10))
    profile = S.customer_profile(c, o, p, t, s, facts=many).first()
    total = facts.where("customer_id = 1").first()
    assert profile.lifetime_value == total.o_sum * 1e20 * total.s_n


def test_one_row_reports_keep_counts_above_2_to_53(spark):
    row = S._single_row([spark.sql("select 9007199254740993L n"), spark.sql("select 0.1D x")], ["n", "x"], {"n": "bigint", "x": "double"})
    assert tuple(row.first()) == (9007199254740993, 0.1)
