"""Timelines, order attribution and settlement, identities and compacted history on hand-worked rows."""

import datetime as dt

import pytest

from shoreline.operators import activity as A
from shoreline.operators import dimensions as D
from shoreline.operators.identities import customer_identities

ORDERS = "order_id long, customer_id long, order_date date, amount double, status string"
SESSIONS = "session_id string, customer_id long, page_viewed string, session_time date, device_type string"


def day(n):
    return dt.date(2024, 1, n)


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_an_order_is_credited_to_the_last_session_before_it(spark):
    orders = spark.createDataFrame([(1, 7, day(5), 10.0, None), (2, 7, day(1), 5.0, None), (3, 7, day(9), 1.0, None),
                                    (4, 8, day(9), 2.0, None)], ORDERS)
    sessions = spark.createDataFrame([("a", 7, None, day(2), "Mobile"), ("b", 7, None, day(5), None),
                                      ("B", 7, None, day(5), "Web"), ("z", 7, None, None, "Web"),
                                      ("y", 7, None, day(10), "Web")], SESSIONS)
    got = A.attribute_orders(orders, sessions).drop("customer_id", "order_date", "amount")
    assert rows(got, "order_id") == [(1, "b", day(5), None, 0), (2, None, None, None, None), (3, "b", day(5), None, 4),
                                     (4, None, None, None, None)]


@pytest.mark.parametrize("most", [1, 100])
def test_successful_payments_settle_the_oldest_orders_first(spark, most):
    orders = spark.createDataFrame([(3, 7, day(1), 10.0, None), (1, 7, day(2), 20.0, None), (2, 7, day(2), 30.0, None),
                                    (9, 7, day(3), 5.0, None), (4, 8, day(1), 1.5, None)], ORDERS)
    payments = spark.createDataFrame([(7, "Success", 30.0), (7, "SUCCESS", 12.25), (7, "Failed", 99.0)],
                                     "customer_id long, payment_status string, amount double")
    got = A.settle_orders(orders, payments, lambda df: df.checkpoint(), most).select("order_id", "paid_amount", "open_amount")
    assert rows(got, "order_id") == [(1, 20.0, 0.0), (2, 12.25, 17.75), (3, 10.0, 0.0), (4, 0.0, 1.5), (9, 0.0, 5.0)]


@pytest.mark.parametrize("most", [50, 10**6])
def test_timelines_number_all_events_of_busy_customers(spark, most):
    customers = spark.createDataFrame([(7,), (8,), (9,)], "customer_id long")
    orders = spark.createDataFrame([(2, 7, day(3), 5.0, "Open"), (1, 7, day(3), 4.0, None), (3, 5, day(3), 1.0, None)], ORDERS)
    payments = spark.createDataFrame([("p", 7, day(1), "Failed", 2.0)],
                                     "payment_id string, customer_id long, payment_date date, payment_status string, amount double")
    tickets = spark.createDataFrame([("t", 8, day(2), "Closed")], "ticket_id string, customer_id long, ticket_date date, resolution_status string")
    undated = [f"s{i:04d}" for i in range(700)]
    sessions = spark.createDataFrame([(s, 7, None, None, None) for s in reversed(undated)] + [("a", 7, None, day(3), None)], SESSIONS)
    got = A.customer_timeline(customers, orders, payments, tickets, sessions, lambda df: df.checkpoint(), most)
    told = rows(got.select("customer_id", "position", "event_id", "days_since_previous"), "customer_id", "position")
    assert told == [(7, 1, "p", None), (7, 2, "1", 2), (7, 3, "2", 0), (7, 4, "a", 0),
                    *((7, 5 + i, s, None) for i, s in enumerate(undated)), (8, 1, "t", None)]


def test_ids_sharing_emails_form_one_identity_through_chains(spark):
    made_up = [(str(i), f"P{i}@x.org") for i in range(1, 40)] + [(f"0{i + 1}", f" p{i}@X.org ") for i in range(1, 39)]
    made_up += [("50", None), ("51", "not an email"), ("52", "not an email"), (None, "p1@x.org"), ("50", None)]
    raw = spark.createDataFrame(made_up, "customer_id string, EMAIL string")
    got = rows(customer_identities(raw, lambda df: df.checkpoint()), "customer_id")
    assert got == [(i, 1, 39) for i in range(1, 40)] + [(i, i, 1) for i in (50, 51, 52)]


def test_versions_that_change_nothing_are_merged(spark):
    cities = ["A", "A", None, None, "B", "A", "A"]
    at = [dt.datetime(2024, 1, n + 1) for n in range(len(cities))]
    history = spark.createDataFrame(
        [(1, c, f"z{i}", at[i], at[i + 1] if i + 1 < len(at) else None) for i, c in enumerate(cities)],
        "id long, city string, zip string, __START_AT timestamp, __END_AT timestamp")
    merged = D.compact_history(history, ["id"], ["city"])
    assert rows(merged, "__START_AT") == [(1, "A", at[0], at[2]), (1, None, at[2], at[4]), (1, "B", at[4], at[5]),
                                          (1, "A", at[5], None)]
    tracked = D.compact_history(history, ["id"], ["city", "zip"], tracked=["city"])
    assert [r[2] for r in rows(tracked, "__START_AT")] == ["z1", "z3", "z4", "z6"]
