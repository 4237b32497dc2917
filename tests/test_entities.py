"""Cleaners on hand-made rows: typing before dedupe, lookups, sentinels."""

import datetime as dt

from shoreline.operators import entities as E


def test_order_dedupe_prefers_valid_copy(spark):
    raw = spark.createDataFrame([
        ("7", "1", "not a date", "10", "pending"),
        ("07", "1", "2024-01-05", "-3", "Complete"),
        ("8", "x", "2024-01-05", "5", None),
        ("9", "2", "05-01-2024", "abc", None),
        ("9", "2", "05-01-2024", "abc", None),
    ], "order_id string, customer_id string, order_date string, amount string, status string")
    rows = sorted(tuple(r) for r in E.clean_orders(raw).collect())
    assert rows == [(7, 1, dt.date(2024, 1, 5), 0.0, "Complete"), (9, 2, dt.date(2024, 1, 5), 0.0, None)]


def test_payments_resolve_codes_and_drop_unknown(spark):
    methods = spark.createDataFrame([(1, "credit card"), (2, None)], "payment_id bigint, payment_method string")
    raw = spark.createDataFrame([
        ("P1", "5", "2024-01-01", " 1", None, "12.5"),
        ("P2", "5", "2024-01-01", "2", "SUCCESS", "1"),
        ("P3", "5", "2024-01-01", "9", "success", "1"),
        ("P4", "5", "2024-01-01", None, "success", "1"),
    ], "payment_id string, customer_id string, payment_date string, payment_method string, "
       "payment_status string, amount string")
    rows = sorted(tuple(r) for r in E.clean_payments(raw, methods).collect())
    assert rows == [("P1", 5, dt.date(2024, 1, 1), "Credit Card", "Failed", 12.5),
                    ("P2", 5, dt.date(2024, 1, 1), None, "Success", 1.0)]


def test_ticket_sentinels(spark):
    raw = spark.createDataFrame([
        ("T1", "1", "NA", None, None), ("T2", "1", "n/a", "2024/02/03", "closed"), ("T3", "1", None, None, "OPEN"),
    ], "ticket_id string, customer_id string, issue_type string, ticket_date string, resolution_status string")
    rows = sorted(tuple(r) for r in E.clean_tickets(raw).collect())
    assert rows == [("T1", 1, "Unknown", None, None), ("T2", 1, "N/a", dt.date(2024, 2, 3), "Closed"),
                    ("T3", 1, None, None, "Open")]


def test_customers_validation_and_location(spark):
    # Names and addresses below are made up for the test.
    locs = spark.createDataFrame([(10, "Lumen", "North", "Ardia", "01234")],
                                 "location_id bigint, city string, state string, country string, zipcode string")
    raw = spark.createDataFrame([
        ("1", " ada  LOVE ", " Ada@Mail.Example ", " f ", "1990-02-03", "010", None),
        ("2", "   ", "b@mail.example", "m", None, "10", None),
        ("3", "Bo", "bo@mail", "m", None, "10", None),
        ("4", "Cy", "cy@mail.example", "x", "1899-12-31", "10", None),
        ("5", "Di", "di@mail.example", "x", "junk", "11", None),
        ("6", "Ed", "ed@mail.example", "M", "2025-01-02", "10", None),
    ], "customer_id string, name string, EMAIL string, gender string, dob string, location_id string, "
       "location string")
    rows = [tuple(r) for r in E.clean_customers(raw, locs, "2025-01-01").collect()]
    assert rows == [(1, "Ada Love", "ada@mail.example", "Female", dt.date(1990, 2, 3),
                     "Lumen", "North", "Ardia", "01234")]


def test_sessions_keep_one_page(spark):
    raw = spark.createDataFrame([
        ("S1", "1", "/Home", "2024-01-01", "ios"), ("S1", "1", "/cart", "2024-01-01", "IOS"),
        ("S1", "2", None, None, None),
    ], "session_id string, customer_id string, page_viewed string, session_time string, device_type string")
    rows = sorted(tuple(r) for r in E.clean_sessions(raw).collect())
    assert rows == [("S1", 1, "/cart", dt.date(2024, 1, 1), "Ios"), ("S1", 2, None, None, None)]
