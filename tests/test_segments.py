"""RFM scores and retention on hand-worked and random rows."""

import datetime as dt
import random

from shoreline.operators import segments as SG
from shoreline.sources import Lakehouse

ORDERS = "order_id long, customer_id long, order_date date, amount double, status string"


def test_scores_count_who_does_worse(spark, tmp_path):
    draw = random.Random(1)
    # Customer 1 orders far more often than others; many customers tie.
    orders = [(i, draw.choice([1, draw.randrange(60)]), dt.date(2024, draw.randrange(1, 5), 1), draw.choice([0.0, 5.0, 9.75]), None) for i in range(150)]
    orders.append((999, 5, dt.date(2024, 9, 1), 1e6, None))  # after the day of the report
    customers = spark.createDataFrame([(i,) for i in range(1, 70)], "customer_id long")
    found = SG.rfm_scores(customers, spark.createDataFrame(orders, ORDERS), Lakehouse(spark, str(tmp_path)).keep, "2024-06-01").collect()
    best = {}
    for _, customer, day, amount, _ in orders[:-1]:
        if customer > 0:
            last, n, total = best.get(customer, (day, 0, 0.0))
            best[customer] = (max(last, day), n + 1, total + amount)
    assert {r.customer_id for r in found} == set(best)
    for r in found:
        own = best[r.customer_id]
        assert (r.total_orders, r.order_total, r.days_since_order) == (own[1], own[2], (dt.date(2024, 6, 1) - own[0]).days)
        scores = [1 + 5 * sum(other[i] < own[i] for other in best.values()) // len(best) for i in range(3)]
        assert [r.recency_score, r.frequency_score, r.money_score] == scores


def test_retention_by_first_month(spark):
    day = lambda m, d: dt.date(2024, m, d)
    orders = [(1, 7, day(1, 5), 1.0, None), (2, 7, day(1, 9), 2.0, None), (3, 7, day(3, 1), 4.0, None), (4, 8, day(1, 31), 8.0, None), (5, 9, day(3, 2), 16.0, None)]
    found = SG.order_retention(spark.createDataFrame(orders, ORDERS)).orderBy("cohort_month", "months_since")
    assert [tuple(r) for r in found.collect()] == [(day(1, 1), 0, 2, 2, 1.0, 11.0), (day(1, 1), 2, 2, 1, 0.5, 4.0), (day(3, 1), 0, 1, 1, 1.0, 16.0)]
    assert SG.order_retention(spark.createDataFrame([], ORDERS)).count() == 0
