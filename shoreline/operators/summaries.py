"""Marts from per-customer summaries, without building the wide table.

A customer with O orders, P payments, T tickets and S sessions has
``max(O,1)·max(P,1)·max(T,1)·S`` wide rows, so a customer with 100 of each has
10^8. Every aggregating mart over the wide table is nevertheless a simple
function of per-customer (or per customer-and-device) summaries:

* a wide-row count is ``o'·p'·t'·s`` (primes floor a count at 1);
* an order sum or order flag count is its per-customer total times ``p'·t'·s``;
* a payment sum or payment flag count is its total times ``o'·t'·s``;
* an unresolved-ticket count is its total times ``o'·p'·s``;
* an order-payment pair count (mismatch, same day) is its total times ``t'·s``;
* distinct counts and maxima are taken on each fact, restricted to the
  customers that appear in the wide table (clean customers with a session).

``grain="wide"`` applies those multipliers and reproduces the wide-table marts
exactly; ``grain="fact"`` drops them, so each fact counts once (per device for
per-device marts). Every step is an aggregate with map-side combining or a join
of one-row-per-key aggregates on ``customer_id``; nothing is quadratic in a
customer's facts: order-payment pairs are counted by joining per-(customer,
date) and per-(customer, amount bucket) counts, not the pairs themselves.
"""

from __future__ import annotations

import datetime as _dt
import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoreline.functions import rules as R
from shoreline.operators import marts as M

GRAINS = ("wide", "fact")
KPI_COLUMNS = ["Total_orders", "Total_Amount", "Total_Payment", "Total_success_payments", "Total_failed_payments",
               *[n for n, _ in M.KPI_DISTINCT]]
KPI_TYPES = {c: ("double" if c in ("Total_Amount", "Total_Payment") else "bigint") for c in KPI_COLUMNS}


def _check(grain: str) -> None:
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")


def _reachable(customers: DataFrame) -> DataFrame:
    return customers.where(F.col("customer_id").isNotNull() & F.col("email").isNotNull())


def wide_customers(customers: DataFrame, sessions: DataFrame) -> DataFrame:
    """Customers that appear in the wide table: clean, with an email and at least one session."""
    return _reachable(customers).join(sessions.select("customer_id").distinct(), "customer_id", "left_semi")


def _status_count(status: str, value: str, exact_case: bool) -> Column:
    cond = (F.col(status) == value) if exact_case else (F.lower(F.col(status)) == value)
    return F.count(F.when(cond, 1))


def _bucket(c: str) -> Column:
    # Very large amounts share the last bucket; the exact comparison that follows tells them apart.
    return F.floor(F.least(F.col(c) * F.lit(100.0), F.lit(2.0**62))).cast("bigint")


def order_payment_pairs(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per customer: order-payment pairs on the same date, and pairs (both amounts
    present) whose amounts are within the mismatch tolerance; the mismatching
    pairs are all amount pairs minus these.

    Orders and payments are first counted per (customer, date) and per
    (customer, amount); pairs are then counted by multiplying those counts, so
    the work is linear in the facts even for a customer with millions of each.
    Close amounts are found by an equi-join on amount buckets of width 0.01
    (neighbours included) followed by the exact double comparison the flag uses.
    """
    od = orders.where(F.col("order_date").isNotNull()).groupBy("customer_id", F.col("order_date").alias("_d")) \
        .agg(F.count(F.lit(1)).alias("_no"))
    pd_ = payments.where(F.col("payment_date").isNotNull()) \
        .groupBy("customer_id", F.col("payment_date").alias("_d")).agg(F.count(F.lit(1)).alias("_np"))
    same_day = od.join(pd_, ["customer_id", "_d"], "inner").groupBy("customer_id") \
        .agg(F.sum(F.col("_no") * F.col("_np")).alias("same_day_pairs"))

    oa = orders.where(F.col("amount").isNotNull()).groupBy("customer_id", F.col("amount").alias("_ao")) \
        .agg(F.count(F.lit(1)).alias("_no"))
    pa = payments.where(F.col("amount").isNotNull()).groupBy("customer_id", F.col("amount").alias("_ap")) \
        .agg(F.count(F.lit(1)).alias("_np"))
    oa_b = oa.withColumn("_b", _bucket("_ao"))
    pa_b = pa.withColumn("_b", F.explode(F.sequence(_bucket("_ap") - 2, _bucket("_ap") + 2)))
    close = (oa_b.join(pa_b, ["customer_id", "_b"], "inner")
             .where(F.abs(F.col("_ao") - F.col("_ap")) <= F.lit(M.MISMATCH_TOLERANCE))
             .groupBy("customer_id").agg(F.sum(F.col("_no") * F.col("_np")).alias("close_pairs")))
    return close.join(same_day, "customer_id", "full_outer")


def fact_totals(orders: DataFrame, payments: DataFrame, tickets: DataFrame, sessions: DataFrame,
                exact_case: bool = False) -> DataFrame:
    """One row per customer id with the totals of all its facts; a fact that it has none of counts 0 and sums to null.

    All facts are put in one table first. Totals of each fact on its own would have to be joined, and
    a task would hold its customers once for every fact.
    """
    one = F.lit(1)
    kinds = [
        orders.select("customer_id", one.alias("_o"), F.col("order_date").alias("_o_date"), F.col("amount").alias("_o_amount")),
        payments.select("customer_id", one.alias("_p"), F.col("payment_date").alias("_p_date"),
                        F.col("amount").alias("_p_amount"), F.col("payment_status").alias("_p_status")),
        tickets.select("customer_id", one.alias("_t"), F.coalesce(F.lower("resolution_status") == "resolved", F.lit(False)).alias("_t_done")),
        sessions.select("customer_id", one.alias("_s"), F.col("session_time").alias("_s_date")),
    ]
    rows = functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), kinds)
    return rows.groupBy("customer_id").agg(
        F.count("_o").alias("o_n"), F.sum("_o_amount").alias("o_sum"), F.max("_o_date").alias("o_max"),
        F.count("_o_amount").alias("o_amt"),
        F.count(F.when(F.col("_o_amount") >= F.lit(M.HIGH_VALUE_AMOUNT), 1)).alias("hv"),
        F.count("_p").alias("p_n"), F.sum("_p_amount").alias("p_sum"), F.max("_p_date").alias("p_max"),
        F.count("_p_amount").alias("p_amt"),
        _status_count("_p_status", "success", exact_case).alias("sp"),
        _status_count("_p_status", "failed", exact_case).alias("fp"),
        F.count(F.when(F.col("_p_status") == "Success", 1)).alias("sp_title"),
        F.count(F.when(F.col("_p_status") == "Failed", 1)).alias("fp_title"),
        F.count(F.when(F.lower("_p_status") == "failed", 1)).alias("fp_flag"),
        F.count("_t").alias("t_n"), F.count(F.when(~F.col("_t_done"), 1)).alias("ut"),
        F.count("_s").alias("s_n"), F.max("_s_date").alias("s_max"))


def customer_facts(customers: DataFrame, orders: DataFrame, payments: DataFrame, tickets: DataFrame,
                   sessions: DataFrame, exact_case: bool = False, pairs: bool = False) -> DataFrame:
    """One row per wide-table customer with its attributes and fact summaries.

    Only the risk scores need the counts of order-payment pairs (``pairs=True``).

    The marts below accept it precomputed (``facts=``), so a refresh that builds
    several marts summarizes the facts once.
    """
    # Customers without a session drop out here.
    f = _reachable(customers).join(fact_totals(orders, payments, tickets, sessions, exact_case).where("s_n > 0"), "customer_id")
    zero = F.lit(0).cast("bigint")
    paired = []
    if pairs:
        f = f.join(order_payment_pairs(orders, payments), "customer_id", "left")
        paired = [
            (F.col("o_amt") * F.col("p_amt") - F.coalesce("close_pairs", zero)).alias("mm"),
            F.coalesce("same_day_pairs", zero).alias("sd"),
        ]
    return f.select(
        *customers.columns,
        "o_n", "o_sum", "o_max", "hv", "p_n", "p_sum", "p_max", "sp", "fp", "fp_flag", "sp_title", "fp_title", "t_n", "ut",
        "s_n", "s_max", *paired,
    )


def _floor1(c: str, kind: str = "bigint") -> Column:
    return F.greatest(F.col(c), F.lit(1)).cast(kind)


def _weights(grain: str, sessions: str = "s_n", kind: str = "bigint") -> dict[str, Column]:
    """Multipliers turning a per-customer fact total into its wide-row total.

    Those of money are of the kind double throughout: a busy customer's product of counts may
    exceed a bigint while the money total fits a double.
    """
    if grain == "fact":
        one = F.lit(1).cast(kind)
        return {"order": one, "payment": one, "ticket": one, "pair": one}

    s = F.col(sessions).cast(kind)
    return {
        "order": _floor1("p_n", kind) * _floor1("t_n", kind) * s,
        "payment": _floor1("o_n", kind) * _floor1("t_n", kind) * s,
        "ticket": _floor1("o_n", kind) * _floor1("p_n", kind) * s,
        "pair": _floor1("t_n", kind) * s,
    }


def customer_profile(customers, orders, payments, tickets, sessions, grain: str = "wide",
                     facts: DataFrame | None = None) -> DataFrame:
    """Per-customer profile; ``grain="wide"`` repeats order amounts by the fan-out."""
    _check(grain)
    f = facts if facts is not None else customer_facts(customers, orders, payments, tickets, sessions)
    w, money = _weights(grain), _weights(grain, kind="double")
    return f.select(
        *M.PROFILE_KEYS,
        F.col("o_n").alias("total_orders"),
        (F.col("o_sum") * money["order"]).alias("lifetime_value"),
        F.col("o_max").alias("last_order_date"),
        F.col("s_max").alias("last_session_time"),
        F.col("t_n").alias("ticket_count"),
    )


def _named_values(df: DataFrame, measures: dict[str, str], *keys: str) -> DataFrame:
    """Each row's keys with the values (measure, text) of the given columns, all from one scan."""
    values = [F.struct(F.lit(name).alias("_m"), F.col(c).cast("string").alias("_v")) for name, c in measures.items()]
    return df.select(*keys, F.array(*values).alias("_values"))


def _distinct_counts(values: DataFrame, names: list[str], *keys: str) -> DataFrame:
    """Exact distinct non-null counts of several measures in one shuffle.

    Values are deduplicated together and counted
    per name, then pivoted to one column per measure (for each value of the keys, if given).
    """
    tall = values.select(*keys, F.inline("_values")).where("_v IS NOT NULL")
    counted = tall.distinct().groupBy(*keys).pivot("_m", names).count()
    return counted.select(*keys, *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names])


def _kpi_distinct(customers, orders, tickets, sessions) -> DataFrame:
    """The order count and nine distinct counts of the headline KPIs, over wide-table customers' facts.

    All facts' rows are put in one table first, so that they meet the wide table's customers in one join.
    """
    measures = [
        (orders, {"Total_orders": "order_id"}),
        (sessions, {"Total_Devices": "device_type", "Total_Sessions": "session_id", "Total_Pages": "page_viewed"}),
        (customers, {"Total_Cities": "city", "Total_States": "state", "Total_Countries": "country", "Total_Zipcodes": "zipcode"}),
        (tickets, {"Total_Tickets": "ticket_id", "Total_Issues": "issue_type"}),
    ]
    values = functools.reduce(DataFrame.unionByName, [_named_values(df, named, "customer_id") for df, named in measures])
    # An inner join: the optimizer would repeat a semi join for each fact. Customers have one row each.
    inside = values.join(wide_customers(customers, sessions).select("customer_id"), "customer_id")
    return _distinct_counts(inside, [name for _, named in measures for name in named])


def _single_row(frames: list[DataFrame], order: list[str], types: dict[str, str]) -> DataFrame:
    """Put the columns of several one-row aggregates side by side in one row.

    Each row is unpivoted to (name, value) pairs in one pass, the pairs are
    unioned and pivoted back, so the rows meet without a join. Values travel as
    text, which keeps both counts and doubles exact.
    """
    tall = None
    for df in frames:
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("_k"), F.col(c).cast("string").alias("_x"))
                                    for c in df.columns]))
        part = df.select(pairs.alias("_p")).select("_p._k", "_p._x")
        tall = part if tall is None else tall.unionByName(part)
    row = tall.groupBy().pivot("_k", order).agg(F.first("_x"))
    return row.select(*[F.col(c).cast(types[c]).alias(c) for c in order])


def executive_kpis(customers, orders, payments, tickets, sessions, grain: str = "wide",
                   exact_case: bool = False, facts: DataFrame | None = None) -> DataFrame:
    """The fourteen headline measures (one row)."""
    _check(grain)
    f = facts if facts is not None and not exact_case else \
        customer_facts(customers, orders, payments, tickets, sessions, exact_case)
    w, money = _weights(grain), _weights(grain, kind="double")
    sums = f.agg(
        F.sum(F.col("o_sum") * money["order"]).alias("Total_Amount"),
        F.sum(F.col("p_sum") * money["payment"]).alias("Total_Payment"),
        F.coalesce(F.sum(F.col("sp") * w["payment"]), F.lit(0)).cast("bigint").alias("Total_success_payments"),
        F.coalesce(F.sum(F.col("fp") * w["payment"]), F.lit(0)).cast("bigint").alias("Total_failed_payments"),
    )
    distinct = _kpi_distinct(customers, orders, tickets, sessions)
    return _single_row([sums, distinct], KPI_COLUMNS, KPI_TYPES)


def _customer_devices(customers: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per (customer, device): session count and latest session date; null device is Unknown."""
    s = sessions.join(wide_customers(customers, sessions).select("customer_id"), "customer_id", "left_semi")
    return _device_groups(s)


def _device_groups(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy("customer_id", M.device_key().alias("device_type")).agg(
        F.count(F.lit(1)).alias("w"), F.max("session_time").alias("w_max"))


def device_analytics(customers, orders, payments, tickets, sessions, grain: str = "wide",
                     facts: DataFrame | None = None) -> DataFrame:
    """Per-device measures; ``grain="fact"`` counts each fact once per device."""
    _check(grain)
    f = facts if facts is not None else customer_facts(customers, orders, payments, tickets, sessions)
    # The summaries hold only the wide table's customers.
    j = _device_groups(sessions).join(f, "customer_id", "inner")
    w, money = _weights(grain, sessions="w"), _weights(grain, sessions="w", kind="double")
    agg = j.groupBy("device_type").agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.sum("o_n").cast("bigint").alias("total_orders"),
        F.round(F.sum(F.col("o_sum") * money["order"]), 2).alias("total_order_amount"),
        F.round(F.sum(F.col("p_sum") * money["payment"]), 2).alias("total_payment_amount"),
        F.sum(F.col("sp") * w["payment"]).cast("bigint").alias("successful_payments"),
        F.sum(F.col("fp") * w["payment"]).cast("bigint").alias("failed_payments"),
        F.max("w_max").alias("last_session_date"),
    )
    s = sessions.join(wide_customers(customers, sessions).select("customer_id"), "customer_id", "left_semi") \
        .withColumn("device_type", M.device_key())
    cd = _customer_devices(customers, sessions)
    t = tickets.join(cd.select("customer_id", "device_type"), "customer_id", "inner")
    values = _named_values(s, {"total_sessions": "session_id", "total_pages_viewed": "page_viewed"}, "device_type") \
        .unionByName(_named_values(t, {"total_tickets": "ticket_id"}, "device_type"))
    distinct = _distinct_counts(values, ["total_sessions", "total_pages_viewed", "total_tickets"], "device_type")
    out = agg.join(distinct, "device_type", "left").fillna(0, ["total_sessions", "total_pages_viewed", "total_tickets"])
    return M._device_ratios(out).select(*M.DEVICE_COLUMNS)


def risk_scores(customers, orders, payments, tickets, sessions, grain: str = "wide",
                facts: DataFrame | None = None) -> DataFrame:
    """Fraud-risk events, score and level per (customer, device).

    ``grain="wide"`` equals scoring every wide row's flags; ``grain="fact"``
    counts each order, payment, ticket and order-payment pair once.
    """
    _check(grain)
    f = facts if facts is not None else \
        customer_facts(customers, orders, payments, tickets, sessions, pairs=True)
    j = _device_groups(sessions).join(f, "customer_id", "inner")
    w, money = _weights(grain, sessions="w"), _weights(grain, sessions="w", kind="double")
    out = j.select(
        "customer_id", "device_type",
        F.col("o_n").alias("total_orders"), F.col("p_n").alias("total_payments"),
        F.col("w").cast("bigint").alias("total_sessions"), F.col("t_n").alias("total_tickets"),
        F.round(F.col("o_sum") * money["order"], 2).alias("total_order_amount"),
        F.round(F.col("p_sum") * money["payment"], 2).alias("total_payment_amount"),
        (F.col("hv") * w["order"]).cast("bigint").alias("high_value_order_events"),
        (F.col("mm") * w["pair"]).cast("bigint").alias("payment_mismatch_events"),
        (F.col("fp_flag") * w["payment"]).cast("bigint").alias("failed_payment_events"),
        (F.col("ut") * w["ticket"]).cast("bigint").alias("unresolved_ticket_events"),
        (F.col("sd") * w["pair"]).cast("bigint").alias("same_day_order_payment_events"),
        F.col("o_max").alias("latest_order_date"), F.col("p_max").alias("latest_payment_date"),
    )
    return M._scored(out)


def support_sla_tickets(customers: DataFrame, tickets: DataFrame, sessions: DataFrame,
                        as_of: _dt.date | str = R.DEFAULT_AS_OF) -> DataFrame:
    """SLA status per real ticket of a wide-table customer (no fan-out repetition)."""
    t = tickets.join(wide_customers(customers, sessions).select("customer_id"), "customer_id", "left_semi")
    return t.select("ticket_id", "customer_id", "issue_type", "ticket_date", "resolution_status",
                    *M.sla_columns(as_of))


# ---------------------------------------------------------------------------------------------
# Wide-row reports from summaries. Each equals the same aggregation over the wide table: a fact
# row stands for the wide rows it appears in (its customer's floored counts of the other facts),
# and a customer without any row of a fact stands for its wide rows with that fact's columns null.


def _floors(f: DataFrame) -> DataFrame:
    return f.withColumns({"o1": _floor1("o_n"), "p1": _floor1("p_n"), "t1": _floor1("t_n"),
                          "s": F.col("s_n").cast("bigint")})


def _facts_of_wide(df: DataFrame, f: DataFrame) -> DataFrame:
    """Fact rows of wide-table customers, with their customer's floored counts."""
    return df.join(_floors(f).select("customer_id", "o1", "p1", "t1", "s", "o_n", "p_n", "t_n"),
                   "customer_id", "inner")


def rows_by_gender(customers, orders, payments, tickets, sessions) -> DataFrame:
    f = _floors(customer_facts(customers, orders, payments, tickets, sessions))
    return f.groupBy("gender").agg(F.sum(F.col("o1") * F.col("p1") * F.col("t1") * F.col("s"))
                                   .alias("Gender_wise_Total"))


def activity_by_state(customers, orders, payments, tickets, sessions) -> DataFrame:
    f = _floors(customer_facts(customers, orders, payments, tickets, sessions))
    return f.groupBy("state").agg(F.sum(F.col("o1") * F.col("p1") * F.col("t1") * F.col("s"))
                                  .alias("total_customers"))


def sales_by_birth_cohort(customers, orders, payments, tickets, sessions) -> DataFrame:
    f = _floors(customer_facts(customers, orders, payments, tickets, sessions))
    return f.groupBy(F.year("dob").alias("birth_year"), F.month("dob").alias("birth_month")).agg(
        F.sum(F.col("o_sum") * F.col("p1").cast("double") * F.col("t1") * F.col("s")).alias("total"))


def payments_by_method(customers, orders, payments, tickets, sessions) -> DataFrame:
    f = customer_facts(customers, orders, payments, tickets, sessions)
    rows = _facts_of_wide(payments, f)
    k = F.col("o1") * F.col("t1") * F.col("s")
    paid = rows.select("payment_method", k.alias("_rows"), (F.col("amount") * k.cast("double")).alias("_amt"))
    none = _floors(f).where(F.col("p_n") == 0).select(F.lit(None).cast("string").alias("payment_method"),
                                                      k.alias("_rows"), F.lit(None).cast("double").alias("_amt"))
    return (paid.unionByName(none).groupBy("payment_method")
            .agg(F.sum("_rows").alias("Total"), F.sum("_amt").alias("Total_Amount"))
            .orderBy(F.col("payment_method").asc_nulls_first()))


def payments_by_device(customers, orders, payments, tickets, sessions) -> DataFrame:
    f = customer_facts(customers, orders, payments, tickets, sessions)
    cd = sessions.groupBy("customer_id", "device_type").agg(F.count(F.lit(1)).alias("_w"))
    j = _floors(f).join(cd, "customer_id", "inner")
    w = F.col("_w")
    return (j.groupBy("device_type").agg(
        F.sum(F.col("o1") * F.col("p1") * F.col("t1") * w).alias("Total"),
        F.sum(F.col("o_n") * F.col("p1") * F.col("t1") * w).alias("Total_orders"),
        F.sum(F.col("p_sum") * F.col("o1").cast("double") * F.col("t1") * w).alias("Total_Amount"))
        .orderBy(F.col("device_type").asc_nulls_first()))


def _order_rows(customers, orders, payments, tickets, sessions):
    f = customer_facts(customers, orders, payments, tickets, sessions)
    k = F.col("p1") * F.col("t1") * F.col("s")
    rows = _facts_of_wide(orders, f).withColumns({"_rows": k, "_amt": F.col("amount") * k.cast("double")})
    none = _floors(f).where(F.col("o_n") == 0).withColumns(
        {"_rows": F.lit(0).cast("bigint"), "_amt": F.lit(None).cast("double")})
    return rows, none


def revenue_by_month_day(customers, orders, payments, tickets, sessions) -> DataFrame:
    rows, none = _order_rows(customers, orders, payments, tickets, sessions)
    keyed = rows.select(F.date_format("order_date", "MMMM").alias("month_name"),
                        F.dayofmonth("order_date").alias("day"), "_amt")
    blank = none.select(F.lit(None).cast("string").alias("month_name"), F.lit(None).cast("int").alias("day"), "_amt")
    return (keyed.unionByName(blank).groupBy("month_name", "day").agg(F.sum("_amt").alias("total"))
            .orderBy(F.col("month_name").asc_nulls_first(), F.col("day").asc_nulls_first()))


def sales_by_order_status(customers, orders, payments, tickets, sessions) -> DataFrame:
    rows, none = _order_rows(customers, orders, payments, tickets, sessions)
    keyed = rows.select(F.col("status").alias("order_status"), "_rows", "_amt")
    blank = none.select(F.lit(None).cast("string").alias("order_status"), "_rows", "_amt")
    return keyed.unionByName(blank).groupBy("order_status").agg(
        F.sum("_rows").alias("total_orders"), F.sum("_amt").alias("total_sales"))


def _ticket_rows(customers, orders, payments, tickets, sessions):
    f = customer_facts(customers, orders, payments, tickets, sessions)
    k = F.col("o1") * F.col("p1") * F.col("s")
    rows = _facts_of_wide(tickets, f).withColumn("_rows", k)
    none = _floors(f).where(F.col("t_n") == 0).withColumn("_rows", k)
    return rows, none


def tickets_by_issue_month(customers, orders, payments, tickets, sessions) -> DataFrame:
    rows, none = _ticket_rows(customers, orders, payments, tickets, sessions)
    keyed = rows.select("issue_type", F.year("ticket_date").alias("Year"),
                        F.date_format("ticket_date", "MMMM").alias("Month"), "_rows")
    blank = none.select(F.lit(None).cast("string").alias("issue_type"), F.lit(None).cast("int").alias("Year"),
                        F.lit(None).cast("string").alias("Month"), F.lit(0).cast("bigint").alias("_rows"))
    return keyed.unionByName(blank).groupBy("issue_type", "Year", "Month").agg(
        F.sum("_rows").alias("total_tickets"))


def sla_status_summary(customers, orders, payments, tickets, sessions,
                       as_of: _dt.date | str = R.DEFAULT_AS_OF) -> DataFrame:
    rows, none = _ticket_rows(customers, orders, payments, tickets, sessions)
    keyed = rows.select(M.sla_status(as_of).alias("sla_status"), "_rows")
    blank = none.select(F.lit("Breached").alias("sla_status"), "_rows")
    return keyed.unionByName(blank).groupBy("sla_status").agg(F.sum("_rows").alias("rows"))


def kpi_overview(customers, orders, payments, tickets, sessions) -> DataFrame:
    """Exploratory one-row overview: wide-row count, sums, exact title-case status counts."""
    f = _floors(customer_facts(customers, orders, payments, tickets, sessions))
    pay_k = F.col("o1") * F.col("t1") * F.col("s")
    sums = f.agg(
        F.coalesce(F.sum(F.col("o1") * F.col("p1") * F.col("t1") * F.col("s")), F.lit(0)).cast("bigint")
        .alias("Total_orders"),
        F.sum(F.col("o_sum") * F.col("p1").cast("double") * F.col("t1") * F.col("s")).alias("Total_Amount"),
        F.sum(F.col("p_sum") * pay_k.cast("double")).alias("Total_Payment"),
        F.coalesce(F.sum(F.col("sp_title") * pay_k), F.lit(0)).cast("bigint").alias("Total_success_payments"),
        F.coalesce(F.sum(F.col("fp_title") * pay_k), F.lit(0)).cast("bigint").alias("Total_failed_payments"),
    )
    distinct = _kpi_distinct(customers, orders, tickets, sessions).drop("Total_orders")
    return _single_row([sums, distinct], KPI_COLUMNS, KPI_TYPES)


def kpi_distinct_approx(customers, orders, payments, tickets, sessions, rsd: float = 0.01) -> DataFrame:
    """Headline distinct counts by HyperLogLog++ over the facts of wide-table customers.

    The distinct values of a wide-table column are exactly those of its fact
    restricted to those customers, so the sketches never see the fan-out.
    """
    wc = wide_customers(customers, sessions).select("customer_id")
    s, t, o = (df.join(wc, "customer_id", "left_semi") for df in (sessions, tickets, orders))
    c = wide_customers(customers, sessions)
    parts = [("Total_orders", o, "order_id"),
             ("Total_Devices", s, "device_type"), ("Total_Cities", c, "city"), ("Total_States", c, "state"),
             ("Total_Countries", c, "country"), ("Total_Zipcodes", c, "zipcode"), ("Total_Tickets", t, "ticket_id"),
             ("Total_Issues", t, "issue_type"), ("Total_Sessions", s, "session_id"), ("Total_Pages", s, "page_viewed")]
    tall = None
    for name, df, col in parts:
        part = df.select(F.lit(name).alias("_m"), F.col(col).cast("string").alias("_v"))
        tall = part if tall is None else tall.unionByName(part)
    names = [n for n, _, _ in parts]
    est = tall.groupBy().pivot("_m", names).agg(F.approx_count_distinct("_v", rsd))
    return est.select(*[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names])
