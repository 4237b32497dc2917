"""Reference SQL (DuckDB dialect) stating what each query returns, over the raw
tables registered as views under their own names. Tests compare the Spark jobs
with these statements.

The statements are the plain definitions: every wide-grain mart is computed
from the materialized wide join, so they also check that the Spark marts,
which avoid the fan-out, give the same numbers. DuckDB differs from Spark in a
few places, each handled below: ``try_strptime`` accepts unpadded fields (each
format is guarded by a full-match pattern) and there is no ``initcap``.
"""

from __future__ import annotations

AS_OF = "DATE '2025-01-01'"
EMAIL_RE = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
# Fact date formats in the order they are tried: (full-match pattern, strptime format).
FACT_FORMATS = [
    (r"\d{4}/\d{2}/\d{2}", "%Y/%m/%d"), (r"\d{2}-\d{2}-\d{4}", "%d-%m-%Y"), (r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"),
    (r"\d{8}", "%Y%m%d"), (r"\d{2}-\d{2}-\d{4}", "%m-%d-%Y"), (r"\d{2}/\d{2}/\d{4}", "%d/%m/%Y"),
]
BIRTH_FORMATS = FACT_FORMATS[:3]


def _id(x: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({x}, ' '), '[0-9]+') THEN TRY_CAST(trim({x}, ' ') AS BIGINT) END)"


def _date(x: str, formats=FACT_FORMATS) -> str:
    parts = [f"CASE WHEN regexp_full_match({x}, '{p}') THEN CAST(try_strptime({x}, '{f}') AS DATE) END"
             for p, f in formats]
    return "coalesce(" + ", ".join(parts) + ")"


def _amount(x: str) -> str:
    v = f"TRY_CAST({x} AS DOUBLE)"
    return f"(CASE WHEN {v} > 0 AND isfinite({v}) THEN {v} ELSE 0.0 END)"


def _initcap(x: str) -> str:
    return (f"(CASE WHEN {x} IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower({x}), ' '), "
            f"lambda w: concat(upper(w[1]), w[2:])), ' ') END)")


def _seq(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime({x}, '%Y-%m-%d') "
            f"WHEN regexp_full_match({x}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}:\\d{{2}}') "
            f"THEN try_strptime(replace({x}, 'T', ' '), '%Y-%m-%d %H:%M:%S') END)")


def _first(keys: str, order: list[str]) -> str:
    return f"QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY " + \
        ", ".join(f"{c} ASC NULLS LAST" for c in order) + ") = 1"


ORDERS = f"""orders_clean AS (
  SELECT * FROM (SELECT {_id('order_id')} AS order_id, {_id('customer_id')} AS customer_id,
    {_date('order_date')} AS order_date, {_amount('amount')} AS amount, {_initcap('status')} AS status
    FROM raw_orders)
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL
  {_first('order_id', ['customer_id', 'order_date', 'amount', 'status'])})"""

METHODS = f"""method_current AS (
  SELECT payment_id, payment_method, last_updated FROM (
    SELECT payment_id, payment_method, {_seq('last_updated')} AS last_updated FROM method_changes)
  WHERE payment_id IS NOT NULL AND last_updated IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY last_updated DESC, payment_method DESC NULLS LAST) = 1)"""

PAYMENTS = f"""payments_clean AS (
  SELECT p.payment_id, p.customer_id, p.payment_date, {_initcap('m.payment_method')} AS payment_method,
         p.payment_status, p.amount
  FROM (SELECT payment_id, {_id('customer_id')} AS customer_id, {_date('payment_date')} AS payment_date,
          {_id('payment_method')} AS code, {_initcap("coalesce(payment_status, 'Failed')")} AS payment_status,
          {_amount('amount')} AS amount FROM raw_payments) p
  JOIN method_current m ON p.code = m.payment_id
  WHERE p.payment_id IS NOT NULL AND p.customer_id IS NOT NULL
  {_first('p.payment_id, p.customer_id', ['payment_date', 'payment_method', 'payment_status', 'amount'])})"""

PAYMENTS_LEGACY = f"""payments_legacy AS (
  SELECT * FROM (SELECT payment_id, {_id('customer_id')} AS customer_id, {_date('payment_date')} AS payment_date,
    CASE WHEN lower(payment_method) = 'creditcard' THEN 'Credit Card'
         WHEN lower(payment_method) = 'debitcard' THEN 'Debit Card'
         ELSE {_initcap('payment_method')} END AS payment_method,
    {_initcap("coalesce(payment_status, 'Failed')")} AS payment_status, {_amount('amount')} AS amount
    FROM raw_payments)
  WHERE payment_id IS NOT NULL AND customer_id IS NOT NULL
  {_first('payment_id, customer_id', ['payment_date', 'payment_method', 'payment_status', 'amount'])})"""

TICKETS = f"""tickets_clean AS (
  SELECT * FROM (SELECT ticket_id, {_id('customer_id')} AS customer_id,
    {_initcap("CASE WHEN lower(issue_type) = 'na' THEN 'Unknown' ELSE issue_type END")} AS issue_type,
    {_date('ticket_date')} AS ticket_date, {_initcap('resolution_status')} AS resolution_status FROM raw_tickets)
  WHERE ticket_id IS NOT NULL AND customer_id IS NOT NULL
  {_first('ticket_id, customer_id', ['issue_type', 'ticket_date', 'resolution_status'])})"""

SESSIONS = f"""sessions_clean AS (
  SELECT * FROM (SELECT session_id, {_id('customer_id')} AS customer_id, lower(page_viewed) AS page_viewed,
    {_date('session_time')} AS session_time, {_initcap('device_type')} AS device_type FROM raw_sessions)
  WHERE session_id IS NOT NULL AND customer_id IS NOT NULL
  {_first('session_id, customer_id', ['page_viewed', 'session_time', 'device_type'])})"""

LOCATIONS = f"""location_history AS (
  SELECT location_id, city, state, country, zipcode, seq AS __START_AT,
         lead(seq) OVER (PARTITION BY location_id ORDER BY seq) AS __END_AT
  FROM (SELECT * FROM (SELECT location_id, city, state, country, zipcode, {_seq('last_updated')} AS seq
                       FROM location_changes)
        WHERE location_id IS NOT NULL AND seq IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY location_id, seq ORDER BY city DESC NULLS LAST,
          state DESC NULLS LAST, country DESC NULLS LAST, zipcode DESC NULLS LAST) = 1)),
current_locations AS (
  SELECT location_id, city, state, country, zipcode FROM location_history WHERE __END_AT IS NULL)"""

CUSTOMERS = f"""customers_typed AS (
  SELECT {_id('customer_id')} AS customer_id,
    {_initcap(f"regexp_replace(trim(name, ' '), '\\s+', ' ', 'g')")} AS name,
    lower(trim(EMAIL, ' ')) AS email,
    CASE WHEN upper(trim(gender, ' ')) IN ('F', 'FEMALE') THEN 'Female'
         WHEN upper(trim(gender, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'Unknown' END AS gender,
    {_date("trim(dob, ' ')", BIRTH_FORMATS)} AS dob, {_id('location_id')} AS location_id
  FROM raw_customers),
customers_one AS (
  SELECT * FROM customers_typed
  WHERE customer_id IS NOT NULL AND email IS NOT NULL AND name IS NOT NULL AND location_id IS NOT NULL
    AND name <> '' AND regexp_full_match(email, '{EMAIL_RE}')
    AND (dob IS NULL OR dob BETWEEN DATE '1900-01-01' AND {AS_OF})
  {_first('customer_id', ['name', 'email', 'gender', 'dob', 'location_id'])}),
customers_clean AS (
  SELECT c.customer_id, c.name, c.email, c.gender, c.dob, l.city, l.state, l.country, l.zipcode
  FROM customers_one c JOIN current_locations l ON c.location_id = l.location_id)"""

LENIENT_CUSTOMER = f"""{_id('customer_id')} AS customer_id, {_initcap('name')} AS name, lower(EMAIL) AS email,
    CASE WHEN gender IS NULL THEN 'Unknown' WHEN gender IN ('F', 'f') THEN 'Female'
         WHEN gender IN ('M', 'm') THEN 'Male' ELSE {_initcap('gender')} END AS gender,
    {_date('dob', BIRTH_FORMATS)} AS dob"""

CUSTOMERS_LEGACY = f"""customers_legacy AS (
  SELECT * FROM (SELECT {LENIENT_CUSTOMER}, {_initcap('location')} AS location FROM raw_customers)
  WHERE customer_id IS NOT NULL AND email IS NOT NULL AND name IS NOT NULL
  {_first('customer_id', ['name', 'email', 'gender', 'dob', 'location'])})"""

CUSTOMERS_SNAPSHOT = f"""latest_snapshot AS (
  SELECT * FROM location_snapshots WHERE ingestion_ts = (SELECT max(ingestion_ts) FROM location_snapshots)),
customers_snapshot AS (
  SELECT * FROM (
    SELECT c.customer_id, c.name, c.email, c.gender, c.dob, l.city, l.state, l.country, l.zipcode
    FROM (SELECT {LENIENT_CUSTOMER}, {_id('location_id')} AS location_id FROM raw_customers) c
    JOIN latest_snapshot l ON c.location_id = l.location_id
    WHERE c.customer_id IS NOT NULL AND c.email IS NOT NULL AND c.name IS NOT NULL)
  {_first('customer_id', ['name', 'email', 'gender', 'dob', 'city', 'state', 'country', 'zipcode'])})"""

SILVER = ",\n".join([ORDERS, METHODS, PAYMENTS, TICKETS, SESSIONS, LOCATIONS, CUSTOMERS])

WIDE_COLUMNS = """o.order_id, o.order_date, o.amount AS order_amount, o.status AS order_status,
  p.payment_id, p.payment_date, p.payment_method, p.payment_status, p.amount AS payment_amount,
  t.ticket_id, t.issue_type, t.ticket_date, t.resolution_status,
  s.session_id, s.page_viewed, s.session_time, s.device_type"""


def _wide(customers: str, cust_cols: str, payments: str = "payments_clean", session_join: str = "JOIN") -> str:
    return f"""wide AS (
  SELECT c.customer_id, {cust_cols}, {WIDE_COLUMNS}
  FROM {customers} c
  LEFT JOIN orders_clean o ON o.customer_id = c.customer_id
  LEFT JOIN {payments} p ON p.customer_id = c.customer_id
  LEFT JOIN tickets_clean t ON t.customer_id = c.customer_id
  {session_join} sessions_clean s ON s.customer_id = c.customer_id
  WHERE c.customer_id IS NOT NULL AND c.email IS NOT NULL)"""


GEO = "c.name, c.email, c.gender, c.dob, c.city, c.state, c.country, c.zipcode"
WITH_WIDE = f"WITH {SILVER},\n{_wide('customers_clean', GEO)}\n"


def _q(body: str, ctes: str = WITH_WIDE) -> str:
    return ctes + body


def _kpis(exact: bool) -> str:
    ok = "payment_status = 'success'" if exact else "lower(payment_status) = 'success'"
    bad = "payment_status = 'failed'" if exact else "lower(payment_status) = 'failed'"
    return f"""SELECT count(DISTINCT order_id) AS Total_orders, sum(order_amount) AS Total_Amount,
  sum(payment_amount) AS Total_Payment, count(*) FILTER (WHERE {ok}) AS Total_success_payments,
  count(*) FILTER (WHERE {bad}) AS Total_failed_payments,
  count(DISTINCT device_type) AS Total_Devices, count(DISTINCT city) AS Total_Cities,
  count(DISTINCT state) AS Total_States, count(DISTINCT country) AS Total_Countries,
  count(DISTINCT zipcode) AS Total_Zipcodes, count(DISTINCT ticket_id) AS Total_Tickets,
  count(DISTINCT issue_type) AS Total_Issues, count(DISTINCT session_id) AS Total_Sessions,
  count(DISTINCT page_viewed) AS Total_Pages FROM wide"""


RISK_FLAGS = """risk_flags AS (
  SELECT *,
    CASE WHEN order_amount >= 1000 THEN 1 ELSE 0 END AS high_value_order_flag,
    CASE WHEN order_amount IS NOT NULL AND payment_amount IS NOT NULL
              AND abs(order_amount - payment_amount) > 0.01 THEN 1 ELSE 0 END AS payment_mismatch_flag,
    CASE WHEN lower(payment_status) = 'failed' THEN 1 ELSE 0 END AS failed_payment_flag,
    CASE WHEN ticket_id IS NOT NULL AND lower(resolution_status) <> 'resolved' THEN 1 ELSE 0 END
      AS unresolved_ticket_flag,
    CASE WHEN order_date IS NOT NULL AND payment_date IS NOT NULL AND order_date = payment_date THEN 1 ELSE 0 END
      AS same_day_order_payment_flag
  FROM (SELECT customer_id, order_id, payment_id, ticket_id, session_id,
          coalesce(device_type, 'Unknown') AS device_type, order_amount, payment_amount,
          coalesce(payment_status, 'unknown') AS payment_status, order_date, payment_date,
          coalesce(resolution_status, 'unknown') AS resolution_status
        FROM (SELECT DISTINCT customer_id, order_id, payment_id, ticket_id, session_id, device_type, order_amount,
                payment_amount, payment_status, order_date, payment_date, resolution_status FROM wide)))"""

RISK_SCORES = """risk_scores AS (
  SELECT *, CASE WHEN fraud_risk_score >= 8 THEN 'High' WHEN fraud_risk_score >= 4 THEN 'Medium' ELSE 'Low' END
    AS fraud_risk_level
  FROM (SELECT customer_id, device_type, count(DISTINCT order_id) AS total_orders,
      count(DISTINCT payment_id) AS total_payments, count(DISTINCT session_id) AS total_sessions,
      count(DISTINCT ticket_id) AS total_tickets, round(sum(order_amount), 2) AS total_order_amount,
      round(sum(payment_amount), 2) AS total_payment_amount,
      sum(high_value_order_flag) AS high_value_order_events, sum(payment_mismatch_flag) AS payment_mismatch_events,
      sum(failed_payment_flag) AS failed_payment_events, sum(unresolved_ticket_flag) AS unresolved_ticket_events,
      sum(same_day_order_payment_flag) AS same_day_order_payment_events,
      max(order_date) AS latest_order_date, max(payment_date) AS latest_payment_date,
      sum(high_value_order_flag) + 2 * sum(payment_mismatch_flag) + 2 * sum(failed_payment_flag)
        + sum(unresolved_ticket_flag) + sum(same_day_order_payment_flag) AS fraud_risk_score
    FROM risk_flags GROUP BY customer_id, device_type))"""

SLA = f"""sla AS (
  SELECT *, CASE WHEN resolution_status IS NULL THEN NULL ELSE resolution_status = 'Resolved' END AS is_resolved,
    CAST({AS_OF} - ticket_date AS INTEGER) AS days_open,
    CASE WHEN resolution_status = 'Resolved' THEN 'Met'
         WHEN CAST({AS_OF} - ticket_date AS INTEGER) <= 7 THEN 'On Track' ELSE 'Breached' END AS sla_status,
    CAST(year(ticket_date) AS INTEGER) AS ticket_year, CAST(month(ticket_date) AS INTEGER) AS ticket_month
  FROM wide)"""

DEVICE = """SELECT device_type, total_customers, total_sessions, total_orders, total_order_amount, total_payment_amount,
  successful_payments, failed_payments, total_tickets, total_pages_viewed, last_session_date,
  CASE WHEN total_orders = 0 THEN NULL ELSE round(total_order_amount / total_orders, 2) END AS avg_order_value,
  CASE WHEN total_sessions = 0 THEN NULL ELSE round(total_orders / total_sessions, 2) END AS orders_per_session
FROM (SELECT coalesce(device_type, 'Unknown') AS device_type, count(DISTINCT customer_id) AS total_customers,
    count(DISTINCT session_id) AS total_sessions, count(DISTINCT order_id) AS total_orders,
    round(sum(order_amount), 2) AS total_order_amount, round(sum(payment_amount), 2) AS total_payment_amount,
    count(*) FILTER (WHERE lower(payment_status) = 'success') AS successful_payments,
    count(*) FILTER (WHERE lower(payment_status) = 'failed') AS failed_payments,
    count(DISTINCT ticket_id) AS total_tickets, count(DISTINCT page_viewed) AS total_pages_viewed,
    max(session_time) AS last_session_date
  FROM wide GROUP BY 1)"""

PROFILE = """SELECT customer_id, name, email, gender, city, state, country, count(DISTINCT order_id) AS total_orders,
  sum(order_amount) AS lifetime_value, max(order_date) AS last_order_date, max(session_time) AS last_session_time,
  count(DISTINCT ticket_id) AS ticket_count FROM wide GROUP BY customer_id, name, email, gender, city, state, country"""

WIDE_CUSTOMERS = "wide_customers AS (SELECT DISTINCT customer_id FROM wide)"

REFERENCE_SQL: dict[str, str] = {
    "clean_orders": f"WITH {ORDERS} SELECT * FROM orders_clean",
    "clean_payments": f"WITH {METHODS}, {PAYMENTS} SELECT * FROM payments_clean",
    "clean_payments_legacy": f"WITH {PAYMENTS_LEGACY} SELECT * FROM payments_legacy",
    "clean_tickets": f"WITH {TICKETS} SELECT * FROM tickets_clean",
    "clean_sessions": f"WITH {SESSIONS} SELECT * FROM sessions_clean",
    "clean_customers": f"WITH {LOCATIONS}, {CUSTOMERS} SELECT * FROM customers_clean",
    "clean_customers_legacy": f"WITH {CUSTOMERS_LEGACY} SELECT * FROM customers_legacy",
    "clean_customers_snapshot": f"WITH {CUSTOMERS_SNAPSHOT} SELECT * FROM customers_snapshot",
    "flag_valid_email": f"""SELECT *, coalesce(regexp_full_match(EMAIL, '{EMAIL_RE}'), false) AS email_valid
        FROM raw_customers""",
    "method_current_from_changes": f"WITH {METHODS} SELECT * FROM method_current",
    "location_history_from_changes": f"WITH {LOCATIONS} SELECT * FROM location_history",
    "current_locations": f"WITH {LOCATIONS} SELECT * FROM current_locations",
    "latest_location_snapshot": """SELECT location_id, city, state, country, zipcode, ingestion_ts
        FROM location_snapshots WHERE location_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY ingestion_ts DESC, city DESC NULLS LAST,
          state DESC NULLS LAST, country DESC NULLS LAST, zipcode DESC NULLS LAST) = 1""",
    "customer_wide": _q("SELECT * FROM wide"),
    "customer_wide_all_customers": f"WITH {SILVER},\n{_wide('customers_clean', GEO, session_join='LEFT JOIN')}\n"
                                   "SELECT * FROM wide",
    "customer_wide_legacy": f"WITH {SILVER}, {CUSTOMERS_LEGACY}, {PAYMENTS_LEGACY},\n"
                            f"{_wide('customers_legacy', 'c.name, c.email, c.gender, c.dob, c.location', 'payments_legacy')}\n"
                            "SELECT * FROM wide",
    "customer_profile": _q(PROFILE),
    "executive_kpis": _q(_kpis(False)),
    "executive_kpis_exact_case": _q(_kpis(True)),
    "device_analytics": _q(DEVICE),
    "risk_flags": _q(f", {RISK_FLAGS} SELECT * FROM risk_flags"),
    "risk_scores": _q(f", {RISK_FLAGS}, {RISK_SCORES} SELECT * FROM risk_scores"),
    "risk_level_summary": _q(f", {RISK_FLAGS}, {RISK_SCORES} SELECT fraud_risk_level, count(*) AS groups, "
                             "count(DISTINCT customer_id) AS customers FROM risk_scores GROUP BY 1"),
    "support_sla": _q(f", {SLA} SELECT * FROM sla"),
    "sla_status_summary": _q(f", {SLA} SELECT sla_status, count(*) AS rows FROM sla GROUP BY 1"),
    "support_sla_fact_grain": _q(f""", {WIDE_CUSTOMERS}
        SELECT ticket_id, customer_id, issue_type, ticket_date, resolution_status,
          CASE WHEN resolution_status IS NULL THEN NULL ELSE resolution_status = 'Resolved' END AS is_resolved,
          CAST({AS_OF} - ticket_date AS INTEGER) AS days_open,
          CASE WHEN resolution_status = 'Resolved' THEN 'Met'
               WHEN CAST({AS_OF} - ticket_date AS INTEGER) <= 7 THEN 'On Track' ELSE 'Breached' END AS sla_status,
          CAST(year(ticket_date) AS INTEGER) AS ticket_year, CAST(month(ticket_date) AS INTEGER) AS ticket_month
        FROM tickets_clean WHERE customer_id IN (SELECT customer_id FROM wide_customers)"""),
    "customer_profile_fact_grain": _q(f""", {WIDE_CUSTOMERS}, prof AS ({PROFILE})
        SELECT p.customer_id, p.name, p.email, p.gender, p.city, p.state, p.country, p.total_orders,
          (SELECT sum(amount) FROM orders_clean o WHERE o.customer_id = p.customer_id) AS lifetime_value,
          p.last_order_date, p.last_session_time, p.ticket_count FROM prof p"""),
    "kpi_overview": _q("""SELECT count(customer_id) AS Total_orders, sum(order_amount) AS Total_Amount,
        sum(payment_amount) AS Total_Payment, count(*) FILTER (WHERE payment_status = 'Success')
        AS Total_success_payments, count(*) FILTER (WHERE payment_status = 'Failed') AS Total_failed_payments,
        count(DISTINCT device_type) AS Total_Devices, count(DISTINCT city) AS Total_Cities,
        count(DISTINCT state) AS Total_States, count(DISTINCT country) AS Total_Countries,
        count(DISTINCT zipcode) AS Total_Zipcodes, count(DISTINCT ticket_id) AS Total_Tickets,
        count(DISTINCT issue_type) AS Total_Issues, count(DISTINCT session_id) AS Total_Sessions,
        count(DISTINCT page_viewed) AS Total_Pages FROM wide"""),
    "payments_by_method": _q("""SELECT payment_method, count(*) AS Total, sum(payment_amount) AS Total_Amount
        FROM wide GROUP BY 1 ORDER BY 1 NULLS FIRST"""),
    "payments_by_device": _q("""SELECT device_type, count(*) AS Total, count(order_id) AS Total_orders,
        sum(payment_amount) AS Total_Amount FROM wide GROUP BY 1 ORDER BY 1 NULLS FIRST"""),
    "revenue_by_month_day": _q("""SELECT strftime(order_date, '%B') AS month_name,
        CAST(day(order_date) AS INTEGER) AS day, sum(order_amount) AS total FROM wide GROUP BY 1, 2
        ORDER BY 1 NULLS FIRST, 2 NULLS FIRST"""),
    "rows_by_gender": _q("SELECT gender, count(*) AS Gender_wise_Total FROM wide GROUP BY 1"),
    "customers_by_state": f"WITH {LOCATIONS}, {CUSTOMERS} SELECT state, count(*) AS State_wise_Total "
                          "FROM customers_clean GROUP BY 1",
    "activity_by_state": _q("SELECT state, count(customer_id) AS total_customers FROM wide GROUP BY 1"),
    "sales_by_order_status": _q("""SELECT order_status, count(order_id) AS total_orders,
        sum(order_amount) AS total_sales FROM wide GROUP BY 1"""),
    "sales_by_birth_cohort": _q("""SELECT CAST(year(dob) AS INTEGER) AS birth_year,
        CAST(month(dob) AS INTEGER) AS birth_month, sum(order_amount) AS total FROM wide GROUP BY 1, 2"""),
    "tickets_by_issue_month": _q("""SELECT issue_type, CAST(year(ticket_date) AS INTEGER) AS Year,
        strftime(ticket_date, '%B') AS Month, count(ticket_id) AS total_tickets FROM wide GROUP BY 1, 2, 3"""),
}

# Facts restricted to customers of the wide table, each counted once.
FACT_GRAIN = f""", {WIDE_CUSTOMERS},
wo AS (SELECT * FROM orders_clean WHERE customer_id IN (SELECT customer_id FROM wide_customers)),
wp AS (SELECT * FROM payments_clean WHERE customer_id IN (SELECT customer_id FROM wide_customers)),
wt AS (SELECT * FROM tickets_clean WHERE customer_id IN (SELECT customer_id FROM wide_customers)),
cd AS (SELECT DISTINCT customer_id, coalesce(device_type, 'Unknown') AS device_type FROM wide)
"""

REFERENCE_SQL.update({
    "executive_kpis_fact_grain": _q(FACT_GRAIN + """, k AS (""" + _kpis(False) + """)
        SELECT k.Total_orders, (SELECT sum(amount) FROM wo) AS Total_Amount, (SELECT sum(amount) FROM wp)
          AS Total_Payment,
          (SELECT count(*) FROM wp WHERE lower(payment_status) = 'success') AS Total_success_payments,
          (SELECT count(*) FROM wp WHERE lower(payment_status) = 'failed') AS Total_failed_payments,
          k.Total_Devices, k.Total_Cities, k.Total_States, k.Total_Countries, k.Total_Zipcodes, k.Total_Tickets,
          k.Total_Issues, k.Total_Sessions, k.Total_Pages FROM k"""),
    "device_analytics_fact_grain": _q(FACT_GRAIN + f""", d AS ({DEVICE}),
        money AS (SELECT cd.device_type,
            round((SELECT sum(o.amount) FROM wo o WHERE o.customer_id IN
                   (SELECT customer_id FROM cd c2 WHERE c2.device_type = cd.device_type)), 2) AS toa,
            round((SELECT sum(p.amount) FROM wp p WHERE p.customer_id IN
                   (SELECT customer_id FROM cd c2 WHERE c2.device_type = cd.device_type)), 2) AS tpa,
            (SELECT count(*) FROM wp p WHERE lower(p.payment_status) = 'success' AND p.customer_id IN
                   (SELECT customer_id FROM cd c2 WHERE c2.device_type = cd.device_type)) AS sp,
            (SELECT count(*) FROM wp p WHERE lower(p.payment_status) = 'failed' AND p.customer_id IN
                   (SELECT customer_id FROM cd c2 WHERE c2.device_type = cd.device_type)) AS fp
          FROM (SELECT DISTINCT device_type FROM cd) cd)
        SELECT d.device_type, d.total_customers, d.total_sessions, d.total_orders, m.toa AS total_order_amount,
          m.tpa AS total_payment_amount, m.sp AS successful_payments, m.fp AS failed_payments, d.total_tickets,
          d.total_pages_viewed, d.last_session_date,
          CASE WHEN d.total_orders = 0 THEN NULL ELSE round(m.toa / d.total_orders, 2) END AS avg_order_value,
          d.orders_per_session
        FROM d JOIN money m ON d.device_type = m.device_type"""),
    "risk_scores_fact_grain": _q(FACT_GRAIN + f""", {RISK_FLAGS}, {RISK_SCORES},
        ev AS (SELECT c.customer_id,
            (SELECT count(*) FROM wo o WHERE o.customer_id = c.customer_id AND o.amount >= 1000) AS hv,
            (SELECT count(*) FROM wo o JOIN wp p ON o.customer_id = p.customer_id
               WHERE o.customer_id = c.customer_id AND abs(o.amount - p.amount) > 0.01) AS mm,
            (SELECT count(*) FROM wp p WHERE p.customer_id = c.customer_id AND lower(p.payment_status) = 'failed')
              AS fp,
            (SELECT count(*) FROM wt t WHERE t.customer_id = c.customer_id
               AND (t.resolution_status IS NULL OR lower(t.resolution_status) <> 'resolved')) AS ut,
            (SELECT count(*) FROM wo o JOIN wp p ON o.customer_id = p.customer_id
               WHERE o.customer_id = c.customer_id AND o.order_date = p.payment_date) AS sd,
            (SELECT round(sum(amount), 2) FROM wo o WHERE o.customer_id = c.customer_id) AS toa,
            (SELECT round(sum(amount), 2) FROM wp p WHERE p.customer_id = c.customer_id) AS tpa
          FROM wide_customers c)
        SELECT r.customer_id, r.device_type, r.total_orders, r.total_payments, r.total_sessions, r.total_tickets,
          ev.toa AS total_order_amount, ev.tpa AS total_payment_amount, ev.hv AS high_value_order_events,
          ev.mm AS payment_mismatch_events, ev.fp AS failed_payment_events, ev.ut AS unresolved_ticket_events,
          ev.sd AS same_day_order_payment_events, r.latest_order_date, r.latest_payment_date,
          ev.hv + 2 * ev.mm + 2 * ev.fp + ev.ut + ev.sd AS fraud_risk_score,
          CASE WHEN ev.hv + 2 * ev.mm + 2 * ev.fp + ev.ut + ev.sd >= 8 THEN 'High'
               WHEN ev.hv + 2 * ev.mm + 2 * ev.fp + ev.ut + ev.sd >= 4 THEN 'Medium' ELSE 'Low' END
            AS fraud_risk_level
        FROM risk_scores r JOIN ev ON r.customer_id = ev.customer_id"""),
    "cleaning_rejects": f"""WITH {SILVER}, counts AS (
        SELECT 'customers' AS feed, (SELECT count(*) FROM raw_customers) AS rows_in,
               (SELECT count(*) FROM customers_clean) AS rows_out
        UNION ALL SELECT 'orders', (SELECT count(*) FROM raw_orders), (SELECT count(*) FROM orders_clean)
        UNION ALL SELECT 'payments', (SELECT count(*) FROM raw_payments), (SELECT count(*) FROM payments_clean)
        UNION ALL SELECT 'tickets', (SELECT count(*) FROM raw_tickets), (SELECT count(*) FROM tickets_clean)
        UNION ALL SELECT 'sessions', (SELECT count(*) FROM raw_sessions), (SELECT count(*) FROM sessions_clean))
        SELECT feed, rows_in, rows_out, rows_in - rows_out AS rows_dropped FROM counts""",
    "land_location_snapshots": "SELECT location_id, city, state, country, zipcode, ingestion_ts FROM location_snapshots",
    "land_method_snapshots": "SELECT payment_id, payment_method, ingestion_ts FROM method_snapshots",
    "location_snapshot_diff": """WITH r AS (
          SELECT * FROM location_snapshots WHERE location_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY location_id, ingestion_ts ORDER BY city DESC NULLS LAST,
            state DESC NULLS LAST, country DESC NULLS LAST, zipcode DESC NULLS LAST) = 1),
        ts AS (SELECT DISTINCT ingestion_ts FROM location_snapshots ORDER BY 1 DESC LIMIT 2),
        l AS (SELECT * FROM r WHERE ingestion_ts = (SELECT max(ingestion_ts) FROM ts)),
        p AS (SELECT * FROM r WHERE ingestion_ts = (SELECT min(ingestion_ts) FROM ts)
              AND (SELECT count(*) FROM ts) = 2)
        SELECT coalesce(l.location_id, p.location_id) AS location_id,
          CASE WHEN p.location_id IS NULL THEN 'new' WHEN l.location_id IS NULL THEN 'missing'
               WHEN l.city IS DISTINCT FROM p.city OR l.state IS DISTINCT FROM p.state
                 OR l.country IS DISTINCT FROM p.country OR l.zipcode IS DISTINCT FROM p.zipcode THEN 'changed'
               ELSE 'unchanged' END AS change_kind
        FROM l FULL OUTER JOIN p ON l.location_id = p.location_id""",
    "infer_feed_schema": """WITH h AS (SELECT feed, line FROM feed_lines WHERE line_no = 1
          QUALIFY row_number() OVER (PARTITION BY feed ORDER BY arrived_at, file_name, line) = 1)
        SELECT feed, u.column_name, CAST(u.position AS INTEGER) AS position,
          CASE WHEN feed = 'customers' AND lower(u.column_name) = 'location_id' THEN 'int' ELSE 'string' END
            AS data_type
        FROM h, LATERAL (SELECT unnest(string_split(h.line, ',')) AS column_name,
                                generate_subscripts(string_split(h.line, ','), 1) AS position) u""",
})

# Snapshots reduced to one row per non-null key (greatest tuple, null least), numbered in stamp order.
LOCATION_SNAPSHOTS = """snaps AS (
  SELECT location_id, city, state, country, zipcode, ingestion_ts,
         dense_rank() OVER (ORDER BY ingestion_ts) AS n
  FROM location_snapshots WHERE location_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY location_id, ingestion_ts ORDER BY city DESC NULLS LAST,
    state DESC NULLS LAST, country DESC NULLS LAST, zipcode DESC NULLS LAST) = 1),
stamps AS (SELECT DISTINCT ingestion_ts, dense_rank() OVER (ORDER BY ingestion_ts) AS n
           FROM (SELECT DISTINCT ingestion_ts FROM location_snapshots)),
prev AS (SELECT *, lag(n) OVER w AS pn, lag(city) OVER w AS pc, lag(state) OVER w AS ps,
           lag(country) OVER w AS pk, lag(zipcode) OVER w AS pz
         FROM snaps WINDOW w AS (PARTITION BY location_id ORDER BY n))"""

_CHANGED = ("(city IS DISTINCT FROM pc OR state IS DISTINCT FROM ps OR country IS DISTINCT FROM pk "
            "OR zipcode IS DISTINCT FROM pz)")

REFERENCE_SQL.update({
    # A version starts where the key is new, reappears after a gap or changed; it ends at the
    # snapshot right after its last consecutive unchanged snapshot.
    "location_history_from_snapshots": f"""WITH {LOCATION_SNAPSHOTS},
        runs AS (SELECT *, sum(CASE WHEN pn IS NULL OR pn <> n - 1 OR {_CHANGED} THEN 1 ELSE 0 END)
                 OVER (PARTITION BY location_id ORDER BY n ROWS UNBOUNDED PRECEDING) AS r FROM prev),
        v AS (SELECT location_id, r, min(n) AS first_n, max(n) AS last_n, any_value(city) AS city,
                any_value(state) AS state, any_value(country) AS country, any_value(zipcode) AS zipcode
              FROM runs GROUP BY location_id, r)
        SELECT v.location_id, v.city, v.state, v.country, v.zipcode, s.ingestion_ts AS __START_AT,
               e.ingestion_ts AS __END_AT
        FROM v JOIN stamps s ON s.n = v.first_n LEFT JOIN stamps e ON e.n = v.last_n + 1""",
    # Absent keys stay active, so versions are runs of equal values over the snapshots holding the key.
    "location_scd2_merge": f"""WITH {LOCATION_SNAPSHOTS},
        starts AS (SELECT * FROM prev WHERE pn IS NULL OR {_CHANGED}),
        v AS (SELECT location_id, city, state, country, zipcode,
                CAST(timezone('UTC', ingestion_ts) AS DATE) AS effective_date,
                lead(CAST(timezone('UTC', ingestion_ts) AS DATE)) OVER (PARTITION BY location_id ORDER BY n)
                  AS next_day
              FROM starts)
        SELECT location_id, city, state, country, zipcode, effective_date,
               coalesce(next_day, DATE '9999-12-31') AS expiration_date, next_day IS NULL AS is_active FROM v""",
    # Current label = label in the key's latest snapshot; created at its first snapshot; updated at the
    # latest snapshot where its label differed from its previous appearance (or the first one).
    "method_scd1_merge": """WITH s AS (
          SELECT payment_id, payment_method, ingestion_ts FROM method_snapshots WHERE payment_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY payment_id, ingestion_ts
                                     ORDER BY payment_method DESC NULLS LAST) = 1),
        p AS (SELECT *, lag(payment_method) OVER w AS prev_label, lag(ingestion_ts) OVER w AS prev_ts
              FROM s WINDOW w AS (PARTITION BY payment_id ORDER BY ingestion_ts))
        SELECT payment_id, (list(payment_method ORDER BY ingestion_ts DESC))[1] AS payment_method,
               min(ingestion_ts) AS created_at,
               max(ingestion_ts) FILTER (WHERE prev_ts IS NULL OR payment_method IS DISTINCT FROM prev_label)
                 AS updated_at
        FROM p GROUP BY payment_id""",
})


def _rejects(feed: str, columns: list[str], faults: dict[str, str]) -> str:
    """Rejected rows of one feed; ``faults`` maps a column to the condition under which it fails."""
    faults = {"customer_id": f"{_id('customer_id')} IS NULL"} | faults
    failed = ", ".join(f"CASE WHEN {faults[c]} THEN '{c}' END" for c in columns if c in faults)
    return f"""SELECT * FROM (SELECT '{feed}' AS feed, [{', '.join(columns)}] AS row_values,
        list_filter([{failed}], lambda x: x IS NOT NULL) AS failed_columns FROM raw_{feed}) WHERE len(failed_columns) > 0"""


_DOB = _date("trim(dob, ' ')", BIRTH_FORMATS)
REJECTS = " UNION ALL ".join([
    _rejects("customers", ["customer_id", "name", "EMAIL", "gender", "dob", "location_id", "location"], {
        "name": "coalesce(regexp_replace(trim(name, ' '), '\\s+', ' ', 'g'), '') = ''",
        "EMAIL": f"NOT coalesce(regexp_full_match(trim(EMAIL, ' '), '{EMAIL_RE}'), false)",
        "dob": f"NOT coalesce({_DOB} BETWEEN DATE '1900-01-01' AND {AS_OF}, true)",
        "location_id": f"NOT coalesce({_id('location_id')} IN (SELECT l.location_id FROM current_locations l), false)"}),
    _rejects("orders", ["order_id", "customer_id", "order_date", "amount", "status"], {
        "order_id": f"{_id('order_id')} IS NULL", "order_date": f"{_date('order_date')} IS NULL"}),
    _rejects("payments", ["payment_id", "customer_id", "payment_date", "payment_method", "payment_status", "amount"], {
        "payment_id": "payment_id IS NULL",
        "payment_method": f"NOT coalesce({_id('payment_method')} IN (SELECT m.payment_id FROM method_current m), false)"}),
    _rejects("tickets", ["ticket_id", "customer_id", "issue_type", "ticket_date", "resolution_status"],
             {"ticket_id": "ticket_id IS NULL"}),
    _rejects("sessions", ["session_id", "customer_id", "page_viewed", "session_time", "device_type"],
             {"session_id": "session_id IS NULL"}),
])

REFERENCE_SQL.update({
    "quarantine_rejects": _q(REJECTS),
    "order_attribution": _q("""SELECT o.order_id, o.customer_id, o.order_date, o.amount, s.session_id, s.session_time,
          s.device_type, o.order_date - s.session_time AS days_since_session
        FROM orders_clean o LEFT JOIN sessions_clean s
          ON s.customer_id = o.customer_id AND s.session_time <= o.order_date
        QUALIFY row_number() OVER (PARTITION BY o.order_id
                                   ORDER BY s.session_time DESC NULLS LAST, s.session_id DESC NULLS LAST) = 1"""),
    "order_balances": _q("""SELECT order_id, customer_id, order_date, amount, round(paid, 2), round(amount - paid, 2)
        FROM (SELECT o.*, least(o.amount, greatest(0, coalesce(pool, 0) - coalesce(sum(o.amount) OVER (
                PARTITION BY o.customer_id ORDER BY o.order_date, o.order_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))) AS paid
              FROM orders_clean o LEFT JOIN (SELECT customer_id, sum(amount) AS pool FROM payments_clean
                WHERE lower(payment_status) = 'success' GROUP BY customer_id) p ON p.customer_id = o.customer_id)"""),
    "customer_timeline": _q("""SELECT customer_id, row_number() OVER w AS position, event_kind, event_id, event_date,
          status, amount, event_date - lag(event_date) OVER w AS days_since_previous
        FROM (SELECT customer_id, 1 AS rank, 'order' AS event_kind, CAST(order_id AS VARCHAR) AS event_id,
                order_date AS event_date, status, amount FROM orders_clean
              UNION ALL SELECT customer_id, 2, 'payment', payment_id, payment_date, payment_status, amount
                FROM payments_clean
              UNION ALL SELECT customer_id, 3, 'ticket', ticket_id, ticket_date, resolution_status, NULL
                FROM tickets_clean
              UNION ALL SELECT customer_id, 4, 'session', session_id, session_time, NULL, NULL FROM sessions_clean)
        WHERE customer_id IN (SELECT c.customer_id FROM customers_clean c)
        WINDOW w AS (PARTITION BY customer_id ORDER BY event_date NULLS LAST, rank, event_id)"""),
    "payments_by_method_fact_grain": _q("""SELECT payment_method, count(*) AS Total, sum(amount) AS Total_Amount
        FROM payments_clean WHERE customer_id IN (SELECT w.customer_id FROM wide w) GROUP BY payment_method"""),
    "location_history_compacted": _q("""SELECT location_id, city, state, country, zipcode, __START_AT,
          lead(__START_AT) OVER (PARTITION BY location_id ORDER BY __START_AT) AS __END_AT
        FROM (SELECT * FROM location_history
              QUALIFY lag(row(city, state, country, zipcode)) OVER (PARTITION BY location_id ORDER BY __START_AT)
                IS DISTINCT FROM row(city, state, country, zipcode))"""),
    "customer_wide_history": _q("""SELECT w.* REPLACE (
          CASE WHEN w.order_id IS NULL THEN w.city ELSE h.city END AS city,
          CASE WHEN w.order_id IS NULL THEN w.state ELSE h.state END AS state,
          CASE WHEN w.order_id IS NULL THEN w.country ELSE h.country END AS country,
          CASE WHEN w.order_id IS NULL THEN w.zipcode ELSE h.zipcode END AS zipcode)
        FROM wide w LEFT JOIN (
          SELECT o.order_id, l.city, l.state, l.country, l.zipcode
          FROM orders_clean o JOIN customers_one c ON c.customer_id = o.customer_id
          JOIN location_history l ON l.location_id = c.location_id AND CAST(l.__START_AT AS DATE) <= o.order_date
          QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY l.__START_AT DESC) = 1) h
          ON h.order_id = w.order_id"""),
    "rfm_scores": _q(f"""SELECT customer_id, days_since_order, total_orders, order_total,
          CAST(1 + floor(5 * (count(*) OVER () - count(*) OVER (ORDER BY days_since_order)) / count(*) OVER ()) AS INT),
          CAST(1 + floor(5 * (rank() OVER (ORDER BY total_orders) - 1) / count(*) OVER ()) AS INT),
          CAST(1 + floor(5 * (rank() OVER (ORDER BY order_total) - 1) / count(*) OVER ()) AS INT)
        FROM (SELECT customer_id, {AS_OF} - max(order_date) AS days_since_order, count(*) AS total_orders,
                round(sum(amount), 2) AS order_total
              FROM orders_clean WHERE order_date <= {AS_OF} AND customer_id IN (SELECT c.customer_id FROM customers_clean c)
              GROUP BY customer_id)"""),
    "order_retention": _q("""SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INT), cohort_size, count(DISTINCT customer_id),
          count(DISTINCT customer_id) / cohort_size, sum(amount)
        FROM (SELECT customer_id, amount, CAST(date_trunc('month', order_date) AS DATE) AS month FROM orders_clean)
        JOIN (SELECT customer_id, CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month FROM orders_clean
              GROUP BY customer_id) USING (customer_id)
        JOIN (SELECT cohort_month, count(*) AS cohort_size FROM (SELECT CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month
              FROM orders_clean GROUP BY customer_id) GROUP BY cohort_month) USING (cohort_month)
        GROUP BY cohort_month, month, cohort_size"""),
})
