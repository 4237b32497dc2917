"""The wide customer table: customers joined with every fact on ``customer_id``.

For each customer, every combination of one order (or none), one payment (or
none), one ticket (or none) and one session gives a row, so a customer has
``max(O,1)·max(P,1)·max(T,1)·S`` rows. That fan-out is the table's definition;
marts that only need totals should use :mod:`shoreline.operators.marts`, which
computes the same numbers from per-customer summaries without building it.

Plan. Customers that cannot appear, for want of a required session, don't
count in the fan-out. Usually no customer
makes more wide rows than a task should: customers and facts are then shuffled
once, as one table, and each customer's facts are combined row by row
(:func:`combined_facts`), which takes less time than joining ever wider rows.
A customer with very many wide rows is split into a grid of cells (see
:func:`customer_wide`), so its product is produced by many tasks, and every fact
is joined on (customer_id, cell). The list of such customers is bounded by
construction, materialized once and broadcast.

The facts are small beside the rows they make, so Spark, which sizes tasks by their
input, would give the join too few. The number of tasks follows the wide rows instead.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER_PART = ["order_id", "order_date", "order_amount", "order_status"]
PAYMENT_PART = ["payment_id", "payment_date", "payment_method", "payment_status", "payment_amount"]
TICKET_PART = ["ticket_id", "issue_type", "ticket_date", "resolution_status"]
SESSION_PART = ["session_id", "page_viewed", "session_time", "device_type"]
# A small wide table is shared out among up to so many tasks per core, none with fewer rows than this.
TASKS_PER_CORE, LEAST_ROWS_PER_TASK = 4, 50_000


def fact_parts(orders: DataFrame, payments: DataFrame, tickets: DataFrame, sessions: DataFrame,
               order_extras: Sequence[str] = ()):
    """Facts renamed to their wide-table column names, keyed by ``customer_id``."""
    o = orders.select("customer_id", "order_id", "order_date", F.col("amount").alias("order_amount"),
                      F.col("status").alias("order_status"), *order_extras)
    p = payments.select("customer_id", "payment_id", "payment_date", "payment_method", "payment_status",
                        F.col("amount").alias("payment_amount"))
    t = tickets.select("customer_id", *TICKET_PART)
    s = sessions.select("customer_id", *SESSION_PART)
    return o, p, t, s


FACT_KEYS = {"order": "order_id", "payment": "payment_id", "ticket": "ticket_id", "session": "session_id"}


def fact_row_counts(facts: dict[str, DataFrame]) -> DataFrame:
    """Per customer id with a fact: its number of rows of each fact, at least 1 (``_size_<fact>``), and their product ``_made``."""
    kinds = None
    for name, fact in facts.items():
        rows = fact.select("customer_id", F.lit(name).alias("_fact"))
        kinds = rows if kinds is None else kinds.unionByName(rows)
    sizes = {n: F.greatest(F.count_if(F.col("_fact") == n), F.lit(1)).cast("double") for n in facts}
    counts = kinds.groupBy("customer_id").agg(*[c.alias(f"_size_{n}") for n, c in sizes.items()])
    made = F.lit(1.0)
    for n in facts:
        made = made * F.col(f"_size_{n}")
    return counts.withColumn("_made", made)


def task_count(wide_rows: float, cores: int, rows_per_task: int) -> int:
    """Tasks for a join that makes ``wide_rows``: as many as keep all cores busy, and more if one would make too many rows."""
    shared = min(TASKS_PER_CORE * cores, math.ceil(wide_rows / LEAST_ROWS_PER_TASK))
    return max(1, shared, math.ceil(wide_rows / max(rows_per_task, LEAST_ROWS_PER_TASK)))


def split_customers(ids: DataFrame, facts: dict[str, DataFrame], rows_per_task: int,
                    hot_share_inverse: int) -> DataFrame:
    """Customers with more wide rows than one task should make, and how to split each of their facts.

    A customer's wide rows are the product of its fact counts. Customers above both
    ``rows_per_task`` and ``1/hot_share_inverse`` of all wide rows are split, so there are fewer
    than ``hot_share_inverse`` of them. ``_n_<fact>`` is the number of pieces of a fact; one piece
    of each fact together makes about as many wide rows as the limit. Small facts stay whole.
    """
    counts = fact_row_counts(facts).join(ids, "customer_id", "left_semi")
    # The total comes from the per-customer counts (a scalar subquery), not from another pass over the facts.
    limit = F.greatest(F.lit(float(rows_per_task)), counts.agg(F.sum("_made")).scalar() / F.lit(hot_share_inverse))
    by_size = F.array_sort(F.array(*[F.struct(F.col(f"_size_{n}").alias("size"), F.lit(n).alias("fact")) for n in facts]))
    hot = counts.withColumn("_room", limit).where("_made > _room").withColumn("_by_size", by_size)
    for i in range(len(facts)):
        # What smaller facts leave of the limit is shared evenly by those not placed yet.
        size = F.col("_by_size")[i]["size"]
        share = F.greatest(F.lit(1.0), F.floor(F.pow("_room", F.lit(1.0 / (len(facts) - i)))).cast("double"))
        hot = hot.withColumn("_part", F.least(size, share)).withColumn(f"_pieces_{i}", F.ceil(size / F.col("_part"))) \
            .withColumn("_room", F.col("_room") / F.col("_part"))
    pieces = {n: F.coalesce(*[F.when(F.col("_by_size")[i]["fact"] == n, F.col(f"_pieces_{i}"))
                              for i in range(len(facts))]) for n in facts}
    return hot.select("customer_id", *[c.cast("long").alias(f"_n_{n}") for n, c in pieces.items()])


def _cells(names: list[str], own: str | None) -> tuple:
    """Expressions placing a row into grid cells: (copies, cell id for copy index ``_r``).

    Cells of a customer are numbered in mixed radix over the facts' piece counts.
    A fact row has a fixed digit for its own fact (``_own``) and is copied to
    every combination of the other digits; a customer row (``own=None``) is
    copied to every cell.
    """
    others = [n for n in names if n != own]
    copies = F.lit(1)
    for n in others:
        copies = copies * F.col(f"_n_{n}")
    stride = {}
    acc = F.lit(1)
    for n in names:
        stride[n] = acc
        acc = acc * F.col(f"_n_{n}")
    cell = F.lit(0)
    rest = F.col("_r")
    for n in others:
        cell = cell + F.pmod(rest, F.col(f"_n_{n}")) * stride[n]
        rest = F.floor(rest / F.col(f"_n_{n}"))
    if own is not None:
        cell = cell + F.col("_own") * stride[own]
    return copies, cell


def _spread_rows(df: DataFrame, pieces: DataFrame, names: list[str], own: str | None) -> DataFrame:
    n_cols = [f"_n_{n}" for n in names]
    with_n = df.join(pieces, "customer_id", "left").fillna(1, n_cols)
    if own is not None:
        key = F.col(FACT_KEYS[own])
        with_n = with_n.withColumn("_own", F.when(F.col(f"_n_{own}") > 1, F.pmod(F.xxhash64(key), F.col(f"_n_{own}")))
                                   .otherwise(F.lit(0)))
    copies, cell = _cells(names, own)
    spread = with_n.withColumn("_r", F.explode(F.sequence(F.lit(0), copies - 1))).withColumn("_cell", cell)
    return spread.drop(*n_cols, "_r", "_own")


def combined_facts(customers: DataFrame, facts: dict[str, DataFrame], optional: dict[str, bool], tasks: int) -> DataFrame:
    """Every combination of a customer's row and one row of each fact, made by ``tasks`` tasks.

    An optional fact that a customer has no row of gives nulls; without a row of another one the
    customer is dropped. A customer's facts are held as lists, so none may have more than a task can hold.
    """
    tables = {"customer": customers, **facts}
    rows = None
    for name, table in tables.items():
        row = table.select("customer_id", F.struct(*[c for c in table.columns if c != "customer_id"]).alias(f"_{name}"))
        rows = row if rows is None else rows.unionByName(row, allowMissingColumns=True)
    # Lists leave out the nulls that other tables' rows have in their column.
    wide = rows.repartition(tasks, "customer_id").groupBy("customer_id") \
        .agg(*[F.collect_list(f"_{name}").alias(f"_{name}") for name in tables])
    for name in tables:
        expand = F.inline_outer if optional.get(name) else F.inline
        wide = wide.select(*[c for c in wide.columns if c != f"_{name}"], expand(f"_{name}"))
    return wide


def customer_wide(customers: DataFrame, orders: DataFrame, payments: DataFrame, tickets: DataFrame,
                  sessions: DataFrame, session_join: str = "inner", salt_rows_per_task: int = 1_000_000,
                  hot_share_inverse: int = 16384, order_extras: Sequence[str] = ()) -> DataFrame:
    """Join clean customers with their facts into the wide customer table.

    ``customers`` supplies ``customer_id`` and its attribute columns (in output
    order); facts are the silver tables. ``session_join="left"`` keeps customers
    without a session (with null session columns) instead of dropping them.
    ``order_extras`` names further columns of ``orders`` to carry along, last.

    A customer whose wide rows exceed both ``salt_rows_per_task`` and
    ``1/hot_share_inverse`` of all wide rows is split into a grid of cells: each of its fact rows is hashed to one piece of
    its own fact and copied across the pieces of the others, so every
    combination of facts meets in exactly one cell and no task holds a hot
    customer's whole product. A customer without any row of an optional fact
    gets one placeholder row of nulls, so every join is an inner equi-join on
    (customer_id, cell) and the result equals the plain chain of outer joins.
    """
    o, p, t, s = fact_parts(orders, payments, tickets, sessions, order_extras)
    mailed = cust = customers.where(F.col("customer_id").isNotNull() & F.col("email").isNotNull())
    if session_join == "inner":
        cust = cust.join(s.select("customer_id").distinct(), "customer_id", "left_semi")
    facts = {n: f.where("customer_id is not null") for n, f in {"order": o, "payment": p, "ticket": t, "session": s}.items()}
    optional = {"order": True, "payment": True, "ticket": True, "session": session_join != "inner"}
    names = list(facts)
    ids = cust.select("customer_id")
    made = F.when(F.col("_wanted"), F.col("_made"))
    unused = F.when(F.col("_wanted").isNull(), F.greatest(*[F.col(f"_size_{n}") for n in facts]))
    total, largest, largest_unused = fact_row_counts(facts).join(ids.withColumn("_wanted", F.lit(True)), "customer_id", "left") \
        .agg(*[F.coalesce(c, F.lit(0.0)) for c in (F.sum(made), F.max(made), F.max(unused))]).first()
    tasks = task_count(total, customers.sparkSession.sparkContext.defaultParallelism, salt_rows_per_task)
    cust_cols = [c for c in customers.columns if c != "customer_id"]
    out_cols = ["customer_id", *cust_cols, *ORDER_PART, *PAYMENT_PART, *TICKET_PART, *SESSION_PART,
                *order_extras]
    if largest <= max(salt_rows_per_task, total / hot_share_inverse):
        if largest_unused > LEAST_ROWS_PER_TASK:
            # Ids that aren't in the result, such as one for guests, may have more facts than a task can hold.
            facts = {n: f.join(ids, "customer_id", "left_semi") for n, f in facts.items()}
        return combined_facts(mailed, facts, optional, tasks).select(*out_cols)
    pieces = split_customers(ids, facts, salt_rows_per_task, hot_share_inverse)
    if pieces.sparkSession.sparkContext.getCheckpointDir():
        # Computed once (at most a few thousand rows) and read by every join below.
        pieces = pieces.checkpoint()
    pieces = F.broadcast(pieces)

    joined = _spread_rows(cust, pieces, names, None).repartition(tasks, "customer_id", "_cell")
    for name, f in facts.items():
        # Facts of unknown customers find no customer cell in the inner join below.
        rows = f
        if optional[name]:
            present = f.select("customer_id").distinct()
            absent = ids.join(present, "customer_id", "left_anti").select(
                "customer_id", *[F.lit(None).cast(f.schema[c].dataType).alias(c) for c in f.columns
                                 if c != "customer_id"])
            rows = rows.unionByName(absent)
        cells = _spread_rows(rows, pieces, names, name).repartition(tasks, "customer_id", "_cell")
        joined = joined.join(cells, ["customer_id", "_cell"], "inner")
    return joined.select(*out_cols)


def customer_wide_plain(customers: DataFrame, orders: DataFrame, payments: DataFrame, tickets: DataFrame,
                        sessions: DataFrame, session_join: str = "inner") -> DataFrame:
    """The same table as :func:`customer_wide` by the direct chain of joins (no salting)."""
    o, p, t, s = fact_parts(orders, payments, tickets, sessions)
    cust = customers.where(F.col("customer_id").isNotNull() & F.col("email").isNotNull())
    wide = (cust.join(o, "customer_id", "left").join(p, "customer_id", "left")
            .join(t, "customer_id", "left").join(s, "customer_id", session_join))
    cust_cols = [c for c in customers.columns if c != "customer_id"]
    return wide.select("customer_id", *cust_cols, *ORDER_PART, *PAYMENT_PART, *TICKET_PART, *SESSION_PART)
