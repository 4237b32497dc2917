"""Customer ids that belong to one person."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoreline.functions import rules as R
from shoreline.operators.components import components


def customer_identities(raw: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Group customer ids that share a valid email, directly or through other ids.

    Returns one row per customer id with the least id of its group and the group's size. Every id
    of an email is linked to the least one only, so a widely shared email adds one link per id.
    ``keep`` stores an intermediate table and reads it back.
    """
    rows = raw.select(R.parse_id("customer_id").alias("customer_id"), F.lower(F.trim("EMAIL")).alias("email")) \
        .where("customer_id IS NOT NULL").distinct()
    used = keep(rows)
    emails = used.where(R.valid_email("email"))
    least = emails.groupBy("email").agg(F.min("customer_id").alias("b"))
    labels = components(emails.join(least, "email").select(F.col("customer_id").alias("a"), "b"), keep)
    ids = used.select("customer_id").distinct()
    named = ids.join(labels, ids.customer_id == labels.node, "left") \
        .select("customer_id", F.coalesce("label", "customer_id").alias("identity_id"))
    sizes = named.groupBy("identity_id").agg(F.count(F.lit(1)).alias("identity_size"))
    return named.join(sizes, "identity_id").select("customer_id", "identity_id", "identity_size")
