"""Deterministic one-row-per-key reductions.

Both reductions are plain aggregates (``min`` / ``max`` of a struct) rather than
``row_number()`` windows: Spark combines rows map-side before the shuffle, so a
key that holds a large share of the rows is reduced inside every input task and
never lands whole in one task or in memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_cols(names: Sequence[str]) -> list[str]:
    return list(names)


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] | None = None,
               valid: Column | None = None) -> DataFrame:
    """One row per key: the row whose ``order_by`` columns sort first ascending,
    nulls last (by default every non-key column, in the frame's order).

    Ties are identical rows, so the winner is fully determined by the values. Only rows that meet
    ``valid`` count. Filtering ``df`` first gives the same, but Spark then computes the columns that the
    condition uses twice, once for the filter.
    """
    keys = _as_cols(keys)
    payload = [c for c in df.columns if c not in keys]
    order_by = list(order_by) if order_by is not None else payload
    # (is_null, value) pairs: false < true puts nulls last within each column.
    sort_fields: list[Column] = []
    for i, c in enumerate(order_by):
        sort_fields += [F.col(c).isNull().alias(f"n{i}"), F.col(c).alias(f"v{i}")]
    extra = [c for c in payload if c not in order_by]
    row = F.struct(*sort_fields, *[F.col(c).alias(f"x_{c}") for c in extra])
    out = df.groupBy(*keys).agg(F.min(row if valid is None else F.when(valid, row)).alias("_best"))
    if valid is not None:
        out = out.where(F.col("_best").isNotNull())
    picked = [F.col(f"_best.v{order_by.index(c)}").alias(c) if c in order_by else F.col(f"_best.x_{c}").alias(c)
              for c in payload]
    return out.select(*[F.col(k) for k in keys], *picked).select(*df.columns)


def keep_greatest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the row whose ``order_by`` columns compare greatest,
    column by column in the order given, a null least."""
    keys = _as_cols(keys)
    payload = [c for c in df.columns if c not in keys]
    sort_fields: list[Column] = []
    for i, c in enumerate(order_by):
        sort_fields += [F.col(c).isNotNull().alias(f"n{i}"), F.col(c).alias(f"v{i}")]
    extra = [c for c in payload if c not in order_by]
    best = F.max(F.struct(*sort_fields, *[F.col(c).alias(f"x_{c}") for c in extra])).alias("_best")
    out = df.groupBy(*keys).agg(best)
    picked = [F.col(f"_best.v{list(order_by).index(c)}").alias(c) if c in order_by else F.col(f"_best.x_{c}").alias(c)
              for c in payload]
    return out.select(*[F.col(k) for k in keys], *picked).select(*df.columns)


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Drop rows with a null key, then keep the newest row per key (greatest
    ``order_by`` tuple, a null least)."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return keep_greatest(df.where(cond), keys, order_by)
