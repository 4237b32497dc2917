"""Slowly changing dimensions: change feeds, full snapshots and merges.

Two storage shapes are produced:

* interval form: ``__START_AT`` / ``__END_AT`` timestamps, a null end meaning
  the version is current (built from change feeds or stacked snapshots);
* flag form: ``effective_date`` / ``expiration_date`` / ``is_active`` (built by
  merging snapshots one at a time into a stored table).

Every operator is a pure DataFrame function. Results depend on the sequence
column only, never on arrival order, and repeated rows change nothing.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoreline.functions import rules as R
from shoreline.operators.dedupe import keep_greatest

START, END = "__START_AT", "__END_AT"
OPEN_END = _dt.date(9999, 12, 31)


def _not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def typed_sequence(df: DataFrame, sequence: str) -> DataFrame:
    """Parse a text sequence column to a UTC timestamp; typed columns pass through."""
    if isinstance(df.schema[sequence].dataType, T.StringType):
        return df.withColumn(sequence, R.parse_sequence(sequence))
    return df


def accepted_changes(changes: DataFrame, keys: Sequence[str], sequence: str, attrs: Sequence[str]) -> DataFrame:
    """Change rows with a typed sequence; rows with a null key or sequence are rejected."""
    typed = typed_sequence(changes.select(*keys, *attrs, sequence), sequence)
    return typed.where(_not_null([*keys, sequence]))


# ---------------------------------------------------------------- change feeds


def scd1_from_changes(changes: DataFrame, keys: Sequence[str], sequence: str,
                      attrs: Sequence[str]) -> DataFrame:
    """Current value per key: the row with the greatest sequence (a null
    attribute included), ties going to the greatest attribute tuple, null least."""
    acc = accepted_changes(changes, keys, sequence, attrs)
    return keep_greatest(acc, keys, [sequence, *attrs]).select(*keys, *attrs, sequence)


def scd2_from_changes(changes: DataFrame, keys: Sequence[str], sequence: str,
                      attrs: Sequence[str]) -> DataFrame:
    """Validity intervals from a change feed.

    Every distinct sequence value of a key opens one version carrying the
    winning row at that sequence; ``__END_AT`` is the next version's start
    (null for the newest). A late row therefore splits the interval it falls in.
    """
    acc = accepted_changes(changes, keys, sequence, attrs)
    versions = keep_greatest(acc, [*keys, sequence], list(attrs))
    return _with_next(versions, keys, sequence).select(
        *keys, *attrs, F.col(sequence).alias(START), F.col("_next").alias(END))


# Width of the time buckets used to find each version's successor (seconds).
NEXT_BUCKET_SECONDS = 86400


def _with_next(df: DataFrame, keys: Sequence[str], sequence: str,
               bucket_seconds: int = NEXT_BUCKET_SECONDS) -> DataFrame:
    """Add ``_next``: the smallest greater ``sequence`` of the same key (null for the last).

    A plain ``lead`` over ``partitionBy(keys)`` sends all of one key's rows to
    one task. Here rows are windowed per (key, time bucket), so a key with a long
    history spreads over many tasks; only the last row of each bucket needs the
    first sequence of the key's next non-empty bucket, found on the per-bucket
    minima (one row per key and bucket).
    """
    bucket = F.floor(F.unix_seconds(F.col(sequence)) / F.lit(bucket_seconds))
    rows = df.withColumn("_bucket", bucket)
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(sequence)
    rows = rows.withColumn("_next_in", F.lead(sequence).over(in_bucket))
    firsts = rows.groupBy(*keys, "_bucket").agg(F.min(sequence).alias("_first"))
    by_bucket = Window.partitionBy(*keys).orderBy("_bucket")
    firsts = firsts.select(*keys, "_bucket", F.lead("_first").over(by_bucket).alias("_next_first"))
    out = rows.join(firsts, [*keys, "_bucket"], "left")
    return out.withColumn("_next", F.coalesce(F.col("_next_in"), F.col("_next_first"))) \
        .drop("_bucket", "_next_in", "_next_first")


def compact_history(history: DataFrame, keys: Sequence[str], attrs: Sequence[str],
                    tracked: Sequence[str] | None = None) -> DataFrame:
    """Interval history in which only a change of a ``tracked`` column (default: any) opens a version.

    Consecutive versions with equal tracked values become one; its other columns are those of the
    last of them. Neighbours meet by joining one's end with the other's start, so a key with a long
    history isn't gathered in one task.
    """
    tracked = list(attrs if tracked is None else tracked)
    before = history.where(F.col(END).isNotNull()).select(
        *keys, F.col(END).alias(START), F.lit(True).alias("_follows"), *[F.col(c).alias(f"_old_{c}") for c in tracked])
    changed = R.null_safe_differs([F.col(c) for c in tracked], [F.col(f"_old_{c}") for c in tracked])
    opened = history.join(before, [*keys, START], "left").where(F.col("_follows").isNull() | changed)
    runs = _with_next(opened.select(*keys, START), keys, START).alias("run")
    last = history.select(*keys, *attrs, END).alias("last")
    same = F.col("_next").eqNullSafe(F.col(f"last.{END}"))
    for k in keys:
        same = same & (F.col(f"run.{k}") == F.col(f"last.{k}"))
    return runs.join(last, same).select(*[f"run.{k}" for k in keys], *attrs, START, END)


def current_rows(history: DataFrame) -> DataFrame:
    """Open versions: ``__END_AT`` null in interval form, ``is_active`` in flag form."""
    if END in history.columns:
        return history.where(F.col(END).isNull()).drop(START, END)
    return history.where(F.col("is_active")).drop("effective_date", "expiration_date", "is_active")


# ------------------------------------------------------------------ snapshots


def reduce_snapshots(stacked: DataFrame, keys: Sequence[str], attrs: Sequence[str], stamp: str) -> DataFrame:
    """One row per non-null key within each snapshot: the greatest attribute tuple, null least."""
    rows = stacked.select(*keys, *attrs, stamp).where(_not_null(keys))
    return keep_greatest(rows, [*keys, stamp], list(attrs))


def snapshot_numbers(stacked: DataFrame, stamp: str) -> DataFrame:
    """(stamp, snap_no) for each distinct snapshot stamp, numbered 1.. in order.

    The distinct stamps are one row per snapshot, so the single-partition
    numbering window runs over a handful of rows, not over the data.
    """
    stamps = stacked.select(stamp).distinct()
    return stamps.select(stamp, F.row_number().over(Window.orderBy(stamp)).alias("snap_no"))


def latest_snapshot_rows(stacked: DataFrame, stamp: str) -> DataFrame:
    """Rows of the snapshot with the greatest stamp (the full latest snapshot)."""
    newest = stacked.select(stamp).distinct().orderBy(F.col(stamp).desc()).limit(1)
    return stacked.join(F.broadcast(newest), stamp, "left_semi")


def latest_per_key_snapshot(stacked: DataFrame, keys: Sequence[str], attrs: Sequence[str], stamp: str) -> DataFrame:
    """Newest row per non-null key across all snapshots; keys missing from later
    snapshots keep their last row."""
    rows = stacked.select(*keys, *attrs, stamp).where(_not_null(keys))
    return keep_greatest(rows, keys, [stamp, *attrs]).select(*keys, *attrs, stamp)


def _with_previous(df: DataFrame, keys: Sequence[str], attrs: Sequence[str], order: str) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(order)
    out = df.withColumn("_prev_no", F.lag(order).over(w))
    for a in attrs:
        out = out.withColumn(f"_prev_{a}", F.lag(a).over(w))
    return out


def scd2_from_snapshots(stacked: DataFrame, keys: Sequence[str], attrs: Sequence[str], stamp: str) -> DataFrame:
    """Interval history from stacked full snapshots.

    A version opens when a key is new, reappears after a gap, or differs
    null-safely from the previous snapshot; it ends at the next snapshot where
    the key is missing or changed. A run of unchanged consecutive snapshots is
    one version, so its end is the stamp of the snapshot right after the run.
    """
    numbers = snapshot_numbers(stacked, stamp)
    reduced = reduce_snapshots(stacked, keys, attrs, stamp).join(numbers, stamp, "inner").drop(stamp)
    prev = _with_previous(reduced, keys, attrs, "snap_no")
    is_start = (
        F.col("_prev_no").isNull()
        | (F.col("_prev_no") != F.col("snap_no") - 1)
        | R.null_safe_differs([F.col(f"_prev_{a}") for a in attrs], [F.col(a) for a in attrs])
    )
    w_run = Window.partitionBy(*keys).orderBy("snap_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = prev.withColumn("_run", F.sum(is_start.cast("int")).over(w_run))
    versions = runs.groupBy(*keys, "_run").agg(
        F.min("snap_no").alias("_first"),
        F.max("snap_no").alias("_last"),
        F.min(F.struct(*[F.col(a) for a in attrs])).alias("_v"),
    )
    starts = numbers.select(F.col("snap_no").alias("_first"), F.col(stamp).alias(START))
    ends = numbers.select((F.col("snap_no") - 1).alias("_last"), F.col(stamp).alias(END))
    out = versions.join(starts, "_first", "inner").join(ends, "_last", "left")
    return out.select(*keys, *[F.col(f"_v.{a}").alias(a) for a in attrs], START, END)


def snapshot_diff(stacked: DataFrame, keys: Sequence[str], attrs: Sequence[str], stamp: str) -> DataFrame:
    """Classify every key of the two newest snapshots: new, missing, changed or unchanged."""
    top2 = stacked.select(stamp).distinct().orderBy(F.col(stamp).desc()).limit(2)
    ranked = top2.select(stamp, F.row_number().over(Window.orderBy(F.col(stamp).desc())).alias("_rank"))
    reduced = reduce_snapshots(stacked, keys, attrs, stamp).join(F.broadcast(ranked), stamp, "inner")
    latest = reduced.where(F.col("_rank") == 1).select(*keys, *[F.col(a).alias(f"_l_{a}") for a in attrs],
                                                      F.lit(True).alias("_in_l"))
    previous = reduced.where(F.col("_rank") == 2).select(*keys, *[F.col(a).alias(f"_p_{a}") for a in attrs],
                                                        F.lit(True).alias("_in_p"))
    both = latest.join(previous, list(keys), "full_outer")
    kind = (
        F.when(F.col("_in_p").isNull(), F.lit("new"))
        .when(F.col("_in_l").isNull(), F.lit("missing"))
        .when(R.null_safe_differs([F.col(f"_l_{a}") for a in attrs], [F.col(f"_p_{a}") for a in attrs]),
              F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    return both.select(*keys, kind.alias("change_kind"))


# --------------------------------------------------------------------- merges


def row_fingerprint(cols: Sequence[str]) -> Column:
    """SHA-256 of the columns as a JSON object: nulls and separators are kept
    apart, so a value moving between columns changes the fingerprint."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"}), 256)


def changed_rows(source: DataFrame, current: DataFrame, keys: Sequence[str], tracked: Sequence[str]) -> DataFrame:
    """Source rows whose key has a current row with different tracked values (null-safe)."""
    cur = current.select(*keys, *[F.col(a).alias(f"_c_{a}") for a in tracked])
    j = source.join(cur, list(keys), "inner")
    return j.where(R.null_safe_differs([F.col(a) for a in tracked], [F.col(f"_c_{a}") for a in tracked])) \
        .select(*source.columns)


def new_rows(source: DataFrame, current: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows whose key has no current row."""
    return source.join(current.select(*keys), list(keys), "left_anti")


def scd1_merge(target: DataFrame | None, snapshot: DataFrame, keys: Sequence[str], attrs: Sequence[str],
               at: Column | str | _dt.datetime) -> DataFrame:
    """Upsert one (already reduced) snapshot into a current-value table with audit stamps.

    ``at`` is the stamp of this snapshot: a value, or the name of a snapshot column.

    A key whose attributes differ null-safely takes the new values and
    ``updated_at = at``, keeping ``created_at``; new keys are inserted with both
    stamps; equal rows and keys absent from the snapshot are untouched.
    """
    stamp = F.col(at) if isinstance(at, str) else (at if isinstance(at, Column) else F.lit(at))
    src = snapshot.select(*keys, *attrs, stamp.cast("timestamp").alias("_s_at"))
    if target is None:
        return src.select(*keys, *attrs, F.col("_s_at").alias("created_at"), F.col("_s_at").alias("updated_at"))
    at = F.col("_s_at")
    s = src.select(*keys, *[F.col(a).alias(f"_s_{a}") for a in attrs], "_s_at", F.lit(True).alias("_in_s"))
    j = target.join(s, list(keys), "full_outer")
    in_t = F.col("created_at").isNotNull()
    changed = F.col("_in_s").isNotNull() & (
        ~in_t | R.null_safe_differs([F.col(a) for a in attrs], [F.col(f"_s_{a}") for a in attrs]))
    return j.select(
        *keys,
        *[F.when(changed, F.col(f"_s_{a}")).otherwise(F.col(a)).alias(a) for a in attrs],
        F.when(in_t, F.col("created_at")).otherwise(at).alias("created_at"),
        F.when(changed, at).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def scd2_merge(history: DataFrame | None, snapshot: DataFrame, keys: Sequence[str], attrs: Sequence[str],
               day: Column | str | _dt.date) -> DataFrame:
    """Merge one (already reduced) snapshot into a flag-form history.

    ``day`` is the snapshot's business date: a value, or a snapshot column name.

    A key whose attributes differ null-safely from its active row has that row
    expired at ``day`` and gains a new active row from ``day``; new keys gain an
    active row; keys absent from the snapshot stay active (no delete branch).
    Inactive history is passed through without a shuffle; only active rows meet
    the snapshot, in one full outer join on the key.
    """
    day = F.col(day) if isinstance(day, str) else (day if isinstance(day, Column) else F.lit(day))
    open_end = F.lit(OPEN_END)
    src = snapshot.select(*keys, *attrs, day.cast("date").alias("_s_day"))
    day = F.col("_s_day")
    if history is None:
        return src.select(*keys, *attrs, day.alias("effective_date"), open_end.alias("expiration_date"),
                          F.lit(True).alias("is_active"))
    cols = [*keys, *attrs, "effective_date", "expiration_date", "is_active"]
    inactive = history.where(~F.col("is_active")).select(*cols)
    active = history.where(F.col("is_active")).select(*cols)
    s = src.select(*keys, *[F.col(a).alias(f"_s_{a}") for a in attrs], "_s_day", F.lit(True).alias("_in_s"))
    j = active.join(s, list(keys), "full_outer")
    in_h = F.col("is_active").isNotNull()
    in_s = F.col("_in_s").isNotNull()
    differs = R.null_safe_differs([F.col(a) for a in attrs], [F.col(f"_s_{a}") for a in attrs])
    kept = F.struct(*[F.col(a).alias(a) for a in attrs], F.col("effective_date").alias("effective_date"),
                    F.col("expiration_date").alias("expiration_date"), F.col("is_active").alias("is_active"))
    expired = F.struct(*[F.col(a).alias(a) for a in attrs], F.col("effective_date").alias("effective_date"),
                       day.alias("expiration_date"), F.lit(False).alias("is_active"))
    fresh = F.struct(*[F.col(f"_s_{a}").alias(a) for a in attrs], day.alias("effective_date"),
                     open_end.alias("expiration_date"), F.lit(True).alias("is_active"))
    versions = (
        F.when(in_h & in_s & differs, F.array(expired, fresh))
        .when(in_h, F.array(kept))
        .otherwise(F.array(fresh))
    )
    merged = j.select(*keys, F.explode(versions).alias("_r")).select(*keys, "_r.*")
    return inactive.unionByName(merged)


def scd2_history_from_snapshots_flag(stacked: DataFrame, keys: Sequence[str], attrs: Sequence[str],
                                      stamp: str) -> DataFrame:
    """Set-based equivalent of applying :func:`scd2_merge` snapshot by snapshot.

    Absent keys stay active, so a version is a run of equal values over the
    snapshots where the key is present; it expires at the next change.
    """
    reduced = reduce_snapshots(stacked, keys, attrs, stamp).withColumn("_day", R.utc_day(stamp))
    w = Window.partitionBy(*keys).orderBy(stamp)
    prev = reduced.select(*keys, *attrs, "_day", stamp,
                          *[F.lag(a).over(w).alias(f"_prev_{a}") for a in attrs],
                          F.lag(stamp).over(w).alias("_prev_ts"))
    starts = prev.where(F.col("_prev_ts").isNull()
                        | R.null_safe_differs([F.col(f"_prev_{a}") for a in attrs], [F.col(a) for a in attrs]))
    w2 = Window.partitionBy(*keys).orderBy(stamp)
    nxt = F.lead("_day").over(w2)
    return starts.select(
        *keys, *attrs,
        F.col("_day").alias("effective_date"),
        F.coalesce(nxt, F.lit(OPEN_END)).alias("expiration_date"),
        nxt.isNull().alias("is_active"),
    )
