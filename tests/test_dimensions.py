"""Change feeds, snapshots and merges on hand-made rows, plus order-independence."""

import datetime as dt
import random

from pyspark.sql import functions as F

from shoreline.operators import dimensions as D

KEYS, ATTRS = ["location_id"], ["city"]
SCHEMA = "location_id bigint, city string, last_updated string"


def _ts(h):
    return dt.datetime(2024, 1, 1, h)


def test_late_change_splits_interval(spark):
    rows = [(1, "A", "2024-01-01 01:00:00"), (1, "A", "2024-01-01 03:00:00"), (1, "B", "2024-01-01 02:00:00"),
            (None, "Z", "2024-01-01 01:00:00"), (1, "Q", "n/a")]
    hist = D.scd2_from_changes(spark.createDataFrame(rows, SCHEMA), KEYS, "last_updated", ATTRS)
    got = sorted(tuple(r) for r in hist.collect())
    assert got == [(1, "A", _ts(1), _ts(2)), (1, "A", _ts(3), None), (1, "B", _ts(2), _ts(3))]
    cur = D.scd1_from_changes(spark.createDataFrame(rows, SCHEMA), KEYS, "last_updated", ATTRS)
    assert [tuple(r) for r in cur.collect()] == [(1, "A", _ts(3))]


def test_ties_and_null_changes(spark):
    rows = [(1, "A", "2024-01-01 01:00:00"), (1, "B", "2024-01-01 01:00:00"), (1, None, "2024-01-01 02:00:00")]
    cur = D.scd1_from_changes(spark.createDataFrame(rows, SCHEMA), KEYS, "last_updated", ATTRS)
    assert [tuple(r) for r in cur.collect()] == [(1, None, _ts(2))]
    hist = D.scd2_from_changes(spark.createDataFrame(rows, SCHEMA), KEYS, "last_updated", ATTRS)
    got = [(r["city"], r["__START_AT"], r["__END_AT"]) for r in hist.orderBy("__START_AT").collect()]
    assert got == [("B", _ts(1), _ts(2)), (None, _ts(2), None)]


def test_history_ignores_arrival_order(spark):
    base = [(k, c, f"2024-01-0{d} 00:00:00") for k in (1, 2) for d, c in enumerate("ABCA", start=1)]
    expected = sorted(tuple(r) for r in D.scd2_from_changes(
        spark.createDataFrame(base, SCHEMA), KEYS, "last_updated", ATTRS).collect())
    rng = random.Random(7)
    for _ in range(3):
        shuffled = base + rng.sample(base, 3)  # repeats change nothing
        rng.shuffle(shuffled)
        got = sorted(tuple(r) for r in D.scd2_from_changes(
            spark.createDataFrame(shuffled, SCHEMA), KEYS, "last_updated", ATTRS).collect())
        assert got == expected


SNAP = "location_id bigint, city string, ingestion_ts timestamp"


def _snaps(spark):
    rows = [(1, "A", _ts(1)), (2, "X", _ts(1)),
            (1, "B", _ts(2)),                      # 2 missing from snapshot 2
            (1, "B", _ts(3)), (2, "X", _ts(3)), (3, None, _ts(3)), (None, "N", _ts(3))]
    return spark.createDataFrame(rows, SNAP)


def test_interval_history_closes_missing_keys(spark):
    hist = D.scd2_from_snapshots(_snaps(spark), KEYS, ATTRS, "ingestion_ts")
    got = sorted(tuple(r) for r in hist.collect())
    assert got == [(1, "A", _ts(1), _ts(2)), (1, "B", _ts(2), None), (2, "X", _ts(1), _ts(2)),
                   (2, "X", _ts(3), None), (3, None, _ts(3), None)]


def test_flag_merge_keeps_missing_keys_and_is_replay_safe(spark):
    snaps = _snaps(spark)
    reduced = D.reduce_snapshots(snaps, KEYS, ATTRS, "ingestion_ts").withColumn("_day", F.to_date("ingestion_ts"))
    hist = None
    for h in (1, 2, 3, 3):  # the last snapshot is applied twice
        snap = reduced.where(F.col("ingestion_ts") == F.lit(_ts(h)))
        hist = D.scd2_merge(hist, snap, KEYS, ATTRS, day="_day")
    got = sorted(tuple(r) for r in hist.collect())
    day = dt.date(2024, 1, 1)
    end = dt.date(9999, 12, 31)
    assert got == [(1, "A", day, day, False), (1, "B", day, end, True), (2, "X", day, end, True),
                   (3, None, day, end, True)]
    flag = D.scd2_history_from_snapshots_flag(snaps, KEYS, ATTRS, "ingestion_ts")
    assert sorted(tuple(r) for r in flag.collect()) == got


def test_scd1_merge_stamps(spark):
    t1, t2 = _ts(1), _ts(2)
    first = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "payment_id bigint, payment_method string")
    target = D.scd1_merge(None, first, ["payment_id"], ["payment_method"], at=t1)
    second = spark.createDataFrame([(1, "A"), (2, "B2"), (3, None), (4, "D")], "payment_id bigint, payment_method string")
    out = D.scd1_merge(target, second, ["payment_id"], ["payment_method"], at=t2)
    got = sorted(tuple(r) for r in out.collect())
    assert got == [(1, "A", t1, t1), (2, "B2", t1, t2), (3, None, t1, t2), (4, "D", t2, t2)]


def test_snapshot_diff(spark):
    diff = D.snapshot_diff(_snaps(spark), KEYS, ATTRS, "ingestion_ts")
    assert sorted(tuple(r) for r in diff.collect()) == [(1, "unchanged"), (2, "new"), (3, "new")]


def test_changed_and_new_rows_and_fingerprint(spark):
    cur = spark.createDataFrame([(1, "X", None), (2, "Y", "Z")], "k bigint, a string, b string")
    src = spark.createDataFrame([(1, None, "X"), (2, "Y", "Z"), (3, "Q", None)], "k bigint, a string, b string")
    assert [r.k for r in D.changed_rows(src, cur, ["k"], ["a", "b"]).collect()] == [1]
    assert [r.k for r in D.new_rows(src, cur, ["k"]).collect()] == [3]
    fp = spark.createDataFrame([("X", None), (None, "X"), ("X|", ""), ("X", "|")], "a string, b string") \
        .select(D.row_fingerprint(["a", "b"]).alias("h")).collect()
    assert len({r.h for r in fp}) == 4
