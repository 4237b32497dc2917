"""Micro-batch handlers of the change-feed streams: late rows across batches, replays."""

import datetime as dt

import pytest

from shoreline.sources import Lakehouse
from shoreline.sources.layout import lasting_root

SCHEMA = "location_id bigint, city string, last_updated string"


def _ts(h):
    return dt.datetime(2024, 1, 1, h)


def test_the_first_stored_table_is_kept_for_later_sessions(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    root, session_folder = lasting_root(spark), spark.sparkContext.getCheckpointDir()
    first = Lakehouse(spark, root).stored("bronze", "schema", lambda: spark.range(3))
    spark.sparkContext.setCheckpointDir(str(tmp_path))  # as a new session does
    assert spark.sparkContext.getCheckpointDir() != session_folder
    later = Lakehouse(spark, lasting_root(spark)).stored("bronze", "schema", lambda: spark.range(9))
    assert first.count() == later.count() == 3
