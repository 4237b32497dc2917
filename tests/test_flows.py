"""Stages of a flow run side by side, each of them once, and inputs are moved only if cores would idle."""

import threading

from shoreline.plans.flows import Flow, side_by_side, stage
from shoreline.sources.io import spread


class _Meeting(Flow):
    """Two stages that end only if they run at the same time; both use a third."""

    def __init__(self, spark):
        super().__init__(spark, "unused")
        self.both, self.runs = threading.Barrier(2, timeout=20), 0

    @stage
    def shared(self):
        self.runs += 1
        return self.runs

    @stage
    def left(self):
        self.both.wait()
        return self.shared(), "left"

    @stage
    def right(self):
        self.both.wait()
        return self.shared(), "right"


def test_stages_run_side_by_side_and_once(spark):
    flow = _Meeting(spark)
    assert side_by_side(spark, flow.left, flow.right) == [(1, "left"), (1, "right")]
    assert flow.runs == 1


def test_only_inputs_that_idle_half_of_the_cores_are_moved(spark):
    assert spread(spark.range(0, 100, 1, 7), 8).rdd.getNumPartitions() == 7
    assert spread(spark.range(0, 100, 1, 4), 8).rdd.getNumPartitions() == 8
