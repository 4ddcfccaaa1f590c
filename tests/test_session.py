from __future__ import annotations

from functools import partial
from threading import Barrier

from starmart.session import run_in_parallel


def test_parallel_steps_have_isolated_local_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=60)

    def run_step(name):
        sc.setLocalProperty("step", name)
        barrier.wait()
        return sc.getLocalProperty("step")

    assert run_in_parallel(spark, partial(run_step, "a"), partial(run_step, "b")) == [
        "a",
        "b",
    ]
