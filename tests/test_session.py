import subprocess
import sys
import threading

import pytest
from pyspark import cloudpickle

from fleetlens.operators.autoregression import min_series_length
from fleetlens.session import run_concurrently


def test_pickled_helpers_run_without_importing_package(tmp_path):
    script = "import pickle, sys; print(pickle.load(sys.stdin.buffer)(6), 'fleetlens' in sys.modules)"
    pickled_func = cloudpickle.dumps(min_series_length)
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], input=pickled_func, cwd=tmp_path
    )
    assert stdout.split() == [b"13", b"False"]


def test_concurrent_steps_preserve_result_order_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    barrier = threading.Barrier(2, timeout=60)

    def run_step(name):
        barrier.wait()
        return name, sc.getLocalProperty("owner")

    sc.setLocalProperty("owner", "nightly")
    try:
        results = run_concurrently(
            spark, lambda: run_step("first"), lambda: run_step("second")
        )
    finally:
        sc.setLocalProperty("owner", None)
    assert results == [("first", "nightly"), ("second", "nightly")]


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
