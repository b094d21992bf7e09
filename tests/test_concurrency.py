import threading
import time

import pytest

from fleetmart.concurrency import run_concurrently


def test_concurrent_actions_preserve_result_order_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    barrier = threading.Barrier(2, timeout=60)

    def action(action_id: int) -> tuple:
        barrier.wait()
        return action_id, sc.getLocalProperty("caller")

    sc.setLocalProperty("caller", "nightly")
    try:
        results = run_concurrently(spark, lambda: action(1), lambda: action(2))
    finally:
        sc.setLocalProperty("caller", None)
    assert results == [(1, "nightly"), (2, "nightly")]


def test_error_is_raised_only_after_other_actions_complete(spark):
    completed = []

    def slow_action() -> None:
        time.sleep(0.3)
        completed.append(True)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_action)
    assert completed
