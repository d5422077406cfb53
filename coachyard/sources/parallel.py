"""Concurrent submission of independent Spark actions."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_STEPS = 12


def concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run steps in a thread pool so that small writes don't leave the cluster idle.

    Steps inherit the caller's job group and scratch scope. Errors propagate after all steps finish.
    """
    # Copy the caller's local properties per step: Spark uses them to track the running query.
    targets = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
