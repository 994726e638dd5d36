"""Submit independent Spark actions concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run the actions concurrently in the caller's job group and return their results in order.

    If an action fails, its exception is raised after all actions have finished.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        inherit_properties = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
    return [future.result() for future in futures]
