"""Fit models concurrently to keep executors busy between each fit's short Spark jobs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Setting = TypeVar("Setting")
Model = TypeVar("Model")

_CONCURRENT_FITS = 4


def fit_each(
    spark: SparkSession, fit: Callable[[Setting], Model], settings: Iterable[Setting]
) -> list[Model]:
    """Return one model per setting, in order, using the caller's job group and scheduler pool."""
    with ThreadPoolExecutor(_CONCURRENT_FITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit), setting)
            for setting in settings
        ]
    return [future.result() for future in futures]
