"""Broadcasts a model to each Python worker once instead of serializing it with every task."""

from __future__ import annotations

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def broadcast_with_code[T](spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast a bounded-size value, using cloudpickle to include its class definition."""
    return spark.sparkContext.broadcast(_PickledByValue(cloudpickle.dumps(value)))


class _PickledByValue:
    def __init__(self, pickled: bytes):
        self._pickled = pickled

    def __reduce__(self):
        return pickle.loads, (self._pickled,)
