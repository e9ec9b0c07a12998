"""Broadcast instances of this library's classes to executors."""

from typing import Any

from pyspark import cloudpickle
from pyspark.sql import SparkSession


class Shared:
    """A broadcast ``value`` serialized with its class, so executors do not need the package."""

    def __init__(self, spark: SparkSession, value: object) -> None:
        self.broadcast = spark.sparkContext.broadcast(
            {"pickled": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> Any:
        """The broadcast object, deserialized once per Python worker and cached across tasks."""
        cache = self.broadcast.value
        if "unpacked" not in cache:
            cache["unpacked"] = cloudpickle.loads(cache["pickled"])
        return cache["unpacked"]
