"""SparkSession setup and execution utilities."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from contextvars import copy_context
from typing import Any

import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One reconciliation generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # By default, file listing launches one task per file in a streaming micro-batch.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config. Job results do not depend on it."""
    builder = SparkSession.builder.appName("settlebook")
    if master:
        builder = builder.master(master)
    return builder.config(map={**RECOMMENDED_CONF, **(conf or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before any AQE coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def configured(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `defaults` for config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def release_freed_memory(spark: SparkSession) -> None:
    """Release unused Arrow and JVM native memory to the operating system.

    Compiling many plans leaves the JVM holding freed off-heap memory that garbage collection
    does not release. The JVM step is skipped if `System.trim_native_heap` is unavailable.
    """
    pa.default_memory_pool().release_unused()
    jvm = spark._jvm

    def to_java_array(element_type: Any, *values: Any) -> Any:
        java_array = spark.sparkContext._gateway.new_array(element_type, len(values))
        java_array[:] = values
        return java_array

    with suppress(Py4JError):
        # Use reflection because Py4J cannot access the MBeanServer implementation class.
        java_class = jvm.java.lang.Class
        jmx_package = "javax.management"
        param_types = f"{jmx_package}.ObjectName java.lang.String [Ljava.lang.Object; [Ljava.lang.String;"
        signature = to_java_array(
            java_class, *map(java_class.forName, param_types.split())
        )
        mbean_name = jvm.javax.management.ObjectName(
            "com.sun.management:type=DiagnosticCommand"
        )
        java_class.forName(f"{jmx_package}.MBeanServer").getMethod(
            "invoke", signature
        ).invoke(
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(),
            to_java_array(
                jvm.java.lang.Object, mbean_name, "systemTrimNativeHeap", None, None
            ),
        )


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors don't need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
