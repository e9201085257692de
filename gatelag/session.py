"""Create and tune the Spark session, and run independent jobs concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# The JVM does not JIT-compile methods over 8,000 bytes, and whole-stage codegen over fifty columns
# exceeds that. With this limit Spark splits such a stage into smaller methods instead.
TUNING_CONFIG = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# These must be set before Spark starts. Checkpoints are deleted once no DataFrame references them.
_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "gatelag", **settings: str) -> SparkSession:
    """Build a tuned session. The master and resources come from `spark-submit` or `settings`."""
    builder = SparkSession.builder.appName(app_name)
    return tune_session(
        builder.config(map={**_STARTUP_CONFIG, **settings}).getOrCreate()
    )


def tune_session(spark: SparkSession) -> SparkSession:
    """Apply performance settings that are not already set. None of them affects results."""
    apply_default_settings(spark, TUNING_CONFIG)
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session."""
    applied_keys = apply_default_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int | None = None
) -> list[Any]:
    """Run independent Spark actions concurrently to make use of idle cores."""
    with ThreadPoolExecutor(at_once or len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    """Apply any unset `settings` for the rest of the session and return the applied keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys
