"""Spark session configuration. The library works with any session; `build_session` creates the one the CLI uses."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let AQE choose a shuffled hash join over a sort-merge join when partitions are within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Recording the Python call site of every column operation doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maps each overridden (session, config key) to its original value, followed by the active overrides.
_overrides: dict[tuple[SparkSession, str], list[str | None]] = {}
_overrides_lock = Lock()


def build_session(
    app_name: str = "reviewtide", extra: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Set the master, memory and partition counts through `spark-submit` or `extra`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SETTINGS | (extra or {}))
        .getOrCreate()
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config. Contexts in different threads may exit in any order."""
    with _overrides_lock:
        for key, value in values.items():
            _overrides.setdefault((spark, key), [spark.conf.get(key, None)]).append(
                value
            )
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        with _overrides_lock:
            for key, value in values.items():
                _release_conf_override(spark, key, value)


def _release_conf_override(spark: SparkSession, key: str, value: str) -> None:
    stack = _overrides[spark, key]
    del stack[-1 - stack[::-1].index(value)]
    if stack[-1] is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, stack[-1])
    if len(stack) == 1:
        del _overrides[spark, key]


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Return a size config value such as '10MB', '256m' or '-1' in bytes."""
    size_str = spark.conf.get(key).strip().lower().removesuffix("b")
    number = size_str.rstrip("kmgtp")
    return int(number) * 1024 ** " kmgtp".index(size_str[len(number) :] or " ")
