"""SparkSession helpers for the CLI and scripts."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression costs more than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "farelens", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession.

    Master, memory and shuffle configuration come from ``spark-submit`` or ``settings``. The library's results
    do not depend on session configuration, so any other session works as well.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def tuned(spark: SparkSession, settings: Mapping[str, int | str]) -> Iterator[None]:
    """Temporarily override session settings. Other threads see the overrides, so they must not affect results."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
