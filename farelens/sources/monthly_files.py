"""Read and write trip records in their published layout: one Parquet file, or folder of files, per month."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from farelens.config import InputError, Period
from farelens.schema import ARCHIVE_SCHEMA, TRIP_SCHEMA, Columns
from farelens.sources import filesystem, mixed_files
from farelens.sources.tables import conform_to_schema, overwrite_partitions

MONTH_FIELD = "{month}"


def resolve_month_paths(
    spark: SparkSession, template: str, months: Sequence[str]
) -> list[str]:
    """Substitute each ``YYYY-MM`` for the template's ``{month}``. Raises ``InputError`` listing all missing months."""
    if MONTH_FIELD not in template:
        raise InputError(f"the path template {template!r} has no {MONTH_FIELD}")
    paths = {month: template.replace(MONTH_FIELD, month) for month in months}
    missing = [
        month for month, path in paths.items() if not filesystem.glob(spark, path)
    ]
    if missing:
        raise InputError(
            f"missing monthly files for {', '.join(missing)} at {template}"
        )
    return list(paths.values())


def read_months(
    spark: SparkSession,
    template: str,
    months: Sequence[str],
    schema: Columns = TRIP_SCHEMA,
) -> DataFrame:
    """Read the files for the given months, selecting and casting the columns in ``schema``.

    Column types may differ between files, even within a month. Raises ``InputError`` if any file is invalid,
    since skipping it would produce an incorrect report.
    """
    return mixed_files.read_all(
        spark, resolve_month_paths(spark, template, months), schema
    )


def load_period(spark: SparkSession, template: str, period: Period) -> DataFrame:
    """Read the six report columns from the monthly files that overlap ``period``, without filtering rows by date."""
    return read_months(spark, template, period.months)


def filter_to_period_files(archive: DataFrame, period: Period) -> DataFrame:
    """Filter on ``source_month`` to keep the rows from the files that :func:`load_period` would read."""
    return archive.filter(col("source_month").isin(period.months))


def store_months(df: DataFrame, folder: str) -> str:
    """Write records as Parquet with the archive schema, partitioned by ``source_month``.

    Only the partitions present in ``df`` are overwritten. There is no shuffle, so a large month is
    written with the same parallelism it was read with. Returns the path template of the stored
    months.
    """
    overwrite_partitions(
        conform_to_schema(df, ARCHIVE_SCHEMA, required=(*TRIP_SCHEMA, "source_month")),
        folder,
        "source_month",
    )
    return f"{folder}/source_month={MONTH_FIELD}"
