"""Ingest trip files from different producers into one table and record the rejected files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from farelens.plans.trip_store import validate_batch_name
from farelens.schema import TRIP_SCHEMA, Columns
from farelens.sources import filesystem, mixed_files
from farelens.sources.tables import read_table_or_empty, overwrite_table

INGESTED_COLUMNS: Columns = {mixed_files.SOURCE_FILE: "string", **TRIP_SCHEMA}

# Parquet min/max statistics cost two full-length comparisons of the long source path per row.
# Readers can still skip row groups using dictionary filtering on the path column.
_NO_PATH_STATISTICS = {
    f"parquet.column.statistics.enabled#{mixed_files.SOURCE_FILE}": "false"
}


def ingest_folder(spark: SparkSession, source_dir: str, folder: str) -> None:
    """Ingest every file under ``source_dir``, overwriting the output of any previous folder ingest."""
    ingest_files(
        spark, list(filesystem.list_data_files(spark, source_dir)), folder, "folder"
    )


def ingest_files(
    spark: SparkSession, paths: Sequence[str], folder: str, batch_name: str
) -> None:
    """Write the files' six raw report columns to ``loaded`` and record rejected files in ``quarantine``."""
    validate_batch_name(batch_name)
    raw_df, rejected_files = mixed_files.read_files(
        spark, paths, INGESTED_COLUMNS, required=TRIP_SCHEMA
    )
    mixed_files.write_rejected_files(spark, rejected_files, folder, batch_name)
    overwrite_table(
        raw_df, f"{folder}/loaded", f"batch={batch_name}", options=_NO_PATH_STATISTICS
    )


def read_ingest_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return all loaded rows plus one row per quarantined file, distinguished by ``status``."""
    loaded_df = read_table_or_empty(
        spark, f"{folder}/loaded", INGESTED_COLUMNS
    ).withColumn("status", lit("loaded"))
    rejected_df = mixed_files.read_rejected_files(spark, folder).withColumn(
        "status", lit("quarantined")
    )
    results_df = loaded_df.unionByName(rejected_df, allowMissingColumns=True)
    return results_df.select(
        mixed_files.SOURCE_FILE, "status", "missing_column", *TRIP_SCHEMA
    )
