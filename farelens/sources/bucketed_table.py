"""A Parquet table partitioned by month and bucketed so that joins on its key don't shuffle it.

Each month is versioned as *editions*, ``year_month=<month>/edition=<name>``. Appends go to the current edition.
A rewrite creates a new edition, which becomes current once its commit marker is written. A rewrite can therefore
fail safely at any point, and in-flight reads are unaffected. This module never deletes superseded editions.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from farelens.schema import Columns, to_ddl
from farelens.sources import filesystem
from farelens.sources.tables import create_empty_table

_PARTITION_SCHEMA: Columns = {"year_month": "string", "edition": "string"}
_FIRST_EDITION = "000000"
_COMPLETE = "_COMPLETE"
_EDITION_FOLDER = re.compile(r"year_month=([^/]+)/edition=([^/]+)(/_COMPLETE)?$")
_BUCKET_ID_PATTERN = re.compile(r"_(\d+)\.c\d+[^/]*$")


class MonthFileStats(NamedTuple):
    """Data file statistics for a month: non-empty bucket count, file count and total size in bytes."""

    buckets: int
    files: int
    bytes: int


@dataclass(frozen=True)
class BucketedTable:
    """A table at ``path`` with ``columns``, partitioned by ``year_month``, in ``buckets`` buckets on ``key``."""

    spark: SparkSession
    path: str
    columns: Columns
    key: str
    buckets: int

    def editions(self) -> dict[str, str]:
        """Return the current edition of each stored month."""
        patterns = (f"edition={_FIRST_EDITION}", f"edition=*/{_COMPLETE}")
        paths = (
            path
            for pattern in patterns
            for path in filesystem.glob(self.spark, f"{self.path}/*/{pattern}")
        )
        return dict(sorted(_EDITION_FOLDER.search(path).group(1, 2) for path in paths))

    def superseded(self) -> list[str]:
        """List the folders that new readers don't use: old editions and uncommitted output of interrupted rewrites."""
        current_editions = self.editions().items()
        folders = filesystem.glob(self.spark, f"{self.path}/*/edition=*")
        return [
            folder
            for folder in folders
            if _EDITION_FOLDER.search(folder).group(1, 2) not in current_editions
        ]

    def read(self) -> DataFrame:
        """Read the current edition of every month, without bucketing metadata."""
        schema = {**self.columns, "year_month": "string"}
        folders = [self._folder(*partition) for partition in self.editions().items()]
        if not folders:
            return create_empty_table(self.spark, schema)
        reader = self.spark.read.schema(
            to_ddl({**self.columns, **_PARTITION_SCHEMA})
        ).option("basePath", self.path)
        return reader.parquet(*folders).select(*schema)

    @contextmanager
    def read_bucketed(self, months: Iterable[str]) -> Iterator[DataFrame]:
        """Read the given months as a bucketed table. The DataFrame is valid only inside the ``with`` block."""
        selected_months = set(months)
        with self._declared(
            {
                month: edition
                for month, edition in self.editions().items()
                if month in selected_months
            }
        ) as table_name:
            yield self.spark.table(table_name)

    def append(self, df: DataFrame) -> None:
        """Append rows to their months. Repartition by the key into ``buckets`` partitions first to avoid small files."""
        edition_col = lit(_FIRST_EDITION)
        for month, current_edition in self.editions().items():
            edition_col = when(col("year_month") == month, current_edition).otherwise(
                edition_col
            )
        with self._declared({}) as table_name:
            df.select(*self.columns, "year_month", edition_col).write.insertInto(
                table_name
            )

    def rewrite(self, month: str, df: DataFrame, rows_per_file: int = 0) -> None:
        """Replace a month with ``df``, writing one file per bucket unless ``rows_per_file`` sets a limit."""
        next_version = (
            int(self.editions().get(month, _FIRST_EDITION).partition("-")[0]) + 1
        )
        edition = f"{next_version:06d}-{uuid.uuid4().hex[:8]}"
        repartitioned_df = df.repartition(
            4 * self.buckets, pmod(F.hash(self.key), lit(self.buckets))
        )
        with self._declared({}, rows_per_file) as table_name:
            repartitioned_df.select(
                *self.columns, lit(month), lit(edition)
            ).write.insertInto(table_name)
        folder = self._folder(month, edition)
        filesystem.write_text(
            self.spark,
            f"{folder}/{_COMPLETE}",
            str(len(filesystem.list_data_files(self.spark, folder))),
        )

    def files(self, month: str) -> MonthFileStats:
        """Return file statistics for a month's current edition."""
        sizes = filesystem.list_data_files(
            self.spark, self._folder(month, self.editions()[month])
        )
        return MonthFileStats(
            len({_BUCKET_ID_PATTERN.search(path)[1] for path in sizes}),
            len(sizes),
            sum(sizes.values()),
        )

    def compact(self, month: str, target_bytes: int) -> None:
        """Compact a month's files toward ``target_bytes`` each, unless few exist or none were added since a rewrite."""
        stats = self.files(month)
        committed_file_count = filesystem.read_text(
            self.spark, f"{self._folder(month, self.editions()[month])}/{_COMPLETE}"
        )
        if stats.files > max(
            stats.buckets + stats.bytes // target_bytes, int(committed_file_count or 0)
        ):
            month_df = self.read().filter(col("year_month") == month)
            self.rewrite(
                month,
                month_df,
                rows_per_file=-(-month_df.count() * target_bytes // stats.bytes),
            )

    def _folder(self, month: str, edition: str) -> str:
        return f"{self.path}/year_month={month}/edition={edition}"

    @contextmanager
    def _declared(
        self, editions: dict[str, str], rows_per_file: int = 0
    ) -> Iterator[str]:
        """Temporarily register an external table and yield its name.

        Spark reads bucketing metadata only from its catalog. Dropping an external table deletes no files.
        """
        table_name = f"farelens_{uuid.uuid4().hex}"
        location = re.sub(
            r"['\\]", r"\\\g<0>", filesystem.qualify_path(self.spark, self.path)
        )
        self.spark.sql(
            f"CREATE TABLE {table_name} ({to_ddl({**self.columns, **_PARTITION_SCHEMA})}) USING parquet"
            f" OPTIONS (maxRecordsPerFile {rows_per_file:d}) PARTITIONED BY (year_month, edition)"
            f" CLUSTERED BY ({self.key}) INTO {self.buckets:d} BUCKETS LOCATION '{location}'"
        )
        try:
            if editions:
                partition_specs = (
                    f"PARTITION (year_month = '{month}', edition = '{e}')"
                    for month, e in editions.items()
                )
                self.spark.sql(
                    f"ALTER TABLE {table_name} ADD {' '.join(partition_specs)}"
                )
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")
