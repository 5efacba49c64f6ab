"""Load monthly files incrementally, tracking progress in a ledger so an interrupted load can resume."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, lit, zeroifnull

from farelens.operators.cleaning import fails, passes_rules
from farelens.plans.deliveries import ARCHIVE_BATCH
from farelens.plans.trip_store import TripStore
from farelens.sources.tables import read_table_or_empty

LEDGER_SCHEMA = {
    "source_month": "string",
    "rows_read": "bigint",
    "rejected": "bigint",
    "inserted": "bigint",
    "duplicates": "bigint",
    "table_rows": "bigint",
}


def read_ledger(store: TripStore) -> DataFrame:
    """Return one row per completed file, with its load metrics and the table's row count after the load."""
    return read_table_or_empty(store.spark, f"{store.folder}/ledger", LEDGER_SCHEMA)


def load_months(
    store: TripStore, months: Iterable[str], read_month: Callable[[str], DataFrame]
) -> list[str]:
    """Load the given months that are not yet in the ledger, oldest first, and return the months loaded.

    Each file's ledger entry is written last and counts that file's rows in the table. An interrupted load is
    therefore safe to rerun: it inserts the missing trips and records complete counts.
    """
    completed_months = {entry.source_month for entry in read_ledger(store).collect()}
    pending_months = sorted(set(months) - completed_months)
    for month in pending_months:
        raw_df = read_month(month)
        batch_name = f"{ARCHIVE_BATCH}-{month}"
        store.merge(raw_df, batch_name)
        store.summarise()
        _build_ledger_entry(store, raw_df, month, batch_name).write.parquet(
            f"{store.folder}/ledger", mode="append"
        )
    return pending_months


def _build_ledger_entry(
    store: TripStore, raw_df: DataFrame, month: str, batch_name: str
) -> DataFrame:
    source_df = raw_df.agg(
        expr("count(*) AS rows_read"),
        count_if(fails(passes_rules(store.rules))).alias("rejected"),
    )
    target_df = store.summaries().selectExpr(
        f"if(batch = '{batch_name}', services, 0) AS inserted", "services AS table_rows"
    )
    counts_df = source_df.unionByName(target_df, allowMissingColumns=True)
    return (
        counts_df.agg(
            *(zeroifnull(F.sum(name)).alias(name) for name in counts_df.columns)
        )
        .withColumns(
            {
                "source_month": lit(month),
                "duplicates": expr("rows_read - rejected - inserted"),
            }
        )
        .select(*LEDGER_SCHEMA)
    )
