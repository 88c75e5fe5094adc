"""Incremental loading of nightly batches, which may arrive late or be redelivered."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, xxhash64

from retailrec.errors import MissingTableError, RunError
from retailrec.functions.dates import year_month
from retailrec.operators.features import filter_active_customers, count_purchases
from retailrec.plans.tables import MONTH_PARTITION_COLUMNS, MONTH_SCHEMA
from retailrec.runtime import stage
from retailrec.settings import MIN_PURCHASES
from retailrec.sources import filesystem, schemas
from retailrec.sources.versioned import VersionedTable
from retailrec.sources.warehouse import Table

DELIVERY_KEY = tuple(schemas.DELIVERY_KEY.names)
INTERACTION_KEY = ("customer_id", "article_id")

HISTORY = Table(
    "purchase_history",
    schemas.schema(schemas.DELIVERED_PURCHASES, MONTH_SCHEMA),
    MONTH_PARTITION_COLUMNS,
)
DELIVERIES = Table("deliveries", schemas.DELIVERED_PURCHASES)
COUNTS = Table(
    "interaction_counts", schemas.schema(schemas.INTERACTIONS, added_count=schemas.LONG)
)


def deduplicate_against_ledger(
    df: DataFrame, ledger: VersionedTable, key_columns: Sequence[str], version: int
) -> DataFrame:
    """Return the distinct rows whose key was not in the ledger before ``version``.

    The ledger is persisted, so duplicates are detected however late they arrive, without
    in-memory state. Keys increase over time, so a range filter on the first key column lets
    Parquet skip all but the ledger's recent row groups.
    """
    distinct_rows = df.distinct()
    if version == 0:
        return distinct_rows
    min_key, max_key = df.agg(F.min(key_columns[0]), F.max(key_columns[0])).first()
    existing_rows = ledger.read(before=version).filter(
        col(key_columns[0]).between(min_key, max_key)
    )
    return distinct_rows.join(
        existing_rows.select(*key_columns), list(key_columns), "left_anti"
    )


class PurchaseHistory:
    """Cleaned purchases partitioned by month: an initial load plus incremental batches."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = VersionedTable(spark, folder, HISTORY)

    def load(self, purchases: DataFrame) -> None:
        """Load the cleaned history. Idempotent; raises if a different history is already loaded."""
        _record_or_verify_initial_load(self.table, purchases)
        null_key_columns = {
            field.name: lit(None).cast(field.dataType) for field in schemas.DELIVERY_KEY
        }
        self.table.replace(
            _with_year_month(purchases.withColumns(null_key_columns)), version=0
        )

    def append(self, batch: DataFrame) -> None:
        """Atomically append the cleaned batch rows that are not already stored."""
        version = _version_after_load(self.table)
        batch = batch.select(DELIVERIES.schema.names)
        new_rows = deduplicate_against_ledger(batch, self.table, DELIVERY_KEY, version)
        self.table.merge(_with_year_month(new_rows), version)

    def daily_rows(self) -> DataFrame:
        """Return daily row counts for the initial load, incremental batches and their total."""
        return (
            self.table.read()
            .groupBy("t_dat")
            .agg(
                count_if(isnull("batch_id")).alias("history_rows"),
                count("batch_id").alias("added_rows"),
                count("*").alias("total_rows"),
            )
        )


class InteractionStore:
    """Purchase counts per customer and article, maintained incrementally.

    New rows are written to a ledger first, and the counts for that version are derived from it.
    A merge interrupted between the two writes is recovered by the next merge.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.counts = VersionedTable(
            spark, folder, COUNTS, key=INTERACTION_KEY, counters=True
        )
        self.ledger = VersionedTable(spark, folder, DELIVERIES, order_by=DELIVERY_KEY)

    def load(self, purchases: DataFrame) -> None:
        """Load the initial counts. Idempotent; raises if a different history is already loaded."""
        _record_or_verify_initial_load(self.counts, purchases)
        counts = count_purchases(purchases).withColumn(
            "added_count", lit(0).cast("long")
        )
        self.counts.replace(counts, version=0)

    def merge(self, batch: DataFrame) -> None:
        """Add a cleaned batch's new rows to the counts, writing only the affected keys."""
        version = _version_after_load(self.counts)
        if self.ledger.latest_version() == version:
            self._count_ledger(version)
            version += 1
        batch = batch.select(DELIVERIES.schema.names)
        self.ledger.merge(
            deduplicate_against_ledger(batch, self.ledger, DELIVERY_KEY, version),
            version,
        )
        self._count_ledger(version)

    def interactions(self, min_purchases: int = MIN_PURCHASES) -> DataFrame:
        """Return active customers' interactions, including those from before they became active."""
        counts = stage(
            self.counts.read().sortWithinPartitions("customer_id"), compression="zstd"
        )
        return filter_active_customers(counts, min_purchases)

    def _count_ledger(self, version: int) -> None:
        count_deltas = count_purchases(self.ledger.changes_since(version))
        self.counts.merge(
            count_deltas.withColumn("added_count", col("interaction_count")), version
        )


def _record_or_verify_initial_load(table: VersionedTable, purchases: DataFrame) -> None:
    """Record the input's row count and checksum on the first load; verify them on later loads."""
    checksum_expr = F.sum(xxhash64(*schemas.PURCHASES.names).cast("decimal(38, 0)"))
    row_count, checksum = purchases.agg(count("*"), checksum_expr).first()
    path = f"{table.folder}/{table.table.name}/_history"
    fingerprint = f"{row_count} rows, checksum {checksum}"
    if table.latest_version() is None:
        filesystem.write_text(table.spark, path, fingerprint)
    elif (stored_fingerprint := filesystem.read_text(table.spark, path)) != fingerprint:
        raise RunError(
            f"The store in {table.folder} was loaded from another history ({stored_fingerprint or 'unknown'}) "
            f"than this one ({fingerprint}); load it into a new folder"
        )


def _with_year_month(purchases: DataFrame) -> DataFrame:
    return purchases.withColumn("year_month", year_month("t_dat"))


def _version_after_load(table: VersionedTable) -> int:
    version = table.next_version()
    if version == 0:
        raise MissingTableError(
            f"Load the history into {table.folder} before adding deliveries"
        )
    return version
