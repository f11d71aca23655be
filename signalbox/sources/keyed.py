"""Tables that hold one row per key and support upserts."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.operators.sequences import get_latest_per_key
from signalbox.sources.versioned import VersionedTable, get_partition_values
from signalbox.workspace import cached


class KeyedTable(Protocol):
    """Interface for a job's keyed sink. The table is created on first use."""

    columns: list[str]

    def read(self) -> DataFrame:
        """Return the current contents of the table."""

    def upsert(self, df: DataFrame, guard: Sequence[str] = ()) -> None:
        """Insert new rows and fully replace matching ones. ``df`` must have one row per key.

        A row is skipped if its ``guard`` columns sort before those of the existing row, with nulls first.
        """

    def delete(self, keys_df: DataFrame) -> None:
        """Delete the rows whose keys appear in ``keys_df``."""


def _merge_latest(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    key_cols: Sequence[str],
    guard: Sequence[str],
) -> DataFrame:
    combined_df = existing_df.withColumn("incoming", F.lit(False)).union(
        incoming_df.select(*existing_df.columns, F.lit(True))
    )
    return get_latest_per_key(combined_df, key_cols, [*guard, "incoming"]).drop(
        "incoming"
    )


class ParquetKeyedTable(VersionedTable):
    """A keyed table stored as Parquet. If it is partitioned, the key must determine the partition.

    An upsert then reads and rewrites only the affected partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key_cols: Sequence[str],
        partition_by: str | Sequence[str] = (),
    ):
        super().__init__(spark, path, schema, partition_by)
        self.keys = list(key_cols)

    def upsert(self, df: DataFrame, guard: Sequence[str] = (), **properties) -> None:
        if self.exists():
            affected_partitions = (
                get_partition_values(df, *self.partition_by)
                if self.partition_by
                else None
            )
            df = _merge_latest(self.read(affected_partitions), df, self.keys, guard)
        self.replace(df, **properties)

    def delete(self, keys_df: DataFrame) -> None:
        self.replace(
            self.read().join(keys_df, self.keys, "left_anti"), clear=self.partitions()
        )


class ConditionalUpsertTable:
    """Conditional upserts for a table without the ``guard`` columns, which are tracked in a separate ledger table.

    The target is updated from the merged ledger rows, so an upsert that fails between the two writes is safe to retry.
    """

    def __init__(self, table: KeyedTable, ledger: ParquetKeyedTable):
        self._table, self._ledger = table, ledger

    def upsert(self, df: DataFrame, guard: Sequence[str] = ()) -> None:
        with cached(df):
            self._ledger.upsert(df, guard)
            self._table.upsert(
                self._ledger.read().join(df, self._ledger.keys, "left_semi")
            )
