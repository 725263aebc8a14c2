"""Exactly-once table sinks for numbered batches, with write cost proportional to batch size.

Streaming and incremental jobs replay their last batch after a restart. A sink commits the batch ID
together with the batch's rows and skips that batch if it is replayed.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, xxhash64

from carbontally.filesystem import Location
from carbontally.operators.joins import lookup_join, null_safe_join
from carbontally.sources.warehouse import Table, Warehouse

# Compaction thresholds, in pending batches. The lower one applies once the table has doubled in
# size, which bounds write amplification. The upper one always applies, which limits the file count.
_FEW_CHANGES, _MANY_CHANGES = 8, 1000


class _BatchTable:
    def __init__(self, table: Table):
        self.table = table

    def awaits(self, batch_id: int) -> bool:
        """Return True if this batch has not been committed yet."""
        last_batch_id = self.table.notes().get("batch_id", -1)
        if last_batch_id > batch_id:
            raise RuntimeError(f"{self.table.path} is ahead of its stream's checkpoint")
        return last_batch_id < batch_id


class Sink(_BatchTable):
    """A copy-on-write sink whose data files contain exactly the current rows."""

    def __init__(
        self, warehouse: Warehouse, name: str, partition_by: str | None = None
    ):
        super().__init__(warehouse.table(name, partition_by))

    def read(self) -> DataFrame:
        return self.table.read()

    def append(self, batch_id: int, df: DataFrame) -> None:
        if self.awaits(batch_id):
            self.table.append(df, {"batch_id": batch_id})

    def replace(self, batch_id: int, df: DataFrame) -> None:
        if self.awaits(batch_id):
            self.table.replace(df, {"batch_id": batch_id})

    def upsert(self, batch_id: int, df: DataFrame, replacing: DataFrame) -> None:
        """Delete the existing rows that match a key in ``replacing`` and insert ``df``."""
        if self.awaits(batch_id):
            self.table.upsert(df, replacing.columns, {"batch_id": batch_id}, replacing)


class KeyedSink(_BatchTable):
    """A merge-on-read sink with one row per key. Changes are appended and periodically compacted.

    ``combine`` maps a column to the SQL aggregate that merges it, such as ``sum``. All other
    columns take their value from the latest batch. Each change is stored with its ``batch_id``.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        keys: Sequence[str],
        combine: Mapping[str, str] | None = None,
    ):
        super().__init__(warehouse.table(name))
        self.keys = list(keys)
        self.combine = combine or {}

    def add(self, batch_id: int, changes: DataFrame) -> None:
        """Write a batch of changes, which must contain at most one row per key."""
        if not self.awaits(batch_id):
            return
        metadata = (
            {"folded_at": 0, "folded_bytes": 0}
            | self.table.notes()
            | {"batch_id": batch_id}
        )
        changes = changes.withColumn("batch_id", lit(batch_id).cast("long"))
        pending_batches = batch_id - metadata["folded_at"]
        table_bytes = Location(self.table.spark, self.table.path).size()
        if pending_batches == 1:
            metadata["folded_bytes"] = table_bytes
        has_doubled = table_bytes >= 2 * metadata["folded_bytes"]
        if table_bytes and pending_batches >= (
            _FEW_CHANGES if has_doubled else _MANY_CHANGES
        ):
            merged = self._merged(self.table.read().unionByName(changes))
            self.table.replace(merged, metadata | {"folded_at": batch_id})
        else:
            self.table.append(changes, metadata)

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return all merged rows, or only those matching ``among`` on the key columns it has."""
        changes = self.table.read()
        if among is not None:
            changes = lookup_join(changes, among, among.columns, "semi", null_safe=True)
        return self._merged(changes).drop("batch_id")

    def _merged(self, changes: DataFrame) -> DataFrame:
        def merge_column(name: str) -> Column:
            agg_fn = self.combine.get(name)
            return expr(
                f"{agg_fn}({name})" if agg_fn else f"max_by({name}, batch_id)"
            ).alias(name)

        value_columns = [name for name in changes.columns if name not in self.keys]
        return changes.groupBy(*self.keys).agg(*map(merge_column, value_columns))


def unseen(df: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``existing``, using a null-safe anti join.

    ``df`` must have one row per key and is evaluated twice. ``existing`` is prefiltered by key
    hash to reduce the shuffle.
    """
    key_hash = xxhash64(*keys).alias("key_hash")
    hashes = df.select(key_hash)
    candidates = lookup_join(
        existing.select(*keys, key_hash), hashes, ["key_hash"], "semi"
    )
    return null_safe_join(df, candidates.drop("key_hash"), keys, "anti")
