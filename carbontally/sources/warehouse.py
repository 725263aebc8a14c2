"""Crash-safe tables that any Parquet or JSON reader can open.

Spark's overwrite mode deletes a table before writing the new one, so a failure loses both. Here, a
table's directory contains only its current rows, and writes are staged and logged alongside it::

    <table>/[<partition>=<value>/]part-*.parquet
    _history/<table>/incoming-<id>/        staged files of an in-progress write
    _history/<table>/00000007.json         commit record
    _history/<table>/retired-00000007/     files superseded by that commit

Once the commit record is written, only renames remain. Interrupted renames are completed the next
time the table is opened. The record also holds the writer's commit metadata (``notes``), such as
the last load applied. Progress is thus committed atomically with the data, making restarts safe.

Only one application at a time may open a table through this module; others read its directory
directly. Stored rows are never physically deleted: see :meth:`Table.unused_folders`.
"""

import json
import threading
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from carbontally.filesystem import Location, ManagedFolder
from carbontally.functions.text import null_safe_isin
from carbontally.operators.checkpoints import checkpoint, create_scratch_folder
from carbontally.operators.joins import lookup_join

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_WHOLE_TABLE = ""
# Prevents a thread from treating another thread's in-progress renames as an interrupted commit.
_RENAME_LOCK = threading.Lock()


class MissingRelationError(LookupError):
    """Raised when a table or view is read before it has been published."""


@dataclass(frozen=True)
class _Version:
    number: int = 0
    partition_by: str | None = None
    file_format: str = "parquet"
    schema: dict = field(default_factory=dict)
    notes: dict = field(default_factory=dict)
    incoming: str = ""
    superseded: Sequence[str] = ()


@dataclass(frozen=True)
class Table:
    """A file-based table, optionally partitioned by the date or integer column ``partition_by``.

    Only writers need to specify ``partition_by`` and ``file_format``.
    """

    spark: SparkSession
    path: str
    partition_by: str | None = None
    file_format: str = "parquet"

    def exists(self) -> bool:
        return self._record(1).exists()

    def version(self) -> int:
        """Return the number of commits so far."""
        return self._current().number

    def notes(self) -> dict:
        """Return the latest commit's metadata, or an empty dict if there are no commits."""
        return self._current().notes

    def fingerprint(self) -> str:
        """Return an identifier that changes with every commit."""
        return f"{self.path}:{self._current().incoming}"

    def unused_folders(self) -> list[str]:
        """List directories of superseded or incomplete writes for a retention policy to expire."""
        self._current()
        names = self._history().children()
        return [
            self._history(n).uri
            for n in names
            if n.startswith(("incoming-", "retired-"))
        ]

    def read(self) -> DataFrame:
        """Read the current snapshot. It excludes later appends and is invalidated by overwrites."""
        version = self._current()
        if not version.number:
            raise MissingRelationError(f"No table has been published at {self.path}")
        schema = StructType.fromJson(version.schema)
        return self.spark.read.load(self.path, version.file_format, schema).select(
            *schema.names
        )

    def register(self, name: str) -> None:
        """Register this as an external table in the catalog, or refresh the entry after a write."""
        version = self._current()
        catalog = self.spark.catalog
        if not catalog.tableExists(name):
            catalog.createTable(name, self._part().absolute(), version.file_format)
        elif catalog_location(self.spark, name) != self._part().absolute():
            raise ValueError(f"{name} is already another table than {self.path}")
        if version.partition_by:
            catalog.recoverPartitions(name)
        catalog.refreshTable(name)

    def read_partitions(self, values: Collection) -> DataFrame:
        return self.read().filter(null_safe_isin(self.partition_by, values))

    def partitions_of(self, df: DataFrame) -> list:
        """Return the distinct partition values in ``df``."""
        return [row[0] for row in df.select(self.partition_by).distinct().collect()]

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read only the partitions present in ``df``, or the whole table if unpartitioned."""
        return (
            self.read_partitions(self.partitions_of(df))
            if self.partition_by
            else self.read()
        )

    def replace(self, df: DataFrame, metadata: Mapping | None = None) -> None:
        self._write(df, [_WHOLE_TABLE], metadata)

    def append(self, df: DataFrame, metadata: Mapping | None = None) -> None:
        self._write(df, [], metadata)

    def compact(self) -> None:
        """Compact the small files left by repeated appends, preserving the commit metadata."""
        version = self._current()
        target = Table(self.spark, self.path, version.partition_by, version.file_format)
        target.replace(self.read().hint("rebalance"), version.notes)

    def replace_partitions(
        self, df: DataFrame, values: Collection, metadata: Mapping | None = None
    ) -> None:
        """Overwrite the given partitions with ``df``, leaving other partitions' files untouched."""
        names = [
            f"{self.partition_by}={_NULL_PARTITION if v is None else v}" for v in values
        ]
        self._write(df, names, metadata)

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        metadata: Mapping | None = None,
        replacing: DataFrame | None = None,
    ) -> None:
        """Insert ``df``, replacing all existing rows with the same keys (compared null-safely).

        Only files containing matched rows are rewritten, so new keys are simply appended.
        ``replacing`` lists the keys to delete, if they differ from those in ``df``. ``keys`` must
        include the partition column.
        """
        if not self.exists():
            self.replace(df, metadata)
            return
        if replacing is None:
            df = replacing = checkpoint(df)
        delete_keys = checkpoint(replacing.select(*keys).distinct())
        if delete_keys.isEmpty():
            self.append(df, metadata)
            return
        existing = self.read_around(delete_keys)
        file_path = col("_metadata.file_path")
        matched = lookup_join(
            existing.select(*keys, file_path), delete_keys, keys, "semi", null_safe=True
        )
        files = [row[0] for row in matched.select("file_path").distinct().collect()]
        if files:
            file_rows = existing.filter(file_path.isin(files))
            df = df.unionByName(
                lookup_join(file_rows, delete_keys, keys, "anti", null_safe=True)
            )
        depth = 2 if self.partition_by else 1
        self._write(
            df, [unquote("/".join(uri.split("/")[-depth:])) for uri in files], metadata
        )

    def _write(
        self, df: DataFrame, superseded: list[str], metadata: Mapping | None
    ) -> None:
        current = self._current()
        layout = (self.partition_by, self.file_format)
        is_incremental = current.number and superseded != [_WHOLE_TABLE]
        if is_incremental and layout != (current.partition_by, current.file_format):
            raise ValueError(f"{self.path} is stored in another layout than {layout}")
        if not current.number and self._part().children():
            raise FileExistsError(
                f"{self.path} holds files that were not written as this table"
            )
        staging_dir = self._write_files(df)
        version = _Version(
            current.number + 1,
            *layout,
            df.schema.jsonValue(),
            dict(metadata or {}),
            staging_dir.name,
            [path for path in superseded if self._part(path).exists()],
        )
        with _RENAME_LOCK:
            self._record(version.number).create_text(json.dumps(asdict(version)))
            self._let_in(version)
            staging_dir.remove()

    def _write_files(self, df: DataFrame) -> ManagedFolder:
        staging_dir = ManagedFolder(self.spark, self._history().uri, "incoming")
        if self.partition_by:
            # Rebalancing writes a small partition as one file and splits a large one across tasks.
            df = df.hint("rebalance", self.partition_by)
        df.write.save(staging_dir.uri, self.file_format, partitionBy=self.partition_by)
        return staging_dir

    def _let_in(self, version: _Version) -> None:
        """Apply a commit's renames, resuming where any earlier attempt stopped."""
        for path in version.superseded:
            archive_path = self._history(f"retired-{version.number:08}/{path}")
            if not archive_path.exists() and self._part(path).exists():
                self._part(path).move_to(archive_path)
        self._history(version.incoming).move_to(self._part())

    def _current(self) -> _Version:
        """Return the latest version, completing its commit if it was interrupted.

        Version numbers are contiguous, so an exponential search avoids listing every commit.
        """
        number, stride = 0, 1
        while stride:
            if self._record(number + stride).exists():
                number, stride = number + stride, stride * 2
            else:
                stride //= 2
        if not number:
            return _Version()
        version = _Version(**json.loads(self._record(number).read_text()))
        with _RENAME_LOCK:
            if (staging_dir := self._history(version.incoming)).exists():
                self._let_in(version)
                if staging_dir.exists():
                    staging_dir.move_to(self._history(f"{version.incoming}-emptied"))
        return version

    def _record(self, number: int) -> Location:
        return self._history(f"{number:08}.json")

    def _history(self, name: str = "") -> Location:
        parent, _, table = self.path.rpartition("/")
        return Location(self.spark, f"{parent}/_history/{table}/{name}")

    def _part(self, name: str = _WHOLE_TABLE) -> Location:
        return Location(self.spark, f"{self.path}/{name}")


class Warehouse:
    """A directory of tables. Without a ``root``, it lasts only as long as the application."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = create_scratch_folder(spark) if root is None else root.rstrip("/")

    def table(
        self, name: str, partition_by: str | None = None, file_format: str = "parquet"
    ) -> Table:
        return Table(self.spark, f"{self.root}/{name}", partition_by, file_format)

    def publish(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Overwrite a table with ``df`` and read it back."""
        table = self.table(name, file_format=file_format)
        table.replace(df)
        return table.read()

    def view_record(self, name: str) -> Location:
        """Return the location of the empty file that marks the view as published."""
        return Location(self.spark, f"{self.root}/_views/{name}")


def publish_view(name: str, df: DataFrame) -> DataFrame:
    """Register ``df`` as a temporary view and return a DataFrame that reads from it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def catalog_location(spark: SparkSession, name: str) -> str:
    """Return a table's storage location from the catalog."""
    details = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": name}
    ).collect()
    return unquote({row.col_name: row.data_type for row in details}.get("Location", ""))
