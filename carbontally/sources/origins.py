"""Data sources for a build: files, catalog tables or warehouse tables."""

import hashlib
import uuid
from dataclasses import dataclass
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from carbontally.filesystem import Location
from carbontally.sources.schemas import SourceTable
from carbontally.sources.warehouse import MissingRelationError, Warehouse


class DataSource(Protocol):
    def read(self) -> DataFrame:
        """Read the source's current data."""

    def fingerprint(self) -> str:
        """Return a string that changes whenever the data changes."""


@dataclass(frozen=True)
class FileSource:
    """A Parquet or CSV file or directory."""

    spark: SparkSession
    source: SourceTable
    path: str

    def read(self) -> DataFrame:
        return self.source.read_location(self.spark, self.path)

    def fingerprint(self) -> str:
        """Hash each file's metadata, since a rewrite may leave its directory and size unchanged."""
        location = Location(self.spark, self.path)
        file_metadata = repr(sorted(location.data_files().items()))
        return f"{location.fingerprint()}:{hashlib.sha256(file_metadata.encode()).hexdigest()}"


@dataclass(frozen=True)
class CatalogTable:
    """A table or view registered in the session catalog."""

    spark: SparkSession
    name: str

    def read(self) -> DataFrame:
        if not self.spark.catalog.tableExists(self.name):
            raise MissingRelationError(f"The catalog has no source called {self.name}")
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def fingerprint(self) -> str:
        """Hash the input file paths. A table with no input files is always treated as changed."""
        files = "\n".join(sorted(self.read().inputFiles())) or uuid.uuid4().hex
        return f"{self.name}:{hashlib.sha256(files.encode()).hexdigest()}"


def namespace_warehouse(spark: SparkSession, namespace: str) -> Warehouse:
    """Return a warehouse at the catalog namespace's location, creating the namespace if needed."""
    spark.sql("CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name)", {"name": namespace})
    return Warehouse(spark, unquote(spark.catalog.getDatabase(namespace).locationUri))
