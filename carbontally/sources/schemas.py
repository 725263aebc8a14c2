"""Schemas and readers for the input tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from carbontally.filesystem import Location


class MissingColumnsError(ValueError):
    """Raised when a source is missing required columns."""


@dataclass(frozen=True)
class SourceTable:
    """An input table and its schema.

    ``columns`` maps column names to SQL types, and ``headers`` maps them to CSV export headers.
    The ``optional`` columns are added at load time, so a manually loaded table may lack them.
    """

    name: str
    columns: Mapping[str, str]
    headers: Mapping[str, str] = field(default_factory=dict)
    optional: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )

    def locate(self, spark: SparkSession, data_dir: str) -> str:
        """Return the path to ``<name>.parquet``, or to ``<name>.csv`` if only the CSV exists."""
        parquet, csv = (
            f"{data_dir.rstrip('/')}/{self.name}.{ext}" for ext in ("parquet", "csv")
        )
        only_csv = (
            not Location(spark, parquet).exists() and Location(spark, csv).exists()
        )
        return csv if only_csv else parquet

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return self.read_location(spark, self.locate(spark, data_dir))

    def read_if_present(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read a table that not every platform has, returning an empty DataFrame if missing."""
        path = self.locate(spark, data_dir)
        exists = Location(spark, path).exists()
        return self.read_location(spark, path) if exists else self.no_rows(spark)

    def no_rows(self, spark: SparkSession) -> DataFrame:
        return self.conform(
            spark.range(0).selectExpr(*[f"NULL AS {n}" for n in self.columns])
        )

    def read_location(
        self, spark: SparkSession, path: str, files: Sequence[str] = ()
    ) -> DataFrame:
        """Read a file or directory, optionally restricted to ``files``."""
        if path.endswith(".csv"):
            return self.read_csv(spark, list(files) or path)
        needs_base_path = files and list(files) != [Location(spark, path).absolute()]
        reader = spark.read.option("basePath", path) if needs_base_path else spark.read
        return self.conform(reader.parquet(*files or [path]))

    def read_csv(self, spark: SparkSession, path: str | list[str]) -> DataFrame:
        """Read manually maintained CSV by header. Empty fields are null; malformed lines raise."""
        # An explicit schema would match columns by position and could silently swap them.
        reader = spark.read.options(header=True, enforceSchema=False, mode="FAILFAST")
        return self.conform(reader.csv(path, multiLine=True, escape='"'))

    def read_stream(
        self, spark: SparkSession, data_dir: str, batch_bytes: int = 256 * 1024**3
    ) -> DataFrame:
        """Stream the table's files as they arrive, about ``batch_bytes`` per micro-batch.

        Each file may use the declared column names or the export headers. Existing files are
        validated as in a batch read, and are used to infer the stored column types.
        """
        base_dir = data_dir.rstrip("/")
        path, stored_types = f"{base_dir}/{self.name}.parquet", {}
        if any(
            not name.startswith(("_", ".")) for name in Location(spark, path).children()
        ):
            existing_df = spark.read.parquet(path)
            self.conform(existing_df)
            stored_types = {
                name.lower(): sql_type for name, sql_type in existing_df.dtypes
            }
        fields, select_exprs = [], []
        for name, sql_type in self.columns.items():
            aliases = dict.fromkeys([name, self.headers.get(name, name).lower()])
            fields += [f"`{n}` {stored_types.get(n, sql_type)}" for n in aliases]
            casts = ", ".join(f"CAST(`{n}` AS {sql_type})" for n in aliases)
            select_exprs.append(f"coalesce({casts}) AS {name}")
        reader = spark.readStream.schema(",".join(fields)).option(
            "maxBytesPerTrigger", batch_bytes
        )
        # Use a glob pattern so the path can be either a directory or a single file.
        return reader.parquet(f"{base_dir}/{{{self.name}.parquet}}").selectExpr(
            *select_exprs
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the declared columns, matching each by name or export header."""
        input_cols = set(df.columns)
        resolved = {
            name: next(
                (f"`{n}`" for n in (name, self.headers.get(name)) if n in input_cols),
                None,
            )
            for name in self.columns
        }
        missing = [
            col
            for col in resolved
            if resolved[col] is None and col not in self.optional
        ]
        if missing:
            raise MissingColumnsError(
                f"{self.name} lacks required columns: {', '.join(missing)}"
            )
        return df.selectExpr(
            *[
                f"CAST({resolved[name] or 'NULL'} AS {sql_type}) AS {name}"
                for name, sql_type in self.columns.items()
            ]
        )


_LOAD_METADATA_COLUMNS = {"billing_month": "date", "loaded_at": "timestamp"}

RAW_SKU_BILLS = SourceTable(
    "raw_sku_bills",
    columns={
        "provider": "string",
        "sku_description": "string",
        "usage_category": "string",
        "product_category": "string",
        "total_emissions_kgco2": "double",
        **_LOAD_METADATA_COLUMNS,
    },
    # CSV headers in the billing export.
    headers={
        "provider": "provider",
        "sku_description": "SKU Description",
        "usage_category": "Usage category",
        "product_category": "Product category",
        "total_emissions_kgco2": "Total emissions kgCO2",
    },
    optional=tuple(_LOAD_METADATA_COLUMNS),
)

RAW_PROJECT_USAGE = SourceTable(
    "raw_project_usage",
    columns={
        "provider": "string",
        "sku_description": "string",
        "product": "string",
        "region_host": "string",
        "emissions_pct": "double",
        **_LOAD_METADATA_COLUMNS,
    },
    # CSV headers in the usage export. Despite its name, Product holds the project id.
    headers={
        "provider": "provider",
        "sku_description": "SKU Description",
        "product": "Product",
        "region_host": "Region",
        "emissions_pct": "Emissions kgCO2 % of total emissions",
    },
    optional=tuple(_LOAD_METADATA_COLUMNS),
)

# Usage rows that match on these columns are duplicates, regardless of load time.
USAGE_DEDUP_KEY = (*RAW_PROJECT_USAGE.headers, "billing_month")

DIM_REGIONS = SourceTable(
    "dim_regions",
    columns=dict.fromkeys(
        ("region_id", "provider", "geographic_zone", "timezone"), "string"
    ),
)

EXPORT_FILES = SourceTable(
    "export_files",
    columns={
        "file_id": "bigint",
        "file_name": "string",
        "export_kind": "string",
        "billing_month": "date",
        "delivered_at": "timestamp",
        "csv_text": "string",
    },
)

REGION_UPDATES = SourceTable(
    "region_updates",
    columns={"update_id": "bigint", "fetched_at": "timestamp", "payload": "string"},
)

USAGE_QUANTITIES = SourceTable(
    "usage_quantities",
    columns={
        **dict.fromkeys(
            ("provider", "sku_description", "product", "region_host"), "string"
        ),
        "billing_month": "date",
        "quantity": "double",
        "unit": "string",
        "peak_load_pct": "double",
    },
)

SKU_PAIR_REVIEWS = SourceTable(
    "sku_pair_reviews",
    columns={
        "review_id": "bigint",
        **dict.fromkeys(("provider", "sku_description", "other_description"), "string"),
        "interchangeable": "boolean",
    },
)
