"""Build the models into a warehouse in one run, layer by layer, or by resuming a previous run."""

from collections.abc import Collection, Iterable, Mapping
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from carbontally.models.allocation import allocate, build_compact_allocation
from carbontally.models.catalog import LAYERS, MARTS, VIEWS
from carbontally.models.ledger import SOURCES, Ledger
from carbontally.models.staging import STAGED_BILL_COLUMNS
from carbontally.operators.checkpoints import checkpoint
from carbontally.operators.concurrency import run_concurrently
from carbontally.operators.joins import union_all
from carbontally.settings import Hosts
from carbontally.sources.origins import (
    CatalogTable,
    FileSource,
    DataSource,
    namespace_warehouse,
)
from carbontally.sources.schemas import DIM_REGIONS, RAW_SKU_BILLS
from carbontally.sources.warehouse import (
    MissingRelationError,
    Table,
    Warehouse,
    publish_view,
)

MODELS = (*VIEWS, *MARTS)
MERGED_BILLS_TABLE = "merged_sku_bills"

_TABLES = (DIM_REGIONS.name, *MARTS)
_ALLOCATION_CHECKPOINT_PATH = "_restart/allocation"
_LAYER_BY_MODEL = {name: layer for layer, names in LAYERS.items() for name in names}


class _BuildLedger(Ledger):
    """A ledger that checkpoints the staged bills for reuse by the allocation view and the marts."""

    @cached_property
    def stored_bills(self) -> DataFrame:
        return checkpoint(self.staged_bills.select(*STAGED_BILL_COLUMNS))

    @cached_property
    def allocated(self) -> DataFrame:
        return allocate(self.staged_usage, self.stored_bills)

    @cached_property
    def condensed(self) -> DataFrame:
        return build_compact_allocation(
            self.clean_usage, self.stored_bills, self.regions
        )


class ModelBuild:
    """Builds a warehouse's models from ``origins``, a mapping of source name to data source.

    Spark views are session-scoped, so the warehouse only records that a view was published. Any
    session can then :meth:`read` it, and each run re-registers it for SQL queries in the current
    session. A run opens the sources once, so its views and marts reflect the same files. With
    ``parallel``, the marts are written concurrently instead of sequentially.

    Subsequent layers reuse the opened sources as long as they are unchanged.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        origins: Mapping[str, DataSource],
        parallel: bool = True,
    ):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.origins = origins
        self.parallel = parallel
        self._open_sources()

    @classmethod
    def from_folder(
        cls, warehouse: Warehouse, data_dir: str, **overrides: DataSource
    ) -> "ModelBuild":
        """Create a build from the files in ``data_dir``, preferring warehouse-maintained tables.

        These are the seeded or refreshed region dimension and the merged billing exports.
        ``overrides``, keyed by source name, take precedence over both files and warehouse tables.
        """
        spark = warehouse.spark
        origins = {
            s.name: FileSource(spark, s, s.locate(spark, data_dir)) for s in SOURCES
        }
        if _is_maintained_dimension(regions := warehouse.table(DIM_REGIONS.name)):
            origins[DIM_REGIONS.name] = regions
        if (bills := warehouse.table(MERGED_BILLS_TABLE)).exists():
            origins[RAW_SKU_BILLS.name] = bills
        return cls(warehouse, origins | overrides)

    def run(
        self,
        layers: Collection[str] = tuple(LAYERS),
        resume: bool = False,
        keep_allocation: bool = False,
    ) -> list[str]:
        """Build the given layers and return the names of the published relations.

        With ``resume``, tables already built from identical inputs are skipped. A seeded or
        refreshed region dimension is never overwritten.

        With ``keep_allocation``, the aggregated allocation shared by the marts is persisted in the
        warehouse instead of a scratch directory, so a resumed run does not have to recompute it.
        This uses extra storage because the warehouse never deletes data.
        """
        self._require_upstream(layers)
        fingerprints = self._refresh_sources()
        views = [name for name in VIEWS if _LAYER_BY_MODEL[name] in layers]
        for name, view in VIEWS.items():
            if (is_published := self.is_published(name)) or name in views:
                publish_view(name, view.define(self._ledger))
                if not is_published:
                    self.warehouse.view_record(name).create_text("")
        tables = list(_TABLES) if "marts" in layers else []
        if _is_maintained_dimension(self.warehouse.table(DIM_REGIONS.name)):
            tables = [name for name in tables if name in MARTS]
        if resume:
            tables = [
                t
                for t in tables
                if self.warehouse.table(t).notes().get("inputs") != fingerprints
            ]
        metadata = {"inputs": fingerprints}
        allocation_df = (
            self._allocation(metadata, resume, keep_allocation)
            if MARTS.keys() & tables
            else None
        )
        self._store(tables, allocation_df, metadata)
        return views + tables

    def is_published(self, name: str) -> bool:
        get_entry = (
            self.warehouse.view_record if name in VIEWS else self.warehouse.table
        )
        return get_entry(name).exists()

    def read(self, names: Iterable[str] = MODELS) -> dict[str, DataFrame]:
        """Return published relations keyed by name, without building or modifying anything."""

        def read_relation(name: str) -> DataFrame:
            if name not in VIEWS:
                return self.warehouse.table(name).read()
            self._require_view(name)
            return VIEWS[name].define(self._ledger)

        return {name: read_relation(name) for name in names}

    def describe(self, names: Iterable[str] = (*VIEWS, *_TABLES)) -> DataFrame:
        """Return one row per published relation with its row count and the sum of its main measure.

        Aggregating a view scans the raw tables, so view stats are cached until sources are reopened.
        """
        stats = {
            name: _compute_model_stats(name, relation)
            for name, relation in self.read(names).items()
        }
        uncached_views = [
            name for name in stats if name in VIEWS and name not in self._view_sizes
        ]
        view_stats = run_concurrently(
            self.spark,
            *[partial(_materialize_stats, stats[name]) for name in uncached_views],
        )
        self._view_sizes.update(zip(uncached_views, view_stats))
        return union_all(
            self._view_sizes.get(name, stats_df).selectExpr(
                f"'{name}' AS model",
                f"'{_LAYER_BY_MODEL.get(name, 'marts')}' AS layer",
                f"'{'view' if name in VIEWS else 'table'}' AS materialization",
                "row_count",
                "measure_sum",
            )
            for name, stats_df in stats.items()
        )

    def register_marts(self, namespace: str) -> None:
        """Register the stored marts in a catalog namespace so they can be queried with SQL."""
        for mart in MARTS:
            self.warehouse.table(mart).register(f"{namespace}.{mart}")

    def _allocation(
        self, metadata: Mapping, resume: bool, keep_allocation: bool
    ) -> DataFrame:
        """Materialize or reuse the allocation, so the raw data is scanned once for all marts."""
        checkpoint_table = self.warehouse.table(_ALLOCATION_CHECKPOINT_PATH)
        if (
            resume
            and checkpoint_table.notes() == metadata
            and self._sees_every_change()
        ):
            return checkpoint_table.read()
        if not keep_allocation:
            return checkpoint(self._ledger.condensed)
        checkpoint_table.replace(self._ledger.condensed, metadata)
        return checkpoint_table.read()

    def _store(
        self, names: list[str], allocation_df: DataFrame | None, metadata: Mapping
    ) -> None:
        """Write the named tables, deriving any marts from ``allocation_df``."""
        ledger = self._ledger

        def write_table(name: str) -> None:
            df = (
                MARTS[name].define(allocation_df, ledger.hosts)
                if name in MARTS
                else ledger.regions
            )
            self.warehouse.table(name).replace(df, metadata)

        if self.parallel:
            run_concurrently(
                self.spark, *[partial(write_table, name) for name in names]
            )
        else:
            for name in names:
                write_table(name)

    def _refresh_sources(self) -> list[str]:
        """Reopen the sources unless known to be unchanged, and return the input fingerprints."""
        hosts = Hosts.from_session(self.spark)
        fingerprints = [
            *(self.origins[s.name].fingerprint() for s in SOURCES),
            repr(hosts),
        ]
        if fingerprints != self._inputs or not self._sees_every_change():
            self._open_sources(fingerprints)
        return fingerprints

    def _sees_every_change(self) -> bool:
        """Return whether fingerprints can detect every source change.

        They cannot for catalog sources, where a view can return different rows from the same files.
        """
        return not any(
            isinstance(origin, CatalogTable) for origin in self.origins.values()
        )

    def _open_sources(self, fingerprints: list[str] | None = None) -> None:
        hosts = Hosts.from_session(self.spark)
        self._ledger = _BuildLedger(
            lambda s: s.conform(self.origins[s.name].read()), hosts
        )
        self._inputs = fingerprints
        self._view_sizes: dict[str, DataFrame] = {}

    def _require_upstream(self, layers: Collection[str]) -> None:
        order = list(LAYERS)
        if not layers or not set(layers) <= set(order):
            raise ValueError(f"Choose layers among {', '.join(order)}; got {layers!r}")
        upstream = set(order[: max(map(order.index, layers))]) - set(layers)
        for name in VIEWS:
            if _LAYER_BY_MODEL[name] in upstream:
                self._require_view(name)

    def _require_view(self, name: str) -> None:
        if not self.is_published(name):
            layer = _LAYER_BY_MODEL[name]
            raise MissingRelationError(
                f"{name} is missing: build the {layer} layer first"
            )


def build_in_catalog(
    spark: SparkSession, bills: str, usage: str, regions: str, namespace: str
) -> None:
    """Build the models from three catalog tables and register the marts in ``namespace``.

    The marts are stored in the namespace's directory, with stable names and paths across builds.
    """
    origins = {
        s.name: CatalogTable(spark, n) for s, n in zip(SOURCES, (bills, usage, regions))
    }
    build = ModelBuild(namespace_warehouse(spark, namespace), origins)
    build.run()
    build.register_marts(namespace)


def _compute_model_stats(name: str, relation: DataFrame) -> DataFrame:
    measure = (VIEWS | MARTS)[name].measure if name in MODELS else "double(NULL)"
    return relation.selectExpr(
        "count(*) AS row_count", f"sum({measure}) AS measure_sum"
    )


def _materialize_stats(size: DataFrame) -> DataFrame:
    """Return the single :func:`_compute_model_stats` row as literals to avoid recomputing it."""
    (row,) = size.collect()
    query = "VALUES (bigint(:row_count), double(:measure_sum)) AS size(row_count, measure_sum)"
    return size.sparkSession.sql(query, row.asDict())


def _is_maintained_dimension(regions: Table) -> bool:
    """Return whether the region table was seeded or refreshed, not copied from a build's input."""
    return regions.exists() and "inputs" not in regions.notes()
