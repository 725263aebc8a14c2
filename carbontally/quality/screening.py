"""Validation and freshness checks that run on the raw tables before any model is built."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from carbontally.operators.concurrency import run_concurrently
from carbontally.operators.joins import union_all
from carbontally.settings import PROVIDERS, SKU, USAGE_CATEGORIES
from carbontally.sources.schemas import RAW_PROJECT_USAGE, RAW_SKU_BILLS
from carbontally.sources.warehouse import Warehouse


@dataclass(frozen=True)
class ValidationRules:
    """Validation rules for one raw table, each a SQL predicate that is true for invalid rows.

    ``project`` and ``amount`` are SQL expressions that describe a row in the quarantine report.
    """

    rules: Mapping[str, str]
    project: str
    amount: str

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split into valid and invalid rows. Invalid rows list all failed rules in ``reasons``."""
        is_invalid = " OR ".join(f"({expr})" for expr in self.rules.values())
        reasons = ", ".join(
            f"IF({expr}, '{rule}', NULL)" for rule, expr in self.rules.items()
        )
        invalid_df = df.filter(is_invalid).selectExpr(
            "*", f"concat_ws(',', {reasons}) AS reasons"
        )
        return df.filter(f"NOT ({is_invalid})"), invalid_df


# These rules match rows that staging would drop or an error-level check would flag.
VALIDATION_RULES = {
    RAW_SKU_BILLS.name: ValidationRules(
        {
            "bad_provider": f"(provider IN {PROVIDERS}) IS NOT TRUE",
            "bad_usage_category": f"(usage_category IN {USAGE_CATEGORIES}) IS NOT TRUE",
            "null_emissions": "total_emissions_kgco2 IS NULL",
            "null_product_category": "product_category IS NULL",
            "null_sku": "sku_description IS NULL",
        },
        project="string(NULL)",
        amount="total_emissions_kgco2",
    ),
    RAW_PROJECT_USAGE.name: ValidationRules(
        {
            "null_project": "product IS NULL",
            "null_region": "region_host IS NULL",
            "null_share": "emissions_pct IS NULL",
            "null_sku": "sku_description IS NULL",
        },
        project="product",
        amount="emissions_pct",
    ),
}


def quarantine_sources(
    tables: Mapping[str, DataFrame], warehouse: Warehouse
) -> DataFrame:
    """Write ``clean_<name>`` and ``quarantined_<name>`` per table; return the quarantined rows."""
    splits = {}
    for name, df in tables.items():
        splits[f"clean_{name}"], splits[f"quarantined_{name}"] = VALIDATION_RULES[
            name
        ].split(df)
    writes = [partial(warehouse.table(name).replace, df) for name, df in splits.items()]
    run_concurrently(warehouse.spark, *writes)

    def read_quarantined(name: str) -> DataFrame:
        quarantined = warehouse.table(f"quarantined_{name}").read()
        return quarantined.selectExpr(
            f"'{name}' AS source_table",
            *SKU,
            f"{VALIDATION_RULES[name].project} AS project_id",
            f"{VALIDATION_RULES[name].amount} AS amount",
            "loaded_at",
            "reasons",
        )

    return union_all(map(read_quarantined, tables))


def evaluate_source_freshness(
    tables: Mapping[str, DataFrame],
    as_of: Sequence[datetime],
    warn_days: float = 30,
    error_days: float = 90,
) -> DataFrame:
    """Return each table's freshness status at each ``as_of`` time. Empty tables get ``error``."""
    if any(timestamp.tzinfo is None for timestamp in as_of):
        raise ValueError("Every as_of moment needs a time zone")
    latest = union_all(
        df.selectExpr(f"'{name}' AS source_table", "max(loaded_at) AS max_loaded_at")
        for name, df in tables.items()
    )
    status = F.expr(
        f"""CASE WHEN age_days IS NULL OR age_days > {error_days} THEN 'error'
                 WHEN age_days > {warn_days} THEN 'warn' ELSE 'pass' END"""
    )
    return (
        latest.select(
            "source_table", explode(lit(list(as_of))).alias("as_of"), "max_loaded_at"
        )
        .selectExpr(
            "*",
            "(unix_micros(as_of) - unix_micros(max_loaded_at)) / 86400e6 AS age_days",
        )
        .withColumn("status", status)
    )
