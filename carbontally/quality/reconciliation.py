"""Reconcile row counts and emissions between the raw tables and the reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from carbontally.functions.amounts import pct, round_mg, to_kg
from carbontally.functions.periods import is_late_arriving
from carbontally.functions.text import (
    normalize_spelling,
    is_admin_host,
    null_safe_isin,
    normalize_region,
)
from carbontally.models.allocation import PLACEMENT_COLUMNS, allocate, sum_emissions
from carbontally.models.ledger import Ledger
from carbontally.models.reports import PROJECT_GRAIN, REGION_GRAIN
from carbontally.models.staging import (
    BILL_GRAIN,
    aggregate_billed_totals,
    filter_complete_usage,
    drop_incomplete_rows,
    stage_usage,
    filter_valid_bills,
)
from carbontally.operators.checkpoints import checkpoint
from carbontally.operators.joins import lookup_join, null_safe_join, union_all
from carbontally.settings import SKU, Hosts
from carbontally.sources.schemas import USAGE_DEDUP_KEY

# Labels each allocation row as 'reported' or with its reason for exclusion from the region report.
_COVERAGE = """CASE WHEN is_admin_project THEN 'admin'
                    WHEN region IS NULL THEN 'no_region'
                    WHEN is_internal THEN 'internal_region'
                    ELSE 'reported' END"""


def reconcile_billed_and_allocated(ledger: Ledger) -> DataFrame:
    """Compare billed and allocated emissions for each staged bill. Unused SKUs show zeros."""
    allocated = ledger.allocated.groupBy(*BILL_GRAIN).agg(
        F.expr("count(*) AS allocated_rows"),
        F.expr("count(DISTINCT project_id) AS project_count"),
        to_kg("sum(co2_mg)").alias("allocated_kg"),
    )
    billed = ledger.staged_bills.selectExpr(
        *BILL_GRAIN, "total_emissions_kgco2 AS billed_kg"
    )
    joined = null_safe_join(billed, allocated, BILL_GRAIN, "left").fillna(0)
    return joined.withColumns(
        {
            "unallocated_kg": F.expr("billed_kg - allocated_kg"),
            "allocated_pct": pct("allocated_kg", "billed_kg"),
        }
    )


def find_unmatched_usage(raw_usage: DataFrame, raw_bills: DataFrame) -> DataFrame:
    """Return SKUs with usage but no matching bill, with the likely cause and unallocated share."""
    has_emissions = F.expr("bool_or(total_emissions_kgco2 IS NOT NULL) AS has_figure")
    billed_skus = checkpoint(raw_bills.groupBy(*SKU).agg(has_emissions))
    valid_skus = billed_skus.filter("has_figure")
    unmatched = (
        lookup_join(
            filter_complete_usage(raw_usage), valid_skus.select(*SKU), SKU, "anti"
        )
        .groupBy(*SKU)
        .agg(
            F.expr("count(*) AS usage_rows"),
            F.expr("count(DISTINCT product) AS project_count"),
            F.expr("sum(emissions_pct) AS lost_pct"),
        )
        .withColumn("folded", normalize_spelling())
    )
    keys_by_cause = {
        "null_emissions": billed_skus.filter("NOT has_figure").select(*SKU),
        "other_provider": valid_skus.select("sku_description"),
        "spelling": valid_skus.select("provider", normalize_spelling().alias("folded")),
    }
    for cause, keys_df in keys_by_cause.items():
        cause_lookup = keys_df.distinct().withColumn(cause, lit(cause))
        unmatched = lookup_join(unmatched, cause_lookup, keys_df.columns, "left")
    return unmatched.selectExpr(
        *SKU,
        f"""IF(provider IS NULL OR sku_description IS NULL, 'null_key',
               coalesce({", ".join(keys_by_cause)}, 'no_bill')) AS cause""",
        "usage_rows",
        "project_count",
        "lost_pct",
    )


def build_usage_funnel(
    raw_usage: DataFrame, raw_bills: DataFrame, hosts: Hosts
) -> DataFrame:
    """Count raw usage rows by the step, if any, that excludes them from the region report."""
    outcome = F.expr(f"""CASE WHEN product IS NULL THEN 'no_project'
                 WHEN emissions_pct IS NULL THEN 'no_share'
                 WHEN billed_kg IS NULL THEN 'no_bill'
                 ELSE {_COVERAGE} END AS fate""")
    return (
        lookup_join(raw_usage, aggregate_billed_totals(raw_bills), SKU, "left")
        .withColumns(
            {
                "region": normalize_region(hosts),
                "is_admin_project": is_admin_host(hosts),
            }
        )
        .withColumn("is_internal", null_safe_isin("region", hosts.internal_regions))
        .groupBy("provider", outcome)
        .agg(
            F.expr("count(*) AS usage_rows"),
            F.expr("coalesce(sum(emissions_pct), 0) AS share_pct"),
            F.expr("count(DISTINCT product) AS project_count"),
        )
    )


def measure_duplicate_impact(ledger: Ledger) -> DataFrame:
    """Measure how much duplicate usage rows overstate each affected project's emissions."""
    key_counts = (
        filter_complete_usage(ledger.raw_usage).groupBy(*USAGE_DEDUP_KEY).count()
    )
    duplicates = checkpoint(key_counts.filter("count > 1"))
    surplus = duplicates.groupBy(F.expr("product AS project_id")).agg(
        F.expr("sum(count - 1) AS surplus_rows")
    )
    overstated = (
        allocate(
            stage_usage(duplicates, ledger.regions, ledger.hosts), ledger.staged_bills
        )
        .groupBy("project_id")
        .agg(F.expr("sum(co2_mg * (count - 1)) AS overstated_mg"))
    )
    return (
        surplus.join(
            sum_emissions(ledger.allocated, ["project_id"]), "project_id", "left"
        )
        .join(overstated, "project_id", "left")
        .fillna(0)
        .select(
            "project_id",
            "surplus_rows",
            to_kg("co2_mg").alias("reported_kg"),
            to_kg("co2_mg - overstated_mg").alias("deduplicated_kg"),
            to_kg("overstated_mg").alias("overstated_kg"),
        )
    )


def reconcile_report_totals(allocated: DataFrame, hosts: Hosts) -> DataFrame:
    """Return one row that reconciles total allocated emissions with each report's total.

    The reports cover different rows and round at different grains. Both grains are aggregated in
    one pass and rounded the same way as the corresponding report.
    """
    by_project = [*PROJECT_GRAIN, "coverage"]
    by_region = [*REGION_GRAIN, "coverage"]
    subtotals = (
        sum_emissions(allocated, [*PLACEMENT_COLUMNS, "provider"])
        .withColumn("is_internal", null_safe_isin("region", hosts.internal_regions))
        .withColumn("coverage", F.expr(_COVERAGE))
        .groupingSets(
            [by_project, by_region], *PLACEMENT_COLUMNS, "provider", "coverage"
        )
        .agg(
            F.expr("sum(co2_mg) AS co2_mg"),
            F.expr("grouping(project_id) = 1 AS is_region"),
        )
        .withColumns(
            {"project_mg": round_mg("co2_mg", 4), "region_mg": round_mg("co2_mg", 2)}
        )
    )

    def sum_where(condition: str, column: str = "co2_mg") -> str:
        return f"coalesce(sum({column}) FILTER (WHERE {condition}), 0)"

    is_reported = "is_region AND coverage = 'reported'"
    return subtotals.agg(
        to_kg(sum_where("is_region")).alias("allocated_kg"),
        *[
            to_kg(sum_where(f"is_region AND coverage = '{exclusion}'")).alias(
                f"{exclusion}_kg"
            )
            for exclusion in ("admin", "no_region", "internal_region")
        ],
        to_kg(sum_where(is_reported)).alias("regional_kg"),
        to_kg(sum_where("NOT is_region", "project_mg")).alias("project_mart_kg"),
        to_kg(sum_where("is_region AND coverage <> 'admin'"), 4).alias("forecast_kg"),
        to_kg(sum_where(is_reported, "region_mg")).alias("region_mart_kg"),
    )


def compute_late_restatements(raw_usage: DataFrame, raw_bills: DataFrame) -> DataFrame:
    """Compute emissions at each month's close and the restatement from late-arriving data.

    Every bill row pairs with every usage row for the same SKU and month. The sum over those pairs
    equals the product of the two sides' sums, which avoids a many-to-many join.
    """
    group_keys = ["billing_month", "provider"]
    combined = union_all(
        [filter_complete_usage(raw_usage), filter_valid_bills(raw_bills)]
    )
    sku_totals = (
        drop_incomplete_rows(combined, group_keys)
        .withColumn("is_late", is_late_arriving())
        .groupBy(*group_keys, "sku_description")
        .agg(
            F.expr("sum(IF(is_late, 0, total_emissions_kgco2)) AS timely_kg"),
            F.expr("sum(IF(is_late, total_emissions_kgco2, 0)) AS late_kg"),
            F.expr("sum(IF(is_late, 0, emissions_pct)) AS timely_pct"),
            F.expr("sum(IF(is_late, emissions_pct, 0)) AS late_pct"),
            F.expr(
                "count_if(is_late AND total_emissions_kgco2 IS NOT NULL) AS late_bills"
            ),
            F.expr("count_if(is_late AND emissions_pct IS NOT NULL) AS late_usage"),
        )
    )
    metric_exprs = {
        "at_close_kg": "timely_kg * timely_pct",
        "restated_kg": "timely_kg * late_pct + late_kg * (timely_pct + late_pct)",
        "final_kg": "(timely_kg + late_kg) * (timely_pct + late_pct)",
    }
    return sku_totals.groupBy(*group_keys).agg(
        *[
            F.expr(
                f"coalesce(sum(IF(sku_description IS NULL, 0, {expr})) / 100, 0) AS {name}"
            )
            for name, expr in metric_exprs.items()
        ],
        F.expr("sum(late_bills) AS late_bill_rows"),
        F.expr("sum(late_usage) AS late_usage_rows"),
    )


def find_region_metadata_gaps(clean_usage: DataFrame, regions: DataFrame) -> DataFrame:
    """Compare the regions in the usage data with the region dimension, in both directions."""
    usage_stats = clean_usage.groupBy("region").agg(
        F.expr("count(*) AS usage_rows"),
        F.expr("count(DISTINCT project_id) AS project_count"),
        F.expr("sum(emissions_pct) AS share_pct"),
    )
    dimension_stats = regions.groupBy(F.expr("region_id AS region")).agg(
        F.expr("count(*) AS dimension_rows"),
        F.expr("bool_or(geographic_zone IS NULL OR timezone IS NULL) AS is_incomplete"),
    )
    status = F.expr("""CASE WHEN dimension_rows = 0 THEN 'missing'
                WHEN dimension_rows > 1 THEN 'repeated'
                WHEN is_incomplete THEN 'incomplete'
                WHEN usage_rows = 0 THEN 'unused'
                ELSE 'ok' END""")
    return (
        dimension_stats.join(usage_stats, "region", "full")
        .filter("region IS NOT NULL")
        .fillna(0)
        .withColumn("status", status)
        .drop("is_incomplete")
    )
