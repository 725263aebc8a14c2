"""Jobs that analyse the tables in ``data_dir``. Jobs that write a table take ``output_dir``."""

from pyspark.sql import DataFrame, SparkSession

from carbontally.analysis import (
    disclosure,
    hotspots,
    metering,
    migration,
    peers,
    reallocation,
    scenarios,
    sketches,
    spelling,
    trends,
)
from carbontally.models.ledger import Ledger
from carbontally.sources.regions import region_history
from carbontally.sources.schemas import RAW_SKU_BILLS, REGION_UPDATES, USAGE_QUANTITIES
from carbontally.sources.warehouse import Warehouse


def top_emitters_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten highest-emitting projects per region, each with its largest SKU."""
    return hotspots.rank_top_emitters(Ledger.read(spark, data_dir).customer)


def sku_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank SKUs by allocated emissions, with project and region counts and the top project."""
    return hotspots.sku_hotspots(Ledger.read(spark, data_dir).allocated)


def sku_unit_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each SKU's billed emissions per metered unit."""
    quantities, bills = (
        s.read(spark, data_dir) for s in (USAGE_QUANTITIES, RAW_SKU_BILLS)
    )
    return metering.compute_unit_intensity(quantities, bills)


def project_emission_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative emissions and flag the top projects that make up 80% of the total."""
    return hotspots.compute_pareto(Ledger.read(spark, data_dir).customer)


def project_peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each project with its region's median, by usage category."""
    return peers.compare_with_region(Ledger.read(spark, data_dir).customer)


def similar_greener_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each project to a peer with similar SKUs and at most half the monthly emissions."""
    return peers.find_similar_greener_projects(Ledger.read(spark, data_dir))


def emissions_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a dashboard table with subtotals by provider, zone, region and usage category."""
    rollup = disclosure.rollup(Ledger.read(spark, data_dir).customer)
    return Warehouse(spark, output_dir).publish("emissions_rollup", rollup)


def project_carbon_statements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export an itemised statement for every customer project as JSON Lines."""
    statements = disclosure.build_project_statements(
        Ledger.read(spark, data_dir).customer
    )
    return Warehouse(spark, output_dir).publish(
        "project_carbon_statements", statements, "json"
    )


def assurance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic audit sample of project and SKU totals, weighted by emissions."""
    return disclosure.assurance_sample(Ledger.read(spark, data_dir).allocated)


def conserving_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate emissions so that project totals sum to the billed totals."""
    ledger = Ledger.read(spark, data_dir)
    return reallocation.allocate_full_bills(ledger.clean_usage, ledger.raw_bills)


def allocation_by_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each project's footprint by grid, dedicated and uncategorized infrastructure."""
    ledger = Ledger.read(spark, data_dir)
    return reallocation.split_by_product_category(ledger.clean_usage, ledger.raw_bills)


def admin_overhead_reallocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reallocate admin project emissions proportionally across customer projects."""
    return reallocation.allocate_admin_overhead(Ledger.read(spark, data_dir).allocated)


def balance_allocation_to_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an allocation that matches each SKU's billed total and approximates project shares."""
    ledger = Ledger.read(spark, data_dir)
    return reallocation.reconcile_to_bills(ledger.clean_usage, ledger.raw_bills)


def growth_scenario_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tabulate emission targets for four growth rates and four green-routing gains."""
    return scenarios.build_scenario_grid(Ledger.read(spark, data_dir).customer)


def regional_growth_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute growth targets per region and flag where the assumed gain is achievable."""
    return scenarios.compute_regional_targets(Ledger.read(spark, data_dir).regional)


def forecast_backtest(
    spark: SparkSession, data_dir: str, base_year: int = 2024
) -> DataFrame:
    """Backtest targets derived from the base year against the next year's actual emissions."""
    emissions = Ledger.read(spark, data_dir).customer_in(base_year, base_year + 1)
    return scenarios.backtest_targets(emissions, base_year)


def project_cohort_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each monthly cohort's emissions per project with the overall average."""
    return scenarios.compute_cohort_emissions(Ledger.read(spark, data_dir).dated)


def monthly_region_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month trend in each region's emissions and intensity."""
    return trends.compute_region_trend(Ledger.read(spark, data_dir).dated)


def emission_change_drivers(
    spark: SparkSession, data_dir: str, base_year: int = 2024
) -> DataFrame:
    """Attribute each region's yearly change to new, churned, growing and shrinking projects."""
    emissions = Ledger.read(spark, data_dir).customer_in(base_year, base_year + 1)
    return trends.decompose_yearly_change(emissions, base_year)


def project_emission_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag months in which a project's emissions exceed three times its baseline."""
    return trends.detect_spikes(Ledger.read(spark, data_dir).dated)


def idle_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely idle projects, whose emissions are flat through the latest month."""
    return trends.idle_projects(Ledger.read(spark, data_dir).dated)


def zone_emissions_as_of(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the region history and aggregate emissions by the zone in effect each month."""
    versions = region_history(REGION_UPDATES.read(spark, data_dir))
    history = Warehouse(spark, output_dir).publish("region_history", versions)
    return trends.aggregate_by_zone_as_of(Ledger.read(spark, data_dir).dated, history)


def migration_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate project savings from migrating to the greenest region, in-zone and globally."""
    return migration.migration_savings(Ledger.read(spark, data_dir).regional)


def capacity_limited_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan migrations within each zone, given capacity for 20% more projects per region."""
    return migration.plan_migrations_within_capacity(
        Ledger.read(spark, data_dir).regional
    )


def observed_region_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a project's monthly emissions before and after each observed migration."""
    return migration.detect_region_migrations(Ledger.read(spark, data_dir).dated)


def region_effect_same_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each region's relative emission intensity, controlling for SKU mix."""
    return migration.estimate_region_effects(Ledger.read(spark, data_dir).clean_usage)


def suggest_sku_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely billed SKU description for each unmatched usage description."""
    ledger = Ledger.read(spark, data_dir)
    return spelling.suggest_matches(ledger.raw_usage, ledger.raw_bills)


def recover_misspelt_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each project's usage left unmatched by an unambiguous SKU misspelling."""
    return spelling.recover_misspelt_usage(Ledger.read(spark, data_dir))


def sku_spelling_groups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a SKU catalogue that maps every spelling variant to one canonical description."""
    ledger = Ledger.read(spark, data_dir)
    groups = spelling.group_spelling_variants(ledger.raw_usage, ledger.raw_bills)
    return Warehouse(spark, output_dir).publish("sku_catalogue", groups)


def approx_region_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute region intensity in a single pass, with approximate project and SKU counts."""
    return sketches.estimate_region_intensity(Ledger.read(spark, data_dir).regional)


def approx_project_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 project footprints per region."""
    return sketches.estimate_footprint_quantiles(Ledger.read(spark, data_dir).customer)


def approx_rolling_active_projects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly HLL sketches of active projects and merge them into rolling 12-month counts."""
    monthly = sketches.build_monthly_project_sketches(
        Ledger.read(spark, data_dir).clean_usage
    )
    published = Warehouse(spark, output_dir).publish(sketches.SKETCH_TABLE, monthly)
    return sketches.estimate_rolling_active_projects(published)


def approx_heavy_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter SKUs that account for at least 0.5% of all reported usage."""
    return sketches.find_heavy_hitter_skus(Ledger.read(spark, data_dir).clean_usage)
