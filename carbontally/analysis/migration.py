"""Estimated and observed emission savings from migrating projects between regions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lag, struct

from carbontally.functions.amounts import mean_mg, to_kg
from carbontally.models.allocation import customer_rows, sum_emissions
from carbontally.models.staging import drop_incomplete_rows
from carbontally.operators.alternating import Factor, fit_alternating_factors
from carbontally.operators.checkpoints import checkpoint
from carbontally.operators.joins import lookup_join, union_all
from carbontally.operators.ordering import running_totals
from carbontally.settings import SKU, UNKNOWN

# A site is a region with a known zone, so site cardinality is bounded by the region list and
# window partitions over sites stay small.
SITE_KEYS = ("geographic_zone", "region")
_ZONE_KEYS = ("geographic_zone",)


def site_footprints(regional: DataFrame) -> DataFrame:
    """Sum ``co2_mg`` by site and project, excluding unknown zones."""
    return sum_emissions(
        regional.filter(f"geographic_zone <> '{UNKNOWN}'"), [*SITE_KEYS, "project_id"]
    )


def rated_sites(footprints: DataFrame) -> DataFrame:
    """Compute ``intensity_mg`` per site and add the lowest-intensity site in-zone and globally.

    Sites without a positive intensity are excluded.
    """
    sites = footprints.groupBy(*SITE_KEYS).agg(
        mean_mg("sum(co2_mg)", "count(*)").alias("intensity_mg"),
        expr("count(*) AS projects"),
    )
    min_intensity_site = expr("min(struct(intensity_mg, region))")
    return sites.filter("intensity_mg > 0").withColumns(
        {
            "zone_best": min_intensity_site.over(Window.partitionBy(*_ZONE_KEYS)),
            "global_best": min_intensity_site.over(Window.partitionBy()),
        }
    )


def migration_savings(regional: DataFrame) -> DataFrame:
    """Estimate each project's savings at the lowest-intensity site in its zone and globally.

    Assumes a project's emissions scale with its site's mean emissions per project.
    """
    footprints = checkpoint(site_footprints(regional))
    return lookup_join(
        footprints.filter("co2_mg > 0"), rated_sites(footprints), SITE_KEYS
    ).select(
        "project_id",
        *SITE_KEYS,
        to_kg("co2_mg").alias("co2_kg"),
        expr("zone_best.region AS zone_target"),
        to_kg(_saving_mg_sql("zone_best.intensity_mg")).alias("zone_saving_kg"),
        expr("global_best.region AS global_target"),
        to_kg(_saving_mg_sql("global_best.intensity_mg")).alias("global_saving_kg"),
    )


def plan_migrations_within_capacity(
    regional: DataFrame, headroom_pct: int = 20
) -> DataFrame:
    """Greedily assign projects, largest first, to their zone's lowest-intensity site with capacity.

    Sequential assignment fills a zone's sites in ascending order of intensity. Each site therefore
    receives one range of the queue: the next projects that would benefit from it, starting where
    the previous site reached capacity. Running counts find that range in one iteration per site
    in a zone.
    """
    footprints = checkpoint(site_footprints(regional))
    sites = checkpoint(_rank_candidate_sites(rated_sites(footprints), headroom_pct))
    site_ranks = range(1, (sites.agg(F.max("greener_choices")).first()[0] or 1) + 1)
    candidates = lookup_join(
        footprints.filter("co2_mg > 0"),
        sites.select(*SITE_KEYS, "intensity_mg", "greener_choices"),
        SITE_KEYS,
    ).withColumns(
        {f"gains_{n}": expr(f"int(greener_choices >= {n})") for n in site_ranks}
    )
    queue = running_totals(
        candidates,
        [f"gains_{n}" for n in site_ranks],
        order_by=[desc("co2_mg"), "project_id", "region"],
        group_by=_ZONE_KEYS,
    )

    assignments = []
    for n in site_ranks:
        targets = sites.filter(f"room > 0 AND choice = {n}").selectExpr(
            *_ZONE_KEYS, "region AS to_region", "intensity_mg AS target_mg", "room"
        )
        if assignments:
            last_assigned = assignments[-1].filter(
                f"running_gains_{n - 1} = served + room"
            )
            offsets = last_assigned.selectExpr(
                *_ZONE_KEYS, f"running_gains_{n} AS served"
            )
            joined = lookup_join(
                lookup_join(queue, targets, _ZONE_KEYS), offsets, _ZONE_KEYS
            )
        else:
            joined = lookup_join(
                queue, targets.selectExpr("*", "0L AS served"), _ZONE_KEYS
            )
        is_assigned = (
            f"gains_{n} = 1 AND running_gains_{n} BETWEEN served + 1 AND served + room"
        )
        assignments.append(checkpoint(joined.filter(is_assigned)))
    return union_all(assignments).select(
        "project_id",
        "geographic_zone",
        expr("region AS from_region"),
        "to_region",
        to_kg("co2_mg").alias("co2_kg"),
        to_kg(_saving_mg_sql("target_mg")).alias("saving_kg"),
    )


def detect_region_migrations(dated: DataFrame) -> DataFrame:
    """Detect changes in a project's primary region, with mean monthly emissions before and after.

    The primary region (``home``) is the one with the most rows in a month. Each window partition
    holds a single project, with at most one row per month.
    """
    project_months = (
        dated.filter("region IS NOT NULL")
        .groupBy("project_id", "billing_month", "region")
        .agg(expr("count(*) AS rows"), expr("sum(co2_mg) AS co2_mg"))
        # Repartition once so the aggregations and windows below need no further shuffle.
        .repartition("project_id")
        .groupBy("project_id", "billing_month")
        .agg(
            expr("min(struct(-rows, region)).region AS home"),
            expr("sum(co2_mg) AS co2_mg"),
        )
    )
    month_window = Window.partitionBy("project_id").orderBy("billing_month")
    region_intervals = (
        project_months.withColumn("last_home", lag("home").over(month_window))
        .withColumn("stay", expr("count_if(home <> last_home)").over(month_window))
        .groupBy("project_id", "stay", "home")
        .agg(
            expr("min(billing_month) AS move_month"),
            expr("count(*) AS months"),
            to_kg("sum(co2_mg) / count(*)").alias("monthly_kg"),
        )
    )
    interval_window = Window.partitionBy("project_id").orderBy("stay")
    return (
        region_intervals.withColumn(
            "last", lag(struct("home", "months", "monthly_kg")).over(interval_window)
        )
        .filter("stay > 0")
        .selectExpr(
            "project_id",
            "move_month",
            "last.home AS from_region",
            "home AS to_region",
            "last.months AS months_before",
            "months AS months_after",
            "last.monthly_kg AS monthly_kg_before",
            "monthly_kg AS monthly_kg_after",
        )
    )


def estimate_region_effects(clean_usage: DataFrame, sweeps: int = 10) -> DataFrame:
    """Estimate each region's relative intensity for the same SKU; 1 is the provider's baseline.

    Emissions per project confound a region's energy mix with its workload. To separate them, each
    row's log share is modelled as a SKU effect plus a region effect, fitted by alternating least
    squares.
    """
    usage = drop_incomplete_rows(customer_rows(clean_usage), [*SKU, "region"])
    sku_region_stats = checkpoint(
        usage.filter("emissions_pct > 0")
        .groupBy(*SKU, "region")
        .agg(expr("count(*) AS rows"), expr("sum(ln(emissions_pct)) AS log_sum"))
    )
    region_keys = ("provider", "region")
    _, effects = fit_alternating_factors(
        sku_region_stats,
        Factor("sku_effect", SKU, "sum(log_sum - rows * site_effect) / sum(rows)"),
        Factor(
            "site_effect", region_keys, "sum(log_sum - rows * sku_effect) / sum(rows)"
        ),
        start=0,
        sweeps=sweeps,
    )
    row_counts = sku_region_stats.groupBy(*region_keys).agg(
        expr("sum(rows) AS usage_rows")
    )
    return row_counts.join(effects, list(region_keys)).selectExpr(
        *region_keys, "usage_rows", "exp(site_effect) AS relative_intensity"
    )


def _saving_mg_sql(target_mg: str) -> str:
    return f"co2_mg * ((intensity_mg - {target_mg}) / intensity_mg)"


def _rank_candidate_sites(sites: DataFrame, headroom_pct: int) -> DataFrame:
    """Rank each zone's sites with spare capacity (``room``) by ascending intensity.

    For every site, ``greener_choices`` counts those candidates with a strictly lower intensity.
    """
    zone_window = Window.partitionBy(*_ZONE_KEYS)
    preceding_window = zone_window.orderBy("intensity_mg").rangeBetween(
        Window.unboundedPreceding, -1
    )
    candidate_count = expr("count_if(room > 0)")
    capacities = sites.selectExpr(
        *SITE_KEYS, "intensity_mg", f"projects * {headroom_pct} div 100 AS room"
    )
    return capacities.withColumns(
        {
            "choice": candidate_count.over(
                zone_window.orderBy("intensity_mg", "region")
            ),
            "greener_choices": candidate_count.over(preceding_window),
        }
    )
