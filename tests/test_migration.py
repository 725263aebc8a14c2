"""Tests for the capacity-limited migration plan and region effect estimates."""

import random

import pytest

from carbontally.analysis import jobs
from carbontally.analysis.migration import estimate_region_effects
from carbontally.crosscheck import build_standalone_sql
from tests.builders import bill, make_ledger, region, usage_row, write_tables
from tests.comparison import assert_same_rows, run_sql
from tests.conftest import NO_COALESCE_SETTINGS


def plan_migrations_sequentially(data_dir):
    sites = run_sql(build_standalone_sql("rated_sites"), data_dir).to_pylist()
    footprints = run_sql(build_standalone_sql("site_footprints"), data_dir).to_pylist()
    capacity = {
        (s["geographic_zone"], s["intensity"], s["region"]): s["projects"] // 5
        for s in sites
    }
    for p in sorted(
        footprints, key=lambda p: (-p["co2_kg"], p["project_id"], p["region"])
    ):
        zone, source_intensity = p["geographic_zone"], p["intensity"]
        candidates = [
            site
            for site in capacity
            if site[0] == zone and site[1] < source_intensity and capacity[site]
        ]
        if candidates:
            _, target_intensity, target_region = best_site = min(candidates)
            capacity[best_site] -= 1
            saving = (
                p["co2_kg"] * (source_intensity - target_intensity) / source_intensity
            )
            yield p["project_id"], zone, p["region"], target_region, p["co2_kg"], saving


@pytest.fixture
def crowded_dir(tmp_path):
    """Write sites covering tied intensity, zero capacity, negative emissions and excess capacity."""
    rng = random.Random(8)
    sites = {
        "tiny": ("North", [0.5] * 4),
        "tie-a": ("North", [1.0, 3.0] * 5),
        "tie-b": ("North", [2.0] * 15),
        "credit": ("North", [-1.0] * 10),
        "middle": ("North", [rng.choice([1.0, 4.0, 30.0]) for _ in range(40)]),
        "dirty": ("North", [rng.choice([0.0, 30.0, 50.0]) for _ in range(12)]),
        "roomy": ("South", [1.0] * 50),
        "next": ("South", [2.0] * 5),
        "last": ("South", [9.0] * 2),
    }
    return write_tables(
        tmp_path,
        raw_sku_bills=[bill("vm", 100.0)],
        raw_project_usage=[
            usage_row(f"p{n}", "vm", share, name)
            for name, (_, shares) in sites.items()
            for n, share in enumerate(shares)
        ],
        dim_regions=[region(name, zone) for name, (zone, _) in sites.items()],
    )


@pytest.mark.parametrize("data", ["crowded_dir", "odd_dir", "medium_dir"])
def test_migration_plan_matches_sequential_assignment(spark, configure, request, data):
    configure(NO_COALESCE_SETTINGS)
    data_dir = request.getfixturevalue(data)
    expected = list(plan_migrations_sequentially(data_dir))
    assert expected
    assert_same_rows(jobs.capacity_limited_migration(spark, data_dir), expected)


def test_region_effects_control_for_sku_mix(spark):
    # The clean region mostly runs the heavy SKU, but emits a third as much per row for both SKUs.
    usage = [usage_row("p", "heavy", 10.0, "clean")] * 3 + [
        usage_row("p", "light", 1.0, "clean")
    ]
    usage += [usage_row("p", "heavy", 30.0, "dirty")] + [
        usage_row("p", "light", 3.0, "dirty")
    ] * 9
    effects = estimate_region_effects(
        make_ledger(spark, [], usage).clean_usage
    ).collect()
    intensity = {row.region: row.relative_intensity for row in effects}
    assert intensity["dirty"] / intensity["clean"] == pytest.approx(3, rel=1e-3)
