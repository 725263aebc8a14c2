"""Tests for the state that the incremental project mart persists between loads."""

import json
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from carbontally.plans.jobs import incremental_project_mart
from tests.builders import bill, usage_row, write_tables
from tests.comparison import assert_same_rows
from tests.conftest import CLUSTER_LIKE_SETTINGS

DECEMBER = datetime(2025, 12, 5, tzinfo=UTC)
JANUARY = datetime(2026, 1, 5, tzinfo=UTC)


def test_state_aggregates_by_project_and_sku_and_preserves_per_row_rounding(
    spark, warehouse, tmp_path
):
    # Each "vm" row is allocated 0.4 mg initially, which rounds to 0, and 0.8 mg after the last load.
    usage = [usage_row("p", "vm", 1e-5)] * 5000 + [
        usage_row("p", "vm", 1e-5, loaded=DECEMBER)
    ] * 3000
    bills = [bill("vm", 4.0), bill("vm", 4.0, loaded=JANUARY)]
    bills += [bill("vm", 0.0, "Other", loaded=DECEMBER)]
    bills += [
        bill("disk", 2.0, category, loaded=JANUARY) for category in ("Storage", None)
    ]
    data_dir = write_tables(
        tmp_path / "data",
        raw_project_usage=[
            *usage,
            usage_row("p", "disk", 50.0),
            usage_row("p", "unbilled", 1.0),
        ],
        raw_sku_bills=bills,
        dim_regions=[],
    )
    mart = incremental_project_mart(spark, data_dir, warehouse.root)
    metrics_df = mart.select(
        "total_co2_kg", "co2_compute_kg", "sku_count", "previous_total_co2_kg"
    )
    assert_same_rows(metrics_df, [(2.008, 0.008, 2, 0.0)])
    parquet_files = Path(warehouse.root).rglob("part-*.parquet")
    assert sum(pq.read_metadata(file).num_rows for file in parquet_files) < 100


@pytest.mark.parametrize(
    "settings", [{}, CLUSTER_LIKE_SETTINGS], ids=["broadcast", "shuffled"]
)
def test_counts_skus_without_copying_initial_load(
    spark, configure, warehouse, tmp_path, settings
):
    configure(settings)
    skus = ["vm", "late", "unbilled", None]
    usage = [usage_row("p", sku, 1.0, host=None) for sku in skus] * 2
    usage += [
        usage_row("p", sku, 1.0, host=None, loaded=JANUARY) for sku in [*skus, "disk"]
    ]
    bills = [bill("vm", 100.0), bill("disk", 100.0), bill(None, 100.0)]
    bills += [bill("vm", 100.0, None, loaded=JANUARY)]
    bills += [
        bill("late", 100.0, category, loaded=JANUARY) for category in ("Storage", None)
    ]
    data_dir = tmp_path / "data"
    write_tables(data_dir, raw_project_usage=usage, raw_sku_bills=bills, dim_regions=[])
    for _ in range(3):
        write_tables(
            data_dir,
            raw_project_usage=[usage_row("hot", sku, 1.0) for sku in skus[:2]] * 2000,
        )

    mart = incremental_project_mart(
        spark, str(data_dir), warehouse.root, cutoffs=[DECEMBER]
    )
    assert_same_rows(
        mart.select(
            "project_id", "region", "sku_count", "total_co2_kg", "previous_total_co2_kg"
        ),
        [("p", None, 3, 13, 2), ("hot", "eu", 2, 24_000, 6000)],
    )
    first_uses_df = warehouse.table("_incremental/since-load-0/first_uses").read()
    assert_same_rows(
        first_uses_df.select("project_id", "sku_description"),
        [("hot", "vm"), ("hot", "late"), ("p", "disk")],
    )


def test_state_with_legacy_layout_is_rebuilt(spark, warehouse, tmp_path):
    usage = {"raw_project_usage": [usage_row("p", "vm", 5.0)]}
    data_dir = write_tables(
        tmp_path / "data", raw_sku_bills=[bill("vm", 100.0)], dim_regions=[], **usage
    )
    incremental_project_mart(spark, data_dir, warehouse.root, cutoffs=())
    state_dir = Path(warehouse.root, "_incremental")
    load_record = json.loads((state_dir / "loads/00000000.json").read_text())
    del load_record["layout"]
    legacy_root = tmp_path / "earlier"
    (legacy_root / "_incremental/loads").mkdir(parents=True)
    (legacy_root / "_incremental/loads/00000000.json").write_text(
        json.dumps(load_record)
    )

    write_tables(tmp_path / "data", **usage)
    mart = incremental_project_mart(spark, data_dir, str(legacy_root), cutoffs=())
    assert_same_rows(mart.select("total_co2_kg", "sku_count"), [(10.0, 1)])
    assert [path.name for path in legacy_root.glob("_incremental/since-*")] == [
        "since-load-1"
    ]
