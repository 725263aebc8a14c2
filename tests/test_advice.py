"""Test SKU substitutes and action plans on a synthetic catalogue with known recommendations."""

from datetime import date
from itertools import groupby, product

import pytest
from pyspark.sql.functions import expr

from carbontally.crosscheck import build_standalone_sql
from carbontally.learning import jobs
from carbontally.learning.equivalence import Equivalence
from carbontally.sources.schemas import SKU_PAIR_REVIEWS
from tests.builders import bill, quantity_row, region, usage_row, write_tables
from tests.comparison import assert_same_rows, run_sql
from tests.conftest import sample_dir

MONTHS = (date(2025, 1, 1), date(2025, 2, 1))
DIRTY = "Runner, 2 cores, isolated (A)"
MIDDLING = "Runner, 2 cores, pooled (B)"
CLEAN = "Worker, 2 cores, pooled (C); billed hourly, or daily"
SPOT = "Runner, 2 cores, spot (D)"
SMALL = "Runner, 1 core, pooled (E)"
VAULT = "Vault, 2 cores, pooled (F)"
KG_PER_HOUR = {DIRTY: 8.0, MIDDLING: 4.0, CLEAN: 2.0, SPOT: 1.0, SMALL: 1.0, VAULT: 1.0}
LABELLED_SKU_PAIRS = [
    *(
        (f"Runner, {size}, isolated", f"{name}, {size}, {plan}", plan != "spot")
        for size in ("4 cores", "8 cores")
        for name, plan in (("Worker", "pooled"), ("Runner", "spot"))
    ),
    # One mislabelled pair, duplicated.
    *[(DIRTY, VAULT, True)] * 2,
]


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Write the synthetic input tables from (project, SKU, region, peak load) workloads."""
    workloads = [
        ("hog", DIRTY, "coal", 20.0),
        ("busy", DIRTY, "coal", 95.0),
        ("both", MIDDLING, "coal", None),
        ("both", CLEAN, "coal", -1.0),
        *(("frugal", sku, "hydro", 95.0) for sku in (SPOT, SMALL, VAULT)),
    ]
    rows = list(product(workloads, MONTHS))
    return write_tables(
        tmp_path_factory.mktemp("planted"),
        raw_sku_bills=[
            bill(sku, 10 * KG_PER_HOUR[sku], month=m) for (_, sku, _, _), m in rows
        ],
        raw_project_usage=[
            usage_row(p, sku, 1.0, host, month=m) for (p, sku, host, _), m in rows
        ],
        usage_quantities=[
            quantity_row(p, s, 10.0, load=load, month=m) for (p, s, _, load), m in rows
        ],
        sku_pair_reviews=[
            (n, "AWS", *review) for n, review in enumerate(LABELLED_SKU_PAIRS)
        ],
        dim_regions=[region("coal"), region("hydro")],
    )


def test_substitute_is_lowest_emission_equivalent_of_same_size(spark, planted):
    assert_same_rows(
        jobs.greener_sku_substitutes(spark, planted).drop("provider", "unit"),
        [
            ("hog", DIRTY, CLEAN, 0, 6.4, 75, 4.8),
            ("busy", DIRTY, CLEAN, 0, 6.4, 75, 4.8),
            ("both", MIDDLING, CLEAN, 1, 1.6, 50, 0.8),
        ],
    )


def test_sample_substitutes_preserve_size_and_are_not_themselves_replaced(
    spark, medium_dir
):
    rows = jobs.greener_sku_substitutes(spark, medium_dir).collect()
    replaced_skus = {(row.provider, row.sku_description) for row in rows}
    assert rows and replaced_skus.isdisjoint(
        (row.provider, row.substitute_description) for row in rows
    )
    for row in rows:
        descriptions = (row.sku_description, row.substitute_description)
        assert len({text.split(" (")[0].split(", ")[-2] for text in descriptions}) == 1


def test_equivalence_precision_and_recall_on_held_out_labels(spark):
    reviews = SKU_PAIR_REVIEWS.read(spark, sample_dir("sf0.1"))
    is_held_out = expr("crc32(least(sku_description, other_description)) % 5 = 0")
    model = Equivalence.learn(reviews.filter(~is_held_out))
    pairs = model.with_work(reviews.filter(is_held_out)).withColumnRenamed(
        "work", "first"
    )
    metrics = model.with_work(pairs, "other_description").selectExpr(
        "avg(int(interchangeable)) FILTER (WHERE first = work) AS precision",
        "avg(int((first = work) IS TRUE)) FILTER (WHERE interchangeable) AS recall",
    )
    precision, recall = metrics.first()
    assert precision > 0.95 and recall > 0.85


def test_plan_recommends_applicable_actions_per_project(spark, planted):
    rows = jobs.reduction_action_plan(spark, planted).collect()

    def get_actions(project_id):
        return {row.start_with for row in rows if row.project_id == project_id}

    move = "Move from coal to hydro"
    replace = f"Replace {DIRTY} with {CLEAN}"
    assert get_actions("hog") == {move, replace, f"Scale down {DIRTY}"}
    assert get_actions("busy") == {move, replace}
    assert get_actions("frugal") == set()


@pytest.mark.parametrize("data", ["odd_dir", "medium_dir"])
def test_plan_savings_reconcile_without_double_counting(spark, request, data):
    data_dir = request.getfixturevalue(data)
    migration_savings = run_sql(
        f"SELECT project_id, sum(zone_saving_kg) FROM ({build_standalone_sql('migration_savings')}) GROUP BY 1",
        data_dir,
    )
    migration_candidates = {
        row["project_id"]
        for row in migration_savings.to_pylist()
        if list(row.values())[1] > 0
    }
    rows = sorted(jobs.reduction_action_plan(spark, data_dir).collect())
    assert migration_candidates <= {
        row.project_id for row in rows if row.action == "migrate"
    }
    for _, steps in groupby(rows, key=lambda row: row.project_id):
        cumulative_saving_kg = 0
        for step_number, step in enumerate(steps, 1):
            cumulative_saving_kg += step.saving_kg
            assert step.step == step_number and step.saving_kg > 0
            assert (
                0
                < step.remaining_kg
                == pytest.approx(step.current_kg - cumulative_saving_kg)
            )
