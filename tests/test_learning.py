"""Tests that ML models meet their quality thresholds on held-out rows without data leakage."""

from datetime import date
from zlib import crc32

import numpy as np
import pytest

from carbontally import Ledger
from carbontally.learning import (
    categories,
    imputation,
    jobs,
    outlook,
    profiles,
    regression,
)
from tests.builders import bill, make_df, make_ledger, usage_row, write_tables
from tests.comparison import assert_same_rows, assert_same_table

LABELLED_SCHEMA = "sku_description string, known_category string"


def is_held_out(description: str) -> bool:
    return crc32(description.encode()) % 5 == 0


@pytest.mark.parametrize(
    ("job", "table", "bar"),
    [
        (jobs.predict_usage_category, "usage_categories", 0.8),
        (jobs.predict_product_category, "product_categories", 0.7),
    ],
)
def test_classifiers_meet_threshold_and_report_accuracy(
    spark, warehouse, medium_dir, job, table, bar
):
    rows = job(spark, medium_dir, warehouse.root).collect()
    for row in rows:
        assert row.held_out == (
            row.known_category is not None and is_held_out(row.sku_description)
        )
        assert row.predicted_category is not None
    is_correct = [
        row.predicted_category == row.known_category for row in rows if row.held_out
    ]
    assert len(is_correct) >= 50 and np.mean(is_correct) >= bar
    assert_same_rows(
        warehouse.table(f"{table}_summary").read(),
        [(len(is_correct), np.mean(is_correct))],
    )


def test_derives_category_labels_from_bills(spark):
    bills = make_df(
        spark,
        "raw_sku_bills",
        [
            bill("one", 1.0, "Storage", "dedicated"),
            bill("one", 1.0, "storage", "grid"),
            bill("two", 2.0, "Storage", "dedicated"),
            bill("two", -9.0, "Other", "dedicated"),
            bill("none", None, None),
            bill(None, 1.0),
        ],
    )
    usage = make_df(spark, "raw_project_usage", [usage_row(None, "unbilled", None)])
    assert_same_rows(
        categories.label_usage_categories(bills, usage),
        [("one", "Storage"), ("two", None), ("none", None), ("unbilled", None)],
    )
    assert_same_rows(
        categories.label_product_categories(bills),
        [("one", "grid"), ("two", "dedicated"), ("none", None)],
    )


def test_held_out_labels_do_not_leak_into_training(spark):
    label_by_word = {"disk": "Storage", "監視": "Other"}
    true_labels = {
        f"{word} {n}": label for word, label in label_by_word.items() for n in range(30)
    }
    mislabelled = [
        (text, "Compute" if is_held_out(text) else label)
        for text, label in true_labels.items()
    ]
    predictions = categories.classify_descriptions(
        make_df(spark, LABELLED_SCHEMA, mislabelled)
    )
    assert_same_rows(
        predictions.select("sku_description", "predicted_category"), true_labels.items()
    )


@pytest.mark.parametrize("known", [None, "Storage"])
def test_classifier_handles_zero_or_one_class(spark, known):
    assert not is_held_out("disk")
    labelled_df = make_df(spark, LABELLED_SCHEMA, [("disk", known), ("?", None)])
    predictions = categories.classify_descriptions(labelled_df).collect()
    assert [row.predicted_category for row in predictions] == [known] * 2


def test_imputation_meets_error_threshold_without_leakage(spark, medium_dir):
    estimates = jobs.impute_missing_emissions(spark, medium_dir)
    held_out = estimates.filter("held_out").collect()
    assert len(held_out) >= 200
    assert (
        np.median([abs(row.estimated_kg / row.reported_kg - 1) for row in held_out])
        <= 0.25
    )

    ledger = Ledger.read(spark, medium_dir)
    perturbed_bills = ledger.raw_bills.selectExpr(
        "* EXCEPT (total_emissions_kgco2)",
        "total_emissions_kgco2 * IF(billing_month = '2025-06-01', 64, 1) AS total_emissions_kgco2",
    )
    rerun_estimates = imputation.impute_emissions(perturbed_bills, ledger.raw_usage)
    assert_same_table(
        rerun_estimates.drop("reported_kg"), estimates.drop("reported_kg")
    )


def test_bill_lines_without_history_are_imputed_from_usage(spark):
    bills = [bill("priced", 10.0), bill("priced", None, variant=None)]
    bills += [
        bill("busy", None),
        bill("unused", None),
        bill("alone", None, provider="GCP"),
    ]
    ledger = make_ledger(
        spark, bills, [usage_row("p", "priced", 1.0), usage_row("p", "busy", 3.0)]
    )
    estimates = imputation.impute_emissions(ledger.raw_bills, ledger.raw_usage)
    # The two "priced" bill lines total 20 kg; the single "busy" line has three times the usage.
    assert_same_rows(
        estimates.select("sku_description", "estimated_kg"),
        [("priced", 10), ("busy", 60), ("unused", 10), ("alone", 0)],
    )


def test_forecast_beats_last_month_baseline_without_leakage(spark, medium_dir):
    predictions = jobs.predict_project_emissions(spark, medium_dir)
    scored = predictions.filter("actual_kg > 0").collect()
    baseline, actual, predicted = np.log([row[1:] for row in scored]).T
    assert len(actual) >= 300
    assert np.abs(predicted - actual).mean() < np.abs(baseline - actual).mean()

    history_df = Ledger.read(spark, medium_dir).dated.filter(
        "billing_month < '2025-12-01'"
    )
    history_only_predictions = outlook.predict_project_month(
        history_df, date(2025, 12, 1)
    )
    assert_same_table(
        history_only_predictions.drop("actual_kg"), predictions.drop("actual_kg")
    )


def test_estimates_are_finite_on_edge_case_data(spark, odd_dir):
    imputed = [
        row.estimated_kg
        for row in jobs.impute_missing_emissions(spark, odd_dir).collect()
    ]
    assert imputed and all(0 <= kg < np.inf for kg in imputed)
    predicted = [
        r.predicted_kg for r in jobs.predict_project_emissions(spark, odd_dir).collect()
    ]
    assert predicted and all(0 < kg < np.inf for kg in predicted)


def test_clusters_explain_most_of_the_variance(spark, warehouse, medium_dir):
    rows = jobs.project_profile_clusters(spark, medium_dir, warehouse.root).collect()
    shares = np.array([row[1:5] for row in rows])
    ids = np.array([row.cluster_id for row in rows])
    assert np.allclose(shares.sum(axis=1), 1) and set(ids) == set(range(5))
    centroids = np.array([shares[ids == cluster].mean(axis=0) for cluster in range(5)])
    assert ((shares - centroids[ids]) ** 2).sum() <= 0.2 * (
        (shares - shares.mean(axis=0)) ** 2
    ).sum()
    assert_same_rows(
        warehouse.table("project_profiles_summary").read(),
        [
            (cluster, int((ids == cluster).sum()), *centroids[cluster])
            for cluster in range(5)
        ],
    )


def test_fewer_profiles_than_clusters(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        raw_sku_bills=[
            bill("vm", 3.0),
            bill("vm", 1.0, "Other"),
            bill("vm", 9.0, "Network"),
        ],
        raw_project_usage=[
            usage_row("a", "vm", 1.0),
            usage_row("b", "vm", 2.0),
            usage_row("credit", "vm", -1.0),
        ],
        dim_regions=[],
    )
    assert_same_rows(
        jobs.project_profile_clusters(spark, data_dir),
        [(project, 0.75, 0, 0, 0.25, 0) for project in "ab"],
    )


def test_clustering_separates_similar_profiles(spark):
    usage = [usage_row(f"p{n}", "vm", 1.0) for n in range(200)]
    usage += [usage_row(f"p{n}", "disk", 0.002 + 0.004 * (n % 5)) for n in range(200)]
    ledger = make_ledger(
        spark, [bill("vm", 1000.0), bill("disk", 1000.0, "Storage")], usage
    )
    rows = profiles.cluster_projects(ledger.customer).collect()
    assert len({row.cluster_id for row in rows}) == len({row[1:] for row in rows}) == 5


def test_classifier_uses_rare_tokens_in_large_vocabulary(spark):
    labelled_df = spark.range(1, 40_000).selectExpr(
        "concat_ws(' ', transform(sequence(0, 7), n -> concat('w', id div 4, 'x', n)), id) AS text",
        "IF(id div 4 % 2 = 0, 'Storage', 'Other') AS known",
    )
    predictions = categories.classify_descriptions(
        labelled_df.toDF("sku_description", "known_category")
    )
    assert categories.held_out_accuracy(predictions).first().accuracy > 0.93


@pytest.mark.parametrize(("rows", "least"), [(6, 0.3), (60, 0.8), (600, 0.97)])
def test_residual_model_shrinkage_decreases_with_sample_size(spark, rows, least):
    train_df = (
        spark.range(rows)
        .selectExpr("double(id % 2 * 2 - 1) AS x")
        .selectExpr("x", "x AS y")
    )
    correction = regression.fit_residual_model(train_df, ["x"], "y")
    assert least < train_df.filter("x = 1").select(correction).first()[0] <= 1
