"""Tests that mixing meets its targets with exponentially tilted rates and integer copy counts."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from carbontally.llm.jobs import SOURCE_WEIGHTS, source_mix
from carbontally.llm.mixing import mix, plan_mix, assign_round_robin_weights
from carbontally.operators.checkpoints import checkpoint
from carbontally.operators.joins import BROADCAST_LIMIT_SETTING
from tests.builders import make_df
from tests.comparison import assert_same_rows, assert_same_table
from tests.conftest import CLUSTER_LIKE_SETTINGS
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    make_documents_df,
    read_table_rows,
    with_conflicting_columns,
    split_words,
)


def compute_reference_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: n % 3 + 1 for n, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        words_per_weight = Fraction(
            sum(sizes.values()) - sum(capped.values()), sum(uncapped.values())
        )
        newly_capped = {
            s: 3 * sizes[s]
            for s, weight in uncapped.items()
            if weight * words_per_weight > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: weight * words_per_weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def assert_valid_mixture(plan, rows):
    sizes, by_source = Counter(), defaultdict(list)
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = compute_reference_targets(sizes)
    assert_same_rows(
        [
            (row.doc_id, row.source, row.size, row.source_size, row.target)
            for row in plan
        ],
        [
            (doc_id, s, len(split_words(text)), sizes[s], float(targets[s]))
            for doc_id, text, s in rows
        ],
    )
    for row in plan:
        assert math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
        assert row.taken == row.copies * row.size
        by_source[row.source].append(row)
    for source, source_rows in by_source.items():
        target = float(targets[source])
        max_size = max(
            size * n
            for (_, size), n in Counter((r.doc_id, r.size) for r in source_rows).items()
        )
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            target, rel=2e-5
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= max_size / 2 + 1
        tilts = [
            math.log(row.rate) / row.size for row in source_rows if 1e-9 < row.rate < 3
        ]
        assert not tilts or tilts == pytest.approx([tilts[0]] * len(tilts))


def make_skewed_rows():
    """Build rows where one source has most words and several are too small for their weights."""
    rng = random.Random(0)
    sources = rng.choices(
        ["hot", "B", "a", "é", "z", "zz", None], [60, 1, 9, 2, 14, 5, 7], k=900
    )
    return [
        (n, "w " * int(rng.lognormvariate(3, 1.2)), s) for n, s in enumerate(sources)
    ]


def test_sample_data_meets_source_targets(spark, medium_dir):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_table_rows(medium_dir, "documents")
    ]
    plan = source_mix(spark, medium_dir)
    assert_valid_mixture(plan.collect(), rows)
    for _, target, sampled_words in (
        plan.groupBy("source", "target").sum("taken").collect()
    ):
        assert sampled_words == pytest.approx(target, rel=0.015)


def test_redistributes_excess_and_is_deterministic_across_partitionings(
    spark, configure
):
    rows, plans = make_skewed_rows(), []
    for num_partitions, settings in ((1, {}), (7, CLUSTER_LIKE_SETTINGS)):
        configure(settings)
        docs = make_documents_df(spark, rows, num_partitions)
        plans.append(
            sorted(
                plan_mix(
                    docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS)
                ).collect()
            )
        )
    assert_valid_mixture(plans[0], rows)
    assert any(row.target == 3 * row.source_size for row in plans[0])
    assert plans[0] == plans[1]


def test_edge_case_rows_are_resampled_as_planned_with_all_columns(spark):
    rows = [*EDGE_CASE_ROWS, (50, None, "no words")]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    weights = assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    plan = plan_mix(docs, weights).collect()
    assert_valid_mixture(plan, rows)
    copies = {row.doc_id: row.copies for row in plan}
    expected = [row for row in rows for _ in range(copies[row[0]])]
    assert_same_table(
        mix(docs, weights), with_conflicting_columns(make_documents_df(spark, expected))
    )


def test_mix_applies_plan_without_shuffling_documents(spark, configure):
    # The limit is too low to broadcast one row per document, as with any realistic corpus.
    configure(
        {BROADCAST_LIMIT_SETTING: "16000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    docs = checkpoint(make_documents_df(spark, make_skewed_rows()))
    weights = checkpoint(assign_round_robin_weights(docs, SOURCE_WEIGHTS))
    planned_copies = Counter(
        {row.doc_id: row.copies for row in plan_mix(docs, weights).collect()}
    )
    mixed = mix(docs, weights)
    assert (
        "Exchange hashpartitioning"
        not in mixed._jdf.queryExecution().executedPlan().toString()
    )
    assert Counter(row.doc_id for row in mixed.collect()) == planned_copies


def test_zero_size_power_ignores_length_and_unlisted_sources_are_excluded(spark):
    weights = make_df(
        spark, "source string, weight double", [("hot", 1.0), ("a", 0.0), ("x", 5.0)]
    )
    plan = plan_mix(
        make_documents_df(spark, make_skewed_rows()), weights, share=0.25, size_power=0
    ).collect()
    for row in plan:
        expected_rate = row.target / row.source_size if row.size else 0
        assert row.rate == pytest.approx(expected_rate, rel=2e-5)
        assert (row.target > 0) == (row.source == "hot")
    assert sum(row.taken for row in plan) == pytest.approx(
        sum(r.size for r in plan) / 4, rel=0.05
    )


def test_empty_input(spark):
    docs = make_documents_df(spark, [])
    assert mix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS)).isEmpty()
