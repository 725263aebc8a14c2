"""Test the search for similar, lower-emission projects against brute-force pairwise comparison."""

import random
from unittest.mock import patch

import pytest

from carbontally.analysis import jobs
from carbontally.crosscheck import build_standalone_sql
from carbontally.operators.joins import pairing_join
from carbontally.operators.set_similarity import find_lower_weight_similar_sets
from tests.builders import make_df
from tests.comparison import run_sql


def assert_peers_correct_and_complete(rows, sets, weights):
    def jaccard_similarity(a, b):
        return len(sets[a] & sets[b]) / len(sets[a] | sets[b])

    valid_peers = {
        a: {
            b
            for b in sets
            if 2 * weights[b] <= weights[a] and jaccard_similarity(a, b) >= 0.5
        }
        for a in sets
    }
    assert sorted(row[0] for row in rows) == sorted(a for a in sets if valid_peers[a])
    for set_id, weight, peer_id, peer_weight, score in rows:
        assert peer_id in valid_peers[set_id]
        expected = (
            weights[set_id],
            weights[peer_id],
            jaccard_similarity(set_id, peer_id),
        )
        assert (weight, peer_weight, score) == pytest.approx(expected)


def test_search_stays_exact_when_blocks_are_split(spark):
    rng = random.Random(6)
    popularity = [1 / (item + 2) for item in range(14)]
    sets = {
        n: set(rng.choices(range(14), popularity, k=rng.randint(1, 7)))
        for n in range(300)
    }
    weights = {n: float(rng.choice([1] + [2] * 6 + [3] * 20)) for n in sets}
    matches = find_lower_weight_similar_sets(
        make_df(
            spark,
            "id bigint, item bigint",
            [(n, item) for n in sets for item in sets[n]],
        ),
        make_df(spark, "id bigint, weight double", weights.items()),
        block_limit=8,
    )
    assert_peers_correct_and_complete(matches.collect(), sets, weights)


def test_small_sets_skip_item_joins_without_changing_results(spark):
    rng = random.Random(7)
    sets = {n: set(rng.sample(range(9), rng.randint(1, 6))) for n in range(120)}
    weights = {n: float(rng.choice([1, 2, 2, 3, 3, 3, 5])) for n in sets}
    inputs = (
        make_df(
            spark,
            "id bigint, item bigint",
            [(n, item) for n in sets for item in sets[n]],
        ),
        make_df(spark, "id bigint, weight double", weights.items()),
    )
    with patch(
        "carbontally.operators.set_similarity.pairing_join", wraps=pairing_join
    ) as join_spy:
        list_strategy_rows = find_lower_weight_similar_sets(
            *inputs, block_limit=3
        ).collect()
    assert {tuple(call.args[2]) for call in join_spy.call_args_list} == {("block",)}
    assert_peers_correct_and_complete(list_strategy_rows, sets, weights)
    mixed_strategy_rows = find_lower_weight_similar_sets(
        *inputs, block_limit=3, list_limit=3
    ).collect()
    assert sorted(mixed_strategy_rows) == sorted(list_strategy_rows)


@pytest.mark.parametrize("data", ["odd_dir", "medium_dir"])
def test_returns_valid_peer_for_every_project_that_has_one(spark, request, data):
    data_dir = request.getfixturevalue(data)
    projects = run_sql(
        f"""SELECT project_id, list(DISTINCT [provider, sku_description]) AS skus,
                   sum(kg) / count(DISTINCT billing_month) AS monthly_kg
            FROM ({build_standalone_sql("dated_rows")})
            GROUP BY ALL HAVING len(skus) >= 3 AND monthly_kg > 0""",
        data_dir,
    ).to_pylist()
    rows = jobs.similar_greener_projects(spark, data_dir).collect()
    assert rows
    assert_peers_correct_and_complete(
        rows,
        {p["project_id"]: set(map(tuple, p["skus"])) for p in projects},
        {p["project_id"]: p["monthly_kg"] for p in projects},
    )
