"""Test edit-distance joins, connected components and SKU matching jobs against brute force."""

import random
from collections import Counter
from itertools import combinations, product

import pytest

from carbontally.analysis import jobs
from carbontally.analysis.spelling import recover_misspelt_usage
from carbontally.operators.components import connected_components
from carbontally.operators.edit_distance import (
    edit_distance_join,
    find_single_edit_edges,
)
from tests.brute_force import components, normalize_text, levenshtein
from tests.builders import bill, make_df, make_ledger, usage_row, write_tables
from tests.comparison import assert_same_rows

LETTERS = "abé監\N{SEEDLING}"


def add_typos(
    rng: random.Random, text: str, num_edits: int, alphabet: str = LETTERS
) -> str:
    """Apply up to ``num_edits`` random single-character edits to a synthetic string."""
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randint(0, 1) :]
        )
    return text


def generate_texts(seed: int, count: int) -> set[tuple[str, str]]:
    rng = random.Random(seed)
    base_texts = ["", "ab", "aaaaaa", "abé監baab"]
    return {
        (rng.choice("xxxy"), add_typos(rng, rng.choice(base_texts), rng.randint(0, 4)))
        for _ in range(count)
    }


def make_texts_df(spark, rows):
    return make_df(spark, "scope string, text string", rows)


@pytest.mark.parametrize("block_limit", [1000, 2])
def test_edit_distance_join_finds_all_pairs_regardless_of_block_limit(
    spark, block_limit
):
    probes = generate_texts(1, 150)
    targets = generate_texts(2, 150)
    expected = [
        (scope, a, b, levenshtein(a, b))
        for (scope, a), (target_scope, b) in product(probes, targets)
        if scope == target_scope and levenshtein(a, b) <= 2
    ]
    actual = edit_distance_join(
        make_texts_df(spark, probes), make_texts_df(spark, targets), 2, block_limit
    )
    assert_same_rows(actual, expected)


def test_long_strings_are_compared_in_full(spark):
    long_text = "rate applies per zone; " * 100
    probes = [("x", f"?{long_text[:-1]}"), ("x", f"{long_text}end")]
    actual = edit_distance_join(
        make_texts_df(spark, probes), make_texts_df(spark, [("x", long_text)]), 2
    )
    assert_same_rows(actual, [("x", probes[0][1], long_text, 2)])


def test_single_edit_edges_preserve_components_without_enumerating_all_pairs(spark):
    clique = {("z", f"tier{chr(0x4E00 + n)}x") for n in range(200)}
    nodes = generate_texts(3, 120) | clique
    same_scope_pairs = [(a, b) for a, b in combinations(nodes, 2) if a[0] == b[0]]
    all_edges = [(a, b) for a, b in same_scope_pairs if levenshtein(a[1], b[1]) == 1]
    edge_rows = find_single_edit_edges(
        make_texts_df(spark, nodes), block_limit=3
    ).collect()
    actual_edges = [((scope, a), (scope, b)) for scope, a, b in edge_rows]
    assert components(nodes, actual_edges) == components(nodes, all_edges)
    assert sum(scope == "z" for scope, _, _ in edge_rows) < 2 * len(clique)


def test_connected_components_on_chain_and_star_graphs(spark):
    rng = random.Random(4)
    chain = rng.sample(range(1000), 64)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, n) for n in range(1500, 1540)),
        (3000, 3000),
    ]
    component_by_node = components({node for edge in edges for node in edge}, edges)
    roots = connected_components(make_df(spark, "a bigint, b bigint", edges), "a", "b")
    assert_same_rows(
        roots,
        [(node, min(c)) for node, c in component_by_node.items() if node != min(c)],
    )


@pytest.fixture(scope="module")
def catalogue(tmp_path_factory):
    rng = random.Random(5)

    def make_sku():
        base_text = rng.choice(["Block volume, tier 1", "Dépôt", "É", None])
        return base_text and add_typos(
            rng, base_text, rng.randint(0, 3), "12Bb \N{NO-BREAK SPACE}é"
        )

    def choose_provider():
        return rng.choice(["AWS", "AWS", "GCP", None])

    bills = [
        bill(make_sku(), rng.choice([1.0, 1.0, None]), provider=choose_provider())
        for _ in range(90)
    ]
    usage = [
        usage_row(rng.choice(["p", None]), make_sku(), None, provider=choose_provider())
        for _ in range(140)
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("catalogue"),
        raw_sku_bills=bills,
        raw_project_usage=usage,
    )
    non_null_key_rows = [
        [row for row in rows if None not in row[:2]] for rows in (bills, usage)
    ]
    return data_dir, *non_null_key_rows


def test_suggest_sku_matches(spark, catalogue):
    data_dir, bills, usage = catalogue
    valid_skus = {row[:2] for row in bills if row[4] is not None}
    expected = []
    for (provider, text), count in Counter(row[:2] for row in usage).items():
        candidates = [
            (levenshtein(normalize_text(text), normalize_text(b)), b)
            for p, b in valid_skus
            if p == provider
        ]
        candidates = [candidate for candidate in candidates if candidate[0] <= 2]
        distance, suggestion = min(candidates, default=(None, None))
        if (provider, text) not in valid_skus:
            expected.append(
                (provider, text, count, suggestion, distance, len(candidates))
            )
    assert_same_rows(jobs.suggest_sku_matches(spark, data_dir), expected)


def test_only_unambiguous_misspellings_are_recovered(spark):
    bills = [bill("block volume", 100.0), bill("tier 1", 100.0), bill("tier 2", 100.0)]
    usage = [
        usage_row("a", "block volume", 1.0),
        usage_row("a", "Block Volum", 2.0),
        usage_row("a", "tier 3", 4.0),
    ]
    usage += [usage_row("b", "BLOCK VOLUME", 8.0)] * 2 + [
        usage_row("c", "tier 1", 1.0),
        usage_row("c", None, 1.0),
    ]
    recovered = recover_misspelt_usage(make_ledger(spark, bills, usage))
    assert_same_rows(recovered, [("a", 1, 1, 2, 3), ("b", 2, 0, 16, 16)])


def test_spelling_groups(spark, catalogue):
    data_dir, bills, usage = catalogue
    bill_counts, usage_counts = (
        Counter(row[:2] for row in rows) for rows in (bills, usage)
    )
    nodes = bill_counts.keys() | usage_counts.keys()
    edges = [
        (a, b)
        for a, b in combinations(nodes, 2)
        if a[0] == b[0] and levenshtein(normalize_text(a[1]), normalize_text(b[1])) <= 1
    ]
    expected = [
        (
            *node,
            min(group, key=lambda m: (-bill_counts[m], -usage_counts[m], m))[1],
            len(group),
        )
        for node, group in components(nodes, edges).items()
    ]
    assert_same_rows(jobs.sku_spelling_groups(spark, data_dir), expected)
