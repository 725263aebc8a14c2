"""Match each weighted set to one similar set of at most half its weight, if one exists.

Two sets are similar if their Jaccard similarity is at least 0.5, i.e. 3 * overlap >= |A| + |B|. The
search is exact and uses prefix filtering: with items sorted by ascending frequency, the first d
items shared by two similar sets are among the first size / 2 + d of each (Wang et al., "Can We Beat
the Prefix Filtering?", 2012). Sets with the same sequence of prefix items form a block, in which
each is both a *probe* that searches for a peer and a *member* that other probes can match.

Most probes match one of the minimum-weight members of their blocks. The rest are compared with the
whole block if it is small; oversized blocks are split on the next shared item.

Short sets store their items in an array column, so they are compared and split without a join. Long
sets stay exploded as one row per item, so no task has to hold an entire set in memory.
"""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from carbontally.operators.blocking import MAX_BLOCK_SIZE, find_oversized_blocks
from carbontally.operators.checkpoints import checkpoint
from carbontally.operators.concurrency import checkpoint_concurrently, run_concurrently
from carbontally.operators.joins import lookup_join, pairing_join, union_all
from carbontally.operators.ordering import running_totals

# Maximum size of a set that is stored as an array. Does not affect results.
LIST_LIMIT = 256

# `reach` is the upper bound on a set's overlap within a block, given its remaining items.
_CANDIDATE_FILTER = (
    "2 * peer.weight <= weight AND 3 * least(reach, peer.size) >= size + peer.size"
)
# Each item flips one bit of its set's parity mask, so differing bits imply unshared items.
_PARITY_CANDIDATE_FILTER = (
    f"3 * bit_count(parity ^ peer.parity) <= size + peer.size AND {_CANDIDATE_FILTER}"
)
_PEER_STRUCT = "struct(weight, id, size, parity, items)"


@dataclass(frozen=True)
class _Elements:
    """Exploded sets: one row per set and item, with the item's ``position`` and set-level stats."""

    of_all_sets: DataFrame
    of_long_sets: DataFrame | None


def find_lower_weight_similar_sets(
    items: DataFrame,
    weights: DataFrame,
    min_size: int = 1,
    block_limit: int = MAX_BLOCK_SIZE,
    list_limit: int = LIST_LIMIT,
) -> DataFrame:
    """Return at most one match per set: a similar set of at most half its weight.

    ``items`` has distinct rows of ``id`` and ``item``, and is read more than once. ``weights``
    has a positive ``weight`` for each ``id`` to include. The output columns are ``id``, ``weight``,
    ``peer_id``, ``peer_weight`` and ``similarity``.
    """
    elements = _order_elements_by_frequency(items, weights, min_size, list_limit)
    probes = members = _build_block_entries(
        elements.of_all_sets.withColumn("block", lit(0)), depth=1
    )
    matches = []
    for depth in count(1):
        # The minimum-weight member per size shows whether a block has any candidate for a probe.
        min_weight_peers = members.groupBy("block", "size").agg(
            expr(f"min({_PEER_STRUCT}) AS peer")
        )
        min_weight_peers = checkpoint(min_weight_peers.drop("size"))
        matches.append(
            checkpoint(_verify_candidates(probes, min_weight_peers, elements))
        )
        # Probes matched before the last two searches have already been pruned.
        probes = checkpoint(
            _prune_probes(probes, union_all(matches[-2:]), min_weight_peers)
        )
        members = checkpoint(_prune_block_members(members, probes))

        oversized = find_oversized_blocks(probes, members, block_limit)
        small_block_members = (
            members
            if oversized is None
            else lookup_join(members, oversized, ["block"], "anti")
        )
        new_matches = _verify_candidates(
            probes,
            small_block_members.selectExpr("block", f"{_PEER_STRUCT} AS peer"),
            elements,
        )
        if oversized is None:
            return _select_best_peers(union_all([*matches, new_matches]))
        oversized_sides = (
            lookup_join(side, oversized, ["block"], "semi")
            for side in (probes, members)
        )
        new_matches, probes, members = checkpoint_concurrently(
            new_matches,
            *[
                _split_blocks(entries, elements, depth + 1)
                for entries in oversized_sides
            ],
        )
        matches.append(new_matches)


def _order_elements_by_frequency(
    items: DataFrame, weights: DataFrame, min_size: int, list_limit: int
) -> _Elements:
    """Sort each set's items by ascending frequency. The ``items`` array is null for long sets."""
    set_stats = items.groupBy("id").agg(
        expr("count(*) AS size"), expr("bit_xor(shiftleft(1L, hash(item))) AS parity")
    )
    items_with_counts, sets = run_concurrently(
        items.sparkSession,
        lambda: lookup_join(items, items.groupBy("item").count(), ["item"]),
        lambda: checkpoint(set_stats.filter(f"size >= {min_size}").join(weights, "id")),
    )
    long_sets = sets.filter(f"size > {list_limit}")
    if long_sets.isEmpty():
        return _Elements(_build_short_set_elements(items_with_counts, sets), None)
    short_set_items, long_set_items = (
        lookup_join(items_with_counts, long_sets, ["id"], how)
        for how in ("anti", "inner")
    )
    long_set_items = running_totals(
        long_set_items, [], order_by=["count", "item"], group_by=["id"]
    )
    long_set_items = checkpoint(
        long_set_items.select(*sets.columns, "item", "position")
    )
    return _Elements(
        union_all([_build_short_set_elements(short_set_items, sets), long_set_items]),
        long_set_items,
    )


def _build_short_set_elements(
    items_with_counts: DataFrame, sets: DataFrame
) -> DataFrame:
    """Return the elements of short sets, checkpointed as one row per set before exploding."""
    sorted_items = expr("sort_array(collect_list(struct(count, item))).item AS items")
    item_arrays = (
        items_with_counts.join(sets.hint("merge"), "id")
        .groupBy(*sets.columns)
        .agg(sorted_items)
    )
    return _explode_suffix_items(
        checkpoint(item_arrays).withColumn("position", lit(0).cast("long"))
    )


def _explode_suffix_items(df: DataFrame) -> DataFrame:
    """Explode the items after ``position`` to one row per ``item``, updating ``position``."""
    explode_sql = (
        "posexplode(slice(items, int(position) + 1, int(size))) AS (skipped, item)"
    )
    item_position = expr("position + skipped + 1")
    return (
        df.selectExpr("*", explode_sql)
        .withColumn("position", item_position)
        .drop("skipped")
    )


def _filter_prefix_items(elements: DataFrame, depth: int) -> DataFrame:
    """Keep the prefix items that could be their set's ``depth``-th shared item."""
    return elements.filter(f"position <= size div 2 + {depth}")


def _build_block_entries(elements: DataFrame, depth: int) -> DataFrame:
    """Assign each set to one block per prefix item."""
    return _filter_prefix_items(elements, depth).selectExpr(
        "xxhash64(block, item) AS block",
        "id",
        "size",
        "weight",
        "parity",
        "items",
        "position",
        f"{depth} + size - position AS reach",
    )


def _split_blocks(entries: DataFrame, elements: _Elements, depth: int) -> DataFrame:
    suffix_dfs = [_explode_suffix_items(entries)]
    if elements.of_long_sets is not None:
        long_set_entries = entries.filter("items IS NULL").selectExpr(
            "id", "block", "position AS last"
        )
        prefix_items = _filter_prefix_items(elements.of_long_sets, depth)
        suffix_dfs.append(
            pairing_join(
                long_set_entries, prefix_items, ["id"], expr("position > last")
            )
        )
    return _build_block_entries(union_all(suffix_dfs), depth)


def _prune_probes(
    probes: DataFrame, matches: DataFrame, min_weight_peers: DataFrame
) -> DataFrame:
    unmatched = lookup_join(probes, matches.select("id"), ["id"], "anti")
    return lookup_join(
        unmatched,
        min_weight_peers,
        ["block"],
        "semi",
        condition=expr(_CANDIDATE_FILTER),
    )


def _prune_block_members(members: DataFrame, probes: DataFrame) -> DataFrame:
    """Drop members whose weight or size is too large to match any probe in their block."""
    bounds = probes.groupBy("block").agg(
        expr("max(weight) / 2 AS max_weight"), expr("max(3 * reach - size) AS max_size")
    )
    within_bounds = expr("weight <= max_weight AND size <= max_size")
    return lookup_join(members, bounds, ["block"], "semi", condition=within_bounds)


def _verify_candidates(
    probes: DataFrame, peers: DataFrame, elements: _Elements
) -> DataFrame:
    """Compute the overlap of each block's candidate pairs and keep the similar ones."""
    candidates = pairing_join(probes, peers, ["block"], expr(_PARITY_CANDIDATE_FILTER))
    pairs = candidates.selectExpr(
        "id",
        "weight",
        "peer.id AS peer_id",
        "peer.weight AS peer_weight",
        "size + peer.size AS sizes",
        # Guarded because Spark pushes the `count` filter ahead of the cheaper join condition.
        f"IF({_PARITY_CANDIDATE_FILTER}, array_size(array_intersect(items, peer.items)), 0) AS count",
    )
    if elements.of_long_sets is not None:
        pairs = checkpoint(pairs.filter("count IS NULL OR 3 * count >= sizes"))
        long_set_pairs = pairs.filter("count IS NULL").drop("count")
        if not long_set_pairs.isEmpty():
            pairs = pairs.unionByName(
                _count_shared_items(long_set_pairs, elements.of_all_sets)
            )
    similar = pairs.filter("3 * count >= sizes")
    return similar.selectExpr(
        "* EXCEPT (sizes, count)", "count / (sizes - count) AS similarity"
    )


def _count_shared_items(pairs: DataFrame, elements: DataFrame) -> DataFrame:
    """Add the ``count`` of shared items using a join, so neither set needs an item array."""
    probe_items = pairing_join(pairs.distinct(), elements.select("id", "item"), ["id"])
    shared_items = lookup_join(
        probe_items, elements.selectExpr("id AS peer_id", "item"), ["peer_id", "item"]
    )
    return shared_items.groupBy(*pairs.columns).count()


def _select_best_peers(matches: DataFrame) -> DataFrame:
    return (
        matches.groupBy("id", "weight")
        .agg(
            expr("max(struct(similarity, -peer_weight, peer_id, peer_weight)) AS best")
        )
        .select("id", "weight", "best.peer_id", "best.peer_weight", "best.similarity")
    )
