"""An exact join on Levenshtein distance that does not compare all pairs.

Cut a target text into k + 1 segments. k edits leave one of them whole, so a probe within distance
k holds that segment, close to the same place (Li et al., "Pass-Join", 2011). Texts that share a
segment form a block. Catalogue texts follow templates, so some blocks are huge; but with the
shared segment taken out, what remains of two close texts is still close. A crowded block is
therefore cut again, until its texts differ or nothing is left to cut.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from carbontally.operators.blocking import MAX_BLOCK_SIZE, find_oversized_blocks
from carbontally.operators.concurrency import checkpoint_concurrently
from carbontally.operators.joins import lookup_join, pairing_join, union_all
from carbontally.operators.sizing import repartition_if_small

# One bit per class of characters, set if the text has an odd number of them. An edit flips at
# most two bits, which rules out most of a block's pairs before any distance is computed.
_PARITY_MASK_SQL = "aggregate(split(text, ''), 0L, (bits, letter) -> bits ^ shiftleft(1L, hash(letter)))"


def edit_distance_join(
    probes: DataFrame,
    targets: DataFrame,
    max_distance: int,
    block_limit: int = MAX_BLOCK_SIZE,
) -> DataFrame:
    """Every ``probe`` and ``target`` of one ``scope`` that are at most this ``distance`` apart.

    Both inputs have the non-null columns ``scope`` and ``text``, and are read more than once.
    """
    gaps = range(-max_distance, max_distance + 1)
    levels = _generate_blocks(
        _expand_target_lengths(probes, gaps),
        _expand_target_lengths(targets, range(1)),
        max_distance,
        block_limit,
    )
    return union_all(
        _verify_candidates(*level, max_distance) for level in levels
    ).distinct()


def find_single_edit_edges(
    texts: DataFrame, block_limit: int = MAX_BLOCK_SIZE
) -> DataFrame:
    """Enough pairs one edit apart to connect whatever all such pairs connect.

    Texts that differ in the same single place are all one edit from each other. However many they
    are, each is linked to just one of them.
    """

    def representatives(targets: DataFrame) -> DataFrame:
        alike = targets.filter("width <= 1").groupBy("block")
        one_each = alike.agg(F.min(struct(*targets.columns)).alias("row")).select(
            "row.*"
        )
        return targets.filter("width > 1").union(one_each)

    # Each pair is found from its shorter text.
    levels = _generate_blocks(
        _expand_target_lengths(texts, range(2)),
        _expand_target_lengths(texts, range(1)),
        1,
        block_limit,
    )
    pairs = union_all(
        _verify_candidates(probes, representatives(targets), 1)
        for probes, targets in levels
    )
    return pairs.filter("distance = 1").drop("distance")


def _expand_target_lengths(texts: DataFrame, gaps: range) -> DataFrame:
    """A row per text and ``width``: a length that the uncut ``rest`` of its targets may have."""
    widths = f"sequence(length(text) + {gaps[0]}, length(text) + {gaps[-1]})"
    return (
        repartition_if_small(texts, "text")
        .selectExpr(
            "*",
            f"{_PARITY_MASK_SQL} AS parity",
            "xxhash64(scope) AS block",
            "text AS rest",
        )
        .selectExpr("*", f"explode({widths}) AS width")
        .filter("width >= 0")
    )


def _generate_blocks(
    probes: DataFrame, targets: DataFrame, k: int, limit: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield, level by level, the probes and targets of the blocks that need no more cutting."""
    probes, targets = _split_by_segment(probes, k, shifted=True), _split_by_segment(
        targets, k, shifted=False
    )
    can_be_cut = f"width > {k}"
    while True:
        crowded = find_oversized_blocks(
            probes.filter(can_be_cut), targets.filter(can_be_cut), limit
        )
        if crowded is None:
            yield probes, targets
            return
        yield probes, lookup_join(targets, crowded, ["block"], "anti")
        probes, targets = (
            lookup_join(s, crowded, ["block"], "semi") for s in (probes, targets)
        )
        probes, targets = checkpoint_concurrently(
            _split_by_segment(probes, k, shifted=True).distinct(),
            _split_by_segment(targets, k, shifted=False),
        )


def _split_by_segment(rows: DataFrame, k: int, shifted: bool) -> DataFrame:
    """File each row under each of its segments, and take that segment out of its ``rest``.

    For a close pair, some segment i is whole with at most i edits before it and k - i after it.
    That limits the shifts at which a probe has to look for it.
    """
    cuts = ", ".join(
        f"struct({segment} AS segment, {shift} AS shift)"
        for segment in range(k + 1)
        for shift in (range(-segment, segment + 1) if shifted else [0])
    )
    begin, end = (f"int(width * ({i}) div {k + 1})" for i in ("segment", "segment + 1"))
    return (
        rows.selectExpr("*", "length(rest) AS letters")
        .selectExpr("*", f"inline(array({cuts}))")
        .selectExpr("*", f"{begin} + shift AS skipped", f"{end} - {begin} AS size")
        .filter(f"abs(letters - width - shift) <= {k} - segment")
        .filter("skipped BETWEEN 0 AND letters - size")
        .selectExpr(
            "scope",
            "text",
            "parity",
            "xxhash64(block, width, segment, substring(rest, skipped + 1, size)) AS block",
            "concat(left(rest, skipped), substring(rest, skipped + size + 1)) AS rest",
            "width - size AS width",
        )
    )


def _verify_candidates(probes: DataFrame, targets: DataFrame, k: int) -> DataFrame:
    others = targets.selectExpr(
        "block", "scope AS target_scope", "text AS target", "parity AS target_parity"
    )
    # One CASE keeps the cheap tests ahead of the costly one; separate filters may be reordered.
    distance = f"""CASE WHEN bit_count(parity ^ target_parity) > {2 * k} THEN -1
                        WHEN scope <> target_scope THEN -1
                        WHEN text = target THEN 0
                        ELSE levenshtein(text, target, {k}) END AS distance"""
    return (
        pairing_join(probes.drop("rest", "width"), others, ["block"])
        .selectExpr("scope", "text AS probe", "target", distance)
        .filter("distance >= 0")
    )
