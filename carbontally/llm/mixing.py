"""Mix sources to target weights by entropy balancing, using only DataFrame functions.

Entropy balancing (Hainmueller, 2012) finds the sampling rates that are closest, in relative
entropy, to sampling each document once, subject to every source meeting its target word count. The
solution has the form ``min(max_copies, exp(tilt * size))``, where a source's *tilt* is the dual
variable of its constraint. Sources are always represented as rows, so their number is not limited.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    xxhash64,
)

from carbontally.llm.corpus import WORD_PATTERN, text_or_empty
from carbontally.operators.checkpoints import checkpoint, short_lived_checkpoints
from carbontally.operators.joins import LookupPlan, lookup_join, null_safe_join
from carbontally.operators.ordering import running_totals

# Relative solver tolerance. Rounding rates to copies absorbs the residual error.
_TOLERANCE = 1e-5
_MAX_ITERATIONS = 100

_UNIFORM_DRAW_SQL = "((shiftrightunsigned(draw, 12) + 0.5D) / pow(2, 52))"
_FRACTIONAL_RATE_SQL = "(rate - floor(rate))"
# Sort key for Pareto sampling (Rosén, 1997); null if the document's rate is an integer.
_SAMPLING_KEY_SQL = f"try_divide({_UNIFORM_DRAW_SQL} * (1 - {_FRACTIONAL_RATE_SQL}), (1 - {_UNIFORM_DRAW_SQL}) * {_FRACTIONAL_RATE_SQL})"


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    size_power: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to sample, up to ``max_copies``.

    ``weights`` has one row of ``source`` and ``weight`` per source; missing sources get zero
    weight. ``share`` of the total word count is split among the sources, see
    :func:`compute_source_targets`. Each source ends up within half a document of its target, and
    the result is deterministic.

    Rates are tilted by ``size ** size_power``. At 1, entropy is measured per document, which
    affects the fewest documents and long ones the most. At 0 it is measured per word, which
    preserves each source's length distribution.

    Returns each row's ``doc_id``, ``size`` in words, ``source_size``, ``target``, ``taken``
    (sampled words), ``source``, ``rate`` and ``copies``. Null is treated as a separate source. Rows
    without words get zero copies. Duplicate rows are each counted and get the same number of
    copies. Null ids are preserved and other columns are ignored. Empty input gives empty output.
    """
    return (
        _build_sampling_plan(docs, weights, share, max_copies, size_power, seed)
        .withColumn("row", explode(sequence(lit(1), "rows")))
        .withColumn("taken", expr("copies * size"))
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "source",
            "rate",
            "copies",
        )
    )


def mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    size_power: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Return each input row unchanged, repeated as many times as :func:`plan_mix` specifies.

    The plan has one row per document, so joining it would shuffle all the text. Instead, it is
    reduced to two small lookup tables: one sampling rule per source, and overrides for the few
    documents that close each source's remaining gap to its target.
    """
    plan = _build_sampling_plan(docs, weights, share, max_copies, size_power, seed)
    key_cutoff = expr(
        f"max(IF(copies_by_lot > rate, {_SAMPLING_KEY_SQL}, NULL)) AS last_lot"
    )
    rules = checkpoint(plan.groupBy("source", "target", "tilt").agg(key_cutoff))
    overrides = checkpoint(
        plan.filter("copies <> copies_by_lot").select("doc_id", "draw", "copies")
    )
    wrapped = docs.select(*_sampling_columns(seed), struct("*").alias("row"))
    with_rules = lookup_join(wrapped, rules, ["source"], null_safe=True)
    copies_sql = (
        f"coalesce(copies, floor(rate) + IF({_SAMPLING_KEY_SQL} <= last_lot, 1, 0))"
    )
    return (
        lookup_join(with_rules, overrides, ["doc_id", "draw"], "left", null_safe=True)
        .withColumn("rate", expr(_sampling_rate_sql(max_copies, size_power)))
        .withColumn("copy", expr(f"explode(array_repeat(0, int({copies_sql})))"))
        .select("row.*")
    )


def _build_sampling_plan(
    docs: DataFrame,
    weights: DataFrame,
    share: float,
    max_copies: int,
    size_power: float,
    seed: int,
) -> DataFrame:
    """Return the plan for each distinct row, with its count (``rows``) and hash (``draw``)."""
    inputs = docs.select(_sampling_columns(seed))
    with short_lived_checkpoints() as checkpoint_result:
        distinct_docs = checkpoint(
            inputs.groupBy(inputs.columns).agg(expr("count(*) AS rows"))
        )
        total_words = expr("sum(rows * size) AS words")
        size_histogram = checkpoint(
            distinct_docs.groupBy("source", "size").agg(total_words)
        )
        source_sizes = size_histogram.groupBy("source").agg(
            expr("sum(words) AS source_size")
        )
        sources = null_safe_join(
            source_sizes, weights.select("source", "weight"), ["source"], "left"
        )
        targets = compute_source_targets(checkpoint(sources), share, max_copies)
        tilts = solve_tilts(size_histogram, targets, max_copies, size_power)
        with_tilts = lookup_join(distinct_docs, tilts, ["source"], null_safe=True)
        return checkpoint_result(
            _round_rates_to_copies(
                with_tilts.withColumn(
                    "rate", expr(_sampling_rate_sql(max_copies, size_power))
                )
            )
        )


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    sources = checkpoint(docs.select(col("source").cast("string")).distinct())
    ordered = running_totals(sources, [], [col("source").asc_nulls_last()])
    weight_index = ((col("position") - 1) % len(weights)).cast("int")
    return ordered.select(
        "source", get(lit([*map(float, weights)]), weight_index).alias("weight")
    )


def compute_source_targets(
    sources: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Allocate the word budget by ``weight``, capping each source at ``max_copies * source_size``.

    Any excess over a cap is redistributed to the other sources by weight. The capped sources are
    those with the lowest size-to-weight ratio. Each possible number of capped sources implies a
    word count per unit of weight, and the largest of these is the solution.
    """
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    sort_keys = [expr("source_size / weight"), "source"]
    ordered = running_totals(
        sources.filter("weight > 0"), ["source_size", "weight"], sort_keys
    )
    remaining_words = budget - max_copies * expr("running_source_size - source_size")
    remaining_weight = expr("group_weight - running_weight + weight")
    words_per_weight = (
        ordered.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0
    )
    uncapped_target = greatest("weight", lit(0)) * float(words_per_weight)
    target = least(uncapped_target, max_copies * col("source_size"))
    return sources.select("source", "source_size", target.alias("target"))


def solve_tilts(
    size_histogram: DataFrame, targets: DataFrame, max_copies: int, size_power: float
) -> DataFrame:
    """Solve for each source's ``tilt``, given a histogram of its ``words`` by document ``size``.

    The dual is convex. Its gradient is the expected word count minus the target, and its Hessian is
    diagonal, so one aggregation computes both. Newton's method runs on the log of the expected word
    count, which is nearly linear. It falls back to bisection when a step would leave the interval
    that brackets the solution.
    """
    # Sizes are at least 1, so the tilt lies between 0 and the logarithm of the mean rate.
    bound_sql = "coalesce(ln(try_divide(target, source_size)), 0)"
    source_columns = ["source", "source_size", "target"]
    state = targets.selectExpr(
        *source_columns,
        f"IF(target >= {max_copies} * source_size, {max_copies}, 0) AS tilt",
        f"least({bound_sql}, 0) AS low",
        f"greatest({bound_sql}, 0) AS high",
    )
    join_plan = LookupPlan.measure(size_histogram, state, ["source"])
    uncapped_rate_sql = f"IF(rate < {max_copies}, rate, 0)"
    for _ in range(_MAX_ITERATIONS):
        with_newton_step = (
            join_plan.join(size_histogram, state, null_safe=True)
            .withColumn("rate", expr(_sampling_rate_sql(max_copies, size_power)))
            .groupBy(*source_columns, "tilt", "low", "high")
            .agg(
                expr("sum(words * rate) AS expected"),
                expr(
                    f"sum(words * pow(size, {size_power}) * {uncapped_rate_sql}) AS hessian"
                ),
            )
            .selectExpr(
                *source_columns,
                "tilt",
                f"abs(expected - target) <= {_TOLERANCE} * target AS solved",
                "IF(expected < target, tilt, low) AS low",
                "IF(expected > target, tilt, high) AS high",
                "tilt + try_divide((ln(target) - ln(expected)) * expected, hessian) AS newton",
            )
        )
        # Cast to single precision to drop the low-order bits, which depend on summation order.
        in_bracket = "float(newton) BETWEEN float(low) AND float(high)"
        next_tilt_sql = f"CASE WHEN solved THEN tilt WHEN {in_bracket} THEN newton ELSE (low + high) / 2 END"
        state = checkpoint(
            with_newton_step.withColumn("tilt", expr(f"float({next_tilt_sql})")).drop(
                "newton"
            )
        )
        if state.filter("NOT solved").isEmpty():
            return state.select(*source_columns, "tilt")
    raise ArithmeticError(f"The mix did not converge in {_MAX_ITERATIONS} iterations")


def _sampling_rate_sql(max_copies: int, size_power: float) -> str:
    exponent = f"tilt * pow(size, {size_power})"
    return f"""CASE WHEN size = 0 OR target = 0 THEN 0
        WHEN {exponent} >= {math.log(max_copies)}D THEN {max_copies} ELSE exp({exponent}) END"""


def _round_rates_to_copies(rates: DataFrame) -> DataFrame:
    """Add ``copies`` by rounding ``rate`` up while the source's target allows, otherwise down.

    Documents are rounded up in sampling key order, so each one's probability is roughly its
    fractional rate. This first pass (``copies_by_lot``) falls short by less than one document. The
    smallest remaining documents are then rounded up to cover the shortfall, and the smallest
    rounded-up documents are rounded back down to remove the overshoot.
    """
    plan = rates.selectExpr(
        "*",
        "floor(rate) * rows * size AS sure",
        f"IF({_FRACTIONAL_RATE_SQL} > 0, rows * size, 0) AS extra",
    )
    plan = _round_up_in_order(plan, _SAMPLING_KEY_SQL, 0).withColumn(
        "copies_by_lot", col("copies")
    )
    for max_overshoot in (1, 0.5):
        plan = _round_up_in_order(
            plan, "IF(copies > rate, -extra, extra)", max_overshoot
        )
    return plan


def _round_up_in_order(
    plan: DataFrame, sort_key_sql: str, max_overshoot: float
) -> DataFrame:
    """Set ``copies`` by rounding rates up in sort key order until the target is reached.

    The last document rounded up may exceed the target by ``max_overshoot`` times its size.
    """
    with_sort_key = plan.withColumn("turn", expr(sort_key_sql))
    totals = running_totals(
        with_sort_key, ["sure", "extra"], ["turn", "draw", "doc_id"], ["source"]
    )
    within_target = (
        f"extra > 0 AND group_sure + running_extra - {max_overshoot} * extra <= target"
    )
    other_columns = plan.drop("copies").columns
    return totals.selectExpr(
        *other_columns, f"floor(rate) + IF({within_target}, 1, 0) AS copies"
    )


def _sampling_columns(seed: int) -> list[Column]:
    """Return the columns that sampling depends on: id, source, word count and seeded hash."""
    source = col("source")
    return [
        col("doc_id"),
        source.cast("string"),
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint").alias("size"),
        xxhash64(lit(seed), "doc_id", source.isNull(), source, text_or_empty()).alias(
            "draw"
        ),
    ]
