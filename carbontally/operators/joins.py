"""Scalable, skew-aware joins between fact and lookup tables.

The *facts* may have a third of their rows on one join key. The *lookup* has a few rows per key but
grows with the data, so it is broadcast only after a size check. Above the broadcast limit, both
sides are shuffled and the facts' hot keys are salted to spread them across tasks.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from carbontally.functions.names import unique_column_name
from carbontally.operators.checkpoints import checkpoint, checkpoint_bucketed
from carbontally.operators.sizing import (
    has_small_files,
    get_driver_heap_bytes,
    is_plain_scan,
    measure_size_bytes,
)

BROADCAST_LIMIT_SETTING = "spark.carbontally.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 128 * 1024 * 1024
_BROADCASTS_PER_HEAP = 16

# Sampling only affects partitioning; every row is still joined.
_SAMPLE_FRACTION = 0.01
_CHUNKS_PER_PARTITION = 4


@dataclass(frozen=True)
class LookupPlan:
    """A strategy for joining on ``keys``. Iterative jobs create one plan and reuse it in every pass.

    A shuffle join uses at least ``tasks`` tasks, even if the session has fewer shuffle partitions.
    """

    keys: tuple[str, ...]
    broadcast: bool = False
    hot_keys: DataFrame | None = None
    stored_salt: str | None = None
    tasks: int = 1

    @classmethod
    def measure(
        cls,
        facts: DataFrame,
        lookup: DataFrame,
        keys: Sequence[str],
        passes: int = 1,
        tasks: int = 1,
    ) -> "LookupPlan":
        """Plan a broadcast join if the lookup fits the limit, or a salted shuffle join otherwise.

        Each pass rebroadcasts the lookup, so the limit applies to the total over all ``passes``.
        """
        keys = tuple(keys)
        if fits_broadcast(lookup, passes):
            return cls(keys, broadcast=True)
        return cls.shuffled(facts, keys, tasks)

    @classmethod
    def shuffled(
        cls, facts: DataFrame, keys: Sequence[str], tasks: int = 1
    ) -> "LookupPlan":
        """Plan a shuffle join with salted hot keys, regardless of the lookup's size."""
        return cls(tuple(keys), hot_keys=find_hot_keys(facts, keys, tasks), tasks=tasks)

    def lay_out(self, facts: DataFrame) -> tuple["LookupPlan", DataFrame]:
        """Return a plan and matching facts, salted and bucketed if needed to avoid reshuffling."""
        if self.hot_keys is None:
            return self, facts
        salt_col = unique_column_name("_stored_salt", facts)
        bucketed_df = checkpoint_bucketed(
            self._with_salt(facts, salt_col), [*self.keys, salt_col]
        )
        return replace(self, stored_salt=salt_col), bucketed_df

    def join(
        self,
        facts: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        null_safe: bool = False,
        condition: Column | None = None,
    ) -> DataFrame:
        """Join ``facts`` to ``lookup`` using this plan. See :func:`lookup_join`."""
        if how not in ("inner", "left", "semi", "anti"):
            raise ValueError(f"A lookup join cannot be of type {how!r}")
        keys, salt_col = self.keys, self.stored_salt or unique_column_name(
            "_salt", facts, lookup
        )
        if self.broadcast:
            lookup = F.broadcast(lookup)
        elif self.hot_keys is not None:
            facts = facts if self.stored_salt else self._with_salt(facts, salt_col)
            lookup = _add_salt(lookup, keys, self.hot_keys, salt_col, _explode_salts)
            keys = (*keys, salt_col)
            if self.tasks > _get_shuffle_partitions(facts):
                facts, lookup = (
                    side.repartition(self.tasks, *keys) for side in (facts, lookup)
                )
            # Without this hint, Spark would broadcast a side whose compressed files are small.
            lookup = lookup.hint("merge")
        key_aliases = {
            key: unique_column_name(f"_lookup_{key}", facts, lookup) for key in keys
        }
        equality_op = "<=>" if null_safe else "="
        on = expr(
            " AND ".join(
                f"`{key}` {equality_op} `{alias}`" for key, alias in key_aliases.items()
            )
        )
        return facts.join(
            lookup.withColumnsRenamed(key_aliases),
            on if condition is None else on & condition,
            how,
        ).drop(salt_col, *key_aliases.values())

    def _with_salt(self, facts: DataFrame, salt_col: str) -> DataFrame:
        # Salt by input partition ID: this spreads out even duplicate rows, and a retried task
        # sends each row to the same partition as the first attempt.
        return _add_salt(
            facts,
            self.keys,
            self.hot_keys,
            salt_col,
            lambda n: spark_partition_id() % n,
        )


def fits_broadcast(df: DataFrame, num_broadcasts: int = 1) -> bool:
    """Return whether ``num_broadcasts`` copies of ``df`` fit within the broadcast limit.

    The default limit is lower when the driver heap is small.
    """
    spark = df.sparkSession
    default_limit = min(
        DEFAULT_BROADCAST_LIMIT, get_driver_heap_bytes(spark) // _BROADCASTS_PER_HEAP
    )
    limit = int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(default_limit)))
    return limit > 0 and num_broadcasts * measure_size_bytes(df) <= limit


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
    condition: Column | None = None,
    tasks: int = 1,
) -> DataFrame:
    """Equi-join on ``keys`` with an optional extra ``condition``, keeping the facts' key columns.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. With ``null_safe``, null keys are equal.
    The lookup is evaluated eagerly to measure its size. If it is too large to broadcast, an extra
    scan of the facts detects hot keys, and the join uses at least ``tasks`` tasks.
    Filter the facts first, because Spark cannot push predicates below the salting step.
    """
    lookup = _checkpoint_if_expensive(lookup)
    plan = LookupPlan.measure(facts, lookup, keys, tasks=tasks)
    return plan.join(facts, lookup, how, null_safe, condition)


def pairing_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    condition: Column | None = None,
) -> DataFrame:
    """Inner join two DataFrames where either or both may have many distinct rows on one key.

    Unless ``right`` can be broadcast, each side's hot keys are salted by row hash and replicated
    across the other side's salts, so each pair of chunks is joined independently.
    """
    right = _checkpoint_if_expensive(right)
    if fits_broadcast(right):
        return LookupPlan(tuple(keys), broadcast=True).join(
            left, right, condition=condition
        )
    left = _checkpoint_if_expensive(left)
    sides = [left, right]
    salt_cols = [unique_column_name(n, left, right) for n in ("_left", "_right")]
    for i, (df, salt_col) in enumerate(zip((left, right), salt_cols)):
        hot_keys = find_hot_keys(df, keys)
        salt_fn = partial(pmod, F.hash(*df.columns))
        sides[i] = _add_salt(sides[i], keys, hot_keys, salt_col, salt_fn)
        sides[1 - i] = _add_salt(sides[1 - i], keys, hot_keys, salt_col, _explode_salts)
    plan = LookupPlan((*keys, *salt_cols))
    return plan.join(sides[0], sides[1].hint("merge"), condition=condition).drop(
        *salt_cols
    )


def find_hot_keys(facts: DataFrame, keys: Sequence[str], tasks: int = 1) -> DataFrame:
    """Return the hash (``_hash``) and salt count (``_salts``) of each key larger than one chunk.

    The chunk size assumes a fixed number of chunks per shuffle partition, with at least ``tasks``
    partitions. The total chunk count is therefore an upper bound on the number of hot keys.
    """
    sample = facts.select(xxhash64(*keys).alias("_hash")).sample(
        _SAMPLE_FRACTION, seed=0
    )
    key_counts = checkpoint(sample.groupBy("_hash").count())
    num_partitions = max(_get_shuffle_partitions(facts), tasks)
    sample_size = key_counts.agg(F.sum("count")).first()[0] or 0
    rows_per_chunk = sample_size // (num_partitions * _CHUNKS_PER_PARTITION) + 1
    return key_counts.filter(f"count > {rows_per_chunk}").selectExpr(
        "_hash", f"CAST(ceil(count / {rows_per_chunk}) AS INT) AS _salts"
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join with null-safe key equality. Assumes one row per key on each side, and so no skew."""
    return LookupPlan(tuple(keys)).join(left, right, how, null_safe=True)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _checkpoint_if_expensive(df: DataFrame) -> DataFrame:
    return df if has_small_files(df) or is_plain_scan(df) else checkpoint(df)


def _add_salt(
    df: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame,
    salt_col: str,
    salt_fn: Callable[[Column], Column],
) -> DataFrame:
    """Add ``salt_col`` by applying ``salt_fn`` to the salt count of each row's key."""
    hash_col = unique_column_name("_hash", df)
    salt_count_col = unique_column_name("_salts", df)
    hot_keys = F.broadcast(hot_keys.toDF(hash_col, salt_count_col))
    return (
        df.join(hot_keys, xxhash64(*keys) == col(hash_col), "left")
        .withColumn(salt_col, salt_fn(coalesce(salt_count_col, lit(1))))
        .drop(hash_col, salt_count_col)
    )


def _explode_salts(salts: Column) -> Column:
    return explode(sequence(lit(0), salts - 1))
