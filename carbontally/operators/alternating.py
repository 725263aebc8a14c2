"""Fit row and column factors of a sparse table by alternating updates.

Iterative proportional fitting and two-way fixed effects both have this form. The table never
changes; each step joins one side's factors to it and aggregates the other side's. Factor tables too
large to broadcast in every sweep are joined to a copy of the table partitioned once on their keys.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from carbontally.operators.checkpoints import checkpoint, short_lived_checkpoints
from carbontally.operators.joins import LookupPlan

_STEPS_PER_CHECKPOINT = 4


@dataclass(frozen=True)
class Factor:
    """A factor column ``name`` with one value per distinct combination of ``keys``.

    ``update`` is the SQL aggregate that computes it per key. It may reference the other factor.
    """

    name: str
    keys: tuple[str, ...]
    update: str

    def fit(self, cells: DataFrame) -> DataFrame:
        return cells.groupBy(*self.keys).agg(expr(f"{self.update} AS {self.name}"))


def fit_alternating_factors(
    cells: DataFrame, first: Factor, second: Factor, start: float, sweeps: int
) -> tuple[DataFrame, DataFrame]:
    """Fit ``first`` and then ``second`` for ``sweeps`` iterations, and return both factor tables.

    The second factor is initialized to ``start``. ``cells`` is read in every step, so it should
    be checkpointed, and its keys must not be null.
    """
    if sweeps < 1:
        raise ValueError("At least one sweep is needed")
    factors, num_steps = (first, second), 2 * sweeps
    # A factor table's keys don't change between steps, so each side's join is planned only once.
    plan_cache: dict[Factor, tuple[LookupPlan, DataFrame]] = {}
    with short_lived_checkpoints() as checkpoint_result:
        values = checkpoint(first.fit(cells.withColumn(second.name, lit(float(start)))))
        for step in range(1, num_steps):
            fixed_factor, target_factor = factors[(step - 1) % 2], factors[step % 2]
            if step == num_steps - 1:
                values = first_values = checkpoint_result(values)
            elif step % _STEPS_PER_CHECKPOINT == 0:
                values = checkpoint(values)
            if fixed_factor not in plan_cache:
                initial_plan = LookupPlan.measure(
                    cells, values, fixed_factor.keys, passes=sweeps
                )
                plan_cache[fixed_factor] = initial_plan.lay_out(cells)
            plan, prepared_cells = plan_cache[fixed_factor]
            values = target_factor.fit(plan.join(prepared_cells, values))
        return first_values, checkpoint_result(values)
