"""Fixed-count iteration over a DataFrame with periodic checkpointing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from reviewlake.scratch import store

STEPS_PER_PLAN = 5


def iterate(
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    n_iterations: int,
    steps_per_plan: int = STEPS_PER_PLAN,
) -> DataFrame:
    """Apply ``step``, which should read its input only once, exactly ``n_iterations`` times.

    Up to ``steps_per_plan`` steps run as one query, so they reuse the shuffle of any static table
    they join. The state is then checkpointed, which keeps plans small and limits recomputation
    after an executor failure to those steps.
    """
    checkpoint = None
    for completed in range(0, n_iterations, steps_per_plan):
        for _ in range(min(steps_per_plan, n_iterations - completed)):
            state = step(state)
        previous_checkpoint = checkpoint
        checkpoint = store(state)
        state = checkpoint.rows
        if previous_checkpoint:
            previous_checkpoint.release()
    return state
