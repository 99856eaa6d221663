"""Markov chain estimation and projection over a small set of states."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions.arithmetic import sum_columns


def transition_shares(
    transitions: DataFrame, groups: Sequence[str], from_col: str, to_col: str
) -> DataFrame:
    """Count each transition and compute its share of the group's transitions from the same state."""
    counts = (
        transitions.dropna(subset=[from_col, to_col])
        .groupBy(*groups, from_col, to_col)
        .count()
    )
    share = F.col("count") / F.sum("count").over(Window.partitionBy(*groups, from_col))
    return counts.select(
        *groups,
        from_col,
        to_col,
        F.col("count").alias("transitions"),
        share.alias("share")
    )


def transition_matrix(from_col: str, to_col: str, states: Sequence[Any]) -> Column:
    """Aggregate transitions into a matrix where ``matrix[i][j]`` is the probability of moving from state i to j.

    A state with no observed outgoing transitions is treated as absorbing.
    """

    def estimate_probability(start: Any, end: Any) -> Column:
        is_outgoing = (F.col(from_col) == start) & F.col(to_col).isNotNull()
        observed_rate = F.try_divide(
            F.count_if(is_outgoing & (F.col(to_col) == end)), F.count_if(is_outgoing)
        )
        return F.coalesce(observed_rate, F.lit(float(start == end)))

    return F.array(
        *(
            F.array(*(estimate_probability(start, end) for end in states))
            for start in states
        )
    )


def project_state_shares(
    initial_shares: Column, matrix: Column, state_count: int, steps: int
) -> Column:
    """Return the state distribution after each of 0 to ``steps`` transitions, as an array of arrays."""
    states = range(state_count)

    def apply_transition(acc: Column, _: Column) -> Column:
        shares = F.element_at(acc, -1)
        return F.array_append(
            acc,
            F.array(
                *(sum_columns(shares[i] * matrix[i][j] for i in states) for j in states)
            ),
        )

    initial_value = F.array(initial_shares).cast("array<array<double>>")
    return F.aggregate(F.array_repeat(F.lit(0), steps), initial_value, apply_transition)
