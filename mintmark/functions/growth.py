"""Solve for a constant growth rate per row using Spark's higher-order array functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    col,
    exp,
    expr,
    lit,
    ln,
    raise_error,
    sequence,
    struct,
    when,
)

# Newton's method needs about ten iterations here; iterations after convergence are skipped.
_MOST_STEPS = 100
_CONVERGENCE_TOLERANCE = 1e-15


def daily_growth(payments: str, value: str) -> Column:
    """Solve for the unique positive g such that the sum of ``cost`` x g ** ``days`` over ``payments`` equals ``value``.

    ``payments`` is an array of structs whose ``cost`` and ``days`` are positive. With x = ln(g), the logarithm of that
    sum is convex and increasing in x, so Newton's method converges from above. The initial guess is the smallest x at
    which a single payment reaches the value, so no term can overflow. Raises an error if the solver has not converged
    within the iteration limit.
    """

    def sum_over_payments(term: Callable[[Column], Column]) -> Column:
        return aggregate(payments, lit(0.0), lambda acc, payment: acc + term(payment))

    def newton_step(state: Column, _iteration: Column) -> Column:
        x = state["x"]

        def compound(payment: Column) -> Column:
            return payment["cost"] * exp(payment["days"] * x)

        total = sum_over_payments(compound)
        derivative = sum_over_payments(
            lambda payment: payment["days"] * compound(payment)
        )
        next_state = _solver_state(
            x - ln(total / col(value)) * total / derivative, before=x
        )
        return when(state["before"] - x < _CONVERGENCE_TOLERANCE, state).otherwise(
            next_state
        )

    def extract_root(state: Column) -> Column:
        convergence_error = raise_error(
            f"The rate of growth has not settled after {_MOST_STEPS} steps"
        )
        return when(
            state["before"] - state["x"] >= _CONVERGENCE_TOLERANCE, convergence_error
        ).otherwise(exp(state["x"]))

    initial_guess = expr(
        f"array_min(transform({payments}, payment -> ln({value} / payment.cost) / payment.days))"
    )
    iterations = sequence(lit(1), lit(_MOST_STEPS))
    return aggregate(
        iterations,
        _solver_state(initial_guess, before=lit(float("inf"))),
        newton_step,
        extract_root,
    )


def _solver_state(x: Column, before: Column) -> Column:
    return struct(x.alias("x"), before.alias("before"))
