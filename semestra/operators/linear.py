"""Solver for large linear systems whose vectors are DataFrames with one row per unknown."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from semestra.sources.scratch import materialise

MAX_ITERATIONS = 200


def solve_conjugate_gradient(
    unknowns: DataFrame,
    key: str,
    matvec: Callable[[DataFrame], DataFrame],
    tolerance: float = 1e-10,
) -> DataFrame:
    """Solve A x = ``right_side`` for a symmetric positive definite A, adding x as ``solution``.

    ``matvec`` multiplies A by a vector (key, ``value``). The ``scale`` column is the preconditioner
    and should approximate the diagonal of A. Each iteration writes one table and observes four
    inner products during the write. Iteration stops once the relative residual reaches
    ``tolerance``.
    """
    x, residual, direction, product, diagonal = map(
        col, ("solution", "residual", "direction", "value", "scale")
    )
    rhs = col("right_side")
    state = materialise(unknowns).withColumns(
        {"solution": lit(0.0), "residual": rhs, "direction": rhs / diagonal}
    )
    if state.filter(rhs != 0).isEmpty():
        return state.select(*unknowns.columns, x)

    inner_products = [
        F.sum(residual * residual / diagonal).alias("error"),
        F.sum(direction * product).alias("curvature"),
        F.sum(residual * product / diagonal).alias("mixed"),
        F.sum(product * product / diagonal).alias("product_size"),
    ]
    error_threshold = None
    for _ in range(MAX_ITERATIONS):
        with_product = state.join(
            matvec(state.select(key, direction.alias("value"))), key
        )
        observation = Observation()
        state = materialise(with_product.observe(observation, *inner_products))
        error, curvature, cross_term, product_norm_sq = observation.get.values()
        error_threshold = error_threshold or error * tolerance**2

        step_size = error / curvature
        next_error = error - 2 * step_size * cross_term + step_size**2 * product_norm_sq
        next_residual = residual - step_size * product
        state = state.withColumns(
            {
                "solution": x + step_size * direction,
                "residual": next_residual,
                "direction": next_residual / diagonal + next_error / error * direction,
            }
        ).drop("value")
        if next_error <= error_threshold:
            return state.select(*unknowns.columns, x)
    raise ArithmeticError(f"no convergence in {MAX_ITERATIONS} passes")
