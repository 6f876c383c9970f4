"""Distributed conjugate gradient solver for large sparse linear systems stored as DataFrames."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from cotaste.frames import Keys, to_key_list, union_by_name, aggregate_by
from cotaste.scaling.staging import Staged, stage


class ConvergenceError(RuntimeError):
    """Raised when an iterative method does not converge to the required tolerance."""


def solve_linear_system(
    system: DataFrame,
    matvec: Callable[[Staged], DataFrame],
    max_passes: int = 200,
    keys: Keys = "item_id",
) -> Staged:
    """Solve the symmetric positive definite system ``diagonal * x - W x = target``.

    ``system`` has one row (keys, diagonal, target, slack) per unknown. ``matvec`` multiplies by W: given
    (keys, value), it returns rows (keys, flow) that sum to the product. The result has columns (keys,
    diagonal, x), and each equation's residual is within its tolerance, ``slack``.

    Uses the Chronopoulos-Gear variant, so both inner products are computed while the iteration's state is written.
    Each iteration takes one join and one aggregation, and only three scalars are returned to the driver.
    """
    keys = to_key_list(keys)
    constant_cols = [*keys, "diagonal", "slack"]
    state_cols = ["diagonal", "slack", "x", "residual", "direction", "image"]
    state = stage(
        system.selectExpr(
            *constant_cols,
            "0D AS x",
            "target AS residual",
            "0D AS direction",
            "0D AS image",
        )
    )
    alpha = gamma = None
    for _ in range(max_passes):
        product_terms = matvec(state.select(*keys, "residual / diagonal AS value"))
        merged = aggregate_by(
            union_by_name(state.frame, product_terms),
            keys,
            response="max(residual) - coalesce(sum(flow), 0D)",
            **{column: f"max({column})" for column in state_cols},
        )
        previous = state
        state = stage(
            merged,
            energy="sum(residual * residual / diagonal)",
            curvature="sum(response * residual / diagonal)",
            unmet="count_if(abs(residual) > slack)",
        )
        previous.discard()
        if not state.measures["unmet"]:
            return state.select(*keys, "diagonal", "x")
        beta = state.measures["energy"] / gamma if gamma else 0.0
        gamma = state.measures["energy"]
        alpha = gamma / (
            state.measures["curvature"] - (beta * gamma / alpha if alpha else 0.0)
        )
        direction = f"residual / diagonal + {beta!r}D * direction"
        direction_product = f"response + {beta!r}D * image"
        state = state.select(
            *constant_cols,
            f"x + {alpha!r}D * ({direction}) AS x",
            f"residual - {alpha!r}D * ({direction_product}) AS residual",
            f"{direction} AS direction",
            f"{direction_product} AS image",
        )
    raise ConvergenceError(
        f"{state.measures['unmet']} equations are unmet after {max_passes} passes"
    )
