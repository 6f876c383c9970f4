"""Baseline rating predictor: the global mean plus per-user and per-item biases."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from cotaste.frames import USER_ITEM_KEYS, union_by_name, aggregate_by
from cotaste.graph.solver import solve_linear_system
from cotaste.scaling.budgets import task_count, task_rows
from cotaste.scaling.groups import split_heavy_groups
from cotaste.scaling.joins import Lookup, lookup_join
from cotaste.scaling.staging import Staged, stage


@dataclass(frozen=True)
class Biases:
    """The global ``mean`` rating, and ``users`` and ``items`` with columns (user_id or item_id, rating_count, bias)."""

    mean: float
    users: DataFrame
    items: DataFrame

    def baselines(self) -> DataFrame:
        """Return one row (kind, id, rating_count, baseline) per user and per item, where baseline = mean + bias."""
        baseline_expr = f"{self.mean!r}D + bias AS baseline"
        return union_by_name(
            self.users.selectExpr(
                "'user' AS kind", "user_id AS id", "rating_count", baseline_expr
            ),
            self.items.selectExpr(
                "'item' AS kind", "item_id AS id", "rating_count", baseline_expr
            ),
        )


def fit_biases(
    ratings: DataFrame,
    reg_param: float = 5.0,
    tolerance: float = 2e-4,
    default_mean: float = 0.0,
) -> Biases:
    """Fit user and item biases by least squares with L2 penalty ``reg_param``, each to within ``tolerance``.

    Given the item biases, the optimal user bias is a damped mean. Substituting it leaves a linear system over
    the items only, which are far fewer than the users. The system is diagonally dominant by a known margin,
    so a residual within ``tolerance`` times that margin bounds the error of every bias.
    """
    spark = ratings.sparkSession
    pairs = stage(
        aggregate_by(ratings, USER_ITEM_KEYS, times="count(*)", points="sum(rating)"),
        mean=f"coalesce(sum(points) / sum(times), {default_mean!r}D)",
    )
    mean = pairs.measures["mean"]
    pairs = pairs.select(
        *USER_ITEM_KEYS, "times", f"points - times * {mean!r}D AS excess"
    )
    user_groups = split_heavy_groups(pairs.frame, "user_id", task_rows(spark))
    damped_count_sql = f"(user_times + {reg_param!r}D)"
    linear_system = aggregate_by(
        user_groups.with_group_values(
            user_times="sum(times)", user_excess="sum(excess)"
        ),
        "item_id",
        diagonal=f"sum(times) + {reg_param!r}D",
        target=f"sum(excess - times * user_excess / {damped_count_sql})",
        slack=f"{tolerance * reg_param!r}D * (1 + sum(times / {damped_count_sql}))",
    )
    # Cache the light rows partitioned by user, so no iteration shuffles them as long as item values can be broadcast.
    light_df = user_groups.light.drop("excess").repartition(
        task_count(spark, pairs.rows), "user_id"
    )
    light_df = light_df.sortWithinPartitions("user_id").persist()
    heavy_lookup = (
        None
        if user_groups.heavy is None
        else Lookup(user_groups.heavy, "item_id", rescan=True)
    )
    try:
        with Lookup(light_df, "item_id", rescan=True) as light_lookup:

            def propagate_via_users(item_values: Staged) -> DataFrame:
                joined_groups = replace(
                    user_groups,
                    light=light_lookup.join(item_values),
                    heavy=heavy_lookup and heavy_lookup.join(item_values),
                )
                user_sums_df = joined_groups.with_group_values(
                    user_times="sum(times)", pull="sum(times * value)"
                )
                return user_sums_df.selectExpr(
                    "item_id", f"times * pull / {damped_count_sql} AS flow"
                )

            item_biases = solve_linear_system(linear_system, propagate_via_users)
    finally:
        light_df.unpersist()
    user_biases = aggregate_by(
        lookup_join(pairs, item_biases.select("item_id", "x"), "item_id"),
        "user_id",
        rating_count="sum(times)",
        bias=f"sum(excess - times * x) / (sum(times) + {reg_param!r}D)",
    )
    rating_count_expr = f"bigint(rint(diagonal - {reg_param!r}D)) AS rating_count"
    return Biases(
        mean,
        user_biases,
        item_biases.frame.selectExpr("item_id", rating_count_expr, "x AS bias"),
    )
