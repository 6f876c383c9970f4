"""Pair generation within groups, as input to an aggregation across groups."""

import math

from pyspark.sql import DataFrame

from cotaste.frames import Keys, to_key_list, aggregate_by
from cotaste.scaling.budgets import task_count, task_rows
from cotaste.scaling.groups import split_heavy_groups
from cotaste.scaling.joins import tiled_join
from cotaste.scaling.staging import stage


def max_light_group_size(df: DataFrame) -> int:
    """Return the largest group size whose pairs fit within the per-task row budget."""
    return math.isqrt(2 * task_rows(df.sparkSession))


def member_pairs(
    df: DataFrame,
    group_keys: Keys,
    member_col: str,
    diagonal: bool = False,
    **aggregates: str,
) -> DataFrame:
    """Return one row per pair of members in each group, with the ``group_keys`` columns and structs ``a`` and ``b``.

    Each member's rows are first aggregated into a struct of ``member_col`` and the ``aggregates``
    expressions, so duplicates never multiply the work. ``a`` is the smaller member; with ``diagonal``,
    self-pairs are included.

    Light groups are shuffled once and paired within their partition. Heavy groups are never collected into
    one task: a tiled self-join distributes their pairs. Aggregate the result immediately, so that pairs are
    summed in the task that generates them and are neither materialized nor shuffled.
    """
    group_keys = to_key_list(group_keys)
    entry_expr = f"struct({', '.join([member_col, *aggregates])})"
    split = split_heavy_groups(df, group_keys, max_light_group_size(df))
    light_df = split.light.repartition(
        task_count(df.sparkSession, split.light_pairs / 2), *group_keys
    )
    light_pairs_df = (
        aggregate_by(
            aggregate_by(light_df, [*group_keys, member_col], **aggregates),
            group_keys,
            entries=f"collect_list({entry_expr})",
        )
        .selectExpr(*group_keys, "entries", "explode(entries) AS a")
        .selectExpr(*group_keys, "a", "explode(entries) AS b")
    )
    order_condition = f"a.{member_col} {'<=' if diagonal else '<'} b.{member_col}"
    if split.heavy is None:
        return light_pairs_df.where(order_condition)
    heavy_df = stage(
        aggregate_by(split.heavy, [*group_keys, member_col], **aggregates)
    ).frame
    heavy_pairs_df = tiled_join(
        heavy_df.selectExpr(*group_keys, f"{entry_expr} AS a"),
        heavy_df.selectExpr(*group_keys, f"{entry_expr} AS b"),
        group_keys,
    )
    return light_pairs_df.unionByName(heavy_pairs_df).where(order_condition)
