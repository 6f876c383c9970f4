"""Per-group operations on skewed data, where a few groups may be far too large for one task."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from cotaste.frames import Keys, to_key_list, aggregate_by
from cotaste.scaling.budgets import task_rows
from cotaste.scaling.joins import Lookup, lookup_join
from cotaste.scaling.staging import Staged, frame_of, stage


@dataclass(frozen=True)
class Split:
    """Rows split by group size. ``heavy`` is None if no group exceeds the size limit."""

    keys: list[str]
    light: DataFrame
    heavy: DataFrame | None
    light_rows: int
    light_pairs: float

    def with_group_values(self, **aggregates: str) -> DataFrame:
        """Return all rows with a column for each named aggregate, computed per group.

        Light groups use a window function. Heavy groups are pre-aggregated and joined back.
        """
        light_df = _with_window_aggregates(self.light, self.keys, aggregates)
        if self.heavy is None:
            return light_df
        return light_df.unionByName(
            lookup_join(
                self.heavy, aggregate_by(self.heavy, self.keys, **aggregates), self.keys
            )
        )


def split_heavy_groups(
    rows: DataFrame, keys: Keys, max_group_size: float, weight: str = "1"
) -> Split:
    """Split off the groups whose total row ``weight`` exceeds ``max_group_size``. This requires an extra pass.

    Each light group can then be processed in one task after a single shuffle, and only the heavy
    groups incur the cost of a plan that distributes them across tasks.
    """
    keys = to_key_list(keys)
    heavy_keys = stage(
        aggregate_by(rows, keys, _size=f"sum({weight})"),
        keep=f"_size > {max_group_size}",
        light_rows=f"coalesce(sum(IF(_size <= {max_group_size}, _size, 0)), 0)",
        light_pairs=f"coalesce(sum(IF(_size <= {max_group_size}, pow(_size, 2), 0)), 0)",
    )
    if not heavy_keys.rows:
        return Split(keys, rows, None, **heavy_keys.measures)
    lookup = Lookup(rows, keys, rescan=True)
    return Split(
        keys,
        lookup.join(heavy_keys, "left_anti"),
        lookup.join(heavy_keys, "left_semi"),
        **heavy_keys.measures,
    )


def with_group_values(
    rows: DataFrame | Staged, keys: Keys, **aggregates: str
) -> DataFrame:
    """Add a column for each named aggregate, computed per group. This is a skew-safe window aggregation."""
    df = frame_of(rows)
    max_task_rows = task_rows(df.sparkSession)
    if isinstance(rows, Staged) and rows.rows <= max_task_rows:
        return _with_window_aggregates(df, to_key_list(keys), aggregates)
    return split_heavy_groups(df, keys, max_task_rows).with_group_values(**aggregates)


def _with_window_aggregates(
    rows: DataFrame, keys: list[str], aggregates: dict[str, str]
) -> DataFrame:
    window = f"OVER (PARTITION BY {', '.join(keys)})"
    return rows.selectExpr(
        "*", *(f"{expr} {window} AS {name}" for name, expr in aggregates.items())
    )
