"""Row numbers and running totals within skewed groups, where one group may contain most of the rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotaste.frames import Keys, to_key_list, union_by_name, aggregate_by
from cotaste.scaling.budgets import task_rows
from cotaste.scaling.groups import split_heavy_groups
from cotaste.scaling.joins import single_pass_join, lookup_join
from cotaste.scaling.ranking import with_position
from cotaste.scaling.staging import Staged, frame_of, stage

_SAMPLES_PER_SLICE = 100


def with_group_position(
    table: DataFrame | Staged, keys: Keys, *order: str
) -> DataFrame:
    """Add a 1-based ``position`` within each ``keys`` group, in ascending order of the SQL ``order`` expressions.

    Light groups use a window function and heavy groups a range-partitioned sort. The keys are read twice.
    """
    keys = to_key_list(keys)
    columns = frame_of(table).columns
    light_df, heavy_df = _split_by_group_size(keys, table)
    position_expr = f"bigint(row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)})) AS position"
    numbered_light_df = light_df.selectExpr(*columns, position_expr)
    if heavy_df is None:
        return numbered_light_df
    numbered_heavy_df = with_position(heavy_df, *keys, *map(F.expr, order))
    with_offsets_df = lookup_join(
        numbered_heavy_df,
        aggregate_by(numbered_heavy_df, keys, _before="min(position) - 1"),
        keys,
        rescan=True,
    )
    return union_by_name(
        numbered_light_df,
        with_offsets_df.selectExpr(*columns, "position - _before AS position"),
    )


def with_prior_total(
    queries: DataFrame | Staged,
    increments: DataFrame | Staged | None,
    keys: Keys,
    output_col: str,
    asking: str = "step IS NULL",
    all_light: bool = False,
) -> DataFrame:
    """Add ``output_col`` to ``queries`` (keys, at, ...): the sum of the key's strictly earlier ``increments`` (keys, at, step).

    ``at`` and ``step`` are integers, and the sum is 0 if there is no earlier increment. A light key's rows are sorted
    in one task. A heavy key's rows are split into time slices, each offset by the total of the preceding slices.
    Both inputs are read more than once, unless ``all_light`` indicates that no key is heavy.

    Queries may have their own ``step``, so a row that is both a query and an increment is read and shuffled as one row.
    The ``asking`` predicate then selects the rows that get a total, and ``increments`` may be None.
    """
    keys = to_key_list(keys)
    columns = frame_of(queries).columns
    tables = [queries] if increments is None else [queries, increments]
    df = union_by_name(*map(frame_of, tables))
    boundaries = (
        None
        if all_light or _fit_in_one_task(*tables)
        else _sample_slice_boundaries(df, keys)
    )
    if not (boundaries and boundaries.rows):
        return (
            df.selectExpr("*", f"{_prior_sum_expr(keys, 'at')} AS {output_col}")
            .where(asking)
            .select(*columns, output_col)
        )
    slice_keys = [*keys, "_slice"]
    slice_totals_df = aggregate_by(
        _with_slices(df, boundaries, keys, "inner"), slice_keys, step="sum(step)"
    )
    offsets_df = slice_totals_df.selectExpr(
        *slice_keys, f"{_prior_sum_expr(keys, '_slice')} AS _start"
    )
    # Rows in a single-timestamp slice do not contribute to each other's totals, so they can be salted across tasks.
    salt_expr = f"IF(_slice % 2 = 1, hash({', '.join(columns)}), 0) AS _lane"
    salted_df = (
        _with_slices(df, boundaries, keys, "left")
        .where(f"_slice % 2 = 0 OR ({asking})")
        .selectExpr("*", salt_expr)
    )
    partial_sums_df = salted_df.selectExpr(
        "*", f"{_prior_sum_expr([*slice_keys, '_lane'], 'at')} AS _within"
    ).where(asking)
    return single_pass_join(partial_sums_df, offsets_df, slice_keys, "left").selectExpr(
        *columns, f"coalesce(_start, 0) + _within AS {output_col}"
    )


def _sample_slice_boundaries(df: DataFrame, keys: list[str]) -> Staged:
    """Return, for each heavy key, the ascending timestamps ``_cuts`` that split its rows into task-sized slices.

    The boundaries are estimated from a sample, since the totals are the same for any choice of boundaries.
    """
    max_task_rows = task_rows(df.sparkSession)
    stride = min(max_task_rows, _SAMPLES_PER_SLICE)
    sample_df = df.select(*keys, "at").sample(stride / max_task_rows, seed=1)
    boundaries_expr = f"filter(sort_array(collect_list(at)), (moment, place) -> place % {stride} = {stride - 1})"
    boundaries_df = aggregate_by(
        sample_df, keys, _cuts=f"array_distinct({boundaries_expr})"
    )
    return stage(boundaries_df, keep="size(_cuts) > 0", most="max(size(_cuts))")


def _with_slices(
    df: DataFrame, boundaries: Staged, keys: list[str], how: str
) -> DataFrame:
    """Add a ``_slice`` index by binary search: even for rows between boundaries, odd for rows exactly on one."""
    search_df = lookup_join(df, boundaries, keys, how, rescan=True).selectExpr(
        "*", "0 AS _below"
    )
    for power in reversed(range(boundaries.measures["most"].bit_length())):
        next_index_expr = (
            f"_below + IF(get(_cuts, _below + {2**power - 1}) < at, {2**power}, 0)"
        )
        # explode() stops the optimizer from collapsing the projections, which would double the expression per iteration.
        search_df = search_df.selectExpr(
            *df.columns, "_cuts", f"explode(array({next_index_expr})) AS _next"
        )
        search_df = search_df.withColumnRenamed("_next", "_below")
    return search_df.selectExpr(
        *df.columns, "2 * _below + IF(get(_cuts, _below) = at, 1, 0) AS _slice"
    )


def _prior_sum_expr(keys: list[str], order_col: str) -> str:
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY {order_col} RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return f"coalesce(sum(step) OVER ({window_spec}), 0)"


def _fit_in_one_task(*tables: DataFrame | Staged) -> bool:
    all_staged = all(isinstance(table, Staged) for table in tables)
    return all_staged and sum(table.rows for table in tables) <= task_rows(
        tables[0].frame.sparkSession
    )


def _split_by_group_size(
    keys: list[str], table: DataFrame | Staged
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``table`` into the rows whose group fits in one task and the remaining rows (None if there are none)."""
    df = frame_of(table)
    if _fit_in_one_task(table):
        return df, None
    split = split_heavy_groups(df, keys, task_rows(df.sparkSession))
    return split.light, split.heavy
