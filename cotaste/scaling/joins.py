"""Skew-aware equi-joins that decide whether to broadcast from measured sizes rather than estimates."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotaste.frames import Keys, to_key_list, union_by_name, aggregate_by
from cotaste.scaling.budgets import (
    broadcast_bytes,
    shuffle_partitions,
    task_count,
    task_rows,
)
from cotaste.scaling.staging import (
    Staged,
    frame_of,
    row_bytes_expr,
    stage,
    ensure_staged,
)

# A hot key has more than 1 / MAX_HOT_KEYS of the rows, so there are fewer than MAX_HOT_KEYS hot keys.
MAX_HOT_KEYS = 10_000
_SAMPLES_PER_HOT_KEY = 1_000
# Assumed broadcast size of a key that has no matching row.
_KEY_OVERHEAD_BYTES = 72


def lookup_join(
    facts: DataFrame | Staged,
    table: DataFrame | Staged,
    keys: Keys,
    how: str = "inner",
    rescan: bool = False,
) -> DataFrame:
    """Join ``facts``, whose join keys may be highly skewed, to a lookup ``table`` with one row per key.

    ``how`` is inner, left, left_semi or left_anti. See ``Lookup`` for the join strategy and for ``rescan``.
    """
    return Lookup(facts, keys, rescan).join(table, how)


class Lookup:
    """Many-to-one joins from one fact table to any number of lookup tables.

    The lookup table is measured and broadcast if it fits. Otherwise only its rows for the facts' hot keys
    are broadcast: facts with a hot key are not shuffled, and the rest go through a balanced shuffle join.
    Detecting hot keys requires an extra pass, so the facts are staged first, unless ``rescan`` indicates
    that they are cheap to read again.

    When used as a context manager, it caches the shuffled facts, so a loop that joins them to a new
    lookup table in every iteration shuffles only that table.
    """

    def __init__(self, facts: DataFrame | Staged, keys: Keys, rescan: bool = False):
        self._facts = facts
        self._keys = to_key_list(keys)
        self._rescan = rescan
        self._cached = False
        self._cold: DataFrame | None = None
        self._hot_keys: DataFrame | None = None

    def __enter__(self) -> "Lookup":
        self._cached = True
        return self

    def __exit__(self, *_) -> None:
        if self._cold is not None:
            self._cold.unpersist()

    def join(self, table: DataFrame | Staged, how: str = "inner") -> DataFrame:
        table = ensure_staged(table)
        if table.fits_broadcast:
            return frame_of(self._facts).join(with_join_hint(table), self._keys, how)
        if self._cold is None:
            self._separate_hot_keys()
        cold_joined_df = self._cold.join(with_join_hint(table), self._keys, how)
        if self._hot_keys is None:
            return cold_joined_df
        hot_facts_df = frame_of(self._facts).join(
            self._hot_keys, self._keys, "left_semi"
        )
        hot_lookup = stage(table.frame.join(self._hot_keys, self._keys, "left_semi"))
        return cold_joined_df.unionByName(
            hot_facts_df.join(with_join_hint(hot_lookup), self._keys, how)
        )

    def _separate_hot_keys(self) -> None:
        if not self._rescan:
            self._facts = ensure_staged(self._facts)
        cold_df = frame_of(self._facts)
        spark = cold_df.sparkSession
        num_rows = (
            self._facts.rows if isinstance(self._facts, Staged) else cold_df.count()
        )
        threshold = max(task_rows(spark), math.ceil(num_rows / MAX_HOT_KEYS))
        if num_rows > threshold:
            # Key counts come from a sample. A misclassified key takes the other join path with the same result.
            fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
            counts_df = aggregate_by(
                cold_df.select(*self._keys).sample(fraction, seed=1),
                self._keys,
                _size="count(*)",
            )
            hot_keys = stage(counts_df, keep=f"_size > {threshold * fraction}")
            if hot_keys.rows:
                self._hot_keys = F.broadcast(hot_keys.frame.select(*self._keys))
                cold_df = cold_df.join(self._hot_keys, self._keys, "left_anti")
        if self._cached:
            cold_df = cold_df.repartition(
                shuffle_partitions(spark), *self._keys
            ).persist()
        self._cold = cold_df


def with_join_hint(table: Staged) -> DataFrame:
    """Return ``table`` with a broadcast, shuffle hash or sort-merge join hint, based on its measured size."""
    spark = table.frame.sparkSession
    if table.fits_broadcast:
        return F.broadcast(table.frame)
    partition_fits = table.bytes <= broadcast_bytes(spark) * shuffle_partitions(spark)
    return table.frame.hint("shuffle_hash" if partition_fits else "merge")


def single_pass_join(
    facts: DataFrame, table: DataFrame | Staged, keys: Keys, how: str = "inner"
) -> DataFrame:
    """Join like ``lookup_join``, for facts that are too large to materialize or read twice.

    If the table is too large to broadcast, skew is left to adaptive query execution, which knows the size of every
    shuffle partition and splits the large ones across several tasks.
    """
    return facts.join(with_join_hint(ensure_staged(table)), to_key_list(keys), how)


def select_hot_keys(lookup_df: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """Return the most frequent ``key`` values in ``facts``, limited so their ``lookup_df`` rows fit in one broadcast.

    Keys are selected in bands of similar frequency, of which there are at most 256.
    """
    sizes_df = union_by_name(
        facts.select(key),
        lookup_df.selectExpr(key, f"{row_bytes_expr(lookup_df)} AS bytes"),
    )
    key_stats_df = aggregate_by(
        sizes_df,
        key,
        uses="count_if(bytes IS NULL)",
        bytes=f"coalesce(sum(bytes), {_KEY_OVERHEAD_BYTES})",
    )
    bands_df = stage(
        key_stats_df.where("uses > 0").selectExpr("*", "int(4 * log2(uses)) AS band")
    ).frame
    remaining_bytes = broadcast_bytes(lookup_df.sparkSession)
    selected_bands = []
    for band, band_bytes in sorted(
        aggregate_by(bands_df, "band", bytes="sum(bytes)").collect(), reverse=True
    ):
        if band_bytes <= remaining_bytes:
            selected_bands.append(band)
            remaining_bytes -= band_bytes
    return F.broadcast(bands_df.where(F.col("band").isin(selected_bands)).select(key))


def join_with_hot_keys(
    facts: DataFrame, table: Staged, common: DataFrame, key: str
) -> DataFrame:
    """Left join like ``single_pass_join``, without shuffling the facts whose key is in ``common``.

    ``common`` holds the keys from ``select_hot_keys``. The facts are not materialized, so everything after
    their last shuffle is computed twice.
    """
    hot_lookup_df = F.broadcast(table.frame.join(common, key, "left_semi"))
    return union_by_name(
        facts.join(common, key, "left_semi").join(hot_lookup_df, key, "left"),
        single_pass_join(facts.join(common, key, "left_anti"), table, key, "left"),
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Keys, row_cost: float = 1.0
) -> DataFrame:
    """Perform a many-to-many inner join with tasks balanced by output row count.

    A key whose output exceeds the per-task row budget is salted into a grid of tiles. Each left row is hashed
    to one grid row and replicated across it, and each right row likewise to one grid column, so every pair
    matches in exactly one tile. Duplicate rows hash to the same tiles: aggregate them into counts first, or
    keep a column that distinguishes them.

    ``row_cost`` is the number of rows that each joined row produces downstream. Both sides are read
    twice, the first time for their keys only, so stage them if they are expensive to compute.
    """
    spark = left.sparkSession
    keys = to_key_list(keys)
    tile_rows = max(1, int(task_rows(spark) / row_cost))
    tile_side = math.isqrt(tile_rows)
    keys_df = left.selectExpr(*keys, "true AS is_left").unionByName(
        right.selectExpr(*keys, "false AS is_left")
    )
    counts_df = aggregate_by(
        keys_df,
        keys,
        lefts="double(count_if(is_left))",
        rights="double(count_if(NOT is_left))",
    )
    grids = stage(
        counts_df.selectExpr(
            *keys,
            f"int(greatest(1, ceil(lefts / greatest({tile_side}, {tile_rows} / greatest(rights, 1))))) AS _height",
            f"int(greatest(1, ceil(rights / greatest({tile_side}, {tile_rows} / greatest(lefts, 1))))) AS _width",
            "lefts * rights AS _joined",
        ),
        keep="_height > 1 OR _width > 1",
        joined="coalesce(sum(_joined), 0)",
    )
    if grids.rows:
        left = _assign_tiles(left, grids, keys, hashed="_height", copied="_width")
        right = _assign_tiles(right, grids, keys, hashed="_width", copied="_height")
        keys = [*keys, "_height_at", "_width_at"]
    num_tasks = task_count(spark, grids.measures["joined"] * row_cost)
    joined_df = _hash_repartition(left, num_tasks, keys).join(
        _hash_repartition(right, num_tasks, keys).hint("merge"), keys
    )
    return joined_df.drop("_height_at", "_width_at")


def _hash_repartition(df: DataFrame, num_partitions: int, keys: list[str]) -> DataFrame:
    # A join raises a plain repartition to the session's partition count; a rename in between preserves ``num_partitions``.
    return (
        df.withColumnRenamed(keys[0], "_key")
        .repartition(num_partitions, "_key", *keys[1:])
        .toDF(*df.columns)
    )


def _assign_tiles(
    df: DataFrame, grids: Staged, keys: list[str], hashed: str, copied: str
) -> DataFrame:
    return lookup_join(df, grids, keys, "left", rescan=True).selectExpr(
        *df.columns,
        f"int(pmod(xxhash64({', '.join(df.columns)}), coalesce({hashed}, 1))) AS {hashed}_at",
        f"explode(sequence(0, coalesce({copied}, 1) - 1)) AS {copied}_at",
    )


def fan_out(df: DataFrame, table: DataFrame | Staged, keys: Keys) -> DataFrame:
    """Join each row of ``df`` to all its matches in ``table``, using a broadcast join if it fits, else a tiled join."""
    table = ensure_staged(table)
    if not table.fits_broadcast:
        return tiled_join(df, table.frame, keys)
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism).join(
        with_join_hint(table), to_key_list(keys)
    )
