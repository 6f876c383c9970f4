"""Deduplication and lookup of item titles from the catalogue."""

from pyspark.sql import DataFrame

from cotaste.frames import aggregate_by
from cotaste.scaling.joins import join_with_hot_keys, single_pass_join, select_hot_keys
from cotaste.scaling.staging import Staged, frame_of, stage


def latest_titles(titles: DataFrame) -> DataFrame:
    """Return each item's latest non-empty title by ``seq``, with that ``seq`` and the count of non-empty entries."""
    valid_entries = titles.where("item_id IS NOT NULL AND title <> ''")
    return aggregate_by(
        valid_entries,
        "item_id",
        title="max_by(title, seq)",
        seq="max(seq)",
        entry_count="count(*)",
    )


def stage_latest_titles(titles: DataFrame) -> Staged:
    """Stage the latest titles as an (item_id, title) lookup table of known size."""
    return stage(latest_titles(titles).select("item_id", "title"))


def join_titles(
    rows: DataFrame | Staged,
    titles: DataFrame | Staged,
    item_column: str = "item_id",
    name: str = "title",
    demand: DataFrame | None = None,
) -> DataFrame:
    """Left join the latest title on ``item_column`` as the column ``name``. No rows are dropped or duplicated.

    ``titles`` is either the raw catalogue or the output of ``stage_latest_titles``. ``rows`` is not materialized. If the
    catalogue is too large to broadcast, the rows are shuffled, except for hot keys: the most frequent items in ``demand``.
    """
    catalogue = titles if isinstance(titles, Staged) else stage_latest_titles(titles)
    rows = frame_of(rows)
    title_lookup = catalogue.select(f"item_id AS {item_column}", f"title AS {name}")
    if demand is None or catalogue.fits_broadcast:
        return single_pass_join(rows, title_lookup, item_column, "left").select(
            *rows.columns, name
        )
    return join_with_hot_keys(
        rows,
        title_lookup,
        select_hot_keys(title_lookup.frame, demand, item_column),
        item_column,
    ).select(*rows.columns, name)
