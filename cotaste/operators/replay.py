"""Point-in-time scores for backtests and features that must not leak future data.

The matrix is never materialized for any timestamp. Each rating arrival is converted into increments (``step``) to
cells and row totals, and the values as of a timestamp are running totals of those increments.
"""

from dataclasses import replace

from pyspark.sql import DataFrame

from cotaste.frames import ITEM_PAIR_KEYS, USER_ITEM_KEYS, union_by_name, aggregate_by
from cotaste.functions.numbers import round_to_hundredths
from cotaste.operators.ratings import HAS_IDS
from cotaste.operators.scoring import RAW_TERM
from cotaste.scaling.budgets import task_rows
from cotaste.scaling.groups import Split, split_heavy_groups
from cotaste.scaling.joins import tiled_join
from cotaste.scaling.running import with_prior_total
from cotaste.scaling.staging import Staged, stage

_CELL_KEY_COLUMNS = (
    "least(source_item, item_id) AS item_a",
    "greatest(source_item, item_id) AS item_b",
)
_IS_OFF_DIAGONAL = "source_item <> item_id"
_HAS_SINGLE_ARRIVAL_TIME = f"{HAS_IDS} AND first = last"


def scores_on_arrival(ratings: DataFrame) -> DataFrame:
    """Return the ``score`` of each user-item pair in ``ratings`` as of just before its first ``received_at``.

    Only rows received strictly earlier are used, so rows with the same timestamp do not affect each other and later
    rows have no effect. The score is null if the earlier rows produce no term for the pair. ``item_total`` is the
    item's row total at that time, and ``prior_ratings`` counts the user's earlier rows.

    Cost scales with a user's arrivals times their distinct items, so it is not quadratic in resent ratings.
    """
    events = ratings.selectExpr(
        *USER_ITEM_KEYS, "rating", "unix_micros(received_at) AS at"
    )
    # Each row enters a per-user running total at most three times: once as an increment and twice as a lookup.
    max_group_rows = task_rows(ratings.sparkSession) // 3
    user_split = split_heavy_groups(events, "user_id", max_group_rows)
    all_light = user_split.heavy is None
    pair_split = (
        replace(user_split, keys=USER_ITEM_KEYS)
        if all_light
        else split_heavy_groups(events, USER_ITEM_KEYS, max_group_rows)
    )
    arrivals = stage(_aggregate_arrivals(pair_split))
    cell_events = stage(_cooccurrence_events(arrivals.frame))
    resolved_steps = stage(
        _resolve_pending_steps(cell_events.frame, arrivals, all_light)
    )
    steps = union_by_name(
        cell_events.frame.where("step IS NOT NULL").select(
            *resolved_steps.frame.columns
        ),
        resolved_steps.frame,
    )

    arrival_steps = arrivals.select(
        *USER_ITEM_KEYS,
        "at",
        "step",
        "leads",
        f"IF({_HAS_SINGLE_ARRIVAL_TIME}, 2 * step * held, 0) AS diagonal",
    )
    first_arrivals = with_prior_total(
        arrival_steps,
        None,
        "user_id",
        "prior_ratings",
        asking="leads",
        all_light=all_light,
    )
    first_arrivals = stage(
        first_arrivals.selectExpr(
            *USER_ITEM_KEYS, "at", "prior_ratings", "diagonal AS step"
        )
    )
    source_steps = aggregate_by(
        steps, ["source_item", "at"], step="sum(step * IF(source_item = item_id, 2, 1))"
    )
    row_steps = union_by_name(
        stage(source_steps).frame.toDF("item_id", "at", "step"),
        steps.where(_IS_OFF_DIAGONAL).drop("source_item"),
    )
    first_arrivals = with_prior_total(
        first_arrivals,
        row_steps,
        "item_id",
        "halves",
        asking="prior_ratings IS NOT NULL",
    )
    first_arrivals = stage(
        first_arrivals.selectExpr(
            *USER_ITEM_KEYS, "at", "prior_ratings", "halves DIV 2 AS total"
        )
    )

    cell_lookups = cell_events.where(_IS_OFF_DIAGONAL).select(
        *_CELL_KEY_COLUMNS, "at", "step", "user_id", "scored_item", "rating", "times"
    )
    extra_steps = resolved_steps.where(_IS_OFF_DIAGONAL).select(
        *_CELL_KEY_COLUMNS, "at", "step"
    )
    cells = with_prior_total(
        cell_lookups,
        extra_steps,
        ITEM_PAIR_KEYS,
        "halves",
        asking="scored_item IS NOT NULL",
    ).where("halves > 0")
    cells = cells.selectExpr(
        "user_id", "scored_item AS item_id", "rating", "times", "halves DIV 2 AS cnt"
    )
    terms = first_arrivals.frame.join(cells.hint("merge"), USER_ITEM_KEYS, "left")
    group_keys = [*USER_ITEM_KEYS, "at", "prior_ratings", "total"]
    return aggregate_by(
        terms, group_keys, score=f"sum({round_to_hundredths(RAW_TERM)} * times) / 100D"
    ).selectExpr(
        *USER_ITEM_KEYS,
        "timestamp_micros(at) AS received_at",
        "prior_ratings",
        "total AS item_total",
        "score",
    )


def _aggregate_arrivals(pair_split: Split) -> DataFrame:
    """Collapse duplicate rows into one arrival, with the number of duplicates as ``step``.

    Each arrival carries its user-item pair's ``first`` and ``last`` timestamps and total row count (``held``).
    ``leads`` flags exactly one arrival per pair: the one with the lowest rating at the earliest timestamp.
    """
    rows = pair_split.with_group_values(
        first="min(at)",
        last="max(at)",
        held="count(*)",
        lead_rating="min_by(rating, struct(at IS NULL, at, rating))",
    )
    rows = rows.selectExpr(
        "* EXCEPT (lead_rating)", "at <=> first AND rating <=> lead_rating AS leads"
    )
    return aggregate_by(rows, rows.columns, step="count(*)")


def _cooccurrence_events(arrivals: DataFrame) -> DataFrame:
    """Join each arrival of source_item to each item_id of the same user, giving cell events with timestamp ``at``.

    If item_id is already rated, the cell increases by ``step``, in half units (whole units on the diagonal). ``step``
    is the arrival's row count times the sum of the item's counts just before and just after it, which follows from
    2 (a'b' - ab) = (a' - a)(b' + b) + (b' - b)(a' + a). While the item's own rows are still arriving, those counts
    are not yet known, so the arrival's row count is stored in ``pending`` instead.

    If ``scored_item`` is set, the cell adds a term to that item for the earlier ``rating``, with multiplicity ``times``.
    Two leading arrivals produce a single event, because the later one reads and increments the cell at the same time.
    If a pair has a single timestamp, its leading arrival is not joined to it: that diagonal increment is already known.
    """
    dated = arrivals.where("at IS NOT NULL")
    sources = dated.selectExpr(
        "user_id", "item_id AS source_item", "rating", "at", "step AS times", "leads"
    )
    user_items = dated.where("leads").selectExpr(
        *USER_ITEM_KEYS,
        "first",
        "last",
        "held",
        "rating AS lead_rating",
        "step AS lead_times",
    )
    is_needed = f"NOT leads OR at >= first AND NOT ({_HAS_SINGLE_ARRIVAL_TIME} AND source_item <=> item_id)"
    is_count_final = "at > last OR at = last AND first = last"
    joined = tiled_join(sources, user_items, "user_id").where(is_needed)
    return joined.selectExpr(
        "user_id",
        "source_item",
        "item_id",
        "greatest(at, first) AS at",
        f"IF({is_count_final}, times * held * IF(at > last, 2, 1), NULL) AS step",
        "IF(first < last AND at BETWEEN first AND last, times, NULL) AS pending",
        "CASE WHEN at < first THEN item_id WHEN at > first AND leads THEN source_item END AS scored_item",
        "IF(at < first, rating, lead_rating) AS rating",
        "IF(at < first, times, lead_times) AS times",
    )


def _resolve_pending_steps(
    cell_events: DataFrame, arrivals: Staged, all_light: bool
) -> DataFrame:
    """Compute increments for ``pending`` events from the other item's running count just before and after each one."""
    cell_keys = ["source_item", "item_id"]
    lookups = cell_events.where("pending IS NOT NULL").selectExpr(
        "user_id", *cell_keys, "pending", "at AS moment"
    )
    lookups = lookups.selectExpr("*", "explode(array(moment, moment + 1)) AS at")
    resent = arrivals.where("first < last").select(*USER_ITEM_KEYS, "at", "step")
    counts = with_prior_total(
        lookups if all_light else stage(lookups),
        resent,
        USER_ITEM_KEYS,
        "held",
        all_light=all_light,
    )
    return counts.selectExpr(*cell_keys, "moment AS at", "pending * held AS step")
