"""Bounded-size summaries for distinct counts, quantiles and heavy hitters."""

import math

from pyspark.sql import DataFrame

from cotaste.frames import ITEM_PAIR_KEYS, union_by_name, aggregate_by
from cotaste.functions.times import utc_month
from cotaste.operators.matrix import item_totals, count_item_pairs
from cotaste.scaling.joins import lookup_join
from cotaste.scaling.staging import stage


def monthly_viewer_sketches(watches: DataFrame, precision: int = 13) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of viewers per item and UTC ``month``; rows with no timestamp get a null month.

    2^13 registers give a standard error of about 1.1%, and small cardinalities are exact.
    """
    monthly_watches = watches.selectExpr(
        "item_id", f"{utc_month('watched_at')} AS month", "user_id"
    )
    return aggregate_by(
        monthly_watches,
        ["item_id", "month"],
        sketch=f"hll_sketch_agg(user_id, {precision})",
    )


def estimate_item_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ``viewers`` per item and ``period`` (a month or 'all') using only the sketches.

    Multiple sketches for the same month, from separate batches, are merged.
    """
    periods = union_by_name(
        sketches.where("month IS NOT NULL").selectExpr(
            "item_id", "month AS period", "sketch"
        ),
        sketches.selectExpr("item_id", "'all' AS period", "sketch"),
    )
    merged = aggregate_by(
        periods, ["item_id", "period"], sketch="hll_union_agg(sketch)"
    )
    # An unmerged sketch's estimate depends on update order; the self-union removes that dependence.
    return merged.selectExpr(
        "item_id", "period", "hll_sketch_estimate(hll_union(sketch, sketch)) AS viewers"
    )


def score_quantiles(scores: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Return each item's ``score_count`` and observed scores at p50, p90 and p99, within 1 / ``accuracy`` rank error."""
    summary = aggregate_by(
        scores,
        "item_id",
        score_count="count(*)",
        cuts=f"percentile_approx(score, array(0.5D, 0.9D, 0.99D), {accuracy})",
    )
    return summary.selectExpr(
        "item_id", "score_count", "cuts[0] AS p50", "cuts[1] AS p90", "cuts[2] AS p99"
    )


def heavy_hitter_pairs(ratings: DataFrame, min_share: float = 0.0005) -> DataFrame:
    """Return the cells item_a < item_b whose count is at least ``min_share`` of the total over all such cells.

    A cell's count cannot exceed its row's off-diagonal sum, which can be computed without generating pairs.
    At most 2 / ``min_share`` rows reach the threshold, so only pairs of those items are counted, and each
    ``estimate`` is in fact exact.
    """
    row_sums = stage(
        item_totals(ratings).selectExpr("item_id", "total - diagonal AS mass"),
        mass="coalesce(sum(double(mass)), 0) / 2",
    )
    # The tolerance stops floating-point error from dropping a cell that is exactly on the threshold.
    threshold = f"{row_sums.measures['mass'] * min_share * (1 - 1e-12)!r}D"
    heavy_rows = row_sums.where(
        f"mass > 0 AND mass >= {threshold}", rows=math.ceil(2 / min_share)
    )
    candidate_ratings = lookup_join(
        ratings, heavy_rows, "item_id", "left_semi", rescan=True
    )
    cells = count_item_pairs(candidate_ratings).where(
        f"item_a < item_b AND cnt >= {threshold}"
    )
    return cells.selectExpr(*ITEM_PAIR_KEYS, "cnt AS estimate")
