"""Offline evaluation: train/test splits, recommendation backtests, and coverage and cost metrics."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from cotaste.frames import USER_ITEM_KEYS, union_by_name, aggregate_by
from cotaste.functions.numbers import round_to_hundredths
from cotaste.functions.times import timestamp_literal
from cotaste.operators.matrix import cooccurrence, with_totals
from cotaste.operators.ratings import current_ratings, distinct_pairs
from cotaste.operators.scoring import RAW_TERM
from cotaste.scaling.groups import with_group_values
from cotaste.scaling.joins import fan_out, lookup_join, tiled_join
from cotaste.scaling.staging import stage


def split_by_time(
    df: DataFrame, cutoff: datetime, column: str = "rated_at"
) -> tuple[DataFrame, DataFrame]:
    """Split into rows before ``cutoff`` and rows at or after it. Rows with a null timestamp are dropped."""
    return df.where(f"{column} < {timestamp_literal(cutoff)}"), df.where(
        f"{column} >= {timestamp_literal(cutoff)}"
    )


def holdout_split(ratings: DataFrame) -> DataFrame:
    """Return current ratings with a ``split``: 'test' for the latest item of users with several, otherwise 'train'."""
    current = with_group_values(
        stage(current_ratings(ratings)),
        "user_id",
        items="count(*)",
        latest="max(struct(rated_at, item_id))",
    )
    split_expr = "IF(items > 1 AND item_id = latest.item_id, 'test', 'train') AS split"
    return current.selectExpr(*USER_ITEM_KEYS, "rating", "rated_at", split_expr)


def mean_test_ratings(test: DataFrame) -> DataFrame:
    """Return the mean test rating per user and item as ``actual``."""
    return aggregate_by(test, USER_ITEM_KEYS, actual="avg(rating)")


class Backtest:
    """Evaluates recommendations built from ``train`` against the items users rated in ``test``.

    A user's targets are the test items they had not rated in training. Only ``users`` with both
    training rows and targets are evaluated, so only their ``ratings`` need to be scored.
    """

    def __init__(self, train: DataFrame, test: DataFrame):
        labeled = union_by_name(
            train.selectExpr(*USER_ITEM_KEYS, "true AS known"),
            test.selectExpr(*USER_ITEM_KEYS, "false AS known"),
        )
        pairs = stage(aggregate_by(labeled, USER_ITEM_KEYS, known="max(known)")).frame
        per_user = aggregate_by(
            pairs, "user_id", trained="max(known)", targets="count_if(NOT known)"
        )
        eligible_users = stage(per_user, keep="trained AND targets > 0")
        self.users = eligible_users.frame
        self.ratings = lookup_join(
            train, eligible_users, "user_id", "left_semi", rescan=True
        )
        self._targets = pairs.where("NOT known")

    def metrics(
        self, recommendations: DataFrame, k_values: Sequence[int] = (1, 5, 10)
    ) -> DataFrame:
        """Return precision, recall and hit rate at each ``k`` in ``k_values``, averaged over users."""
        per_user = aggregate_by(
            union_by_name(
                self.users,
                recommendations.join(self._targets, USER_ITEM_KEYS, "left_semi"),
            ),
            "user_id",
            targets="max(targets)",
            **{f"hits_{k}": f"count_if(rank <= {k})" for k in k_values},
        )
        metric_structs = ", ".join(
            f"struct({k} AS k, count(*) AS user_count, avg(hits_{k} / {k}) AS precision,"
            f" avg(hits_{k} / targets) AS recall, avg(least(hits_{k}, 1)) AS hit_rate)"
            for k in k_values
        )
        return aggregate_by(
            per_user, [], by_depth=f"array({metric_structs})"
        ).selectExpr("inline(by_depth)")


def predict_from_neighbors(train: DataFrame, target_pairs: DataFrame) -> DataFrame:
    """Add a ``predicted`` rating and its ``source`` to ``target_pairs``, which must be distinct.

    The prediction is the mean of the user's ratings of other items, weighted by their co-occurrence with
    the target item ('neighbors'). It falls back to the 'item_mean' and then to the 'global_mean'.
    """
    target_pairs = stage(target_pairs).frame
    pair_totals = stage(
        aggregate_by(train, USER_ITEM_KEYS, times="count(*)", points="sum(rating)")
    ).frame
    item_stats = stage(
        aggregate_by(pair_totals, "item_id", times="sum(times)", points="sum(points)"),
        mean="sum(points) / sum(times)",
    )
    neighbors = cooccurrence(train).where("item_a <> item_b")
    cells = neighbors.selectExpr("item_a AS source_item", "item_b AS item_id", "cnt")
    source_ratings = tiled_join(
        target_pairs.select(*USER_ITEM_KEYS),
        pair_totals.withColumnRenamed("item_id", "source_item"),
        "user_id",
    )
    estimates = aggregate_by(
        lookup_join(source_ratings, cells, ["source_item", "item_id"]),
        USER_ITEM_KEYS,
        estimate="sum(points * cnt) / sum(times * cnt)",
    )
    item_means = item_stats.select("item_id", "points / times AS item_mean")
    global_mean_literal = (
        "NULL"
        if item_stats.measures["mean"] is None
        else f"'{item_stats.measures['mean']!r}'"
    )
    return lookup_join(
        target_pairs.join(estimates, USER_ITEM_KEYS, "left"),
        item_means,
        "item_id",
        "left",
    ).selectExpr(
        *target_pairs.columns,
        f"coalesce(estimate, item_mean, double({global_mean_literal})) AS predicted",
        "CASE WHEN estimate IS NOT NULL THEN 'neighbors' WHEN item_mean IS NOT NULL THEN 'item_mean'"
        " ELSE 'global_mean' END AS source",
    )


def item_exposure(recommendations: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each rated item's distinct ``raters``, the number of ``lists`` it is in and its ``mean_rank`` in them."""
    combined = union_by_name(
        distinct_pairs(ratings), recommendations.select("item_id", "rank")
    )
    return aggregate_by(
        combined,
        "item_id",
        raters="count(user_id)",
        lists="count(rank)",
        mean_rank="avg(rank)",
    )


def rounding_loss(ratings: DataFrame) -> DataFrame:
    """Return, per candidate item, how many score terms round to zero and the term sum before and after rounding.

    A term does not depend on the user, so equal ratings of an item are evaluated once and weighted by their count.
    """
    histogram = stage(
        aggregate_by(
            ratings.withColumnRenamed("item_id", "item_a"),
            ["item_a", "rating"],
            times="count(*)",
        )
    )
    terms = (
        fan_out(histogram.frame, with_totals(stage(cooccurrence(ratings))), "item_a")
        .selectExpr("item_b AS item_id", "times", f"{RAW_TERM} AS raw_term")
        .selectExpr("*", f"{round_to_hundredths('raw_term')} AS rounded")
    )
    return aggregate_by(
        terms,
        "item_id",
        terms="sum(times)",
        zeroed_terms="sum(IF(raw_term <> 0 AND rounded = 0, times, 0))",
        raw_sum="sum(raw_term * times)",
        rounded_sum="sum(rounded * times) / 100D",
    )


def user_fanout(ratings: DataFrame) -> DataFrame:
    """Return each user's compute cost: the pairs they add to the matrix and the terms needed to score them."""
    degrees = aggregate_by(
        cooccurrence(ratings).selectExpr("item_a AS item_id"),
        "item_id",
        degree="count(*)",
    )
    counts = lookup_join(
        aggregate_by(ratings, USER_ITEM_KEYS, times="count(*)"), degrees, "item_id"
    )
    user_stats = stage(
        aggregate_by(
            counts,
            "user_id",
            rating_count="sum(times)",
            distinct_items="count(*)",
            pair_count="sum(times) * sum(times)",
            term_count="sum(times * degree)",
        ),
        pairs="coalesce(sum(double(pair_count)), 1)",
    )
    share_expr = f"pair_count / {user_stats.measures['pairs']!r}D AS pair_share"
    return user_stats.frame.selectExpr(
        "user_id",
        "rating_count",
        "distinct_items",
        "pair_count",
        share_expr,
        "term_count",
    )
