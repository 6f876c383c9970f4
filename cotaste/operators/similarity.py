"""Exact item-item similarity measures."""

from pyspark.sql import DataFrame

from cotaste.frames import ITEM_PAIR_KEYS, aggregate_by
from cotaste.operators.matrix import (
    cooccurrence,
    symmetrize,
    normalize_cells,
    count_item_pairs,
)
from cotaste.operators.ratings import current_ratings
from cotaste.scaling.joins import lookup_join
from cotaste.scaling.pairs import member_pairs
from cotaste.scaling.ranking import top_per_group
from cotaste.scaling.staging import Staged, stage, ensure_staged

# Chi-squared critical value for p = 0.001 with one degree of freedom.
SIGNIFICANT_LLR = 10.83


def item_overlaps(pair_counts: DataFrame | Staged) -> DataFrame:
    """Return the off-diagonal cells from ``count_item_pairs`` with both items' user counts and ``jaccard`` similarity."""
    pair_counts = ensure_staged(pair_counts)
    user_counts = stage(
        pair_counts.frame.where("item_a = item_b").selectExpr(
            "item_a AS item_id", "common_users AS users"
        )
    )
    pairs = pair_counts.where("item_a < item_b").select(*ITEM_PAIR_KEYS, "common_users")
    for side in "ab":
        pairs = lookup_join(
            pairs,
            user_counts.select(f"item_id AS item_{side}", f"users AS users_{side}"),
            f"item_{side}",
        )
    return pairs.selectExpr(
        "*", "common_users / (users_a + users_b - common_users) AS jaccard"
    )


def top_neighbors(cells: DataFrame, score_column: str, count: int) -> DataFrame:
    """Return each row's top ``count`` off-diagonal cells by ``score_column``; ties go to the smaller item_b."""
    return top_per_group(
        cells.where("item_a <> item_b"), "item_a", f"{score_column} DESC, item_b", count
    )


def similar_items(ratings: DataFrame, count: int = 10) -> DataFrame:
    """Return each item's ``count`` nearest neighbours by the Jaccard similarity of their raters."""
    overlaps = symmetrize(
        item_overlaps(count_item_pairs(ratings)), "common_users", "jaccard"
    )
    nearest = top_neighbors(overlaps, "jaccard", count)
    return nearest.selectExpr(
        "item_a AS item_id", "rank", "item_b AS neighbor_id", "common_users", "jaccard"
    )


def top_cooccurring_items(rows: DataFrame, basket: str, count: int = 5) -> DataFrame:
    """Return each item's top ``count`` neighbours by normalised co-occurrence within ``basket``."""
    nearest = top_neighbors(
        normalize_cells(stage(cooccurrence(rows, basket))), "weight", count
    )
    return nearest.selectExpr(
        "item_a AS item_id", "rank", "item_b AS neighbor_id", "cnt", "weight"
    )


def significant_pairs(
    ratings: DataFrame, min_llr: float = SIGNIFICANT_LLR
) -> DataFrame:
    """Return item pairs with significantly more common raters than expected, by Dunning's log-likelihood ratio."""
    total_users = f"{ratings.select('user_id').distinct().count()}D"
    only_a = "(users_a - common_users)"
    only_b = "(users_b - common_users)"
    not_a = f"({total_users} - users_a)"
    not_b = f"({total_users} - users_b)"
    # The 2x2 contingency table: each observed count with the row and column totals that give its expected count.
    contingency_table = [
        ("common_users", "users_a", "users_b"),
        (only_a, "users_a", not_b),
        (only_b, not_a, "users_b"),
        (f"({not_a} - {only_b})", not_a, not_b),
    ]
    log_ratio_sum = " + ".join(
        f"IF({observed} > 0, {observed} * ln({observed} * {total_users} / (double({row_total}) * {column_total})), 0D)"
        for observed, row_total, column_total in contingency_table
    )
    pair_stats = item_overlaps(count_item_pairs(ratings)).selectExpr(
        *ITEM_PAIR_KEYS,
        "common_users",
        f"common_users * {total_users} / (double(users_a) * users_b) AS lift",
        f"2 * ({log_ratio_sum}) AS llr",
    )
    return pair_stats.where(f"lift > 1 AND llr >= {min_llr}D")


def rating_similarity(ratings: DataFrame, min_users: int = 5) -> DataFrame:
    """Compute ``cosine`` and ``pearson`` on current ratings for item pairs with at least ``min_users`` common raters.

    Both use only the common raters. Items with too few raters of their own are dropped before pairing.
    """
    current = stage(current_ratings(ratings).drop("rated_at"))
    eligible = stage(
        aggregate_by(current.frame, "item_id", users="count(*)"),
        keep=f"users >= {min_users}",
    )
    pairs = member_pairs(
        lookup_join(current, eligible, "item_id", "left_semi"),
        "user_id",
        "item_id",
        rating="max(rating)",
    )
    similarities = aggregate_by(
        pairs.selectExpr(
            "a.item_id AS item_a",
            "b.item_id AS item_b",
            "a.rating AS x",
            "b.rating AS y",
        ),
        ITEM_PAIR_KEYS,
        common_users="count(*)",
        cosine="try_divide(sum(x * y), sqrt(sum(x * x) * sum(y * y)))",
        # Detect constant ratings with min and max, because their computed variance may not be exactly zero.
        pearson="IF(min(x) < max(x) AND min(y) < max(y),"
        " try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y))), NULL)",
    )
    return similarities.where(f"common_users >= {min_users}")
