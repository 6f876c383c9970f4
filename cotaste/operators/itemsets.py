"""Frequent itemset and association rule mining."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame

from cotaste.frames import union_by_name, aggregate_by
from cotaste.operators.ratings import distinct_pairs
from cotaste.scaling.joins import lookup_join
from cotaste.scaling.pairs import member_pairs
from cotaste.scaling.staging import Staged, stage


def mine_frequent_itemsets(pairs: Staged, min_support: int, max_size: int) -> DataFrame:
    """Return the sets of up to ``max_size`` sorted ``items`` whose user ``support`` is at least ``min_support``.

    ``pairs`` holds distinct (user_id, item_id) rows. As in Apriori, itemsets grow by one item per pass: two of a user's
    frequent itemsets that differ only in their last item form a candidate. A user with many itemsets is spread across
    tasks, and candidates are counted in the task that generates them. Unlike FP-growth, this stops at ``max_size``, so
    a group of accounts sharing thirty items does not produce 2^30 itemsets.
    """
    candidates = pairs.frame.selectExpr("user_id", "array(item_id) AS items")
    frequent_by_size = []
    for size in range(1, max_size + 1):
        frequent = stage(
            aggregate_by(candidates, "items", support="count(*)"),
            keep=f"support >= {min_support}",
        )
        frequent_by_size.append(frequent.frame)
        if not frequent.rows or size == max_size:
            break
        candidates = _extend_itemsets(
            lookup_join(candidates, frequent, "items", "left_semi", rescan=True)
        )
    return union_by_name(*frequent_by_size)


def _extend_itemsets(user_itemsets: DataFrame) -> DataFrame:
    """Generate candidates by merging each pair of a user's ``items`` sets that differ only in their last item."""
    with_prefix = user_itemsets.selectExpr(
        "user_id",
        "slice(items, 1, size(items) - 1) AS stem",
        "element_at(items, -1) AS item_id",
    )
    same_prefix_pairs = member_pairs(
        stage(with_prefix).frame, ["user_id", "stem"], "item_id"
    )
    return same_prefix_pairs.selectExpr(
        "user_id", "concat(stem, array(a.item_id, b.item_id)) AS items"
    )


def mine_association_rules(
    ratings: DataFrame,
    min_users: int = 5,
    min_share: Fraction = Fraction(1, 200),
    min_confidence: float = 0.25,
    max_size: int = 4,
) -> DataFrame:
    """Mine rules "users who rated ``antecedent`` also rated ``consequent``", with support, confidence and lift.

    A rule's full itemset must be shared by at least ``min_users`` users and by at least ``min_share`` of all users.
    """
    pairs = stage(distinct_pairs(ratings))
    total_users = pairs.frame.select("user_id").distinct().count()
    itemsets = stage(
        mine_frequent_itemsets(
            pairs, max(min_users, math.ceil(total_users * min_share)), max_size
        )
    )
    rules = (
        itemsets.frame.where("size(items) > 1")
        .selectExpr("*", "explode(items) AS consequent")
        .selectExpr("array_remove(items, consequent) AS given", "consequent", "support")
    )
    rules = lookup_join(
        rules, itemsets.select("items AS given", "support AS given_support"), "given"
    )
    confident_rules = rules.selectExpr(
        "*", "support / given_support AS confidence"
    ).where(f"confidence >= {min_confidence}D")
    item_support = itemsets.where("size(items) = 1").select(
        "items[0] AS consequent", "support AS raters"
    )
    return lookup_join(confident_rules, item_support, "consequent").selectExpr(
        "array_join(CAST(given AS array<string>), ',') AS antecedent",
        "consequent",
        "support",
        "confidence",
        f"confidence * {total_users} / raters AS lift",
    )
