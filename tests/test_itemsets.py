"""Compare frequent itemset mining with a brute-force count of basket subsets."""

import random
from collections import Counter
from itertools import combinations

import pytest

from cotaste.operators.itemsets import mine_frequent_itemsets
from cotaste.scaling.staging import stage
from tests.support import table


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_support_counts_include_full_catalog_baskets(request, session):
    rng = random.Random(1)
    baskets = [
        range(24),
        range(24),
        *(sorted(rng.sample(range(24), 5)) for _ in range(30)),
    ]
    pairs = [(user, item) for user, basket in enumerate(baskets) for item in basket]
    staged_pairs = stage(
        table(request.getfixturevalue(session), pairs, "user_id bigint, item_id bigint")
    )
    supports = Counter(
        items
        for basket in baskets
        for size in (1, 2, 3)
        for items in combinations(basket, size)
    )
    actual = mine_frequent_itemsets(staged_pairs, min_support=4, max_size=3).collect()
    expected = [(items, support) for items, support in supports.items() if support >= 4]
    assert sorted((tuple(row.items), row.support) for row in actual) == sorted(expected)
    assert max(len(row.items) for row in actual) == 3
