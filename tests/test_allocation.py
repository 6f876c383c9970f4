"""Test frontier-based deferred acceptance against the greedy reference algorithm that defines the allocation."""

import random
from collections import Counter

import pytest
from cotaste.plans.common_sql import BASE_SCORES_CTE
from cotaste.plans.lists import allocate_recommendations
from tests.support import rows, runs, table

SCORES = "user_id long, item_id long, score double"
QUOTAS = "item_id long, quota long"


def allocate_greedily(scores, quotas, max_per_user):
    allocations = []
    user_counts = Counter()
    item_counts = Counter()
    for user, item, score in sorted(scores, key=lambda row: (-row[2], row)):
        if user_counts[user] < max_per_user and item_counts[item] < quotas.get(item, 0):
            user_counts[user], item_counts[item] = (
                user_counts[user] + 1,
                item_counts[item] + 1,
            )
            allocations.append((user, user_counts[user], item, score))
    return sorted(allocations)


@runs(allocate_recommendations)
@pytest.mark.parametrize("dataset", ["sample", "medium", "odd", "empty"], indirect=True)
def test_allocates_unwatched_pairs_with_rater_count_as_item_quota(
    query, dataset, outcome
):
    scores = rows(
        dataset.sql(
            f"WITH {BASE_SCORES_CTE} FROM scores ANTI JOIN watches USING (user_id, item_id)"
        )
    )
    quotas = dataset.ratings().groupby("item_id").user_id.nunique().to_dict()
    assert rows(outcome.result) == allocate_greedily(scores, quotas, 3)
