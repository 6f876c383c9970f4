"""Compare shortlist-based greedy maximum coverage with a reference that recomputes every gain after each pick."""

import random

import pytest

from cotaste.operators.coverage import covering_items
from cotaste.plans.lists import onboarding_items
from tests.support import rows, runs, collect_sets_by_key, table


def select_greedy_cover(users_by_item, max_items):
    all_users, covered, selected = set().union(*users_by_item.values()), set(), []
    while covered < all_users and len(selected) < max_items:
        item = min(
            users_by_item,
            key=lambda candidate: (-len(users_by_item[candidate] - covered), candidate),
        )
        marginal_gain = len(users_by_item[item] - covered)
        covered |= users_by_item[item]
        selected.append(
            (
                len(selected) + 1,
                item,
                marginal_gain,
                len(covered),
                len(covered) / len(all_users),
            )
        )
    return selected


@pytest.mark.parametrize(("session", "shortlist"), [("spark", 1), ("cramped", 4)])
def test_shortlist_size_does_not_affect_selection(request, session, shortlist):
    rng = random.Random(1)
    users_by_item = {item: set(rng.sample(range(30), 25)) for item in range(20, 26)}
    users_by_item |= {item: {0, *rng.sample(range(60), 4)} for item in range(-5, 20)}
    pairs = [
        (user, item) for item, users in users_by_item.items() for user in users
    ] * 2
    pairs_df = table(
        request.getfixturevalue(session), pairs, "user_id long, item_id long"
    )
    assert rows(covering_items(pairs_df, 7, shortlist)) == select_greedy_cover(
        users_by_item, 7
    )


@runs(onboarding_items)
def test_onboarding_items_match_greedy_cover(query, dataset, outcome):
    assert outcome.result.column_names == [
        "rank",
        "item_id",
        "new_users",
        "covered_users",
        "coverage",
    ]
    assert rows(outcome.result) == select_greedy_cover(
        collect_sets_by_key(dataset.watches(), "item_id", "user_id"), 30
    )
