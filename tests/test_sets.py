"""Tests that set similarity searches are complete and are not slowed by members common to nearly every set."""

import random
from itertools import combinations

import pytest

from cotaste.operators.accounts import find_suspicious_accounts
from cotaste.operators.sets import (
    find_best_matches,
    approx_nearest_sets,
    pack_sets,
    generate_prefix_candidates,
    find_similar_pairs,
)
from tests.support import rows, table


def create_ratings_df(spark, sets):
    return table(
        spark,
        [(user, item) for user, items in enumerate(sets) for item in items],
        "user_id long, item_id long",
    )


def create_packed_sets_df(spark, sets):
    return pack_sets(create_ratings_df(spark, sets), "user_id", "item_id")


def find_exact_similar_pairs(sets, min_jaccard):
    scored_pairs = (
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
    )
    return [pair for pair in scored_pairs if pair[3] >= min_jaccard]


@pytest.mark.parametrize(("least", "members", "largest"), [(0.4, 25, 4), (0.8, 14, 9)])
def test_bucket_refinement_preserves_all_similar_pairs(
    cramped, least, members, largest
):
    rng = random.Random(1)
    sets = [
        set(rng.sample(range(members), rng.randint(1, largest))) for _ in range(1200)
    ]
    assert rows(
        find_similar_pairs(create_packed_sets_df(cramped, sets), least)
    ) == find_exact_similar_pairs(sets, least)


def test_member_common_to_all_sets_generates_no_candidates(spark):
    assert (
        generate_prefix_candidates(
            create_packed_sets_df(
                spark, [{-1, unique_item} for unique_item in range(4000)]
            ).frame,
            0.4,
        ).count()
        == 0
    )


def test_false_positive_candidates_grow_subquadratically_with_few_distinct_members(
    spark,
):
    rng = random.Random(2)
    sets = [set(rng.sample(range(80), 10)) for _ in range(16_000)]
    small_count, large_count = (
        generate_prefix_candidates(
            create_packed_sets_df(spark, sets[:num_sets]).frame, 0.8
        ).count()
        for num_sets in (2000, 16_000)
    )
    assert large_count <= 16 * small_count and large_count <= 20 * len(sets)


@pytest.mark.parametrize(
    ("session", "core", "least"), [("spark", 18, 0.8), ("cramped", 5, 0.6)]
)
def test_best_matches_in_and_around_near_duplicate_cluster_equal_brute_force(
    request, session, core, least
):
    rng, best_matches = random.Random(5), {}
    sets = [
        {
            *rng.sample(range(core), core - rng.choice([0, 0, 1])),
            *rng.sample(range(50, 200), rng.randint(0, 3)),
        }
        for _ in range(500)
    ]
    sets += [
        set(rng.sample(range(core - 3, core + 6), rng.randint(1, 5)))
        for _ in range(150)
    ]
    for a, b, overlap, jaccard in sorted(
        find_exact_similar_pairs(sets, least), key=lambda pair: -pair[3]
    ):
        if overlap >= 3:
            best_matches.setdefault(a, (a, b, jaccard))
            best_matches.setdefault(b, (b, a, jaccard))
    assert rows(
        find_best_matches(
            create_packed_sets_df(request.getfixturevalue(session), sets), least, 3
        )
    ) == sorted(best_matches.values())


def test_near_duplicate_cluster_does_not_generate_all_pairs(spark):
    rng = random.Random(6)
    near_duplicates = [
        {*range(20), *rng.sample(range(100, 5000), 2)} for _ in range(6000)
    ]
    assert generate_prefix_candidates(
        create_packed_sets_df(spark, near_duplicates).frame, 0.8, closest_only=True
    ).count() <= 20 * len(near_duplicates)


def test_approx_nearest_sets_is_independent_of_window_size(spark):
    rng = random.Random(3)
    packed_sets = create_packed_sets_df(
        spark, [set(rng.sample(range(30), rng.randint(1, 8))) for _ in range(400)]
    )
    assert rows(approx_nearest_sets(packed_sets, 5, stretch=7)) == rows(
        approx_nearest_sets(packed_sets, 5, stretch=10**9)
    )


def test_nearly_all_cloned_accounts_are_flagged(spark):
    rng = random.Random(4)
    sets = [set(rng.sample(range(80), rng.randint(11, 25))) for _ in range(900)]
    sets += [
        {*rng.sample(sorted(items), len(items) - len(items) // 10), rng.randrange(80)}
        for items in sets[:300]
    ]
    cloned = {
        user
        for a, b, overlap, _ in find_exact_similar_pairs(sets, 0.8)
        if overlap >= 10
        for user in (a, b)
    }
    ratings_df = create_ratings_df(spark, sets).selectExpr(
        "*", "3D AS rating", "timestamp(NULL) AS rated_at"
    )
    flagged = {
        row[0]
        for row in rows(
            find_suspicious_accounts(ratings_df, ratings_df).where("reasons = 'cloned'")
        )
    }
    assert flagged <= cloned and len(flagged) >= 0.95 * len(cloned) > 500


def test_clones_are_flagged_among_many_similar_accounts(spark):
    # Synthetic accounts: 200 that match only the first account, at a Jaccard of exactly 0.8, plus a near-duplicate cluster.
    shared_items = set(range(12))
    sets = [
        shared_items,
        *(shared_items | {start, start + 1, start + 2} for start in range(100, 700, 3)),
    ]
    sets += [set(range(20, 32))] * 3 + [set(range(20, 33))]
    best_matches = {}
    for a, b, _, jaccard in sorted(
        find_exact_similar_pairs(sets, 0.8), key=lambda pair: -pair[3]
    ):
        best_matches.setdefault(a, (a, b, jaccard))
        best_matches.setdefault(b, (b, a, jaccard))
    ratings_df = create_ratings_df(spark, sets).selectExpr(
        "*", "3D AS rating", "timestamp(NULL) AS rated_at"
    )
    flagged = rows(
        find_suspicious_accounts(ratings_df, ratings_df).select(
            "user_id", "closest_user", "closest_jaccard"
        )
    )
    assert len(flagged) == len(sets)
    assert flagged == sorted(best_matches.values())
