"""Tests for diversity re-ranking of candidate pools when the similarity table is too large to broadcast."""

import random

from cotaste.operators.recommendations import diversify
from tests.support import rows, table
from tests.traffic import session_with_broadcast_limit, measure_stage_io


def test_candidate_pool_is_shuffled_as_single_row_between_iterations(spark):
    rng = random.Random(1)
    candidates = [
        (user, item, rng.randint(-2, 9) / 2)
        for user in range(200)
        for item in rng.sample(range(30), 20)
    ]
    similarity_rows = [
        (a, b, rng.randint(1, 8) / 8)
        for a in range(30)
        for b in range(a + 1, 30)
        if rng.random() < 0.5
    ]

    def collect_diversified(session):
        candidates_df = table(
            session, candidates, "user_id long, item_id long, score double"
        )
        return rows(
            diversify(
                candidates_df,
                table(
                    session, similarity_rows, "item_a long, item_b long, jaccard double"
                ),
            )
        )

    similarity = {frozenset((a, b)): value for a, b, value in similarity_rows}
    expected = []
    for user in range(200):
        remaining = {
            item: (score, 0)
            for candidate_user, item, score in candidates
            if candidate_user == user
        }
        for rank in range(1, 6):
            selected = min(
                remaining,
                key=lambda item: (-remaining[item][0] * (1 - remaining[item][1]), item),
            )
            expected.append((user, rank, selected, remaining.pop(selected)[0]))
            remaining = {
                i: (s, max(max_sim, similarity.get(frozenset((i, selected)), 0)))
                for i, (s, max_sim) in remaining.items()
            }
    metrics = measure_stage_io(
        spark, lambda: collect_diversified(session_with_broadcast_limit(spark, 5000))
    )
    assert metrics.result == expected
    assert sum(metrics.shuffled) < 2 * len(candidates)
