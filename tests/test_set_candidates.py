"""Tests for candidate generation and pruning in the set similarity search."""

import random

from cotaste.operators.sets import (
    pack_sets,
    generate_prefix_candidates,
    prune_candidates,
)
from tests.support import rows, table


def test_prunes_most_low_overlap_pairs_that_share_their_rarest_member(spark):
    rng = random.Random(1)
    sets = [[1000 + owner // 2, *rng.sample(range(60), 11)] for owner in range(200)]
    sets[1] = [*sets[0][:-1], 61]
    members_df = table(
        spark,
        [(owner, item) for owner, items in enumerate(sets) for item in items],
        "owner long, item long",
    )
    unpruned_df = generate_prefix_candidates(
        pack_sets(members_df, "owner", "item").frame, 0.8
    )
    candidates = rows(prune_candidates(unpruned_df, 0.8).select("id_a", "id_b"))
    assert (0, 1) in candidates and len(set(candidates)) < 10
