"""Tests for the shuffle volume of random walks when the adjacency lists are too large to broadcast."""

import numpy as np
import pytest

from cotaste.graph.walks import personalized_pagerank
from cotaste.scaling.staging import staging_scope
from tests.support import rows, table
from tests.traffic import session_with_broadcast_limit, measure_stage_io


def test_items_with_same_neighbours_fetch_each_adjacency_list_once(spark):
    counts = 1 + np.outer(np.arange(50), np.arange(50)) % 3
    edges = [(a, b, int(count)) for (a, b), count in np.ndenumerate(counts)]
    edges_df = table(
        session_with_broadcast_limit(spark, 9000),
        edges,
        "item_a long, item_b long, cnt long",
    )
    with staging_scope():
        metrics = measure_stage_io(spark, lambda: rows(personalized_pagerank(edges_df)))
    exact_scores = 0.5 * np.linalg.inv(
        np.eye(50) - 0.5 * counts / counts.sum(axis=1, keepdims=True)
    )
    assert {row[:2] for row in metrics.result} >= {
        (a, b) for a, b in np.argwhere(exact_scores >= 0.005).tolist() if a != b
    }
    assert [row[2] for row in metrics.result] == pytest.approx(
        [exact_scores[row[:2]] for row in metrics.result], abs=0.0015
    )
    assert sum(metrics.shuffled) < len(edges)
