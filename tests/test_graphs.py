"""Test the iterative graph algorithms against dense linear algebra and on worst-case topologies."""

import random

import numpy as np
import pytest

from cotaste.graph.components import find_item_components
from cotaste.graph.core import compute_k_core
from cotaste.plans import graphs, steps_sql
from tests.support import rows, runs, table

USER_ITEM_SCHEMA = "user_id bigint, item_id bigint"


def build_transition_matrix(dataset):
    entries = dataset.sql(steps_sql.COOCCURRENCE).to_pandas()
    items = np.unique(entries.item_a)
    counts = np.zeros((len(items), len(items)))
    counts[
        np.searchsorted(items, entries.item_a), np.searchsorted(items, entries.item_b)
    ] = entries.cnt
    return items.tolist(), counts / counts.sum(axis=1, keepdims=True)


@runs(graphs.item_pagerank)
def test_pagerank_matches_exact_solution(dataset, outcome):
    items, transitions = build_transition_matrix(dataset)
    exact = np.linalg.solve(
        np.eye(len(items)) - 0.85 * transitions.T,
        np.full(len(items), 0.15) / len(items),
    )
    result = rows(outcome.result)
    assert [item for item, _ in result] == items
    assert [rank for _, rank in result] == pytest.approx(exact, rel=1e-3)


@runs(graphs.related_items_random_walk)
def test_random_walk_probabilities_are_complete_and_within_tolerance(dataset, outcome):
    items, transitions = build_transition_matrix(dataset)
    exact = 0.5 * np.linalg.inv(np.eye(len(items)) - 0.5 * transitions)
    np.fill_diagonal(exact, 0)
    candidates = {
        (items[a], items[b]): exact[a, b] for a, b in zip(*np.nonzero(exact >= 0.002))
    }
    result = rows(outcome.result)
    assert {
        pair for pair, probability in candidates.items() if probability >= 0.005
    } <= {row[:2] for row in result}
    for source, target, probability in result:
        assert abs(probability - candidates.pop((source, target))) <= 0.0015


@pytest.mark.parametrize("shuffled", [False, True])
def test_long_chain_is_one_connected_component(spark, shuffled):
    items = random.Random(4).sample(range(600), 600) if shuffled else range(600)
    chain = [(user, item) for user in range(599) for item in items[user : user + 2]]
    result = rows(
        find_item_components(
            table(spark, [*chain, (-1, 700), (-1, 701), (-2, 800)], USER_ITEM_SCHEMA)
        )
    )
    assert result == [
        *((item, 0, 600) for item in range(600)),
        (700, 700, 2),
        (701, 700, 2),
        (800, 800, 1),
    ]


def test_k_core_cascades_removals_until_convergence(spark):
    biclique = [(user, item) for user in (-1, -2) for item in (-1, 0)]
    chain = [(user, user + offset) for user in range(5) for offset in (0, 1)]
    core = compute_k_core(
        table(spark, [*biclique, *chain, biclique[0]], USER_ITEM_SCHEMA),
        min_items=2,
        min_users=2,
    )
    assert rows(core) == [(-2, -1, 1), (-2, 0, 1), (-1, -1, 2), (-1, 0, 1)]
