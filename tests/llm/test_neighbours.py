"""Tests for nearest-neighbour search against brute-force inner products."""

import math
from itertools import product

import numpy as np
import pytest

from cotaste.llm.multiprobe import TuningSample, generate_perturbations
from cotaste.llm.neighbours import exact_neighbours, nearest_neighbours
from cotaste.llm.queries import embedding_neighbours
from tests.llm.corpus import add_conflicting_columns
from tests.support import rows, table

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"
INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [math.nan, 1.0],
    [math.inf, 1.0],
    [1.0, -math.inf],
]


def find_exact_neighbours(vectors, query_id, k):
    scores = (vectors * vectors[query_id]).cumsum(axis=1)[:, -1]
    top_ids = [
        vec_id
        for vec_id in np.lexsort((np.arange(len(vectors)), -scores))
        if vec_id != query_id
    ][:k]
    return [
        (query_id, rank, vec_id, scores[vec_id])
        for rank, vec_id in enumerate(top_ids, 1)
    ]


def clustered(random):
    vectors = random.normal(size=(40, 24))[
        random.integers(40, size=3000)
    ] + 0.4 * random.normal(size=(3000, 24))
    return vectors * random.lognormal(sigma=0.5, size=(3000, 1))


@pytest.mark.parametrize(
    "make",
    [clustered, lambda random: random.normal(size=(3000, 24))],
    ids=["clustered", "even"],
)
def test_recall_generalises_beyond_tuning_queries(spark, make):
    vectors = make(np.random.default_rng(1))
    vectors_df = add_conflicting_columns(
        table(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA),
        "vector",
        "bucket",
        "score",
    )
    actual = rows(
        nearest_neighbours(
            vectors_df, vectors_df.where("vec_id % 5 = 0"), count=10, tile_bytes=200_000
        )
    )
    expected = [
        row
        for query_id in range(0, 3000, 5)
        for row in find_exact_neighbours(vectors, query_id, 10)
    ]
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert [row[3] for row in actual] == pytest.approx(
        [vectors[row[0]] @ vectors[row[2]] for row in actual], rel=1e-12
    )
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.92 * len(expected)


def test_duplicate_vectors_across_tiles_break_ties_by_lowest_id(cramped):
    vectors = np.random.default_rng(2).normal(size=(300, 6))
    vectors[::3] = 3 * vectors[0]
    vectors_df = table(
        cramped, [*enumerate(vectors.tolist()), (3, vectors[3].tolist())], VECTOR_SCHEMA
    )
    expected = [
        row
        for query_id in range(0, 300, 3)
        for row in find_exact_neighbours(vectors, query_id, 5)
    ]
    for search in (exact_neighbours, nearest_neighbours):
        assert (
            rows(
                search(
                    vectors_df,
                    vectors_df.where("vec_id % 3 = 0"),
                    count=5,
                    tile_bytes=2000,
                )
            )
            == expected
        )


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [(0, [1.0, 2.0]), (1, [-3.0]), (2, [0.5, 0.5, 9.0])]
    vectors_df = table(
        spark,
        [*valid_rows, (None, [1.0, 1.0]), *enumerate(INVALID_VECTORS, 10)],
        VECTOR_SCHEMA,
    )
    expected = [
        (0, 1, 2, 1.5),
        (0, 2, 1, -3),
        (1, 1, 2, -1.5),
        (1, 2, 0, -3),
        (2, 1, 0, 1.5),
        (2, 2, 1, -1.5),
    ]
    assert rows(nearest_neighbours(vectors_df, vectors_df)) == expected


@pytest.mark.parametrize("scale", [1e-120, 1.0, 1e120])
def test_ranking_is_exact_beyond_float32_precision_and_range(spark, scale):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(200, 8))
    vectors[::2] = 2 * vectors[0] + 1e-9 * rng.normal(size=(100, 8))
    vectors *= scale
    vectors_df = table(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    expected = [
        row
        for query_id in range(10)
        for row in find_exact_neighbours(vectors, query_id, 5)
    ]
    assert (
        rows(exact_neighbours(vectors_df, vectors_df.where("vec_id < 10"), count=5))
        == expected
    )


def test_vectors_sharing_query_id_do_not_displace_neighbours(spark):
    vectors_df = table(
        spark,
        [(0, [9.0]), (0, [8.0]), (0, [7.0]), (1, [3.0]), (2, [2.0]), (3, [1.0])],
        VECTOR_SCHEMA,
    )
    assert rows(
        exact_neighbours(vectors_df, table(spark, [(0, [1.0])], VECTOR_SCHEMA), count=2)
    ) == [(0, 1, 1, 3), (0, 2, 2, 2)]


def test_no_candidates_or_no_queries_returns_no_rows(spark):
    empty_df = table(spark, [], VECTOR_SCHEMA)
    single_df = table(spark, [(1, [1.0])], VECTOR_SCHEMA)
    assert [
        rows(nearest_neighbours(*pair))
        for pair in (
            (empty_df, single_df),
            (single_df, empty_df),
            (single_df, single_df),
        )
    ] == [[]] * 3


def test_probes_cover_all_adjacent_buckets_in_order_of_expected_distance():
    probes = generate_perturbations(3, 1000)
    offsets = probes[:, :3].astype(int) - probes[:, :2:-1]
    assert sorted(map(tuple, offsets.tolist())) == list(product((-1, 0, 1), repeat=3))
    boundary_distances = np.sort(
        np.random.default_rng(3).random((200_000, 3)) / 2, axis=1
    )
    distances = probes @ np.square(
        np.hstack([boundary_distances, 1 - boundary_distances[:, ::-1]])
    ).mean(axis=0)
    assert (np.diff(distances) > -0.002).all()


def test_candidate_colliding_in_multiple_hash_tables_is_scored_once(spark, monkeypatch):
    tuning_results = []
    original_cheapest = TuningSample.cheapest
    monkeypatch.setattr(
        TuningSample,
        "cheapest",
        lambda *args: tuning_results.append(original_cheapest(*args))
        or tuning_results[0],
    )
    vectors = np.random.default_rng(4).normal(size=(6000, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors_df = table(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    neighbours_df = nearest_neighbours(
        vectors_df,
        vectors_df.where("vec_id % 20 = 0"),
        count=10,
        tile_bytes=200_000,
        costs=True,
    )
    query_stats = rows(
        neighbours_df.select("query_id", "n_scored", "tuned_recall").distinct()
    )

    (lsh,) = tuning_results
    collisions = np.array(
        [
            np.isin(lsh.buckets(vectors), probed)
            for probed in lsh.probed_buckets(vectors[::20])
        ]
    )
    assert [row[1] for row in query_stats] == collisions.any(axis=2).sum(
        axis=1
    ).tolist()
    assert (
        collisions.sum() > collisions.any(axis=2).sum()
        and collisions.any(axis=2).mean() < 1 / 6
    )
    assert {row[2] for row in query_stats} == {lsh.recall} and lsh.recall >= 0.94


def test_unreachable_recall_target_falls_back_to_exhaustive_search(spark):
    vectors = np.random.default_rng(5).normal(size=(300, 40))
    vectors_df = table(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    neighbours_df = nearest_neighbours(
        vectors_df,
        vectors_df.where("vec_id < 50"),
        count=5,
        recall=0.999,
        max_probes=1,
        costs=True,
    )
    assert rows(neighbours_df) == [
        (*row, 300, 1.0)
        for query_id in range(50)
        for row in find_exact_neighbours(vectors, query_id, 5)
    ]


def test_embedding_neighbours_query_reaches_90_percent_recall_without_scoring_all_rows(
    spark, medium_dir
):
    vectors = np.array(
        [row[1] for row in rows(spark.read.parquet(f"{medium_dir}/embeddings.parquet"))]
    )
    actual = rows(embedding_neighbours(spark, medium_dir))
    expected = {
        (row[0], row[2])
        for query_id in range(0, len(vectors), 20)
        for row in find_exact_neighbours(vectors, query_id, 20)
    }
    assert len(actual) == len(expected) and len(
        {(row[0], row[2]) for row in actual} & expected
    ) >= 0.9 * len(expected)
    assert np.mean([row[4] for row in actual]) < 0.9 * len(vectors)
