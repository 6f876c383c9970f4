"""Tests for recommendation scoring on cases small enough to verify by hand."""

import random
from collections import Counter

import pytest

from cotaste.operators.matrix import cooccurrence, item_totals, row_totals
from cotaste.operators.recommendations import recommend
from cotaste.operators.scoring import Scorer
from cotaste.scaling.staging import staging_scope
from cotaste.schemas import SchemaError
from tests import example
from tests.support import rows, table

RATINGS = "user_id bigint, item_id bigint, rating double"
CELLS = "item_a bigint, item_b bigint, cnt bigint"


@pytest.fixture
def ratings(spark):
    return table(spark, example.RATINGS, RATINGS)


@pytest.fixture
def titles(spark):
    title_rows = [(item, item, title) for item, title in example.TITLES.items()]
    return table(spark, title_rows, "seq int, item_id int, title string")


def test_matrix_and_totals_match_example(ratings):
    assert rows(cooccurrence(ratings)) == example.MATRIX
    assert [total for _, total, _ in rows(item_totals(ratings))] == [
        21,
        13,
        17,
        18,
        10,
        10,
        4,
    ]


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_scores_match_example_exactly(request, session):
    ratings_df = table(request.getfixturevalue(session), example.RATINGS, RATINGS)
    assert rows(Scorer.from_ratings(ratings_df).scores(ratings_df)) == example.SCORES


def test_history_defaults_to_ratings(ratings, titles):
    assert rows(recommend(ratings, titles)) == example.RECOMMENDATIONS


def test_only_the_given_history_is_excluded(spark, ratings, titles):
    history_df = table(
        spark, [(1, 10001), (None, 10002), (9, 10003)], "user_id int, item_id int"
    )
    assert (
        rows(recommend(ratings, titles, history_df).drop("title")) == example.SCORES[1:]
    )


def test_schema_error_reports_missing_and_mistyped_columns(ratings, titles):
    with pytest.raises(SchemaError, match="ratings: column rating is missing"):
        recommend(ratings.drop("rating"), titles)
    with pytest.raises(
        SchemaError, match="history: column item_id is string, not bigint"
    ):
        recommend(
            ratings, titles, ratings.selectExpr("user_id", "string(item_id) AS item_id")
        )


@pytest.mark.parametrize(
    ("rated", "expected"),
    [
        pytest.param(
            [(1, 1, 4.0), (1, 1, 2.0), (1, 2, 3.0)],
            [(1, 1, 5.0), (1, 2, 5.0)],
            id="repeats multiply",
        ),
        pytest.param(
            [(1, 1, 5.0), (2, 2, 3.0)],
            [(1, 1, 5.0), (2, 2, 3.0)],
            id="unconnected items",
        ),
        pytest.param(
            [(1, 1, 0.0), (2, 1, -2.0), (2, 2, 4.0)],
            [(1, 1, 0.0), (1, 2, 0.0), (2, 1, 0.0), (2, 2, 1.0)],
            id="zero and negative",
        ),
        pytest.param(
            [(1, 1, 2.0**900), (2, 2, 3.0)],
            [(1, 1, 2.0**900), (2, 2, 3.0)],
            id="absurd rating",
        ),
    ],
)
def test_scores_with_matrix_built_from_ratings(spark, rated, expected):
    ratings_df = table(spark, rated, RATINGS)
    assert rows(Scorer.from_ratings(ratings_df).scores(ratings_df)) == expected


@pytest.mark.parametrize(
    ("cells", "rated", "expected"),
    [
        pytest.param(
            [(1, 1, 1), (1, 2, 3), (2, 2, 2)],
            (1, 1, 4.0),
            [(1, 1, 1.0), (1, 2, 6.0)],
            id="asymmetric",
        ),
        pytest.param([(1, 1, 1)], (1, 9, 4.0), [], id="unknown item"),
        pytest.param([(1, 1, 1)] * 3, (1, 1, 1.0), [(1, 1, 0.99)], id="repeated cell"),
        pytest.param(
            [(1, 2, 1), (1, 3, 1), (3, 1, 2), (3, 3, -2)],
            (1, 1, 4.0),
            [],
            id="missing and zero totals",
        ),
    ],
)
def test_scores_with_stored_matrix(spark, cells, rated, expected):
    assert (
        rows(
            Scorer.from_stored(table(spark, cells, CELLS)).scores(
                table(spark, [rated], RATINGS)
            )
        )
        == expected
    )


def test_matrix_is_symmetric_and_scores_are_independent_of_row_order_and_plan(
    spark, cramped
):
    rng = random.Random(5)
    rating_rows = [
        (rng.choice([0, rng.randrange(40)]), rng.randrange(25), rng.uniform(-1, 6))
        for _ in range(300)
    ]
    sorted_df = table(spark, sorted(rating_rows), RATINGS)
    shuffled_df = table(cramped, rating_rows, RATINGS).repartition(7)
    cells = rows(cooccurrence(shuffled_df))
    assert cells == sorted((item_b, item_a, count) for item_a, item_b, count in cells)
    assert sum(cell[2] for cell in cells) == sum(
        size**2 for size in Counter(row[0] for row in rating_rows).values()
    )
    sorted_scores, shuffled_scores = (
        rows(Scorer.from_ratings(df).scores(df)) for df in (sorted_df, shuffled_df)
    )
    assert sorted_scores == shuffled_scores


def test_ids_and_totals_can_exceed_32_bits(spark):
    cells_df = table(
        spark, [(3_000_000_000, item, 2_000_000_000) for item in (1, 2)], CELLS
    )
    assert rows(row_totals(cells_df)) == [(3_000_000_000, 4_000_000_000)]


def test_small_cells_pack_into_64_bits_and_boundary_values_are_preserved(spark):
    items = [*range(500), -1, -(2**35), -(2**35) - 1, 2**35 - 1, 2**35, 2**62]
    counts = dict.fromkeys(items, 3) | {0: 0, 1: 255, 2: 256, 3: -1}
    totals = dict.fromkeys(items, 4) | {4: 2**20 - 1, 5: 2**20, 6: -8}
    cells_df = table(spark, [(7, *cell) for cell in counts.items()], CELLS)
    with staging_scope() as staged_tables:
        scorer = Scorer(
            cells_df, table(spark, list(totals.items()), "item_id long, total long")
        )
        scores = rows(scorer.scores(table(spark, [(1, 7, 2.0**30)], RATINGS)))
    assert scores == sorted(
        (1, item, round(2.0**30 * counts[item] / totals[item], 2)) for item in items
    )
    assert max(staged.widest for staged in staged_tables) < 10 * len(items)
