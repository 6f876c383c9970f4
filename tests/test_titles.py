"""Tests for title lookup when the catalogue is too large to broadcast."""

from cotaste.operators.recommendations import recommend
from tests.support import rows
from tests.traffic import session_with_broadcast_limit, measure_stage_io


def test_title_join_does_not_shuffle_scores_of_most_rated_items(spark):
    def collect_recommendations(session):
        item_id_expr = "IF(id < 1000, id % 21, id) AS item_id"
        ratings_df = session.range(1020).selectExpr(
            "id DIV 2 AS user_id", item_id_expr, "4D AS rating"
        )
        ratings_df = ratings_df.union(session.range(21).selectExpr("-1", "id", "3D"))
        titles_df = session.range(1, 2000).selectExpr(
            "id AS seq", "id AS item_id", "concat('film ', id) AS title"
        )
        return rows(recommend(ratings_df, titles_df))

    metrics = measure_stage_io(
        spark,
        lambda: collect_recommendations(session_with_broadcast_limit(spark, 30_000)),
    )
    assert metrics.result == collect_recommendations(spark)
    assert max(metrics.shuffled) < len(metrics.result) / 2
