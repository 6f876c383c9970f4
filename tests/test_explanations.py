"""Tests for recommendation score contributions when the co-occurrence matrix is too large to broadcast."""

from cotaste.operators.scoring import Scorer
from tests.support import rows
from tests.traffic import session_with_broadcast_limit, measure_stage_io


def test_contributions_fetch_only_matrix_entries_for_recommended_items(spark):
    def measure_contributions(session):
        matrix = session.range(20_000).selectExpr(
            "id DIV 400 AS item_a", "xxhash64(id) >> id % 2 * 30 AS item_b", "id"
        )
        scorer = Scorer(
            matrix.selectExpr("item_a", "item_b", "2L AS cnt"),
            matrix.selectExpr("item_b item_id", "8L total"),
        )
        ratings = session.range(400).selectExpr(
            "id AS user_id", "id % 50 AS item_id", "3D AS rating"
        )
        recommended_pairs = matrix.where("id % 400 < 2").selectExpr(
            "item_a AS item_id", "item_b"
        )
        recommendations = ratings.join(recommended_pairs, "item_id").selectExpr(
            "user_id", "item_b AS item_id"
        )
        return measure_stage_io(
            session, lambda: rows(scorer.contributions(ratings, recommendations))
        )

    metrics = measure_contributions(session_with_broadcast_limit(spark, 900))
    assert (
        metrics.result == measure_contributions(spark).result
        and len(metrics.result) == 800
    )
    assert max(metrics.shuffled_bytes) < 12 * 20_000
