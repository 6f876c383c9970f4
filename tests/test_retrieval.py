"""Tests for the shuffle volume of per-user top-k item retrieval."""

from cotaste.models.factors import Factors
from cotaste.models.retrieval import retrieve_top_unseen_items
from tests.support import rows
from tests.traffic import measure_stage_io


def test_top_items_are_not_shuffled_when_items_fit_in_one_page(spark):
    users_df = spark.range(2000).selectExpr(
        "id AS user_id", "array(2 + sin(id)) AS factors"
    )
    items_df = spark.range(60).selectExpr(
        "id AS item_id", "array(1 / sqrt(id + 1)) AS factors"
    )
    seen_df = spark.range(2000).selectExpr("id AS user_id", "0L AS item_id")
    metrics = measure_stage_io(
        spark,
        lambda: rows(
            retrieve_top_unseen_items(Factors(users_df, items_df), seen_df, count=50)
        ),
    )
    assert [row[:3] for row in metrics.result] == [
        (user, rank, rank) for user in range(2000) for rank in range(1, 51)
    ]
    assert sum(metrics.shuffled_bytes) < 4 * len(metrics.result)
