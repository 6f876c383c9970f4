"""Tests for predicting from a saved model whose factors are too large to broadcast."""

import pytest

from cotaste.models.factors import Factors
from cotaste.models.rating_model import RatingModel, ModelParams
from tests.support import rows
from tests.traffic import session_with_broadcast_limit, measure_stage_io


@pytest.mark.parametrize("item_count", [7, 150])
def test_predict_does_not_rewrite_factors_and_shuffles_users_once(
    spark, tmp_path, item_count
):
    session = session_with_broadcast_limit(spark, 2000)
    users = session.range(333).selectExpr(
        "id AS user_id", "array(id / 512D) AS factors", "0.5D AS bias"
    )
    items = session.range(item_count).selectExpr(
        "id AS item_id", "array(id / 256D) AS factors", "0.25D AS bias"
    )
    RatingModel(ModelParams(1, 0.1, 2.0), Factors(users, items)).save(
        f"{tmp_path}/model"
    )
    model = RatingModel.load(session, f"{tmp_path}/model")
    pairs = session.range(1000).selectExpr(
        "id % 400 AS user_id", "IF(id < 800, nullif(id % 5, 4), id - 800) item_id"
    )
    metrics = measure_stage_io(spark, lambda: rows(model.predict(pairs)))

    def build_expected_row(user, item):
        has_user = user in range(333)
        has_item = item in range(item_count)
        dot_product = user * item / 512 / 256 if has_user and has_item else 0
        return (
            user,
            item,
            not (has_user and has_item),
            2 + 0.5 * has_user + 0.25 * has_item + dot_product,
        )

    assert metrics.result == [build_expected_row(*pair) for pair in rows(pairs)]
    assert 333 not in metrics.written and item_count not in metrics.written
    assert metrics.shuffled.count(333) == 1
