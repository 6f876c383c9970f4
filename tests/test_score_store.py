"""Tests for merging runs in the score store."""

from cotaste.operators.scoring import Scorer
from cotaste.scaling.budgets import TASK_ROWS_KEY
from cotaste.stores.model import ScoreStore
from tests.support import rows


def test_runs_are_summed_within_task_row_limit(spark, tmp_path):
    session = spark.newSession()
    cells_df = session.range(100).selectExpr(
        "id DIV 10 AS item_a", "id % 10 AS item_b", "1L AS cnt"
    )
    store = ScoreStore(session, str(tmp_path), Scorer(cells_df))
    for item in range(2):
        store.add(
            f"item-{item}",
            session.range(400).selectExpr(
                "id AS user_id", f"{item}L AS item_id", "5D AS rating"
            ),
        )
    session.conf.set(TASK_ROWS_KEY, 500)
    assert rows(store.scores()) == [
        (user, item, 1.0) for user in range(400) for item in range(10)
    ]
    partition_sizes_df = (
        store.scores()
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert max(size for _, size in rows(partition_sizes_df)) <= 500
