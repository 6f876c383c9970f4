"""Tests for the metrics used to flag suspicious accounts."""

from cotaste.operators.accounts import find_suspicious_accounts
from cotaste.scaling.budgets import TASK_ROWS_KEY
from tests.support import rows


def test_aggregates_accounts_in_bounded_partitions(spark):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_KEY, 500)
    ratings_df = session.range(6000).selectExpr(
        "id DIV 12 AS user_id",
        "bigint(id % 12 = 0) AS item_id",
        "5D AS rating",
        "timestamp_seconds(61) AS rated_at",
    )
    flagged_df = find_suspicious_accounts(ratings_df, ratings_df.where("item_id = 1"))
    assert rows(flagged_df) == [
        (user, "flood", 12, 2, 11, 2, 0.5, 1.0, None, None) for user in range(500)
    ]
    partition_sizes_df = (
        flagged_df.selectExpr("spark_partition_id() AS task", "rating_count")
        .groupBy("task")
        .sum("rating_count")
    )
    assert max(size for _, size in rows(partition_sizes_df)) < 1000
