"""Tests for ingesting large batches of ratings and watches."""

from cotaste.scaling.budgets import PARTITION_BYTES_KEY
from cotaste.stores.activity import ConfirmedRatingStore
from tests.support import rows
from tests.traffic import session_with_broadcast_limit, measure_stage_io


def test_large_batch_is_written_once_and_joined_with_earlier_events(spark, tmp_path):
    session = session_with_broadcast_limit(spark, 900)
    session.conf.set(PARTITION_BYTES_KEY, 8000)
    store = ConfirmedRatingStore(session, str(tmp_path))
    ids_df = session.range(2000)

    def make_events(hours, rating):
        time_expr = f"timestamp_seconds(id * 4001 + {hours} * 3600) AS happened_at"
        return ids_df.selectExpr(
            "id AS user_id",
            "xxhash64(id) AS item_id",
            time_expr,
            f"double({rating}) AS rating",
        )

    store.add("ratings", make_events(30, 4).union(make_events(30, 4)))
    metrics = measure_stage_io(
        spark, lambda: store.add("watches", make_events("(5 + id % 2)", "NULL"))
    )
    confirmed_df = store.read(store.CONFIRMED).select("user_id", "watched_at")
    assert rows(confirmed_df) == [
        (user, user * 4001 + 6 * 3600) for user in range(1, 2000, 2)
    ]
    assert sum(count >= 2000 for count in metrics.written) == 1
