"""Streams resume after a stop, and their stores are current after every batch."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cotaste.operators.profiles import user_profiles
from cotaste.plans import streams
from cotaste.stores.inputs import ProfileStore
from cotaste.stores.log import CommitLog
from cotaste.streaming.feed import start_ingestion
from cotaste.streaming.replay import ChangedInputError
from tests.definitions import SQL_DEFINITIONS
from tests.support import assert_same_table, rows, run_sql, table

RATINGS = "user_id bigint, item_id bigint, rating double"


@pytest.mark.parametrize(
    "query",
    [query for query in SQL_DEFINITIONS if query.__module__ == streams.__name__],
)
def test_a_stream_stopped_before_and_after_a_commit_loses_and_doubles_nothing(
    spark, odd_dir, tmp_path, monkeypatch, query
):
    append, batches = CommitLog.append, []

    def record(log, entry):
        batches.extend([entry.label] * entry.label.startswith("stream-batch"))
        return append(log, entry)

    def stop_before_second_commit(log, entry):
        if len(batches) == 1:
            raise InterruptedError
        return record(log, entry)

    def stop_after_commit(log, entry):
        record(log, entry)
        raise InterruptedError

    monkeypatch.setattr(CommitLog, "append", record)
    for done, stop in enumerate([stop_before_second_commit, stop_after_commit], 1):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(CommitLog, "append", stop)
            query(spark, odd_dir, str(tmp_path))
        assert len(batches) == done
    assert_same_table(
        query(spark, odd_dir, str(tmp_path)), run_sql(odd_dir, SQL_DEFINITIONS[query])
    )
    assert len(batches) == 3


def test_rows_that_arrive_between_two_runs_come_once_and_changed_ones_are_refused(
    spark, tmp_path
):
    def run(*lines):
        pq.write_table(
            pa.table({"line_no": range(len(lines)), "line": lines}),
            tmp_path / "rating_lines.parquet",
        )
        statuses = streams.stream_load_ratings(
            spark, str(tmp_path), str(tmp_path / "work")
        )
        return rows(statuses.select("line_no", "user_id"))

    assert run("1,1,4") == [(0, 1)]
    assert run("1,1,4", "2,2,5") == run("1,1,4", "2,2,5") == [(0, 1), (1, 2)]
    with pytest.raises(ChangedInputError):
        run("3,1,4", "2,2,5")


def test_a_running_feed_keeps_the_store_current(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    store = ProfileStore(spark, str(tmp_path / "profiles"))
    feed = start_ingestion(
        spark.readStream.schema(RATINGS).parquet(str(inbox)),
        store,
        interval="100 milliseconds",
    )
    try:
        for delivery in ([(1, 5, 4.0), (2, 5, 1.0)], [(1, 3, 2.0), (1, 5, 4.0)]):
            table(spark, delivery, RATINGS).write.mode("append").parquet(str(inbox))
            # The first wait may end on a listing that was taken before the files arrived.
            feed.processAllAvailable()
            feed.processAllAvailable()
            assert rows(store.profiles()) == rows(
                user_profiles(spark.read.parquet(str(inbox)))
            )
    finally:
        feed.stop()
