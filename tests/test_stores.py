"""Tests that stores apply batches atomically and exactly once. The malformed lines are synthetic test data."""

import random
import re
import shutil
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from threading import Barrier

import pytest

from cotaste import cli
from cotaste.plans import deliveries
from cotaste.scaling.budgets import PARTITION_BYTES_KEY
from cotaste.scaling.staging import get_run_dir, stage
from cotaste.sources.filesystem import Location
from cotaste.sources.textfiles import MalformedLineError
from cotaste.stores.base import Commit
from cotaste.stores.inputs import HistoryStore, RatingStore
from cotaste.stores.model import MatrixStore
from cotaste.stores.serving import ServingStore
from cotaste.streaming.feed import ingest_available
from tests.support import get_file_timestamps, rows, table

TIMESTAMPED_PAIR_SCHEMA = "user_id bigint, item_id bigint, rated_at timestamp"
LINE_SCHEMA = "seq bigint, line string"
SLOTS = "user_id bigint, rank int, item_id bigint"


def month(number):
    return datetime(2024, number, 1, tzinfo=timezone.utc)


def assert_matrix_matches_ratings(store, ratings):
    cells = Counter((a[1], b[1]) for a in ratings for b in ratings if a[0] == b[0])
    assert rows(store.read(store.CELLS)) == sorted(
        (*pair, count) for pair, count in cells.items()
    )
    assert rows(store.read(store.TOTALS)) == sorted(
        Counter(item for item, _ in cells.elements()).items()
    )


@pytest.mark.parametrize(
    "query",
    [
        deliveries.upsert_ratings,
        deliveries.merge_watch_history,
        deliveries.merge_titles,
        deliveries.merge_profiles,
        deliveries.update_cooccurrence,
        deliveries.expire_cooccurrence,
        deliveries.refresh_recommendations,
    ],
)
def test_applying_batch_is_idempotent(spark, odd_dir, tmp_path, query):
    first_result = rows(query(spark, odd_dir, str(tmp_path)))
    timestamps_before = get_file_timestamps(tmp_path)
    assert rows(query(spark, odd_dir, str(tmp_path))) == first_result
    assert get_file_timestamps(tmp_path) == timestamps_before


def test_matrix_matches_full_rebuild_after_appends_expiration_and_compaction(
    spark, tmp_path
):
    rng = random.Random(3)
    store = MatrixStore(spark, str(tmp_path))
    store.compact_after = 3
    active_ratings = []
    for step, cutoff in enumerate([None, month(3), month(5)]):
        dates = [None, *map(month, range(1, 7))]
        batch = [
            (rng.randrange(8), rng.randrange(9), rng.choice(dates)) for _ in range(30)
        ]
        store.add(
            f"delivery {step}/a.txt", table(spark, batch, TIMESTAMPED_PAIR_SCHEMA)
        )
        active_ratings += batch
        if cutoff:
            store.expire(f"expiry {step}", cutoff)
            active_ratings = [
                row for row in active_ratings if row[2] is None or row[2] >= cutoff
            ]
        assert_matrix_matches_ratings(store, active_ratings)
    store.expire("the same expiry under another label", month(5))
    assert_matrix_matches_ratings(store, active_ratings)
    live_files = [
        file
        for store_table in store.tables
        for file in store.read(store_table).inputFiles()
    ]
    assert store.superseded_folders() and not any(
        folder in file for folder in store.superseded_folders() for file in live_files
    )
    assert store.find("delivery 0/a.txt").version == 1


def test_failure_between_table_writes_leaves_both_tables_unchanged(
    spark, tmp_path, monkeypatch
):
    old_ratings = [(1, 1, None), (1, 2, None)]
    new_ratings = [(1, 3, None), (2, 1, None)]
    store = MatrixStore(spark, str(tmp_path))
    store.add("old", table(spark, old_ratings, TIMESTAMPED_PAIR_SCHEMA))
    original_write = Commit.write

    def fail_before_totals(commit, target, changes):
        if target is MatrixStore.TOTALS:
            raise InterruptedError
        return original_write(commit, target, changes)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Commit, "write", fail_before_totals)
        store.add("new", table(spark, new_ratings, TIMESTAMPED_PAIR_SCHEMA))
    assert_matrix_matches_ratings(store, old_ratings)
    store.add("new", table(spark, new_ratings, TIMESTAMPED_PAIR_SCHEMA))
    assert_matrix_matches_ratings(store, old_ratings + new_ratings)


def test_commits_clean_up_intermediate_tables(spark, tmp_path):
    run_dir = Location(spark, get_run_dir(spark))
    names_before = set(run_dir.names())
    store = MatrixStore(spark, str(tmp_path / "a store, with % and spaces"))
    for label in ("first", "second"):
        store.add_lines(label, table(spark, [(1, "1,2,5")], LINE_SCHEMA))
    assert rows(store.read(store.CELLS)) == [(2, 2, 4)]
    assert set(run_dir.names()) == names_before


def test_malformed_lines_are_quarantined_once_per_batch(spark, tmp_path):
    store = RatingStore(spark, str(tmp_path))
    lines_df = table(spark, [(3, "1,2,5"), (1, "1,2,4"), (2, "1,2")], LINE_SCHEMA)
    with pytest.raises(MalformedLineError):
        store.add_lines("monday", lines_df, strict=True)
    assert rows(store.read(store.RATINGS)) == []
    for _ in range(2):
        store.add_lines("monday", lines_df)
    assert rows(store.read(store.RATINGS)) == [(1, 2, 5.0)]
    assert rows(store.quarantined().select("place", "line")) == [("2", "1,2")]


def test_serving_store_replaces_recommendations_and_records_changes(spark, tmp_path):
    store = ServingStore(spark, str(tmp_path))
    store.add(
        "old", table(spark, [(1, 1, 10), (1, 2, 11), (2, 1, 10), (3, 1, 12)], SLOTS)
    )
    new_slots = [(1, 1, 10), (2, 1, 13), (4, 1, 10)]
    commit = store.add("new", table(spark, new_slots, SLOTS))
    assert rows(store.changes(commit)) == [
        (1, 2, 11, None),
        (2, 1, 10, 13),
        (3, 1, 12, None),
        (4, 1, None, 10),
    ]
    assert rows(store.read(store.SLOTS)) == new_slots
    assert (
        rows(
            store.changes(
                store.add("the same lists again", table(spark, new_slots, SLOTS))
            )
        )
        == []
    )


def test_commit_is_rejected_when_another_writer_commits_first(spark, tmp_path):
    store = RatingStore(spark, str(tmp_path))
    with pytest.raises(RuntimeError, match="another writer"):
        store.commit("slow", lambda _: store.commit("fast", lambda _: None))
    assert [commit.label for commit in store.commits()] == ["fast"]


def test_exactly_one_concurrent_writer_commits(spark, tmp_path):
    barrier = Barrier(6)

    def attempt_commit(_):
        return RatingStore(spark, str(tmp_path)).commit(
            "the same batch", lambda _: barrier.wait(60)
        )

    with ThreadPoolExecutor(6) as pool:
        errors = [
            future.exception()
            for future in [pool.submit(attempt_commit, writer) for writer in range(6)]
        ]
    assert errors.count(None) == 1 and all(
        "another writer" in str(error) for error in errors if error
    )
    assert len(RatingStore(spark, str(tmp_path)).commits()) == 1


def test_new_batch_is_applied_and_duplicate_batch_is_skipped(spark, odd_dir, tmp_path):
    for name, line in (("a", "-7,-1,4"), ("b", "-7,-2,5")):
        lines_df = table(spark, [(1, line)], "line_no bigint, line string")
        lines_df.write.parquet(f"{tmp_path}/{name}/rating_lines.parquet")
        shutil.copy(f"{odd_dir}/ratings.parquet", tmp_path / name)
    work_dir = str(tmp_path / "work")
    deliveries.update_cooccurrence(spark, f"{tmp_path}/a", work_dir)
    assert (
        cli.main(
            [
                "query",
                "update_cooccurrence",
                f"{tmp_path}/b",
                f"{tmp_path}/out",
                "--work-dir",
                work_dir,
            ]
        )
        == 0
    )
    rerun_df = deliveries.update_cooccurrence(spark, f"{tmp_path}/b", work_dir)
    assert rows(rerun_df) == rows(spark.read.parquet(f"{tmp_path}/out"))
    assert rows(rerun_df.where("item_a IN (-1, -2)")) == [
        (-2, -2, 1, 1),
        (-2, -1, 1, 1),
        (-1, -2, 1, 1),
        (-1, -1, 1, 0),
    ]


def test_small_batches_avoid_full_scan_and_do_not_rewrite_backfill(spark, tmp_path):
    session = spark.newSession()
    columns = ("id DIV 10 AS user_id", "hash(id) AS item_id")
    session.conf.set(PARTITION_BYTES_KEY, 40_000)
    session.conf.set("spark.sql.shuffle.partitions", 1)
    store = HistoryStore(session, str(tmp_path / "history"))
    store.add("backfill", session.range(100_000).selectExpr(*columns))
    backfill_files = set(store.read(store.WATCHED).inputFiles())

    single_user_df = store.read(
        store.WATCHED, within=stage(table(session, [(77,)], "user_id bigint"))
    )
    plan = single_user_df._jdf.queryExecution().executedPlan().toString()
    assert (
        re.search(r"PartitionFilters: \[[^\]]*part#\d+ = \d+", plan)
        and "EqualTo(user_id,77)" in plan
    )
    assert len(backfill_files) >= 16 and single_user_df.count() == 10

    incremental_df = session.range(99_980, 100_060, numPartitions=40).selectExpr(
        *columns
    )
    incremental_df.write.parquet(str(tmp_path / "inbox"))
    ingest_available(
        session.readStream.schema(incremental_df.schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(f"{tmp_path}/inbox"),
        store,
    )
    assert rows(store.read(store.WATCHED)) == rows(
        session.range(100_060).selectExpr(*columns)
    )
    assert len(store.superseded_folders()) > 30 and backfill_files <= set(
        store.read(store.WATCHED).inputFiles()
    )


def test_deletes_survive_partial_compaction(spark, tmp_path):
    store = ServingStore(spark, str(tmp_path))
    store.compact_after = 2
    for num_deleted in range(4):
        slots_df = spark.range(num_deleted, 20_000).selectExpr(
            "id AS user_id", "1 AS rank", "hash(id) AS item_id"
        )
        store.add(f"without {num_deleted}", slots_df)
    assert rows(store.read(store.SLOTS)) == rows(slots_df)
    assert store.superseded_folders() and not any(
        "/0000000001-" in folder for folder in store.superseded_folders()
    )
