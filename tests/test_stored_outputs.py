"""Tests for the side outputs that queries write, verified by reading the files back."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from cotaste.jobs.erasure import LeftoverCopyError
from cotaste.operators import sketches
from cotaste.plans import deliveries, files_sql, lists, reports
from cotaste.scaling.staging import get_run_dir
from cotaste.sources.filesystem import Location
from cotaste.stores.log import CommitLog
from tests.support import Dataset, get_file_timestamps, read_text, rows

TRIM_CHARS = "".join(map(chr, range(33)))


@pytest.fixture
def odd(spark, odd_dir):
    return Dataset(spark, odd_dir)


def test_holdout_split_writes_train_and_test_tables(odd, tmp_path):
    result = odd.run(reports.holdout_split, out_dir=str(tmp_path))
    split_tables = {
        split: pq.read_table(tmp_path / split) for split in ("train", "test")
    }
    assert all(
        set(table["split"].to_pylist()) == {split}
        for split, table in split_tables.items()
    )
    assert Counter(rows(split_tables["train"]) + rows(split_tables["test"])) == Counter(
        rows(result)
    )


def test_pruned_model_stores_top_neighbors_and_unpruned_totals(odd, tmp_path):
    odd.run(lists.recommend_pruned_matrix, out_dir=str(tmp_path), neighbors=3)
    user_items = odd.ratings()[["user_id", "item_id"]]
    cells = (
        user_items.merge(user_items, on="user_id")
        .groupby(["item_id_x", "item_id_y"])
        .size()
        .reset_index(name="cnt")
    )
    off_diagonal = cells.query("item_id_x != item_id_y").sort_values(
        ["cnt", "item_id_y"], ascending=[False, True]
    )
    top_neighbors = off_diagonal.groupby("item_id_x").head(3)
    assert rows(pq.read_table(tmp_path / "pruned_matrix")) == sorted(
        map(tuple, top_neighbors.values)
    )
    assert rows(pq.read_table(tmp_path / "totals")) == list(
        cells.groupby("item_id_x").cnt.sum().items()
    )


def test_stored_sketches_reproduce_reach_estimates(odd, tmp_path):
    result = rows(odd.run(reports.approx_item_reach, out_dir=str(tmp_path)))
    assert (
        rows(
            sketches.estimate_item_reach(
                odd.spark.read.parquet(str(tmp_path / "viewer_sketches"))
            )
        )
        == result
        != []
    )


def test_quarantine_contains_exactly_the_invalid_ratings(odd, tmp_path):
    odd.run(reports.validate_ratings, out_dir=str(tmp_path))
    invalid_ratings = odd.sql(
        "FROM ratings WHERE user_id IS NULL OR item_id IS NULL OR isfinite(rating) IS NOT TRUE"
    )
    assert (
        sorted(map(str, rows(pq.read_table(tmp_path / "quarantine"))))
        == sorted(map(str, rows(invalid_ratings)))
        != []
    )


def test_resumed_erasure_returns_complete_receipt_and_leaves_no_erased_rows(
    odd, tmp_path, monkeypatch
):
    def parse_user_id(line):
        first_field = line.strip(TRIM_CHARS).split("\t")[0].strip(TRIM_CHARS)
        return (
            int(first_field)
            if re.fullmatch("[+-]?[0-9]+", first_field)
            and -(2**63) <= int(first_field) < 2**63
            else None
        )

    recent_user_queries = (
        f"SELECT user_id FROM {name} WHERE received_at >= '2024-07-01'"
        for name in ("ratings", "watches")
    )
    line_user_queries = (
        f"SELECT user_id FROM ({sql})"
        for sql in (files_sql.TYPED_RATING_LINES, files_sql.TYPED_HISTORY_LINES)
    )
    retained_users = {
        None,
        *odd.sql(" UNION ".join([*recent_user_queries, *line_user_queries]))[
            "user_id"
        ].to_pylist(),
    }
    records_by_table = {
        name: [(row[0], str(row)) for row in rows(odd.sql(f"FROM {name}"))]
        for name in ("ratings", "watches")
    }
    for name in ("profile_lines", "score_lines"):
        records_by_table[name] = [
            (parse_user_id(line), line) for _, line in rows(odd.sql(f"FROM {name}"))
        ]

    run_dir = Location(odd.spark, get_run_dir(odd.spark))
    original_append = CommitLog.append
    names_before = set(run_dir.names())
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(
            CommitLog,
            "append",
            lambda log, entry: entry.label != "profile_lines"
            and original_append(log, entry),
        )
        odd.run(deliveries.erase_dormant_users, out_dir=str(tmp_path))
    receipt = rows(odd.run(deliveries.erase_dormant_users, out_dir=str(tmp_path)))
    erased_counts = Counter(
        (user, name)
        for name, records in records_by_table.items()
        for user, _ in records
        if user not in retained_users
    )
    assert (
        receipt == sorted((*key, count) for key, count in erased_counts.items()) != []
    )

    for version, (name, records) in enumerate(records_by_table.items(), 2):
        retained_rows = [row for user, row in records if user in retained_users]
        folders = list(tmp_path.glob(f"erasure/*{version}-*/kept"))
        if name.endswith("lines"):
            assert folders and all(
                read_text(folder) == retained_rows for folder in folders
            )
        else:
            assert [
                sorted(map(str, rows(odd.spark.read.parquet(str(folder)))))
                for folder in folders
            ] == [sorted(retained_rows)]
    timestamps_before = get_file_timestamps(tmp_path)
    assert (
        rows(odd.run(deliveries.erase_dormant_users, out_dir=str(tmp_path))) == receipt
    )
    assert (
        get_file_timestamps(tmp_path) == timestamps_before
        and set(run_dir.names()) == names_before
    )


def test_restart_reports_leftover_copy_from_killed_erasure(odd, tmp_path, monkeypatch):
    original_append = CommitLog.append
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(
            CommitLog,
            "append",
            lambda log, entry: entry.label != "watches" and original_append(log, entry),
        )
        original_remove = Location.remove
        patch.setattr(
            Location,
            "remove",
            lambda path: list(tmp_path.glob("erasure/*3-*")) or original_remove(path),
        )
        odd.run(deliveries.erase_dormant_users, out_dir=str(tmp_path))
    with pytest.raises(LeftoverCopyError) as exc_info:
        odd.run(deliveries.erase_dormant_users, out_dir=str(tmp_path))
    (leftover_path,) = exc_info.value.paths
    assert leftover_path in str(exc_info.value) and rows(
        odd.spark.read.parquet(leftover_path)
    ) == rows(odd.sql("FROM watches"))

    Location(odd.spark, leftover_path).remove()
    timestamps_before = get_file_timestamps(tmp_path)
    receipt = rows(odd.run(deliveries.erase_dormant_users, out_dir=str(tmp_path)))
    assert (
        receipt == rows(odd.run(deliveries.erase_dormant_users))
        and get_file_timestamps(tmp_path) == timestamps_before
    )
