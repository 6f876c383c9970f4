"""Tests for sorting score and recommendation outputs that are too large for a single wave of tasks."""

import pytest

from cotaste.jobs.stages import write_recommendations
from cotaste.scaling.budgets import BROADCAST_BYTES_KEY
from cotaste.scaling.runs import pack_runs, unpack_runs
from cotaste.scaling.staging import stage
from cotaste.sources import layouts
from cotaste.sources.textfiles import write_sorted_text
from tests.support import read_text, rows, table
from tests.traffic import session_with_task_row_limit, measure_stage_io


@pytest.mark.parametrize("broadcast_bytes", [5000, 1 << 20])
def test_recommendations_are_shuffled_as_packed_runs(spark, tmp_path, broadcast_bytes):
    session = session_with_task_row_limit(spark, 1000)
    session.conf.set(BROADCAST_BYTES_KEY, broadcast_bytes)
    item_expr = "IF(id % 50 = 0, 50 + id DIV 50, id * 7 % 50) AS item_id"
    scores = session.range(10_000).selectExpr(
        "id DIV 50 * 37 % 200 - 20 AS user_id", item_expr, "id % 9 / 4D AS score"
    )
    titles = session.range(2, 240).selectExpr(
        "id AS seq", "id AS item_id", "concat('film ', id) AS title"
    )
    metrics = measure_stage_io(
        spark, lambda: write_recommendations(scores, titles, f"{tmp_path}/lines")
    )
    title_by_item = {item: title for _, item, title in rows(titles)}
    expected = [
        f"{user}\t{title_by_item.get(item, 'null')}:{score}"
        for user, item, score in rows(scores)
    ]
    assert read_text(tmp_path / "lines") == expected
    assert max(metrics.shuffled) < 1000


@pytest.mark.parametrize(
    "user", ["id DIV 50 - 20", "IF(id < 6000, 1, id DIV 50 - 140)"]
)
def test_score_lines_are_sorted_lexicographically_into_balanced_files(
    spark, tmp_path, user
):
    session = session_with_task_row_limit(spark, 1000)
    scores = stage(
        session.range(10_000).selectExpr(
            f"{user} AS user_id", "id % 5000 - 30 AS item_id", "0.5D AS score"
        )
    )
    write_sorted_text(scores, layouts.SCORE_OUTPUT_FORMAT, f"{tmp_path}/lines")
    sort_keys = sorted(f"{user}:{item}" for user, item, _ in rows(scores.frame))
    assert read_text(tmp_path / "lines") == [
        key.replace(":", "\t") + ":0.5" for key in sort_keys
    ]
    assert (
        max(part.read_text().count("\n") for part in tmp_path.glob("lines/part-*"))
        < 2500
    )


def test_pack_runs_limits_length_and_preserves_nulls_and_duplicates(spark):
    values = [("a", None)] * 2 + [(None, 1)] * 30 + [("b", 2), ("c", 1)]
    original_df = table(spark, values, "name string, owner long").coalesce(1)
    packed_df = pack_runs(original_df, "owner", longest=4)
    assert max(len(run.name) for run in packed_df.collect()) == 4
    assert rows(unpack_runs(packed_df, "owner")) == rows(original_df)
