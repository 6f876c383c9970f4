"""Tests for writing recommendation lines when the catalog is too large to broadcast."""

from cotaste.jobs.stages import write_recommendations
from tests.support import rows
from tests.traffic import session_with_broadcast_limit, measure_stage_io


def test_scores_are_shuffled_only_for_sorting(spark, tmp_path):
    session = session_with_broadcast_limit(spark, 2000)
    scores = session.range(3000).selectExpr(
        "id DIV 10 AS user_id", "IF(id < 2900, id % 10, id) AS item_id", "1D score"
    )
    titles = session.range(1, 3000).selectExpr(
        "id AS seq", "id AS item_id", "concat('film ', id) AS title"
    )
    metrics = measure_stage_io(
        spark, lambda: rows(write_recommendations(scores, titles, f"{tmp_path}/lines"))
    )
    assert metrics.result == [
        (user, item, f"film {item}" if item else None, 1.0)
        for user, item, _ in rows(scores)
    ]
    lines = [
        line
        for part in sorted(tmp_path.glob("lines/part-*"))
        for line in part.read_text().splitlines()
    ]
    assert lines == [
        f"{user}\t{title or 'null'}:1.0" for user, _, title, _ in metrics.result
    ]
    assert sum(count >= 2900 for count in metrics.shuffled) <= 4
