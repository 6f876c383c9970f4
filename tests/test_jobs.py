"""Tests for the file-based jobs and the CLI. The malformed input lines are synthetic."""

from dataclasses import dataclass
from pathlib import Path

import pytest

from cotaste import cli
from cotaste.jobs import full_run, stages
from cotaste.jobs.full_run import ResumableRun
from cotaste.sources.textfiles import MalformedLineError
from tests import example
from tests.support import get_file_timestamps, read_text, rows, write_text

STAGES = ("profiles", "matrix", "scores", "recommendations")
UNTITLED_ITEM_ID = 10007
EXPECTED_ROWS = [
    (*row[:2], None if row[1] == UNTITLED_ITEM_ID else row[2], row[3])
    for row in example.RECOMMENDATIONS
]
EXPECTED_LINES = {
    "profiles": [
        f"{user}\t"
        + ",".join(
            f"{item}:{rating}"
            for rater, item, rating in example.RATINGS
            if rater == user
        )
        for user in range(1, 6)
    ],
    "matrix": [
        f"{item_a}:{item_b}\t{count}" for item_a, item_b, count in example.MATRIX
    ],
    "scores": [f"{user}\t{item}:{score}" for user, item, score in example.SCORES],
    "recommendations": [
        f"{user}\t{title or 'null'}:{score}" for user, _, title, score in EXPECTED_ROWS
    ],
}


@dataclass
class Inputs:
    ratings: str
    history: str
    titles: str


@pytest.fixture
def inputs(tmp_path):
    rating_lines = [
        f"{user},{item},{rating}" for user, item, rating in reversed(example.RATINGS)
    ]
    title_lines = [
        f"{item},{title}, The"
        for item, title in example.TITLES.items()
        if item != UNTITLED_ITEM_ID
    ]
    return Inputs(
        write_text(tmp_path / "ratings.txt", [*rating_lines, "1,10004,NaN"]),
        write_text(tmp_path / "history.txt", rating_lines),
        write_text(tmp_path / "titles.txt", ["10004,Replaced", *title_lines]),
    )


@pytest.fixture
def outputs(tmp_path):
    return {name: str(tmp_path / name) for name in STAGES}


def test_chained_jobs_write_expected_outputs(spark, inputs, outputs):
    stages.profiles_job(spark, inputs.ratings, outputs["profiles"])
    stages.cooccurrence_job(spark, outputs["profiles"], outputs["matrix"], strict=True)
    stages.scoring_job(spark, outputs["matrix"], inputs.ratings, outputs["scores"])
    stages.recommendations_job(
        spark,
        inputs.history,
        inputs.titles,
        outputs["scores"],
        outputs["recommendations"],
    )
    assert {name: read_text(path) for name, path in outputs.items()} == EXPECTED_LINES


def test_profiles_job_keeps_duplicates_and_normalizes_number_format(spark, tmp_path):
    ratings_path = write_text(
        tmp_path / "ratings.txt",
        ["10,1,1e7", "+9, 010,5", "9,2,4.30", "09,10,5.", "9,2,-0"],
    )
    stages.profiles_job(spark, ratings_path, str(tmp_path / "out"))
    assert read_text(tmp_path / "out") == [
        "9\t2:-0.0,2:4.3,10:5.0,10:5.0",
        "10\t1:1.0E7",
    ]


def test_full_run_writes_expected_outputs_and_quarantines_malformed_lines(
    spark, inputs, outputs
):
    assert (
        cli.main(
            ["run", inputs.ratings, inputs.history, inputs.titles, *outputs.values()]
        )
        == 0
    )
    assert {name: read_text(path) for name, path in outputs.items()} == EXPECTED_LINES
    quarantine_df = spark.read.parquet(f"{outputs['recommendations']}.quarantine")
    assert rows(quarantine_df.select("feed", "line")) == [
        ("rating_lines", "1,10004,NaN")
    ]


@pytest.mark.parametrize(
    ("job", "input_count"),
    [
        (stages.load_ratings, 1),
        (stages.profiles_job, 1),
        (stages.cooccurrence_job, 1),
        (stages.scoring_job, 2),
        (stages.recommendations_job, 3),
    ],
)
def test_job_rejects_existing_output_and_writes_nothing_on_strict_failure(
    spark, tmp_path, job, input_count
):
    malformed_paths = [
        write_text(tmp_path / "broken.txt", ["not a line of any layout"])
    ] * input_count
    with pytest.raises(FileExistsError):
        job(spark, *malformed_paths, str(tmp_path))
    with pytest.raises(MalformedLineError, match="not a line of any layout"):
        job(spark, *malformed_paths, str(tmp_path / "out"), strict=True)
    assert not (tmp_path / "out").exists()


def test_full_run_validates_all_output_paths_before_starting(
    spark, inputs, outputs, capsys
):
    Path(outputs["scores"]).mkdir()
    assert (
        cli.main(
            ["run", inputs.ratings, inputs.history, inputs.titles, *outputs.values()]
        )
        == 1
    )
    assert "already exists" in capsys.readouterr().err
    assert not Path(outputs["profiles"]).exists()


def test_stage_failure_skips_downstream_stages(spark, inputs, outputs):
    outputs["matrix"] = f"{inputs.titles}/below-a-file"
    with pytest.raises(Exception, match="below-a-file|not a directory"):
        full_run.recommend_from_files(
            spark, inputs.ratings, inputs.history, inputs.titles, *outputs.values()
        )
    assert [Path(path).exists() for path in outputs.values()] == [
        True,
        False,
        False,
        False,
    ]


def test_resumed_run_reuses_committed_stages_and_ignores_partial_output(
    spark, inputs, tmp_path, monkeypatch
):
    def fail_after_partial_write(spark, matrix, ratings, output, **_):
        write_text(Path(output) / "part-00000", ["1\t10004:99.0", "1\t100"])
        raise InterruptedError

    def make_run():
        return ResumableRun(
            spark, inputs.ratings, inputs.titles, str(tmp_path / "work")
        )

    def get_committed_stages():
        return [commit.label.split("-")[0] for commit in make_run().store.commits()]

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(stages, "scoring_job", fail_after_partial_write)
        make_run().result()
    assert get_committed_stages() == ["profiles", "matrix"]

    timestamps_after_failure = get_file_timestamps(tmp_path / "work")
    assert rows(make_run().result()) == EXPECTED_ROWS
    timestamps_after_success = get_file_timestamps(tmp_path / "work")
    assert timestamps_after_failure.items() <= timestamps_after_success.items()
    assert get_committed_stages() == list(STAGES)

    assert {
        name: read_text(getattr(make_run(), name)()) for name in STAGES
    } == EXPECTED_LINES
    assert get_file_timestamps(tmp_path / "work") == timestamps_after_success

    write_text(Path(inputs.titles), ["10004,Renamed"])
    assert read_text(make_run().recommendations())[0] == "1\tRenamed:1.86"
    assert get_committed_stages() == [*STAGES, "recommendations"]


def test_cli_lists_and_runs_named_queries(spark, sample_dir, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert "top_recommendations: " in capsys.readouterr().out
    assert (
        cli.main(
            [
                "query",
                "cooccurrence",
                sample_dir,
                f"{tmp_path}/out",
                "--work-dir",
                f"{tmp_path}/kept",
            ]
        )
        == 0
    )
    assert rows(spark.read.parquet(str(tmp_path / "out"))) == rows(
        spark.read.parquet(f"{tmp_path}/kept/cooccurrence")
    )
