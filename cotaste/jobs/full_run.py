"""End-to-end pipeline that runs all four stages in one job. A stage failure raises and prevents later stages."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cotaste.frames import USER_ITEM_KEYS
from cotaste.jobs import stages
from cotaste.operators.profiles import user_profiles
from cotaste.operators.recommendations import exclude_watched
from cotaste.operators.scoring import Scorer
from cotaste.scaling.staging import stage
from cotaste.sources import layouts
from cotaste.sources.textfiles import write_sorted_text
from cotaste.stores.base import Commit, Store


def recommend_from_files(
    spark: SparkSession,
    ratings: str,
    history: str,
    titles: str,
    profiles_output: str,
    matrix_output: str,
    scores_output: str,
    recommendations_output: str,
    *,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run all four stages on raw text inputs, write each stage's output and return the recommendations.

    The outputs match those of the four standalone jobs. All inputs are validated before any output is written,
    and stages pass typed DataFrames to each other instead of re-parsing text.
    """
    outputs = [profiles_output, matrix_output, scores_output, recommendations_output]
    loader = stages.init_job(spark, outputs, quarantine, strict)
    inputs = {
        layouts.RATINGS: ratings,
        layouts.HISTORY: history,
        layouts.TITLES: titles,
    }
    ratings_df, history_df, titles_df = loader.load_files(spark, inputs)

    write_sorted_text(
        user_profiles(ratings_df), layouts.PROFILE_OUTPUT_FORMAT, profiles_output
    )
    scorer = Scorer.from_ratings(ratings_df)
    write_sorted_text(scorer.cells, layouts.MATRIX_OUTPUT_FORMAT, matrix_output)
    scores = stage(scorer.marked_scores(ratings_df, seen=history_df))
    write_sorted_text(
        scores.select(*USER_ITEM_KEYS, "score"),
        layouts.SCORE_OUTPUT_FORMAT,
        scores_output,
    )
    return stages.write_recommendations(
        scores.where("unseen"), titles_df, recommendations_output
    )


class ResumableRun:
    """Runs the four stages in a work directory, skipping completed stages when restarted.

    Each stage is a ``Store`` commit: it is complete only once its commit marker exists, and each attempt
    writes to a new directory, so partial output is never read. A stage's label includes a digest of the
    input files it depends on, so changing an input reruns only the affected stages.
    If no ``history`` file is given, the ratings are used as the watch history.
    """

    def __init__(
        self,
        spark: SparkSession,
        ratings: str,
        titles: str,
        work_dir: str,
        history: str | None = None,
        strict: bool = False,
    ):
        self.spark = spark
        self.ratings = ratings
        self.titles = titles
        self.history = history
        self.store = Store(spark, work_dir)
        self._strict = strict
        self._digests = {
            path: _file_metadata_digest(spark, path)
            for path in (ratings, titles, history)
            if path
        }

    def profiles(self) -> str:
        """Run the profiles stage unless it is complete and return its output directory. Later stages do the same."""
        return self.run_stage("profiles", stages.profiles_job, self.ratings)

    def matrix(self) -> str:
        return self.run_stage("matrix", stages.cooccurrence_job, self.profiles())

    def scores(self) -> str:
        return self.run_stage("scores", stages.scoring_job, self.matrix(), self.ratings)

    def recommendations(self) -> str:
        return self._last_stage().path("lines")

    def result(self) -> DataFrame:
        """Run any remaining stages and return the recommendations (user_id, item_id, title, score)."""
        return self.spark.read.parquet(self._last_stage().path("rows"))

    def run_stage(self, name: str, job: Callable[..., None], *inputs: str) -> str:
        """Run ``job`` unless already committed and return its output directory. It must depend only on the ratings."""

        def write(commit: Commit) -> None:
            job(
                self.spark,
                *inputs,
                commit.path("lines"),
                quarantine=commit.intake().quarantine,
                strict=self._strict,
            )

        return self.store.commit(f"{name}-{self._digests[self.ratings]}", write).path(
            "lines"
        )

    def _last_stage(self) -> Commit:
        # Parse ratings used as history with the ratings layout, or a line with an invalid rating would count as a view.
        history_input = (
            {layouts.HISTORY: self.history}
            if self.history
            else {layouts.RATINGS: self.ratings}
        )
        paths = {
            layouts.SCORES: self.scores(),
            **history_input,
            layouts.TITLES: self.titles,
        }

        def write(commit: Commit) -> None:
            scores_df, history_df, titles_df = commit.intake(self._strict).load_files(
                self.spark, paths
            )
            df = stages.write_recommendations(
                exclude_watched(scores_df, history_df), titles_df, commit.path("lines")
            )
            df.write.parquet(commit.path("rows"))

        return self.store.commit(
            "-".join(["recommendations", *self._digests.values()]), write
        )


def resume_run(
    spark: SparkSession,
    ratings: str,
    titles: str,
    work_dir: str,
    *,
    history: str | None = None,
    strict: bool = False,
) -> str:
    """Start or resume a run in a work directory and return the path of its recommendations."""
    return ResumableRun(
        spark, ratings, titles, work_dir, history, strict
    ).recommendations()


def _file_metadata_digest(spark: SparkSession, path: str) -> str:
    """Hash the paths, sizes and modification times of the files at ``path`` without reading their contents."""
    files = spark.read.format("binaryFile").load(path)
    return files.selectExpr(
        "hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))"
    ).first()[0]
