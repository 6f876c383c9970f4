"""The four stages of the recommender as separate jobs.

    ratings ─▶ profiles ─▶ matrix ─▶ scores ─▶ recommendations

Each input is a text file or a directory of text files, in a layout from ``cotaste.sources.layouts``. Each output
is a new directory; if it already exists, the job fails before reading any input. Malformed lines are written to
the ``quarantine`` table (``<output>.quarantine`` by default) and fail the job when ``strict`` is set.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotaste.frames import USER_ITEM_KEYS, union_by_name
from cotaste.operators.matrix import profile_cooccurrence
from cotaste.operators.profiles import user_profiles
from cotaste.operators.recommendations import exclude_watched
from cotaste.operators.scoring import Scorer
from cotaste.operators.titles import join_titles, stage_latest_titles
from cotaste.scaling.joins import select_hot_keys
from cotaste.scaling.staging import Staged, stage, ensure_staged
from cotaste.sources import layouts
from cotaste.sources.filesystem import validate_output_paths
from cotaste.sources.tables import write_table
from cotaste.sources.textfiles import (
    MalformedLineHandler,
    read_lines,
    write_sorted_text,
)


def init_job(
    spark: SparkSession, outputs: list[str], quarantine: str | None, strict: bool
) -> MalformedLineHandler:
    """Check that none of the ``outputs`` exist and return the job's malformed-line handler.

    The quarantine path defaults to a sibling of the last output.
    """
    validate_output_paths(spark, *outputs)
    return MalformedLineHandler(
        quarantine or f"{outputs[-1].rstrip('/')}.quarantine", strict
    )


def load_ratings(
    spark: SparkSession,
    ratings: str,
    output: str,
    *,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load rating lines into a typed Parquet table and return its rows."""
    handler = init_job(spark, [output], quarantine, strict)
    return write_table(
        handler.load(read_lines(spark, ratings), layouts.RATINGS), output
    )


def profiles_job(
    spark: SparkSession,
    ratings: str,
    output: str,
    *,
    quarantine: str | None = None,
    strict: bool = False,
) -> None:
    """Stage 1: write one profile line per user, sorted by user ID."""
    handler = init_job(spark, [output], quarantine, strict)
    ratings_df = handler.load(read_lines(spark, ratings), layouts.RATINGS)
    write_sorted_text(user_profiles(ratings_df), layouts.PROFILE_OUTPUT_FORMAT, output)


def cooccurrence_job(
    spark: SparkSession,
    profiles: str,
    output: str,
    *,
    quarantine: str | None = None,
    strict: bool = False,
) -> None:
    """Stage 2: write the co-occurrence matrix. Each input line is treated as a separate profile."""
    handler = init_job(spark, [output], quarantine, strict)
    profiles_df = handler.load(read_lines(spark, profiles), layouts.PROFILES)
    write_sorted_text(
        profile_cooccurrence(profiles_df), layouts.MATRIX_OUTPUT_FORMAT, output
    )


def scoring_job(
    spark: SparkSession,
    matrix: str,
    ratings: str,
    output: str,
    *,
    quarantine: str | None = None,
    strict: bool = False,
) -> None:
    """Stage 3: write scores computed from the ratings and a stored matrix, which may be built from other ratings."""
    handler = init_job(spark, [output], quarantine, strict)
    matrix_df, ratings_df = handler.load_files(
        spark, {layouts.MATRIX: matrix, layouts.RATINGS: ratings}
    )
    write_sorted_text(
        stage(Scorer.from_stored(matrix_df).scores(ratings_df)),
        layouts.SCORE_OUTPUT_FORMAT,
        output,
    )


def recommendations_job(
    spark: SparkSession,
    history: str,
    titles: str,
    scores: str,
    output: str,
    *,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Stage 4: write the scores of unwatched items with titles in place of item IDs, sorted by user ID.

    The output lines omit the item ID, so the rows (user_id, item_id, title, score) are also returned.
    """
    handler = init_job(spark, [output], quarantine, strict)
    paths = {layouts.SCORES: scores, layouts.HISTORY: history, layouts.TITLES: titles}
    scores_df, history_df, titles_df = handler.load_files(spark, paths)
    return write_recommendations(
        exclude_watched(scores_df, history_df), titles_df, output
    )


def write_recommendations(
    unwatched_scores: DataFrame | Staged, titles: DataFrame, output: str
) -> DataFrame:
    """Write ``unwatched_scores`` as recommendation lines and return them joined with their titles.

    Titles are broadcast-joined after the sort's shuffle. If the titles table is too large to broadcast, only the
    titles of hot items are broadcast and the rest are joined before the sort.
    """
    staged_scores = ensure_staged(unwatched_scores)
    staged_titles = stage_latest_titles(titles)
    scores_df = staged_scores.frame.select(*USER_ITEM_KEYS, "score")
    output_df, lookup_df = (
        scores_df.selectExpr("*", "string(NULL) AS rare_title"),
        staged_titles.frame,
    )
    if not staged_titles.fits_broadcast:
        hot_keys = select_hot_keys(lookup_df, scores_df, "item_id")
        staged_rare = stage(
            join_titles(
                scores_df.join(hot_keys, "item_id", "left_anti"),
                staged_titles,
                name="rare_title",
            )
        )
        output_df = union_by_name(
            scores_df.join(hot_keys, "item_id", "left_semi"), staged_rare.frame
        )
        lookup_df = lookup_df.join(hot_keys, "item_id", "left_semi")

    def add_titles(df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(lookup_df), "item_id", "left").withColumn(
            "title", F.coalesce("title", "rare_title")
        )

    write_sorted_text(
        replace(staged_scores, frame=output_df),
        layouts.RECOMMENDATION_OUTPUT_FORMAT,
        output,
        add_titles,
    )
    return add_titles(output_df).select(*USER_ITEM_KEYS, "title", "score")
