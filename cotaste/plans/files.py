"""Queries that read and write the text file formats: loaders, exports and file-to-file jobs."""

from pyspark.sql import DataFrame, SparkSession

from cotaste.frames import ITEM_PAIR_KEYS
from cotaste.jobs import full_run, stages
from cotaste.jobs.validation import validate_feeds
from cotaste.operators import matrix, profiles
from cotaste.operators.titles import join_titles
from cotaste.plans.workspace import Workspace
from cotaste.sources import layouts
from cotaste.sources.textfiles import (
    MalformedLineHandler,
    read_lines,
    read_numbered_lines,
    write_sorted_text,
)


def recommend_from_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run all four stages on the raw rating, history and title files, for every user and unwatched item."""
    workspace = Workspace(spark, data_dir, out_dir)
    input_paths = workspace.text_folders(
        layouts.RATINGS, layouts.HISTORY, layouts.TITLES
    )
    output_paths = map(
        workspace.output, ("profiles", "matrix", "scores", "recommendations")
    )
    return full_run.recommend_from_files(spark, *input_paths, *output_paths)


def job_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate rating lines into profile files, and return each output line with its user and position."""
    workspace = Workspace(spark, data_dir, out_dir)
    stages.profiles_job(
        spark, workspace.text_folder(layouts.RATINGS), workspace.output("profiles")
    )
    user_id_expr = f"bigint(substring_index(line, '{layouts.TAB}', 1)) AS user_id"
    return read_numbered_lines(spark, workspace.output("profiles")).selectExpr(
        user_id_expr, "seq AS position", "line"
    )


def job_cooccurrence(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate profile lines into matrix files, and return each output line with its cell and position."""
    workspace = Workspace(spark, data_dir, out_dir)
    stages.cooccurrence_job(
        spark, workspace.text_folder(layouts.PROFILES), workspace.output("matrix")
    )
    parsed_output = layouts.MATRIX.parse(
        read_numbered_lines(spark, workspace.output("matrix"))
    )
    return parsed_output.selectExpr(*ITEM_PAIR_KEYS, "cnt", "seq AS position", "line")


def job_scoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score rating lines against a stored matrix, write the score files and return their parsed rows."""
    workspace = Workspace(spark, data_dir, out_dir)
    input_paths = workspace.text_folders(layouts.MATRIX, layouts.RATINGS)
    stages.scoring_job(spark, *input_paths, workspace.output("scores"))
    return layouts.SCORES.well_formed(
        read_lines(spark, workspace.output("scores"))
    ).drop("seq")


def job_recommendations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the stored scores of unwatched items with their titles, and return each row with its output line."""
    workspace = Workspace(spark, data_dir, out_dir)
    input_paths = workspace.text_folders(
        layouts.HISTORY, layouts.TITLES, layouts.SCORES
    )
    recommendations = stages.recommendations_job(
        spark, *input_paths, workspace.output("recommendations")
    )
    return recommendations.selectExpr(
        "*", f"{layouts.RECOMMENDATION_OUTPUT_FORMAT.line} AS line"
    )


def validate_input_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the malformed lines of all six input feeds, and store them with per-feed counts."""
    workspace = Workspace(spark, data_dir, out_dir)
    validation = validate_feeds(
        {layout: workspace.lines(layout) for layout in layouts.ALL_LAYOUTS},
        workspace.output("validation"),
    )
    return validation.malformed.withColumnRenamed("seq", "line_no")


def load_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the rating file into a typed table, quarantining malformed lines."""
    workspace = Workspace(spark, data_dir, out_dir)
    return stages.load_ratings(
        spark, workspace.text_folder(layouts.RATINGS), workspace.output("ratings")
    )


def profile_items(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Explode the profile file into one row per user, item and rating."""
    return profiles.explode_profiles(scan_profiles(spark, data_dir, out_dir))


def normalized_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the matrix file as a table, with each cell normalized by its candidate item's row total."""
    workspace = Workspace(spark, data_dir, out_dir)
    return workspace.publish(
        "normalized_matrix", matrix.normalize_cells(workspace.load_text(layouts.MATRIX))
    )


def scan_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the rating file as typed rows."""
    return Workspace(spark, data_dir, out_dir).load_text(layouts.RATINGS)


def scan_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the history file as typed rows."""
    return Workspace(spark, data_dir, out_dir).load_text(layouts.HISTORY)


def scan_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the profile file as typed rows, preserving the order of each line's entries."""
    return Workspace(spark, data_dir, out_dir).load_text(layouts.PROFILES)


def scan_cooccurrence(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """The matrix file as typed cells; repeated cells stay apart."""
    return Workspace(spark, data_dir, out_dir).load_text(layouts.MATRIX)


def scan_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the score file as typed rows."""
    return Workspace(spark, data_dir, out_dir).load_text(layouts.SCORES)


def scan_titles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the title file as typed rows, with the line number as ``seq`` since an item's last line takes precedence."""
    workspace = Workspace(spark, data_dir, out_dir)
    lines = read_numbered_lines(spark, workspace.text_folder(layouts.TITLES))
    return MalformedLineHandler(workspace.output("quarantine")).load(
        lines, layouts.TITLES
    )


def sink_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the ratings table as profile lines, and return the lines with their positions."""
    workspace = Workspace(spark, data_dir, out_dir)
    write_sorted_text(
        profiles.user_profiles(workspace.ratings),
        layouts.PROFILE_OUTPUT_FORMAT,
        workspace.output("profiles"),
    )
    return read_numbered_lines(spark, workspace.output("profiles")).withColumnRenamed(
        "seq", "position"
    )


def sink_cooccurrence(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the ratings table's co-occurrence matrix as matrix lines, and return the lines with their positions."""
    workspace = Workspace(spark, data_dir, out_dir)
    write_sorted_text(
        matrix.cooccurrence(workspace.ratings),
        layouts.MATRIX_OUTPUT_FORMAT,
        workspace.output("matrix"),
    )
    return read_numbered_lines(spark, workspace.output("matrix")).withColumnRenamed(
        "seq", "position"
    )


def sink_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rewrite the stored scores as clean, sorted score lines, and return the lines."""
    workspace = Workspace(spark, data_dir, out_dir)
    write_sorted_text(
        workspace.typed(layouts.SCORES),
        layouts.SCORE_OUTPUT_FORMAT,
        workspace.output("scores"),
    )
    return read_lines(spark, workspace.output("scores")).select("line")


def sink_recommendations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join the stored scores to catalogue titles, export them as recommendation lines and return the lines."""
    workspace = Workspace(spark, data_dir, out_dir)
    scores_with_titles = join_titles(workspace.typed(layouts.SCORES), workspace.titles)
    write_sorted_text(
        scores_with_titles,
        layouts.RECOMMENDATION_OUTPUT_FORMAT,
        workspace.output("recommendations"),
    )
    return read_lines(spark, workspace.output("recommendations")).select("line")
