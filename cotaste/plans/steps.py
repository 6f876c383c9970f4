"""Queries that expose each intermediate result of the recommender, from profiles to scores, as a separate table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotaste.frames import USER_ITEM_KEYS
from cotaste.operators import matrix, profiles, recommendations, scoring, titles
from cotaste.operators.ratings import distinct_pairs
from cotaste.plans.workspace import Workspace
from cotaste.scaling.ranking import with_position
from cotaste.scaling.staging import stage, staging_scope
from cotaste.sources import layouts


def rating_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating as a user ID and an (item_id, rating) struct."""
    return profiles.rating_entries(Workspace(spark, data_dir).ratings)


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each user's ratings into one nested profile."""
    return profiles.user_profiles(Workspace(spark, data_dir).ratings)


def watch_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each user's watched items into one array."""
    return profiles.watch_lists(Workspace(spark, data_dir).watches)


def sample_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample profiles to at most 20 items, so that heavy users cannot dominate the matrix or its compute cost."""
    return profiles.sample_profiles(Workspace(spark, data_dir).ratings)


def latest_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the catalogue, keeping the latest title for each item."""
    return titles.latest_titles(Workspace(spark, data_dir).titles)


def item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count co-occurrences of item pairs (item_a <= item_b) in the stored profiles."""
    return matrix.count_profile_pairs(
        stage(Workspace(spark, data_dir).typed(layouts.PROFILES)).frame
    )


@staging_scope()
def cooccurrence(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the item co-occurrence matrix from the ratings and write it as an output table."""
    workspace = Workspace(spark, data_dir, out_dir)
    return workspace.publish("cooccurrence", matrix.cooccurrence(workspace.ratings))


def item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's matrix row total, used to normalize its scores, and its diagonal cell."""
    return matrix.item_totals(Workspace(spark, data_dir).ratings)


def normalizer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the co-occurrence matrix and join each cell to the row total of its candidate item."""
    return matrix.with_totals(
        stage(matrix.cooccurrence(Workspace(spark, data_dir).ratings))
    )


def item_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored matrix into one neighbor list and row total per item."""
    return matrix.item_neighbors(Workspace(spark, data_dir).typed(layouts.MATRIX))


def candidate_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each rating in the ratings file to its item's candidates in the stored matrix."""
    workspace = Workspace(spark, data_dir)
    return scoring.join_candidate_cells(
        workspace.typed(layouts.RATINGS), workspace.typed(layouts.MATRIX)
    )


def score_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unrounded and rounded score terms for the ratings file against the stored matrix."""
    workspace = Workspace(spark, data_dir)
    return scoring.with_rounded_terms(
        scoring.weighted_terms(
            workspace.typed(layouts.RATINGS), workspace.typed(layouts.MATRIX)
        )
    )


def weighted_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the unrounded terms from ``score_terms``."""
    return score_terms(spark, data_dir).select(
        "user_id", "source_item", "item_id", "raw_term"
    )


def rounded_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the two-decimal terms from ``score_terms``, which are the values summed into scores."""
    terms = score_terms(spark, data_dir)
    return terms.selectExpr(
        "user_id", "source_item", "item_id", "term_hundredths / 100D AS term"
    )


def user_item_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every user against the matrix built from the same ratings, without excluding any items."""
    ratings = Workspace(spark, data_dir).ratings
    return scoring.Scorer.from_ratings(ratings).scores(ratings)


def exclude_watched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored scores, excluding items that the user has already watched."""
    workspace = Workspace(spark, data_dir)
    return recommendations.exclude_watched(
        workspace.typed(layouts.SCORES).drop("seq"), workspace.watches
    )


def attach_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the stored scores to the latest catalogue titles."""
    workspace = Workspace(spark, data_dir)
    return titles.join_titles(
        workspace.typed(layouts.SCORES).drop("seq"), workspace.titles
    )


def order_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to rated pairs by numeric user and item ID, the sort order of recommendation output."""
    return with_position(
        distinct_pairs(Workspace(spark, data_dir).ratings),
        *layouts.RECOMMENDATION_OUTPUT_FORMAT.order
    )


def order_by_pair_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to rated pairs by the string key ``user:item``, the sort order of score output."""
    return with_position(
        distinct_pairs(Workspace(spark, data_dir).ratings),
        F.expr(layouts.pair_key(*USER_ITEM_KEYS)),
    )
