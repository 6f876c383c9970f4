"""Recommendation queries over the typed tables: the full result set and several variants of ranked lists."""

from pyspark.sql import DataFrame, SparkSession

from cotaste.frames import ITEM_PAIR_KEYS, union_by_name
from cotaste.operators import recommendations
from cotaste.operators.accounts import find_suspicious_accounts
from cotaste.operators.allocation import allocate
from cotaste.operators.coverage import covering_items
from cotaste.operators.matrix import (
    cooccurrence,
    symmetrize,
    count_item_pairs,
    row_totals,
)
from cotaste.operators.ratings import (
    count_users_per_item,
    apply_time_decay,
    distinct_pairs,
)
from cotaste.operators.recommendations import top_items, recommend_top_items
from cotaste.operators.scoring import Scorer
from cotaste.operators.similarity import top_neighbors, item_overlaps
from cotaste.operators.titles import join_titles
from cotaste.plans.workspace import Workspace
from cotaste.scaling.joins import lookup_join
from cotaste.scaling.staging import stage, staging_scope
from cotaste.sources import layouts


@staging_scope()
def recommend(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store every user's scored, unwatched items with their titles."""
    workspace = Workspace(spark, data_dir, out_dir)
    return workspace.publish(
        "recommendations",
        recommendations.recommend(
            workspace.ratings, workspace.titles, workspace.watches
        ),
    )


@staging_scope()
def top_recommendations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store each user's top 10 unwatched items, with titles, as a serving table."""
    workspace = Workspace(spark, data_dir, out_dir)
    return workspace.publish(
        "top_recommendations",
        join_titles(
            recommend_top_items(workspace.ratings, workspace.watches), workspace.titles
        ),
    )


def top_recommendations_unrounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 unwatched items by unrounded score.

    Intended for catalogues where rounding each term erases the signal.
    """
    workspace = Workspace(spark, data_dir)
    return top_items(
        Scorer.from_ratings(workspace.ratings).unrounded_scores(
            workspace.ratings, seen=workspace.watches
        )
    )


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each top-10 recommendation with the rated item that explains it ("because you rated")."""
    workspace = Workspace(spark, data_dir)
    scorer = Scorer.from_ratings(workspace.ratings)
    return recommendations.explain(
        top_items(scorer.scores(workspace.ratings, seen=workspace.watches)),
        workspace.ratings,
        scorer,
    )


def recommend_for_new_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 items for each user in a new delivery, using a matrix built only from existing ratings."""
    workspace = Workspace(spark, data_dir)
    new_ratings, watch_history = (
        stage(workspace.typed(layout).drop("seq")).frame
        for layout in (layouts.RATINGS, layouts.HISTORY)
    )
    return top_items(
        Scorer.from_ratings(workspace.ratings).scores(new_ratings, seen=watch_history)
    )


def recommend_pruned_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, neighbors: int = 20
) -> DataFrame:
    """Store a matrix pruned to each item's top neighbors and the unpruned totals; score unwatched items with them."""
    workspace = Workspace(spark, data_dir, out_dir)
    full_matrix = stage(cooccurrence(workspace.ratings)).frame
    pruned_matrix = workspace.publish(
        "pruned_matrix",
        top_neighbors(full_matrix, "cnt", neighbors).select(*ITEM_PAIR_KEYS, "cnt"),
    )
    totals = workspace.publish("totals", row_totals(full_matrix))
    return Scorer(pruned_matrix, totals).scores(
        workspace.ratings, seen=workspace.watches
    )


def recommend_from_watches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 items from watch history alone, treating each watched item as one rating of 1."""
    implicit_ratings = stage(
        distinct_pairs(Workspace(spark, data_dir).watches)
    ).frame.selectExpr("*", "1D AS rating")
    return top_items(
        Scorer.from_ratings(implicit_ratings).unrounded_scores(
            implicit_ratings, seen=implicit_ratings
        )
    )


def recommend_time_decayed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 unrated items, favoring recent ratings by applying a 90-day half-life in scoring."""
    timestamped_ratings = Workspace(spark, data_dir).timed_ratings.where(
        "rated_at IS NOT NULL"
    )
    decayed_ratings = stage(apply_time_decay(timestamped_ratings)).frame
    return top_items(
        Scorer.from_ratings(timestamped_ratings).unrounded_scores(
            decayed_ratings, seen=timestamped_ratings
        )
    )


def recommend_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 10 unwatched items per user in ratings or watches, filling short or missing lists with popular items."""
    workspace = Workspace(spark, data_dir)
    users = union_by_name(
        *(
            workspace.table(name, {"user_id": "bigint"})
            for name in ("ratings", "watches")
        )
    ).dropna()
    personalized_lists = recommend_top_items(workspace.ratings, workspace.watches)
    return recommendations.fill_with_popular(
        personalized_lists, users, workspace.ratings, workspace.watches
    )


def recommend_without_attacks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the suspicious accounts, and return every rater's top 10 unwatched items from a matrix excluding them."""
    workspace = Workspace(spark, data_dir, out_dir)
    flagged_accounts = workspace.publish(
        "suspicious_accounts",
        find_suspicious_accounts(workspace.timed_ratings, workspace.watches),
    )
    trusted_ratings = lookup_join(
        workspace.ratings,
        flagged_accounts.select("user_id"),
        "user_id",
        "left_anti",
        rescan=True,
    )
    return top_items(
        Scorer.from_ratings(trusted_ratings).scores(
            workspace.ratings, seen=workspace.watches
        )
    )


def allocate_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate up to three unwatched items per user, highest score first, capping each item at its number of raters."""
    workspace = Workspace(spark, data_dir)
    scores = Scorer.from_ratings(workspace.ratings).scores(
        workspace.ratings, seen=workspace.watches
    )
    return allocate(scores, count_users_per_item(workspace.ratings, "quota"))


def onboarding_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 30 items for a sign-up questionnaire, maximizing the number of viewers who have watched at least one."""
    return covering_items(Workspace(spark, data_dir).watches, picks=30)


def item_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each item, return the 100 highest-scoring users who have not watched it."""
    workspace = Workspace(spark, data_dir)
    return recommendations.top_users_per_item(
        Scorer.from_ratings(workspace.ratings).scores(
            workspace.ratings, seen=workspace.watches
        )
    )


def diversify_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select five of each user's top 20 unrated items, balancing score against similarity to one another."""
    ratings = Workspace(spark, data_dir).ratings
    pair_counts = stage(count_item_pairs(ratings))
    candidates = top_items(
        Scorer(symmetrize(pair_counts.frame, "cnt")).scores(ratings, seen=ratings), 20
    )
    return recommendations.diversify(candidates, item_overlaps(pair_counts))
