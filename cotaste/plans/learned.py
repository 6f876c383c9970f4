"""Queries that train, save and apply the machine learning models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cotaste.models import reranker, segments, viewing
from cotaste.models.biases import fit_biases
from cotaste.models.item_weights import fit_item_weights
from cotaste.models.rating_model import (
    RatingModel,
    RatingModelTrainer,
    tune_hyperparameters,
)
from cotaste.models.retrieval import retrieve_top_unseen_items
from cotaste.operators.evaluation import mean_test_ratings, split_by_time
from cotaste.operators.ratings import IS_IN_RATING_RANGE
from cotaste.plans.workspace import TRAINING_CUTOFF, Workspace
from cotaste.scaling.overlap import run_concurrently
from cotaste.scaling.staging import staging_scope


def rating_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a baseline rating for each user and item, separating user bias from item quality."""
    return fit_biases(
        Workspace(spark, data_dir).ratings.where(IS_IN_RATING_RANGE)
    ).baselines()


@staging_scope()
def learn_item_weights(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Jointly fit and store item-to-item weights, as a replacement for normalized co-occurrence counts."""
    workspace = Workspace(spark, data_dir, out_dir)
    return workspace.publish("item_weights", fit_item_weights(workspace.ratings))


def factorize_ratings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Fit and save a factor model on ratings before the cutoff, then reload it to predict the later ratings."""
    workspace = Workspace(spark, data_dir, out_dir)
    train, test = split_by_time(
        workspace.timed_ratings.where(IS_IN_RATING_RANGE), cutoff
    )
    with staging_scope():
        RatingModelTrainer(train).fit().save(workspace.output("rating_model"))
    return RatingModel.load(spark, workspace.output("rating_model")).predict(
        mean_test_ratings(test)
    )


@staging_scope()
def tune_factor_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Tune the factor model's rank and regularization against held-out later ratings, and save the best model."""
    workspace = Workspace(spark, data_dir, out_dir)
    best_model, report = tune_hyperparameters(
        *split_by_time(workspace.timed_ratings.where(IS_IN_RATING_RANGE), cutoff)
    )
    best_model.save(workspace.output("best_rating_model"))
    return report


@staging_scope()
def recommend_implicit_factors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Fit and save implicit-feedback factors on watches before the cutoff; store each user's top 10 unseen items."""
    workspace = Workspace(spark, data_dir, out_dir)
    train, _ = split_by_time(workspace.timed_watches, cutoff, "watched_at")
    factors = viewing.fit_viewing_factors(train).save(
        workspace.output("viewing_factors")
    )
    return workspace.publish(
        "factor_lists", retrieve_top_unseen_items(factors, seen=train)
    )


@staging_scope()
def item_embeddings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store a low-dimensional embedding per watched item, as a compact alternative to the matrix."""
    workspace = Workspace(spark, data_dir, out_dir)
    return workspace.publish(
        "item_embeddings", viewing.item_embeddings(workspace.watches)
    )


def user_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster users into eight preference segments, and save the model so that new users can be assigned."""
    workspace = Workspace(spark, data_dir, out_dir)
    return segments.segment_users(workspace.ratings, workspace.output("segment_model"))


def rerank_candidates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Rerank each user's top 20 candidates at the cutoff by their probability of being rated later; save the model."""
    workspace = Workspace(spark, data_dir, out_dir)
    ratings = workspace.timed_ratings
    tasks = (reranker.fit_reranker, reranker.candidate_features)
    model, candidates = run_concurrently(
        spark, lambda task: task(ratings, cutoff), tasks
    )
    if model is not None:
        model.save(workspace.output("reranker"))
    return reranker.rerank(candidates, model)
