"""Reports on data quality, recommendation accuracy and compute cost."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cotaste import schemas
from cotaste.frames import union_by_name
from cotaste.operators import evaluation, quality, sketches
from cotaste.operators.matrix import cooccurrence
from cotaste.operators.ratings import (
    IS_VALID_RATING,
    apply_time_decay,
    rating_statistics,
    usable_ratings,
)
from cotaste.operators.recommendations import (
    fill_with_popular,
    top_items,
    recommend_top_items,
)
from cotaste.operators.replay import scores_on_arrival
from cotaste.operators.scoring import Scorer
from cotaste.operators.titles import join_titles
from cotaste.plans.workspace import TRAINING_CUTOFF, Workspace
from cotaste.scaling.staging import stage
from cotaste.sources import layouts


def validate_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count invalid, out-of-range, late and duplicate ratings per day, and quarantine the invalid ones."""
    workspace = Workspace(spark, data_dir, out_dir)
    raw_ratings = workspace.table("ratings", schemas.DELIVERED_RATINGS)
    workspace.publish("quarantine", raw_ratings.where(f"NOT ({IS_VALID_RATING})"))
    return quality.daily_rating_report(raw_ratings)


def audit_stored_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored matrix cells that are duplicated, non-positive, asymmetric or missing their transpose."""
    return quality.audit_matrix(Workspace(spark, data_dir).typed(layouts.MATRIX))


def matrix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-item drift between the stored matrix and one recomputed from the ratings."""
    workspace = Workspace(spark, data_dir)
    return quality.matrix_drift(
        workspace.typed(layouts.MATRIX), cooccurrence(workspace.ratings)
    )


def missing_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity, returning the IDs referenced in one input file but missing from another."""
    input_layouts = (
        layouts.RATINGS,
        layouts.MATRIX,
        layouts.SCORES,
        layouts.HISTORY,
        layouts.TITLES,
    )
    return quality.missing_references(
        *map(Workspace(spark, data_dir).typed, input_layouts)
    )


def item_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's title, rating statistics, and rater and viewer counts."""
    workspace = Workspace(spark, data_dir)
    stats = rating_statistics(workspace.ratings, workspace.watches)
    return join_titles(stats, workspace.titles).select(
        "item_id", "title", *stats.columns[1:]
    )


def user_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each user's fan-out: the co-occurrence pairs and score terms generated by their ratings."""
    return evaluation.user_fanout(Workspace(spark, data_dir).ratings)


def rounding_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the per-item score loss caused by rounding each term to two decimals."""
    return evaluation.rounding_loss(Workspace(spark, data_dir).ratings)


def item_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the top-10 lists containing each item, to measure catalogue coverage and popularity bias."""
    workspace = Workspace(spark, data_dir)
    return evaluation.item_exposure(
        recommend_top_items(workspace.ratings, workspace.watches), workspace.ratings
    )


def holdout_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Hold out each user's latest item, and write the train and test sets as separate tables."""
    workspace = Workspace(spark, data_dir, out_dir)
    split_ratings = stage(evaluation.holdout_split(workspace.timed_ratings)).frame
    return union_by_name(
        *(
            workspace.publish(split, split_ratings.where(f"split = '{split}'"))
            for split in ("train", "test")
        )
    )


def ranking_metrics(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Compute precision, recall and hit rate at k, training on ratings before the cutoff and testing on the rest."""
    train, test = evaluation.split_by_time(
        Workspace(spark, data_dir).timed_ratings, cutoff
    )
    backtest = evaluation.Backtest(train, test)
    return backtest.metrics(
        top_items(
            Scorer.from_ratings(train).scores(backtest.ratings, seen=backtest.ratings)
        )
    )


def compare_scoring_rules(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Compare rounded, unrounded and time-decayed scoring and a popularity baseline on the same backtest."""
    train, test = evaluation.split_by_time(
        Workspace(spark, data_dir).timed_ratings, cutoff
    )
    backtest = evaluation.Backtest(train, test)
    scorer = Scorer.from_ratings(train)
    seen_ratings = stage(backtest.ratings).frame
    rounded_recs = top_items(scorer.scores(seen_ratings, seen=seen_ratings))
    recs_by_rule = {
        "rounded": rounded_recs,
        "unrounded": top_items(
            scorer.unrounded_scores(seen_ratings, seen=seen_ratings)
        ),
        "time_decayed": top_items(
            scorer.unrounded_scores(apply_time_decay(seen_ratings), seen=seen_ratings)
        ),
        "popularity": fill_with_popular(
            rounded_recs.where("false"), backtest.users, train, seen=seen_ratings
        ),
    }
    return union_by_name(
        *(
            backtest.metrics(recs).selectExpr(f"'{rule}' AS rule", "*")
            for rule, recs in recs_by_rule.items()
        )
    )


def replay_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rated user-item pair's point-in-time score, as of just before its first rating arrived."""
    raw_ratings = Workspace(spark, data_dir).table(
        "ratings", {**schemas.RATINGS, "received_at": "timestamp"}
    )
    return scores_on_arrival(usable_ratings(raw_ratings))


def predict_ratings_neighbors(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return test ratings with their predictions: co-occurrence-weighted means of the user's training ratings."""
    train, test = evaluation.split_by_time(
        Workspace(spark, data_dir).timed_ratings, cutoff
    )
    return evaluation.predict_from_neighbors(train, evaluation.mean_test_ratings(test))


def approx_item_reach(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a mergeable sketch of viewers per item and month, and estimate monthly and overall reach from them."""
    workspace = Workspace(spark, data_dir, out_dir)
    return sketches.estimate_item_reach(
        workspace.publish(
            "viewer_sketches", sketches.monthly_viewer_sketches(workspace.timed_watches)
        )
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each item's stored scores, for choosing display thresholds."""
    return sketches.score_quantiles(Workspace(spark, data_dir).typed(layouts.SCORES))


def approx_heavy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent item pairs (heavy hitters) without building the co-occurrence matrix."""
    return sketches.heavy_hitter_pairs(Workspace(spark, data_dir).ratings)
