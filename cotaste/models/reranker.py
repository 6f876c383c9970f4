"""Re-ranking of co-occurrence candidates by the predicted probability that the user will rate them."""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from cotaste.frames import USER_ITEM_KEYS, aggregate_by
from cotaste.functions.times import MICROS_PER_DAY, timestamp_literal
from cotaste.operators.evaluation import split_by_time
from cotaste.operators.ratings import distinct_pairs
from cotaste.operators.recommendations import top_items
from cotaste.operators.scoring import Scorer
from cotaste.scaling.joins import lookup_join
from cotaste.scaling.staging import stage

_FEATURES = (
    "ln(least(greatest(score, 0), 1E6D) + 1E-3D)",
    "ln(rank)",
    "ln(item_ratings)",
    "ln(item_ratings / avg(item_ratings) OVER (PARTITION BY user_id))",
    "ln(user_ratings)",
    "log1p(idle_days)",
)


def candidate_features(
    ratings: DataFrame, as_of: datetime, count: int = 20
) -> DataFrame:
    """Return each user's top ``count`` unrated items with ``score`` and ``features``.

    Only ratings before ``as_of`` are used.
    """
    history, _ = split_by_time(ratings, as_of)
    candidates = top_items(
        Scorer.from_ratings(history).unrounded_scores(history, seen=history), count
    )
    item_stats = aggregate_by(history, "item_id", item_ratings="count(*)")
    idle_days = f"(unix_micros({timestamp_literal(as_of)}) - unix_micros(max(rated_at))) / {MICROS_PER_DAY}D"
    user_stats = aggregate_by(
        history, "user_id", user_ratings="count(*)", idle_days=idle_days
    )
    enriched = lookup_join(candidates, item_stats, "item_id").join(
        user_stats, "user_id"
    )
    return enriched.selectExpr(
        *USER_ITEM_KEYS, "score", f"array({', '.join(_FEATURES)}) AS features"
    )


def fit_reranker(
    ratings: DataFrame, cutoff: datetime, horizon: timedelta = timedelta(days=92)
) -> LogisticRegressionModel | None:
    """Fit a logistic regression that predicts which candidates were rated in the ``horizon`` before ``cutoff``.

    Candidates and features come from before that window, and ratings at or after ``cutoff`` are never used.
    Returns None if there are no candidates to train on.
    """
    label_start = cutoff - horizon
    _, label_ratings = split_by_time(split_by_time(ratings, cutoff)[0], label_start)
    positives = distinct_pairs(label_ratings).selectExpr("*", "1D AS label")
    labelled = candidate_features(ratings, label_start).join(
        positives, USER_ITEM_KEYS, "left"
    )
    examples = stage(labelled.selectExpr("features", "coalesce(label, 0D) AS label"))
    if not examples.rows:
        return None
    estimator = LogisticRegression(maxIter=20, regParam=1e-4, tol=1e-4)
    return estimator.fit(
        examples.frame.withColumn("features", array_to_vector("features"))
    )


def rerank(candidates: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """Score the output of ``candidate_features`` with the model's ``probability``, or 0.5 if ``model`` is None.

    The model is applied as a SQL expression so that scoring stays within whole-stage code generation.
    """
    margin = "0D"
    if model is not None:
        terms = (
            f"{float(weight)!r}D * features[{index}]"
            for index, weight in enumerate(model.coefficients)
        )
        # The intercept is infinite if all training labels were the same.
        margin = " + ".join([f"double('{model.intercept!r}')", *terms])
    return candidates.selectExpr(
        *USER_ITEM_KEYS, "score", f"1 / (1 + exp(-({margin}))) AS probability"
    )
