"""Rating prediction as global mean + user bias + item bias + the dot product of user and item factors."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cotaste.frames import USER_ITEM_KEYS, aggregate_by
from cotaste.models.factors import Factors, FactorTrainer
from cotaste.operators.ratings import MAX_RATING, MIN_RATING
from cotaste.scaling.joins import join_with_hot_keys, lookup_join, select_hot_keys
from cotaste.scaling.overlap import run_concurrently
from cotaste.scaling.staging import measure_stored, stage


@dataclass(frozen=True)
class ModelParams:
    """A model's hyperparameters and the ``mean`` of its training ratings."""

    factors: int
    regularization: float
    mean: float


@dataclass(frozen=True)
class RatingModel:
    """A fitted model. Its ``weights`` hold a ``bias`` and ``factors`` per user and per item."""

    settings: ModelParams
    weights: Factors

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted``, clipped to the rating scale, and ``is_cold`` for users or items not seen in training."""
        users, items = (
            measure_stored(
                table.selectExpr(
                    f"{side}_id", f"bias AS {side}_bias", f"factors AS {side}_factors"
                )
            )
            for side, table in (
                ("user", self.weights.users),
                ("item", self.weights.items),
            )
        )
        # Join users first, while the rows are narrow. Only rows for rare items are shuffled again with a user vector.
        if items.fits_broadcast:
            joined = lookup_join(
                lookup_join(pairs, users, "user_id", "left"), items, "item_id", "left"
            )
        else:
            staged_pairs = stage(pairs)
            hot_items = select_hot_keys(items.frame, staged_pairs.frame, "item_id")
            joined = join_with_hot_keys(
                lookup_join(staged_pairs, users, "user_id", "left"),
                items,
                hot_items,
                "item_id",
            )
        dot_product = " + ".join(
            f"user_factors[{k}] * item_factors[{k}]"
            for k in range(self.settings.factors)
        )
        baseline = (
            f"{self.settings.mean!r}D + coalesce(user_bias, 0) + coalesce(item_bias, 0)"
        )
        prediction = f"{baseline} + coalesce({dot_product}, 0)"
        return joined.selectExpr(
            *pairs.columns,
            "user_bias IS NULL OR item_bias IS NULL AS is_cold",
            f"least(greatest({prediction}, {MIN_RATING}D), {MAX_RATING}D) AS predicted",
        )

    def save(self, path: str) -> None:
        """Save the model. The settings are written last so that a partially written model cannot be loaded."""
        spark = self.weights.save(path).users.sparkSession
        spark.createDataFrame(
            pa.Table.from_pylist([asdict(self.settings)])
        ).write.parquet(f"{path}/settings")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RatingModel":
        settings = ModelParams(
            **spark.read.parquet(f"{path}/settings").first().asDict()
        )
        return cls(settings, Factors.load(spark, path))


class RatingModelTrainer:
    """Trainer that prepares ratings once for models of any rank. Duplicate user-item ratings are averaged."""

    def __init__(self, ratings: DataFrame):
        pairs = stage(
            aggregate_by(
                ratings, USER_ITEM_KEYS, rating="avg(rating)", times="count(*)"
            ),
            ratings="coalesce(sum(times), 0)",
            mean=f"coalesce(avg(rating), {(MIN_RATING + MAX_RATING) / 2}D)",
        )
        self.rating_count = pairs.measures["ratings"]
        self._mean = pairs.measures["mean"]
        self._factors = FactorTrainer(
            pairs.select(*USER_ITEM_KEYS, f"rating - {self._mean!r}D AS value")
        )

    def fit(self, factors: int = 8, regularization: float = 0.2) -> RatingModel:
        weights = self._factors.fit_values(factors, regularization)
        return RatingModel(ModelParams(factors, regularization, self._mean), weights)


def tune_hyperparameters(
    train: DataFrame,
    validation: DataFrame,
    factors: Sequence[int] = (4, 16),
    regularizations: Sequence[float] = (0.05, 0.2),
) -> tuple[RatingModel, DataFrame]:
    """Run a grid search and return the best model with a report on every hyperparameter combination.

    The error is computed on validation rows whose user and item both appear in training. The model with the lowest
    ``rmse`` is selected; ties are broken by fewer factors, then by stronger regularization.
    """
    spark = train.sparkSession
    trainer = RatingModelTrainer(train)

    def fit_and_evaluate(
        params: tuple[int, float],
    ) -> tuple[RatingModel, int, float | None]:
        model = trainer.fit(*params)
        warm_predictions = model.predict(validation).where("NOT is_cold")
        return (
            model,
            *warm_predictions.selectExpr(
                "count(*)", "sqrt(avg(pow(predicted - rating, 2)))"
            ).first(),
        )

    param_grid = product(sorted(factors), sorted(regularizations, reverse=True))
    models, row_counts, errors = zip(
        *run_concurrently(spark, fit_and_evaluate, param_grid)
    )
    best_model = models[0] if None in errors else models[errors.index(min(errors))]
    report = {
        "factors": pa.array([model.settings.factors for model in models], pa.int32()),
        "regularization": [float(model.settings.regularization) for model in models],
        "train_rows": [trainer.rating_count] * len(models),
        "validation_rows": row_counts,
        "rmse": pa.array(errors, pa.float64()),
        "is_best": [model is best_model for model in models],
    }
    return best_model, spark.createDataFrame(pa.table(report))
