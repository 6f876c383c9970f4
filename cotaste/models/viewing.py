"""Models trained on watch history only: recommendation factors and item embeddings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotaste.frames import aggregate_by
from cotaste.functions.numbers import l2_norm
from cotaste.models.factors import Factors, FactorTrainer
from cotaste.operators.ratings import distinct_pairs
from cotaste.scaling.staging import stage


def fit_viewing_factors(
    watches: DataFrame,
    rank: int = 8,
    regularization: float = 30.0,
    confidence: float = 100.0,
) -> Factors:
    """Fit implicit-feedback factors, weighting a watched pair ``confidence`` times more than an unwatched one.

    The strong regularization makes recommendations fall back to popularity where the factors carry little signal,
    as happens when there are far more niches than factors.
    """
    interactions = distinct_pairs(watches).selectExpr("*", "1D AS value")
    return FactorTrainer(interactions).fit_presence(rank, regularization, confidence)


def item_embeddings(watches: DataFrame, size: int = 16) -> DataFrame:
    """Return each watched item's ``viewers`` count and a unit ``embedding`` close to those of co-watched items.

    The embedding is the normalized mean of two unit vectors. The item's learned factors separate popular items but
    smooth out weak associations, which a random projection of its co-occurrence matrix row preserves. The
    projection is computed from per-user sums, so no item pairs are generated.
    """
    trainer = FactorTrainer(distinct_pairs(watches).selectExpr("*", "1D AS value"))
    axis_exprs = {
        f"axis_{axis}": f"signum(xxhash64({axis}, item_id))" for axis in range(size)
    }
    projection_expr = f"array({', '.join(f'sum({axis})' for axis in axis_exprs)})"
    with trainer.blocks.dealt():
        factors = trainer.fit_item_presence(size, regularization=1.0, confidence=40.0)
        interactions = trainer.blocks.with_user_sums(**axis_exprs)
        projections = stage(
            aggregate_by(
                interactions, "item_id", viewers="count(*)", context=projection_expr
            )
        ).frame
    joined = _l2_normalize(projections, "context").join(
        _l2_normalize(factors, "factors").hint("merge"), "item_id"
    )
    embedding_expr = (
        "zip_with(factors, context, (own, shared) -> own + shared) AS embedding"
    )
    return _l2_normalize(
        joined.selectExpr("item_id", "viewers", embedding_expr), "embedding"
    )


def _l2_normalize(df: DataFrame, column: str) -> DataFrame:
    """Scale the vectors in ``column`` to unit length. A zero vector is replaced with a fixed unit vector."""
    normalized_expr = f"transform({column}, value -> IF(length > 0, value / length, 1 / sqrt(size({column}))))"
    with_norm = df.selectExpr("*", f"{l2_norm(column)} AS length")
    return with_norm.withColumn(column, F.expr(normalized_expr)).drop("length")
