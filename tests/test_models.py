"""Test model invariants on every dataset, and holdout accuracy where the sample is large enough."""

from itertools import filterfalse, islice

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel

from cotaste.models.factors import Factors, FactorTrainer
from cotaste.models.rating_model import RatingModel, RatingModelTrainer
from cotaste.models.reranker import fit_reranker
from cotaste.models.retrieval import retrieve_top_unseen_items
from cotaste.models.segments import assign_segments, segment_users
from cotaste.models.viewing import item_embeddings
from cotaste.operators.evaluation import split_by_time
from cotaste.plans import learned, workspace
from cotaste.plans.common_sql import (
    RATED,
    TRAINING_CUTOFF,
    top_lists_cte,
    matrix_cte,
    scores_cte,
)
from tests.support import (
    Dataset,
    assert_same_table,
    rows,
    runs,
    collect_sets_by_key,
    table,
)

VALID_RATING_FILTER = "rating BETWEEN 0.5 AND 5"
USER_ITEM_KEYS = ["user_id", "item_id"]
MIN_SAMPLE_SIZE = 1000


@pytest.fixture(params=["medium", "odd", "empty"])
def dataset(request, spark, datasets, medium_dir):
    return (
        Dataset(spark, medium_dir)
        if request.param == "medium"
        else datasets[request.param]
    )


def has_enough_samples(dataset, *counts):
    """Return whether there are enough samples to evaluate accuracy.

    The medium dataset must have enough, so that no accuracy check is silently skipped.
    """
    assert min(counts) >= MIN_SAMPLE_SIZE or not dataset.folder.endswith("sf0.01")
    return min(counts) >= MIN_SAMPLE_SIZE


def compute_inertia(pairs):
    """Return the sum of squared distances from the L2-normalized user vectors in ``pairs`` to their centroid."""
    values = pairs.groupby("user_id").item_id.transform("size") ** -0.5
    num_users = pairs.user_id.nunique()
    return num_users - (values.groupby(pairs.item_id).sum() ** 2).sum() / num_users


def assert_segments_reduce_inertia(pairs, result):
    segments = pairs.groupby(
        pairs.user_id.map({user: segment for user, _, segment in result})
    )
    assert len(segments) == 8
    assert sum(
        compute_inertia(members) for _, members in segments
    ) <= 0.93 * compute_inertia(pairs)


def frame(df):
    return df.toArrow().to_pandas()


def rmse(predicted, actual):
    return np.sqrt(np.mean((predicted - actual) ** 2))


def split_train_test(dataset):
    return (
        dataset.ratings(f"{VALID_RATING_FILTER} AND rated_at {op} {TRAINING_CUTOFF}")
        for op in ("<", ">=")
    )


@runs(learned.rating_biases)
def test_baselines_minimize_regularized_loss(dataset, outcome):
    ratings = dataset.ratings(VALID_RATING_FILTER)
    groups = {
        kind: np.unique(ratings[f"{kind}_id"], return_inverse=True, return_counts=True)
        for kind in ("item", "user")
    }
    global_mean = ratings.rating.mean()
    biases = {kind: np.zeros(len(ids)) for kind, (ids, _, _) in groups.items()}
    for _ in range(3000):
        for kind, other in (("item", "user"), ("user", "item")):
            residuals = (
                ratings.rating.to_numpy()
                - global_mean
                - biases[other][groups[other][1]]
            )
            biases[kind] = np.bincount(groups[kind][1], residuals) / (
                groups[kind][2] + 5
            )
    result = rows(outcome.result)
    expected_counts = [
        (kind, *id_count)
        for kind, (ids, _, counts) in groups.items()
        for id_count in zip(ids, counts)
    ]
    assert [row[:3] for row in result] == expected_counts
    assert [row[3] for row in result] == pytest.approx(
        global_mean + np.concatenate(list(biases.values())), abs=2e-4
    )


@runs(learned.factorize_ratings)
def test_factor_model_beats_item_mean_baseline(dataset, outcome):
    train, test = split_train_test(dataset)
    result = outcome.result.to_pandas().sort_values(USER_ITEM_KEYS)
    actual = test.groupby(USER_ITEM_KEYS).rating.mean()
    assert list(zip(result.user_id, result.item_id)) == list(
        actual.index
    ) and np.allclose(result.actual, actual)
    assert (
        result.is_cold
        != (result.user_id.isin(train.user_id) & result.item_id.isin(train.item_id))
    ).all()
    assert result.predicted.between(0.5, 5).all()
    warm = result[~result.is_cold]
    if has_enough_samples(dataset, len(warm)):
        item_means = warm.item_id.map(train.groupby("item_id").rating.mean())
        assert rmse(warm.predicted, warm.actual) < 0.95 * rmse(item_means, warm.actual)


def test_factors_learn_preferences_when_hot_items_are_split(cramped):
    pairs = cramped.range(3000).selectExpr(
        "id DIV 6 + 5000000000 AS user_id", "id % 6 AS item_id"
    )
    ratings = pairs.selectExpr(
        "*",
        "IF(user_id % 2 = item_id % 2, 5D, 1D) AS rating",
        "hash(*) % 10 = 0 AS held_out",
    )
    predictions = frame(
        RatingModelTrainer(ratings.where("NOT held_out"))
        .fit(2, 0.05)
        .predict(ratings.where("held_out"))
    )
    assert rmse(predictions.predicted, predictions.rating) < 0.7


def test_size_limits_do_not_change_factors(spark, cramped):
    def fit_factors(session):
        columns = (
            "id DIV 3 AS user_id",
            "IF(id % 3 = 0, -1, id % 41) AS item_id",
            "sin(id) AS value",
        )
        trainer = FactorTrainer(session.range(900).selectExpr(*columns))
        models = trainer.fit_values(3, 0.1, passes=1), trainer.fit_presence(
            3, 1.0, 20.0, passes=1
        )
        return np.concatenate(
            [
                row[1]
                for model in models
                for df in (model.users, model.items)
                for row in rows(df)
            ]
        )

    assert fit_factors(cramped) == pytest.approx(fit_factors(spark), abs=1e-9)


def test_retrieval_breaks_ties_by_item_id_across_chunks_and_pages(spark):
    items = spark.range(5000).selectExpr(
        "id AS item_id", "array(1D, double(id)) AS factors"
    )
    users = table(spark, [(1, [2.0, 0.0])], "user_id bigint, factors array<double>")
    top_k_df = retrieve_top_unseen_items(
        Factors(users, items), table(spark, [(1, 3)], "user_id bigint, item_id bigint")
    )
    assert [row[2] for row in rows(top_k_df)] == [0, 1, 2, 4, 5, 6, 7, 8, 9, 10]


@pytest.mark.parametrize("tile_bytes", [50_000, 32 << 20])
def test_retrieval_is_exact_for_any_tile_size_when_norms_prune_nothing(
    spark, tile_bytes
):
    rng = np.random.default_rng(1)
    users = rng.normal(size=(30, 6))
    items = rng.normal(size=(6000, 6))
    items /= np.linalg.norm(items, axis=1, keepdims=True)
    rankings = np.argsort(-users @ items.T).tolist()
    seen = [
        (user, item)
        for user, ranking in enumerate(rankings)
        for item in ranking[: 3 if user else -2]
    ]
    model = Factors(
        table(
            spark,
            list(enumerate(users.tolist())),
            "user_id bigint, factors array<double>",
        ),
        table(
            spark,
            list(enumerate(items.tolist())),
            "item_id bigint, factors array<double>",
        ),
    )
    top_k_df = retrieve_top_unseen_items(
        model,
        table(spark, seen, "user_id bigint, item_id bigint"),
        tile_bytes=tile_bytes,
    )
    top_unseen = [
        ranking[3:13] if user else ranking[-2:] for user, ranking in enumerate(rankings)
    ]
    expected = [
        (user, rank, item)
        for user, ranking in enumerate(top_unseen)
        for rank, item in enumerate(ranking, 1)
    ]
    assert [row[:3] for row in rows(top_k_df)] == expected


@runs(learned.tune_factor_model)
def test_tuning_reports_full_parameter_grid_and_saves_best_model(dataset, outcome):
    train, test = split_train_test(dataset)
    warm = test[test.user_id.isin(train.user_id) & test.item_id.isin(train.item_id)]
    report = rows(outcome.result)
    assert [row[:2] for row in report] == [(4, 0.05), (4, 0.2), (16, 0.05), (16, 0.2)]
    assert {row[2:4] for row in report} == {(len(train), len(warm))}
    (best,) = (row for row in report if row[5])
    assert best == min(report, key=lambda row: (row[4] or 0, row[0], -row[1]))
    saved_model = RatingModel.load(
        dataset.spark, str(outcome.out_dir / "best_rating_model")
    )
    assert (saved_model.settings.factors, saved_model.settings.regularization) == best[
        :2
    ]
    if warm.empty:
        assert best[4] is None
        return
    predictions = frame(
        saved_model.predict(
            dataset.spark.createDataFrame(warm[[*USER_ITEM_KEYS, "rating"]])
        )
    )
    assert rmse(predictions.predicted, predictions.rating) == pytest.approx(best[4])
    assert not has_enough_samples(dataset, len(warm)) or best[4] < 0.9 * rmse(
        train.rating.mean(), warm.rating
    )


@runs(learned.recommend_implicit_factors)
def test_implicit_recommendations_are_exact_top_k_unseen_and_comparable_to_popularity(
    dataset, outcome
):
    train = dataset.watches(f"watched_at < {TRAINING_CUTOFF}")
    seen = collect_sets_by_key(train, "user_id", "item_id")
    recs_by_user = {user: [] for user in seen}
    for user, rank, item, score in rows(outcome.result):
        recs_by_user[user].append((-score, item))
        assert rank == len(recs_by_user[user])
    saved_model = Factors.load(dataset.spark, str(outcome.out_dir / "viewing_factors"))
    users = dict(rows(saved_model.users))
    items = dict(rows(saved_model.items))
    assert users.keys() == seen.keys() and items.keys() == set(train.item_id)
    vectors = np.array(list(items.values()))
    item_index = {item: i for i, item in enumerate(items)}
    for user, recs in recs_by_user.items():
        scores = vectors @ users[user]
        assert recs == sorted(set(recs)) and not seen[user] & {item for _, item in recs}
        expected = np.sort(
            -np.delete(scores, [item_index[item] for item in seen[user]])
        )[:10]
        assert len(recs) == len(expected)
        assert np.allclose(
            [
                [neg_score for neg_score, _ in recs],
                [-scores[item_index[item]] for _, item in recs],
            ],
            expected,
        )

    holdout = collect_sets_by_key(
        dataset.watches(f"watched_at >= {TRAINING_CUTOFF}"), "user_id", "item_id"
    )
    relevant = {
        user: new_items
        for user in seen
        if (new_items := holdout.get(user, set()) - seen[user])
    }
    if has_enough_samples(dataset, len(relevant)):
        by_popularity = (
            train.groupby("item_id")
            .user_id.nunique()
            .sort_values(ascending=False, kind="stable")
            .index.tolist()
        )
        popular = {
            user: list(islice(filterfalse(seen[user].__contains__, by_popularity), 10))
            for user in relevant
        }
        hits = sum(
            any(item in new_items for _, item in recs_by_user[user])
            for user, new_items in relevant.items()
        )
        assert hits >= 0.85 * sum(
            not new_items.isdisjoint(popular[user])
            for user, new_items in relevant.items()
        )


@runs(learned.item_embeddings)
def test_embeddings_are_unit_vectors_and_more_similar_for_cowatched_items(
    dataset, outcome
):
    watches = dataset.watches()
    result = rows(outcome.result)
    assert [row[:2] for row in result] == list(
        watches.groupby("item_id").user_id.nunique().items()
    )
    vectors = np.array([row[2] for row in result]).reshape(len(result), 16)
    assert np.allclose(np.linalg.norm(vectors, axis=1), 1, rtol=0, atol=1e-9)
    cowatched = np.zeros((len(result), len(result)), bool)
    items = np.array([row[0] for row in result])
    for user_items in collect_sets_by_key(watches, "user_id", "item_id").values():
        indices = np.searchsorted(items, list(user_items))
        cowatched[np.ix_(indices, indices)] = True
    similarities = vectors @ vectors.T
    positives = similarities[np.triu(cowatched, 1)]
    negatives = similarities[np.triu(~cowatched, 1)]
    assert (
        not has_enough_samples(dataset, len(positives), len(negatives))
        or positives.mean() - negatives.mean() > 0.2
    )


def test_embeddings_preserve_cooccurrence_from_single_heavy_user(spark):
    niche_users = spark.range(1500).selectExpr(
        "id DIV 5 AS user_id", "id % 300 AS item_id"
    )
    heavy_user = spark.range(250).selectExpr("-1L AS user_id", "id AS item_id")
    vectors = np.array(
        [row[2] for row in rows(item_embeddings(niche_users.union(heavy_user)))]
    )
    assert (vectors[:250] @ vectors[:250].T).mean() - (
        vectors[:250] @ vectors[250:].T
    ).mean() > 0.2


@runs(learned.user_segments)
def test_segments_reduce_inertia_and_saved_model_reproduces_assignments(
    dataset, outcome
):
    pairs = dataset.ratings()[USER_ITEM_KEYS].drop_duplicates()
    items_by_user = collect_sets_by_key(pairs, "user_id", "item_id")
    result = rows(outcome.result)
    assert [row[:2] for row in result] == [
        (user, len(user_items)) for user, user_items in items_by_user.items()
    ]
    segment_by_itemset = {}
    for user, _, segment in result:
        assert (
            segment_by_itemset.setdefault(frozenset(items_by_user[user]), segment)
            == segment
            and 0 <= segment < 8
        )
    if result:
        ratings = workspace.Workspace(dataset.spark, dataset.folder).ratings
        assert (
            rows(assign_segments(ratings, str(outcome.out_dir / "segment_model")))
            == result
        )
    if has_enough_samples(dataset, len(segment_by_itemset)):
        assert_segments_reduce_inertia(pairs, result)


def test_segments_reduce_inertia_on_large_catalog(spark, tmp_path):
    item_expr = "IF(id % 4 = 0, id + 100, id DIV 4 % 9 * 4 + id % 4)"
    pairs = spark.range(400_000).selectExpr(
        "id DIV 4 AS user_id", f"{item_expr} AS item_id"
    )
    assert_segments_reduce_inertia(
        frame(pairs), rows(segment_users(pairs, str(tmp_path / "model")))
    )
    assert spark.read.parquet(str(tmp_path / "model")).count() == 100_027


@runs(learned.rerank_candidates)
def test_reranked_candidates_match_sql_and_probabilities_predict_holdout_ratings(
    dataset, outcome
):
    candidates_sql = f"""
        WITH {RATED}, train AS (FROM rated WHERE rated_at < {TRAINING_CUTOFF}),
        {matrix_cte("train")}, {scores_cte("train")}, {top_lists_cte("unrounded_scores", "train", 20)}
        SELECT user_id, item_id, score FROM lists"""
    assert_same_table(
        outcome.result.drop_columns("probability"), dataset.sql(candidates_sql)
    )
    predictions = outcome.result.to_pandas().set_index(USER_ITEM_KEYS)
    assert predictions.probability.between(0, 1).all()
    labels = predictions.index.isin(
        pd.MultiIndex.from_frame(
            dataset.ratings(f"rated_at >= {TRAINING_CUTOFF}")[USER_ITEM_KEYS]
        )
    )
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    if has_enough_samples(dataset, num_positives, num_negatives):
        roc_auc = (
            predictions.probability.rank()[labels].mean() - (num_positives + 1) / 2
        ) / num_negatives
        assert roc_auc > 0.7
        assert (
            LogisticRegressionModel.load(str(outcome.out_dir / "reranker")).numFeatures
            > 0
        )


def test_reranker_has_no_data_leakage_after_cutoff(spark, sample_dir):
    ratings = workspace.Workspace(spark, sample_dir).timed_ratings
    train, _ = split_by_time(ratings, workspace.TRAINING_CUTOFF)
    full_model, train_only_model = (
        fit_reranker(df, workspace.TRAINING_CUTOFF) for df in (ratings, train)
    )
    assert full_model.coefficients.toArray() == pytest.approx(
        train_only_model.coefficients.toArray(), rel=1e-5
    )
