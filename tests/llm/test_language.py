"""Test the character n-gram models against the Kneser-Ney recursion, and language identification on unseen texts."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cotaste.llm.kneser_ney import NUM_CODE_POINTS, DISCOUNT, KneserNey, NGrams
from cotaste.llm.language import identify_languages, train_language_models
from cotaste.llm.rejection import Limit, compute_score_threshold
from tests.llm.corpus import (
    SYLLABLES,
    TEXT_SCHEMA,
    generate_text,
    add_conflicting_columns,
)
from tests.support import rows, table

LABELLED_TEXT_SCHEMA = "text string, lang string"


def extract_trigrams(text):
    return [f"  {text} "[start : start + 3] for start in range(len(text) + 1)]


def probability(counts, gram):
    if not gram:
        return 1 / NUM_CODE_POINTS
    lower_order_prob = probability(Counter(ngram[1:] for ngram in counts), gram[1:])
    context_counts = [
        count for ngram, count in counts.items() if ngram[:-1] == gram[:-1]
    ]
    return (
        (
            max(counts[gram] - DISCOUNT, 0)
            + DISCOUNT * len(context_counts) * lower_order_prob
        )
        / sum(context_counts)
        if context_counts
        else lower_order_prob
    )


@pytest.fixture(scope="module")
def models(spark):
    rng = random.Random(1)
    labelled = [
        (generate_text(rng, rng.randint(10, 80), lang), lang)
        for lang in SYLLABLES
        for _ in range(150)
    ]
    labelled += [
        (None, "aa"),
        ("12 34", "digits"),
        (generate_text(rng, 30), None),
        (generate_text(rng, 30), "bb"),
        labelled[0],
    ]
    return train_language_models(
        add_conflicting_columns(
            table(spark, labelled, LABELLED_TEXT_SCHEMA), "calibrates", "count"
        )
    )


def test_cross_entropy_matches_interpolated_kneser_ney():
    train_texts = ["abracadabra", "a cab é", "barbara"]
    test_texts = ["abra", "", "zebra 🙂 cab"]
    ngrams = NGrams.of(pa.array(train_texts), 3)
    model = KneserNey(ngrams.distinct, np.bincount(ngrams.running))
    counts = Counter(gram for text in train_texts for gram in extract_trigrams(text))
    expected = [
        np.mean(
            [-math.log2(probability(counts, gram)) for gram in extract_trigrams(text)]
        )
        for text in test_texts
    ]
    assert model.cross_entropies(NGrams.of(pa.array(test_texts), 3)) == pytest.approx(
        expected, rel=1e-5
    )
    ab_trigrams = np.column_stack(
        [
            np.tile([ord("a"), ord("b")], (NUM_CODE_POINTS, 1)),
            np.arange(NUM_CODE_POINTS),
        ]
    )
    assert model.probabilities(ab_trigrams.astype(np.uint32)).sum() == pytest.approx(1)


def test_identifies_language_of_unseen_documents_from_full_text(spark, models):
    rng = random.Random(2)
    docs = [
        (generate_text(rng, rng.randint(5, 60), lang), lang)
        for lang in SYLLABLES
        for _ in range(50)
    ]
    docs += [
        docs[0],
        (generate_text(rng, 3000, "aa") + " " + generate_text(rng, 60_000, "cc"), "cc"),
        (docs[60][0].upper(), "bb"),
    ]
    predictions = identify_languages(
        add_conflicting_columns(
            table(spark, docs, LABELLED_TEXT_SCHEMA), "score", "rejected"
        ),
        models,
    )
    result = rows(predictions.select("lang", "lang_pred", "score", "rejected"))
    assert len(result) == len(docs)
    assert all(
        lang == lang_pred and 0.9 < score <= 1 and not rejected
        for lang, lang_pred, score, rejected in result
    )


def test_rejects_texts_without_letters_or_in_unknown_languages(spark, models):
    texts = [
        None,
        "",
        " \n",
        "12 + 34 🙂",
        "Это совсем другой язык",
        "xyzzy wxqj dgfv jjjy",
    ]
    result = rows(
        identify_languages(
            table(spark, list(enumerate(texts)), TEXT_SCHEMA), models
        ).drop("text")
    )
    assert [row[1:] for row in result[:4]] == [("und", 0, None, True)] * 4
    assert all(
        lang_pred in SYLLABLES and rejected
        for _, lang_pred, _, _, rejected in result[4:]
    )


def test_empty_training_set_rejects_only_texts_without_letters(spark, models):
    empty_models = train_language_models(table(spark, [], LABELLED_TEXT_SCHEMA))
    predictions = identify_languages(
        table(spark, [(1, "word"), (2, "3")], TEXT_SCHEMA), empty_models
    )
    assert rows(predictions) == [
        (1, "word", "und", 0, None, False),
        (2, "3", "und", 0, None, True),
    ]
    assert rows(identify_languages(table(spark, [], TEXT_SCHEMA), models)) == []


def test_breaks_ties_alphabetically_by_language(spark):
    identical_texts = table(
        spark, [("same text", "zz"), ("same text", "mm")], LABELLED_TEXT_SCHEMA
    )
    predictions = identify_languages(
        identical_texts, train_language_models(identical_texts)
    )
    assert rows(predictions.select("lang_pred", "score")) == [("mm", 0.5)] * 2


@pytest.mark.parametrize(("session", "max_ngrams"), [("spark", 1), ("cramped", 600)])
def test_models_too_large_to_broadcast_keep_all_ngrams(request, session, max_ngrams):
    # The languages and texts are synthetic test data.
    spark = request.getfixturevalue(session)
    rng = random.Random(3)
    train_rows = [
        (generate_text(rng, 12, lang).replace("\n", " "), lang)
        for lang in SYLLABLES
        for _ in range(30)
    ]
    train_rows.append(("kalo жук", "aa"))
    texts = [
        "жук",
        "жук",
        "zebra 🙂 kalo",
        train_rows[0][0],
        f"{train_rows[40][0]} {train_rows[70][0]}",
        "",
        None,
    ]
    labelled = table(spark, train_rows, LABELLED_TEXT_SCHEMA)
    docs = table(spark, list(enumerate(texts)), TEXT_SCHEMA)
    broadcast_models = train_language_models(labelled, 3)
    stored_models = train_language_models(labelled, 3, max_ngrams)
    assert (stored_models.limits, stored_models.sharpness) == (
        broadcast_models.limits,
        broadcast_models.sharpness,
    )
    result = rows(identify_languages(docs, stored_models))
    broadcast_result = rows(identify_languages(docs, broadcast_models))
    assert result == [
        tuple(pytest.approx(x, rel=1e-9) if isinstance(x, float) else x for x in row)
        for row in broadcast_result
    ]
    for _, text, lang_pred, _, entropy, _ in result[:5]:
        counts = Counter(
            gram
            for train_text, lang in train_rows
            if lang == lang_pred
            for gram in extract_trigrams(train_text)
        )
        expected = np.mean(
            [-math.log2(probability(counts, gram)) for gram in extract_trigrams(text)]
        )
        assert entropy == pytest.approx(expected, rel=1e-5)


@pytest.mark.parametrize("texts", [300, 100_000])
def test_entropy_limit_meets_target_rejection_rate_at_every_length(texts):
    rng = np.random.default_rng(4)

    def sample_entropies(lengths):
        return 2 + 0.1 * np.sqrt(1 + 400 / lengths) * rng.laplace(size=len(lengths))

    lengths = np.exp2(rng.integers(3, 14, texts))
    limit = Limit.fit(
        sample_entropies(lengths), lengths, np.ones(texts, int), rate=0.005, leeway=1
    )
    for length in (8, 200, 8000):
        test_lengths = np.full(100_000, length)
        assert (
            0.001
            < np.mean(sample_entropies(test_lengths) > limit.at(test_lengths))
            < 0.015
        )


def test_score_threshold_is_zero_until_sample_is_large_enough():
    scores = np.array([0.9, 0.2, 0.4])
    assert [
        compute_score_threshold(scores, np.array([num_texts, 1, 1]), 0.01)
        for num_texts in (90, 120, 220, 320)
    ] == [0, 0.2, 0.4, 0.9]


@pytest.mark.parametrize("quarter", [0, 1, 3])
def test_accepts_clean_texts_and_rejects_foreign_texts_across_splits_and_lengths(
    spark, medium_dir, quarter
):
    docs, labels = (
        spark.read.parquet(f"{medium_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    holdout_filter = f"crc32(string(doc_id)) % 4 = {quarter}"
    variants = (
        docs.where(holdout_filter)
        .join(labels.where("quality = 1"), "doc_id")
        .selectExpr(
            """stack(4, 'whole', text, 'short', substring_index(text, ' ', 3), 'longer', substring_index(text, ' ', 12),
            'foreign', translate(lower(text), 'abcdefghilmnoprstuv', 'абцдефгхилмнопрстув')) AS (form, text)"""
        )
    )
    predictions = identify_languages(
        variants, train_language_models(docs.where(f"NOT {holdout_filter}"))
    )
    rejection_rates = (
        predictions.select("form", "rejected")
        .toArrow()
        .to_pandas()
        .groupby("form")
        .rejected.mean()
    )
    assert rejection_rates.pop("foreign") >= 0.95 and rejection_rates.max() <= 0.02
