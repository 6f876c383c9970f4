"""Language identification by lowest cross-entropy under per-language character n-gram models."""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cotaste.frames import union_by_name, aggregate_by
from cotaste.llm.batches import to_list_array, iter_text_batches
from cotaste.llm.kneser_ney import KneserNey, NGrams
from cotaste.llm.rejection import Limit, compute_score_threshold
from cotaste.llm.stored_models import DistributedModels
from cotaste.scaling.overlap import run_concurrently
from cotaste.scaling.staging import stage, staging_scope
from cotaste.schemas import enforce_schema

UNDETERMINED = "und"

_PREDICTION_SCHEMA = {
    "lang_pred": "string",
    "score": "double",
    "cross_entropy": "double",
    "rejected": "boolean",
}
_NUM_FOLDS = 3
# Bin widths of the calibration histograms: bits per character, score, and log2 of the text length.
_ENTROPY_STEP = 0.01
_SCORE_STEP = 0.01
_LENGTH_STEP = 0.5
# Candidate values for calibration. The first is the default when there is no calibration data.
_INVERSE_TEMPERATURES = (1.0, 0.5, 2.0, 0.25, 4.0, 0.125, 8.0, 0.0625, 16.0)
# Caps the score threshold: a language more probable than all others combined is never low-confidence.
_CONFIDENT_SCORE = 0.5


@dataclass(frozen=True)
class LanguageModels:
    """One model for each of ``languages``, with the cross-entropy ``limits`` above which a text is rejected.

    ``sharpness`` is the inverse temperature that converts cross-entropy differences to probabilities. Predictions
    with a probability below ``min_score`` are rejected as low-confidence.
    """

    languages: list[str]
    models: list[KneserNey] | DistributedModels
    order: int
    limits: tuple[Limit, ...] = ()
    sharpness: float = _INVERSE_TEMPERATURES[0]
    min_score: float = 0.0

    def map_scored(
        self,
        rows: DataFrame,
        batch_fn: Callable[..., pa.RecordBatch],
        schema: StructType | str,
    ) -> DataFrame:
        """Apply ``batch_fn`` to each batch of ``rows``, passing the batch, its texts and their per-language cross-entropies."""
        is_distributed = isinstance(self.models, DistributedModels)
        local_models = [] if is_distributed else self.models
        order = self.order

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, texts in iter_text_batches(batches, 2 << 20):
                if is_distributed:
                    entropies = (
                        batch["entropies"].flatten().to_numpy().reshape(len(batch), -1)
                    )
                    yield batch_fn(batch.drop_columns("entropies"), texts, entropies)
                else:
                    ngrams = NGrams.of(texts, order)
                    yield batch_fn(
                        batch,
                        texts,
                        np.array(
                            [model.cross_entropies(ngrams) for model in local_models]
                        ).T,
                    )

        return (
            self.models.with_entropies(rows) if is_distributed else rows
        ).mapInArrow(score_batches, schema)


def train_language_models(
    docs: DataFrame,
    order: int = 4,
    max_ngrams: int = 2_000_000,
    false_reject_rate: float = 0.001,
    min_limit_ratio: float = 1.75,
) -> LanguageModels:
    """Train and calibrate a character n-gram model of the given ``order`` for each language in ``docs`` (text, lang).

    N-grams are counted over all rows that have a language label and at least one letter, and none are pruned. If
    there are at most ``max_ngrams``, the full models are sent to every task. Otherwise they stay in a DataFrame, and
    the rarer n-grams are scored with a join. Both strategies give the same result up to floating-point rounding.

    Calibration uses three-fold cross-validation over all distinct texts, with folds assigned by hash, and selects the
    inverse temperature with the lowest log loss. The correctly classified texts then determine the minimum score and
    each language's cross-entropy limit, which is higher for shorter texts. Each of the two checks rejects a fraction
    ``false_reject_rate / 2`` of those texts. A limit is at least ``min_limit_ratio`` times the language's median
    cross-entropy, to tolerate passages in another language.
    """
    labelled = enforce_schema(docs, {"text": "string", "lang": "string"}, "docs")
    labelled = labelled.where(r"lang IS NOT NULL AND text RLIKE r'\p{L}'").selectExpr(
        "*", "xxhash64(text) AS edition", f"pmod(edition, {_NUM_FOLDS}) AS fold"
    )
    train_count_cols = [f"outside_{fold}" for fold in range(_NUM_FOLDS)]
    schema = "lang string, gram binary, " + ", ".join(
        f"{name} long" for name in train_count_cols
    )
    partial_counts = labelled.mapInArrow(partial(_count_ngrams, order=order), schema)
    fold_counts = aggregate_by(
        partial_counts,
        ["lang", "gram"],
        **{name: f"sum({name})" for name in train_count_cols},
    )
    count_expr = f"({' + '.join(train_count_cols)}) DIV {_NUM_FOLDS - 1} AS count"
    counts = stage(
        fold_counts.selectExpr("*", count_expr), languages="to_json(collect_set(lang))"
    )
    languages = sorted(json.loads(counts.measures["languages"]))
    local_counts = counts.frame.toArrow() if counts.rows <= max_ngrams else None

    def build_models(count_col: str) -> LanguageModels:
        if local_counts is None:
            nonzero_counts = counts.frame.selectExpr(
                "lang", "gram", f"{count_col} AS count"
            ).where("count > 0")
            return LanguageModels(
                languages,
                DistributedModels(nonzero_counts, languages, order, max_ngrams),
                order,
            )
        tables = (
            local_counts.filter((pc.field("lang") == name) & (pc.field(count_col) > 0))
            for name in languages
        )
        models = [
            KneserNey(
                _to_code_points(table["gram"], order), table[count_col].to_numpy()
            )
            for table in tables
        ]
        return LanguageModels(languages, models, order)

    def evaluate_fold(fold: int) -> DataFrame:
        return _score_held_out(
            build_models(train_count_cols[fold]), labelled.where(f"fold = {fold}")
        )

    with staging_scope():
        cv_results = union_by_name(
            *run_concurrently(docs.sparkSession, evaluate_fold, range(_NUM_FOLDS))
        )
        calibration = _calibrate(
            cv_results, len(languages), false_reject_rate / 2, min_limit_ratio
        )
    models = replace(build_models("count"), **calibration)
    counts.discard()
    return models


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, its probability ``score``, its ``cross_entropy`` and a ``rejected`` flag to ``docs``.

    Only ``text`` is read, and it is not truncated. The prediction is the language with the lowest cross-entropy per
    character, with ties broken by language name. A text is rejected if its cross-entropy exceeds that language's limit
    for its length, or if its score is below ``models.min_score``.

    Null texts and texts without letters are labelled ``und``, score 0 and are rejected. If ``models`` has no
    languages, every text is labelled ``und``, but only null texts and texts without letters are rejected. Rows are
    scored independently, including duplicates. The new columns overwrite existing columns of the same name, and empty
    input returns an empty DataFrame.
    """
    pred_schema = StructType.fromDDL(
        ", ".join(map(" ".join, _PREDICTION_SCHEMA.items()))
    )
    input_df = docs.drop(*pred_schema.names)
    # Python UDFs cannot receive columns with a dot in the name, so alias the pass-through columns by position.
    rows = input_df.toDF(
        *(
            name if name == "text" else f"column_{index}"
            for index, name in enumerate(input_df.columns)
        )
    )
    predict = partial(
        _predict, models.languages, models.limits, models.sharpness, models.min_score
    )
    return models.map_scored(
        rows, predict, StructType([*rows.schema, *pred_schema])
    ).toDF(*input_df.columns, *pred_schema.names)


def _predict(
    languages: list[str],
    limits: tuple[Limit, ...],
    sharpness: float,
    min_score: float,
    rows: pa.RecordBatch,
    texts: pa.StringArray,
    entropies: np.ndarray,
) -> pa.RecordBatch:
    """Append each text's predicted language, probability, cross-entropy and rejection flag to ``rows``."""
    no_letters = ~_has_letter(texts)
    if languages:
        best_indices = entropies.argmin(axis=1)
        min_entropies = entropies.min(axis=1)
        scores = np.where(
            no_letters,
            0.0,
            _compute_posteriors(entropies, texts, sharpness).max(axis=1),
        )
        lengths = _ngrams_per_text(texts)
        thresholds = np.array([limit.at(lengths) for limit in limits])[
            best_indices, np.arange(len(best_indices))
        ]
        predictions = [
            pa.array([*languages, UNDETERMINED]).take(
                np.where(no_letters, len(languages), best_indices)
            ),
            pa.array(scores),
            pa.array(min_entropies, mask=no_letters),
            pa.array(no_letters | (scores < min_score) | (min_entropies > thresholds)),
        ]
    else:
        defaults = (UNDETERMINED, 0.0, pa.scalar(None, pa.float64()))
        predictions = [
            *(pa.repeat(value, len(texts)) for value in defaults),
            pa.array(no_letters),
        ]
    return pa.record_batch(
        [*rows.columns, *predictions], [*rows.schema.names, *_PREDICTION_SCHEMA]
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts by (lang, gram), where ``outside_<fold>`` is the count over all texts not in that fold."""
    by_language = (
        batch.filter(pc.equal(batch["lang"], name))
        for batch in batches
        for name in batch["lang"].unique()
    )
    for rows, texts in iter_text_batches(by_language, 2 << 20):
        ngrams = NGrams.of(texts, order)
        folds = np.repeat(rows["fold"].to_numpy(), np.diff(ngrams.bounds))
        n_distinct = len(ngrams.distinct)
        counts = np.bincount(
            folds * n_distinct + ngrams.running, minlength=_NUM_FOLDS * n_distinct
        ).reshape(_NUM_FOLDS, n_distinct)
        train_counts = {
            f"outside_{fold}": values
            for fold, values in enumerate(counts.sum(axis=0) - counts)
        }
        yield pa.record_batch(
            {
                "lang": pa.repeat(rows["lang"][0], n_distinct),
                "gram": ngrams.as_bytes(),
                **train_counts,
            }
        )


def _to_code_points(ngrams: pa.ChunkedArray, order: int) -> np.ndarray:
    return np.frombuffer(b"".join(ngrams.to_numpy()), "<u4").reshape(-1, order)


def _score_held_out(fold_models: LanguageModels, held_out: DataFrame) -> DataFrame:
    """Evaluate ``fold_models`` on each distinct ``held_out`` text, scoring its true label at each inverse temperature."""
    languages = fold_models.languages

    def evaluate_batch(
        rows: pa.RecordBatch, texts: pa.StringArray, entropies: np.ndarray
    ) -> pa.RecordBatch:
        label_index = (
            np.arange(len(rows)),
            pc.index_in(rows["lang"], pa.array(languages)).to_numpy(),
        )
        scores = np.column_stack(
            [
                _compute_posteriors(entropies, texts, factor)[label_index]
                for factor in _INVERSE_TEMPERATURES
            ]
        )
        return pa.record_batch(
            {
                "edition": rows["edition"],
                "language": label_index[1],
                "recognised": entropies.argmin(axis=1) == label_index[1],
                "entropy": np.ceil(entropies[label_index] / _ENTROPY_STEP)
                * _ENTROPY_STEP,
                "length": np.exp2(
                    np.rint(np.log2(_ngrams_per_text(texts)) / _LENGTH_STEP)
                    * _LENGTH_STEP
                ),
                "scores": to_list_array(
                    np.arange(len(rows) + 1) * len(_INVERSE_TEMPERATURES),
                    scores.ravel().astype(np.float32),
                ),
            }
        )

    schema = "edition long, language int, recognised boolean, entropy double, length double, scores array<float>"
    return stage(
        fold_models.map_scored(held_out, evaluate_batch, schema).dropDuplicates(
            ["edition", "language"]
        )
    ).frame


def _calibrate(
    cv_results: DataFrame, languages: int, reject_rate: float, min_limit_ratio: float
) -> dict[str, object]:
    """Fit ``limits``, ``sharpness`` and ``min_score`` from histograms of the cross-validation results."""
    # Clip the probabilities so that a few mislabelled texts cannot dominate the log loss.
    log_loss_expr = (
        "coalesce(sum(bigint(-1000 * ln(greatest(scores[{}], 0.001F)))), 0)".format
    )
    best_index = int(
        np.argmin(
            cv_results.selectExpr(
                *map(log_loss_expr, range(len(_INVERSE_TEMPERATURES)))
            ).first()
        )
    )
    correct = cv_results.where("recognised").selectExpr(
        "*", f"floor(scores[{best_index}] / {_SCORE_STEP}) AS score"
    )
    by_score = aggregate_by(correct, "score", texts="count(*)").toArrow()
    threshold = _SCORE_STEP * compute_score_threshold(
        by_score["score"].to_numpy(), by_score["texts"].to_numpy(), reject_rate
    )
    bin_keys = ["language", "entropy", "length"]
    bins = (
        aggregate_by(correct, bin_keys, texts="count(*)")
        .toArrow()
        .sort_by([(name, "ascending") for name in bin_keys])
    )
    histograms = (
        bins.filter(pc.field("language") == index).columns[1:]
        for index in range(languages)
    )
    limits = tuple(
        Limit.fit(
            *(column.to_numpy() for column in columns), reject_rate, min_limit_ratio
        )
        for columns in histograms
    )
    return {
        "limits": limits,
        "sharpness": _INVERSE_TEMPERATURES[best_index],
        "min_score": min(_CONFIDENT_SCORE, threshold),
    }


def _ngrams_per_text(texts: pa.StringArray) -> np.ndarray:
    """Return the number of n-grams in each text."""
    return pc.utf8_length(texts).to_numpy() + 1.0


def _compute_posteriors(
    entropies: np.ndarray, texts: pa.StringArray, sharpness: float
) -> np.ndarray:
    """Return posterior probabilities by text and language.

    Logits are scaled by sqrt(n) because the standard error of a mean over n characters falls roughly as 1 / sqrt(n).
    """
    logit_scale = sharpness * np.sqrt(_ngrams_per_text(texts))
    odds = np.exp2(
        (entropies.min(axis=1, keepdims=True) - entropies) * logit_scale[:, None]
    )
    return odds / odds.sum(axis=1, keepdims=True)


def _has_letter(texts: pa.StringArray) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(False)
