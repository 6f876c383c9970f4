"""Document toxicity scoring based on the clauses matched by a weighted finite-state grammar."""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cotaste.frames import aggregate_by
from cotaste.llm.batches import extend_hashes, hash_strings, iter_text_batches
from cotaste.llm.clauses import STEM_LENGTHS, STEM_MARKER, ClauseMatcher, Words
from cotaste.llm.tables import LABELS_SCHEMA, TEXTS_SCHEMA, clean_binary_labels
from cotaste.llm.transducers import ENGLISH_CUES, build_abuse_grammar
from cotaste.scaling.joins import lookup_join
from cotaste.scaling.staging import Staged, stage, staging_scope
from cotaste.schemas import enforce_schema

# Logistic regression features: intercept, evidence and evidence density. All are non-decreasing in the evidence.
_FEATURE_EXPRS = ("1D", "log1p(evidence)", "log1p(1000 * evidence / (n_words + 50))")
# Prior coefficients: one targeted insult or two untargeted ones make a short text toxic.
_PRIOR_MEAN = (-6.0, 2.5, 1.0)
_PRIOR_VARIANCE = 16

# Toxic-to-clean frequency ratios: the minimum to count as an insult, and the ratio at which it gets full weight.
_LEAST_RATIO, _FULL_RATIO = 8, 20
# Words with fewer occurrences can hardly reach significance, by chance or otherwise.
_MIN_TESTABLE_COUNT = 4

# The lexicon keys for a word: the word itself and its stems.
_STEM_EXPRS = [
    f"IF(length(word) >= {length}, left(word, {length}) || '{STEM_MARKER}', NULL)"
    for length in STEM_LENGTHS
]
_ENTRIES_EXPR = f"explode(array(word, {', '.join(_STEM_EXPRS)})) AS entry"


@dataclass(frozen=True)
class ToxicityModel:
    """A clause ``matcher`` and the ``coefficients`` that convert a text's matches into the log odds of toxicity.

    ``stored_insults`` (entry, weight) holds the learned lexicon if it is too large to embed in the ``matcher``.
    """

    matcher: ClauseMatcher
    coefficients: tuple[float, ...]
    stored_insults: Staged | None = None


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    insults: Mapping[str, float] | None = None,
    cues: Mapping[int, str] = ENGLISH_CUES,
    sent_bytes: int = 16 << 20,
) -> ToxicityModel:
    """Train a model on the ``docs`` (doc_id, text) that have a ``label`` in ``labels`` (1 if toxic, otherwise 0).

    The insult lexicon is learned in any language. It contains every word and stem overrepresented in toxic texts, plus
    any supplied ``insults`` with their weights. A lexicon of up to ``sent_bytes`` is shipped to every task; a larger
    one stays in a table and is joined to the texts' words, with identical results. ``cues`` lists the words of the
    other word classes.

    A logistic regression is then fitted to the grammar's matches. Null and conflicting labels are ignored. Without
    labels, only threats and the supplied insults match, and the coefficients stay at their prior values.
    """
    with staging_scope() as scope:
        valid_labels = clean_binary_labels(
            enforce_schema(labels, LABELS_SCHEMA, "labels")
        )
        labelled_df = lookup_join(
            enforce_schema(docs, TEXTS_SCHEMA, "docs"),
            valid_labels,
            "doc_id",
            rescan=True,
        ).select("label", "text")
        word_classes = {
            word: symbol for symbol, words in cues.items() for word in words.split()
        }
        lexicon = stage(_learn_insult_lexicon(labelled_df))
        inline_insults, stored_insults = (
            (lexicon.frame.collect(), None)
            if lexicon.bytes <= sent_bytes
            else ([], scope.keep(lexicon))
        )
        matcher = ClauseMatcher(
            build_abuse_grammar(),
            {**dict(inline_insults), **(insults or {})},
            word_classes,
        )
        features_sql = ", ".join(f"round({expr}, 2)" for expr in _FEATURE_EXPRS)
        features_df = _match_clauses(labelled_df, matcher, stored_insults).selectExpr(
            "label", f"array({features_sql}) AS terms"
        )
        histogram = sorted(
            aggregate_by(
                features_df, "terms", texts="count(*)", toxic="sum(label)"
            ).collect()
        )
    return ToxicityModel(matcher, _fit_logistic_regression(histogram), stored_insults)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return a ``score`` from 0 to 1 and the matched ``clauses`` (text, weight) per row of ``docs`` (doc_id, text).

    ``evidence`` is the sum of the clause weights and ``n_words`` is the text length used to normalize it. Texts are
    not truncated. A null or empty text gets no clauses and the minimum score. Rows are scored independently and are
    not deduplicated. Extra columns are ignored, and empty input yields empty output.
    """
    logit_sql = " + ".join(
        f"{coefficient!r}D * {expr}"
        for coefficient, expr in zip(model.coefficients, _FEATURE_EXPRS)
    )
    matched_df = _match_clauses(
        enforce_schema(docs, TEXTS_SCHEMA, "docs"), model.matcher, model.stored_insults
    )
    return matched_df.selectExpr(
        "doc_id",
        f"1 / (1 + exp(-({logit_sql}))) AS score",
        "evidence",
        "n_words",
        "clauses",
    )


def _match_clauses(
    df: DataFrame, matcher: ClauseMatcher, stored_insults: Staged | None
) -> DataFrame:
    """Replace the ``text`` column with the output of ``matcher``, extending its lexicon with any ``stored_insults``."""
    passthrough_schema = df.drop("text").schema

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_batches(batches):
            batch_matcher = matcher
            if "insults" in batch.schema.names:
                joined_insults = zip(
                    *(
                        column.to_pylist()
                        for column in batch["insults"].flatten().flatten()
                    )
                )
                batch_matcher = replace(
                    matcher, insults={**dict(joined_insults), **matcher.insults}
                )
            yield pa.record_batch(
                {name: batch[name] for name in passthrough_schema.names}
                | batch_matcher.match(texts)
            )

    match_schema = "n_words long, evidence double, clauses array<struct<text string, weight double>>"
    return (_with_insults(df, stored_insults) if stored_insults else df).mapInArrow(
        match_batches, f"{passthrough_schema.toDDL()}, {match_schema}"
    )


def _with_insults(df: DataFrame, lexicon: Staged) -> DataFrame:
    """Add an ``insults`` (entry, weight) column with the ``lexicon`` entries that match the words of each ``text``."""
    keyed_df = df.selectExpr("*", "unhex(sha2(coalesce(text, ''), 256)) AS digest")
    text_words = stage(
        keyed_df.select("digest", "text")
        .mapInArrow(_extract_distinct_words, "digest binary, word string")
        .distinct()
    )
    word_entries = (
        aggregate_by(text_words.frame, "word")
        .selectExpr("word", _ENTRIES_EXPR)
        .dropna()
    )
    insults_by_word = aggregate_by(
        lookup_join(word_entries, lexicon, "entry"),
        "word",
        insults="collect_list(struct(entry, weight))",
    )
    insults_by_text = aggregate_by(
        lookup_join(text_words, insults_by_word, "word"),
        "digest",
        insults="flatten(collect_list(insults))",
    )
    return lookup_join(keyed_df, insults_by_text, "digest", "left", rescan=True).drop(
        "digest"
    )


def _extract_distinct_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch, texts in iter_text_batches(batches):
        words = Words.of(texts)
        row_indices, codes = np.divmod(
            np.unique(words.owners << 32 | words.codes), 1 << 32
        )
        yield pa.record_batch(
            {
                "digest": batch["digest"].take(row_indices),
                "word": words.vocabulary.take(codes),
            }
        )


def _learn_insult_lexicon(labelled_df: DataFrame) -> DataFrame:
    """Return the ``weight`` of each ``entry`` (a word or stem) that is strongly overrepresented in toxic texts.

    In toxic texts, a word counts once per distinct context (previous and next word). The ordinary words of a heavily
    duplicated toxic text therefore count about once, and only words used in many different contexts are selected.
    """
    occurrences = labelled_df.mapInArrow(
        _count_word_occurrences, "word string, context long, clean long"
    )
    contexts = aggregate_by(occurrences, ["word", "context"], clean="sum(clean)")
    word_counts = stage(
        aggregate_by(contexts, "word", toxic="count(context)", clean="sum(clean)"),
        toxic="sum(toxic)",
        clean="sum(clean)",
        tested=f"count_if(toxic + clean >= {_MIN_TESTABLE_COUNT})",
    )
    if not (word_counts.measures["toxic"] and word_counts.measures["clean"]):
        return word_counts.frame.where("false").selectExpr(
            "word AS entry", "0D AS weight"
        )
    toxic_fraction = word_counts.measures["toxic"] / (
        word_counts.measures["toxic"] + word_counts.measures["clean"]
    )
    word_entries = word_counts.frame.selectExpr("toxic", "clean", _ENTRIES_EXPR).where(
        "entry <> ''"
    )
    entry_counts = aggregate_by(
        word_entries,
        "entry",
        hits="sum(toxic)",
        others="sum(clean)",
        forms="count_if(toxic > 0)",
    )
    llr_term = "IF({0} > 0, {0} * ln({0} / ((hits + others) * {1}D)), 0)".format
    scored_df = entry_counts.where(
        f"forms >= IF(endswith(entry, '{STEM_MARKER}'), 3, 1)"
    ).selectExpr(
        "entry",
        f"hits / (others + 0.5D) * {(1 - toxic_fraction) / toxic_fraction}D AS ratio",
        f"{llr_term('hits', toxic_fraction)} + {llr_term('others', 1 - toxic_fraction)} AS surprise",
    )
    # Correct for multiple testing: the more words and stems are tested, the higher the log-likelihood ratio (LLR)
    # that one of them reaches by chance.
    llr_threshold = math.log1p((1 + len(STEM_LENGTHS)) * word_counts.measures["tested"])
    significant_df = scored_df.where(
        f"ratio >= {_LEAST_RATIO} AND surprise >= {llr_threshold}D"
    )
    return significant_df.selectExpr(
        "entry", f"least(1D, log({_FULL_RATIO}, ratio)) AS weight"
    )


def _count_word_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a row per word and ``context`` in toxic texts, and a row per word with its count in ``clean`` texts."""
    for batch, texts in iter_text_batches(batches):
        words = Words.of(texts)
        hashes = hash_strings(words.vocabulary)[words.codes]
        prev_hashes = np.zeros_like(hashes)
        next_hashes = np.zeros_like(hashes)
        same_text = words.owners[1:] == words.owners[:-1]
        prev_hashes[1:], next_hashes[:-1] = (
            hashes[:-1] * same_text,
            hashes[1:] * same_text,
        )
        contexts = extend_hashes(extend_hashes(prev_hashes, hashes), next_hashes)
        _, unique_indices = np.unique(
            extend_hashes(contexts, words.owners.astype(np.uint64)), return_index=True
        )
        codes = words.codes[unique_indices]
        is_toxic = batch["label"].to_numpy()[words.owners[unique_indices]] == 1
        clean_codes, clean_counts = np.unique(codes[~is_toxic], return_counts=True)
        for word_codes, context, clean in (
            (
                codes[is_toxic],
                contexts[unique_indices][is_toxic].view(np.int64),
                np.zeros(is_toxic.sum(), np.int64),
            ),
            (clean_codes, pa.nulls(len(clean_codes), pa.int64()), clean_counts),
        ):
            yield pa.record_batch(
                {
                    "word": words.vocabulary.take(word_codes),
                    "context": context,
                    "clean": clean,
                }
            )


def _fit_logistic_regression(histogram: list) -> tuple[float, ...]:
    """Fit MAP coefficients to rows (terms, texts, toxic) under a Gaussian prior, using damped Newton steps."""
    features = np.array([row.terms for row in histogram]).reshape(
        -1, len(_FEATURE_EXPRS)
    )
    text_counts = np.array([row.texts for row in histogram])
    toxic_counts = np.array([row.toxic for row in histogram])
    coefficients = prior = np.array(_PRIOR_MEAN)
    for _ in range(200):
        probs = 1 / (1 + np.exp(-features @ coefficients))
        hessian = (
            features.T * (text_counts * probs * (1 - probs))
        ) @ features + np.eye(len(prior)) / _PRIOR_VARIANCE
        gradient = (
            features.T @ (toxic_counts - text_counts * probs)
            - (coefficients - prior) / _PRIOR_VARIANCE
        )
        step = np.linalg.solve(hessian, gradient)
        coefficients = coefficients + step / max(
            1, np.abs(features @ step).max(initial=0)
        )
    return tuple(coefficients.tolist())
