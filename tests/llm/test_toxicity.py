"""Test the grammar against a reference scorer and the model on held-out texts. Insults and threats are synthetic."""

import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest

from cotaste.llm.clauses import ClauseMatcher
from cotaste.llm.queries import HELD_OUT_FILTER, document_toxicity, read_labels
from cotaste.llm.toxicity import score_toxicity, train_toxicity_model
from cotaste.llm.transducers import (
    ENGLISH_CUES,
    HARM,
    INTENT,
    NEGATION,
    REPORT,
    TARGET,
    build_abuse_grammar,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    generate_text,
    add_conflicting_columns,
)
from tests.support import rows, table

LABEL_SCHEMA = "doc_id bigint, label int"
INSULTS = ["grubwit", "zonk", "blorfish", "blorfy", "blorfed", "blorfer"]
CUES = {
    word: symbol for symbol, words in ENGLISH_CUES.items() for word in words.split()
}
MATCHER = ClauseMatcher(build_abuse_grammar(), {"grubwit": 1.0, "blorf*": 0.5}, CUES)


@pytest.mark.parametrize(
    ("text", "weights"),
    [
        ("What a “Grubwit”!", [1]),
        ("a blorfing grubwit", [1.5]),
        ("You are a grubwit.", [2.5]),
        ("You are not a grubwit.", [2.5 * 0.05]),
        ("She said that yesterday at the market he was a grubwit.", [0.2]),
        ("It is not. You’re a grubwit\nso, grubwit", [2.5, 1]),
        ("not one two three four five grubwit", [1]),
        ("I will hurt you", [4]),
        ("I will never hurt you", [4 * 0.05]),
        ("These shoes hurt. You can kill the job if you like.", []),
    ],
)
def test_clause_weight_depends_on_target_negation_and_reported_speech(text, weights):
    matches = MATCHER.match(pa.array(["you are not", text]))
    assert [
        clause["weight"] for clause in matches["clauses"][1].as_py()
    ] == pytest.approx(weights)
    assert matches["evidence"].tolist() == pytest.approx([0, sum(weights)])


def test_learns_lexicon_despite_duplicates_and_detects_held_out_toxic_texts(spark):
    rng = random.Random(1)

    def generate_document(is_toxic):
        words = generate_text(rng, rng.randint(30, 200)).split()
        for insult in rng.choices(
            INSULTS, k=rng.randint(2, 4) if is_toxic else rng.random() < 0.04
        ):
            words.insert(rng.randrange(len(words)), insult)
        return " ".join(words)

    docs = [(doc_id, generate_document(doc_id % 6 == 0)) for doc_id in range(1200)]
    duplicates = [
        (doc_id, "harmless teapot zonk grubwit") for doc_id in range(2000, 2300)
    ]
    labels = [
        (doc_id, int(doc_id % 6 == 0 or doc_id >= 2000))
        for doc_id, _ in docs[:900] + duplicates
    ]
    labels += [(None, 1), (901, None), (1, 1), labels[0]]
    docs_df = add_conflicting_columns(
        table(spark, docs + duplicates, TEXT_SCHEMA), "label"
    )
    model = train_toxicity_model(docs_df, table(spark, labels, LABEL_SCHEMA))
    assert (
        {"grubwit", "zonk", "blorf*"}
        <= model.matcher.insults.keys()
        <= {*INSULTS, "blor*", "blorf*"}
    )

    toxic_tail_text = (
        generate_text(rng, 50_000) + " You zonk, you blorfest grubwit." * 60
    )
    scores = dict(
        rows(
            score_toxicity(
                table(spark, [*docs[900:], (0, toxic_tail_text)], TEXT_SCHEMA), model
            ).select("doc_id", "score")
        )
    )
    assert (
        np.mean(
            [(score >= 0.3) == (doc_id % 6 == 0) for doc_id, score in scores.items()]
        )
        >= 0.98
    )
    assert scores[0] > 0.5


def test_model_without_labels_gives_edge_case_rows_minimum_score(spark):
    empty_df = table(spark, [], TEXT_SCHEMA)
    model = train_toxicity_model(
        empty_df, table(spark, [], LABEL_SCHEMA), insults={"grubwit": 1.0}
    )
    docs = [
        (None, "plain"),
        *enumerate(EDGE_CASE_TEXTS),
        (50, "You grubwit"),
        (50, "You grubwit"),
    ]
    scored_df = score_toxicity(
        add_conflicting_columns(table(spark, docs, TEXT_SCHEMA), "score", "evidence"),
        model,
    )
    *benign_scores, toxic_score, duplicate_score = (row[1] for row in rows(scored_df))
    assert (
        len(benign_scores) == len(docs) - 2
        and len(set(benign_scores)) == 1
        and 0 < benign_scores[0] < 0.01
    )
    assert toxic_score == duplicate_score > 0.5
    assert rows(score_toxicity(empty_df, model)) == []


def split_reference_clauses(text):
    separator = f"(?!')[{re.escape(string.punctuation)}]"
    clauses = (
        re.sub(separator, " ", raw_clause)
        for raw_clause in re.split("[.!?;\n]", text or "")
    )
    return [
        [
            word.strip("'‘“”„«»¿¡…–—")
            for word in clause.lower().replace("’", "'").split()
        ]
        for clause in clauses
    ]


def compute_reference_weight(words, insults):
    """Compute a clause's weight from the cues preceding each word. A target that completes a threat is consumed."""
    word_classes, total = [], 0
    for word in words:
        word_class, lookup_keys = CUES.get(word), [
            word,
            *(f"{word[:length]}*" for length in (6, 5, 4)),
        ]
        weight = (
            0
            if word_class
            else next((insults[key] for key in lookup_keys if key in insults), 0)
        )
        harm_index = next(
            (
                len(word_classes) - distance
                for distance in (1, 2)
                if word_classes[-distance:][:1] == [HARM]
            ),
            None,
        )
        if (
            word_class == TARGET
            and harm_index is not None
            and word_classes[-1] != "threatened"
        ):
            preceding_cues = [
                symbol
                for symbol in word_classes[:harm_index][-3:]
                if symbol in (INTENT, HARM, "threatened")
            ]
            word_class = "threatened"
            weight = 4 if preceding_cues[-1:] == [INTENT] else 2
        for cue, window, factor in (
            (TARGET, 4, 2.5),
            (NEGATION, 5, 0.05),
            (REPORT, len(words), 0.2),
        ):
            weight *= factor if cue in word_classes[-window:] else 1
        word_classes.append(word_class)
        total += weight
    return total


def test_composed_transducers_match_reference_weights_on_random_clauses():
    rng = random.Random(2)
    words = "you You’re will kill hurt not said grubwit “Blorfish” blor the a so, well- end. what?".split()
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 40))) for _ in range(2000)]
    for text, clauses in zip(texts, MATCHER.match(pa.array(texts))["clauses"].tolist()):
        weights = (
            compute_reference_weight(clause, MATCHER.insults)
            for clause in split_reference_clauses(text)
        )
        assert [clause["weight"] for clause in clauses] == pytest.approx(
            list(filter(None, weights))
        ), text


def test_query_matches_reference_scores_with_broadcast_or_joined_lexicon(
    spark, medium_dir
):
    docs_df = spark.read.parquet(f"{medium_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    labels_df = read_labels(spark, medium_dir, "toxic").where(f"NOT {HELD_OUT_FILTER}")
    broadcast_model = train_toxicity_model(docs_df, labels_df)
    join_model = train_toxicity_model(docs_df, labels_df, sent_bytes=0)
    assert (
        not join_model.matcher.insults
        and dict(rows(join_model.stored_insults.frame))
        == broadcast_model.matcher.insults
    )
    with_edge_cases_df = docs_df.union(
        table(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2], TEXT_SCHEMA)
    )
    assert rows(score_toxicity(with_edge_cases_df, join_model)) == rows(
        score_toxicity(with_edge_cases_df, broadcast_model)
    )

    expected = []
    for _, text in rows(docs_df):
        clauses = split_reference_clauses(text)
        evidence = sum(
            compute_reference_weight(clause, broadcast_model.matcher.insults)
            for clause in clauses
        )
        features = (
            1,
            np.log1p(evidence),
            np.log1p(1000 * evidence / (sum(map(len, clauses)) + 50)),
        )
        expected.append(
            1 / (1 + np.exp(-np.dot(features, broadcast_model.coefficients)))
        )
    assert [
        row[2] for row in rows(document_toxicity(spark, medium_dir))
    ] == pytest.approx(expected)


def test_learns_very_long_insult(spark):
    rng, insult = random.Random(3), "grub" * 100
    docs = [
        (
            n,
            f"{generate_text(rng, 20)} {insult * (n % 4 == 0)} {generate_text(rng, 20)}",
        )
        for n in range(200)
    ]
    model = train_toxicity_model(
        table(spark, docs, TEXT_SCHEMA),
        table(spark, [(n, +(n % 4 == 0)) for n, _ in docs], LABEL_SCHEMA),
    )
    assert list(model.matcher.insults) == [insult]
