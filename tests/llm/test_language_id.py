import math
import re
from collections import Counter

import pytest

from mailwinnow.llm.language_id import CharacterNgrams, LanguageIdentifier
from mailwinnow.plans.lookup import BROADCAST_LIMIT_SETTING

SCHEMA = "text string, lang string"
TRAINING_ROWS = [
    ("the cat sat on the mat", "en"),
    ("The other one, 42 times!", "en"),
    ("der Hund läuft über die Straße", "de"),
    ("кошка сидит", "ru"),
    ("never learned from", None),
    (None, "en"),
]


def extract_ngrams(text):
    normalized = re.sub(r"[\W\d_]+", " ", f" {text or ''} ".lower())
    return [*normalized, *(a + b for a, b in zip(normalized, normalized[1:] + "\0"))]


def reference_posteriors(text):
    counts = {lang: Counter() for _, lang in TRAINING_ROWS if lang}
    for example, lang in TRAINING_ROWS:
        counts.get(lang, Counter()).update(extract_ngrams(example))
    vocabulary = set().union(*counts.values())
    joint = {
        lang: sum(label == lang for _, label in TRAINING_ROWS)
        * math.prod(
            (lang_counts[ngram] + 0.1) / (lang_counts.total() + 0.1 * len(vocabulary))
            for ngram in extract_ngrams(text)
            if ngram in vocabulary
        )
        for lang, lang_counts in counts.items()
    }
    return {lang: value / sum(joint.values()) for lang, value in joint.items()}


@pytest.fixture(scope="module")
def model(table):
    return LanguageIdentifier.fit(
        table(TRAINING_ROWS, SCHEMA), ngrams=CharacterNgrams(2, 20)
    )


def test_scores_match_reference_naive_bayes_posteriors(model, table):
    texts = ["e", "Er", "the", "ÜBER die", "сидит 1", "n t", "漢"]
    for row in model.predict(
        table([(text,) for text in texts], "text string")
    ).collect():
        expected = reference_posteriors(row.text)
        assert row.lang_pred == max(expected, key=expected.get)
        assert row.score == pytest.approx(max(expected.values()), rel=1e-4)


def test_predict_keeps_edge_case_rows_and_overwrites_conflicting_columns(model, table):
    texts = [None, "", " 12 !? ́", "the cat", "the cat"]
    df = table(
        [(text, "old", 7) for text in texts], "text string, score string, result int"
    )
    predictions = model.predict(df).collect()
    assert [row.lang_pred for row in predictions] == ["und"] * 3 + ["en"] * 2
    assert [row.score for row in predictions[:3]] == [0, 0, 0]
    assert {row.result for row in predictions} == {7}


def test_predict_does_not_truncate_long_text(model, table):
    text = "the cat sat " * 30_000 + "der Hund läuft " * 150_000
    assert model.predict(table([(text,)], "text string")).first().lang_pred == "de"


def test_ties_resolve_to_first_language_alphabetically(table):
    df = table([("same text", "b"), ("same text", "a")], SCHEMA)
    predictions = LanguageIdentifier.fit(df).predict(df).collect()
    assert {(row.lang_pred, row.score) for row in predictions} == {("a", 0.5)}


def test_fit_and_predict_handle_empty_input(model, table):
    empty_model = LanguageIdentifier.fit(table([], SCHEMA))
    assert {
        row.lang_pred
        for row in empty_model.predict(table(TRAINING_ROWS, SCHEMA)).collect()
    } == {"und"}
    assert model.predict(table([], SCHEMA)).collect() == []


def test_fit_raises_when_model_exceeds_broadcast_limit(table, set_conf):
    set_conf(BROADCAST_LIMIT_SETTING, 2**20)
    with pytest.raises(ValueError, match="languages"):
        LanguageIdentifier.fit(table(TRAINING_ROWS, SCHEMA))
