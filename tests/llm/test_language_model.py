import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from mailwinnow.llm.language_model import score_texts
from tests.llm import plain

SCHEMA = "doc_id long, text string, train boolean, score string"
END = None


class ReferenceLanguageModel:
    """N-gram model with the same smoothing, computed recursively from counts without an automaton."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = Counter(
            (history[start:], word)
            for text in texts
            for history, word in self.events(text)
            for start in range(len(history) + 1)
        )
        self.totals = Counter()
        for (history, _), count in self.counts.items():
            self.totals[history] += count
        self.vocabulary = {word for _, word in self.counts}

    def events(self, text):
        tokens = (END, *plain.words(text), END)
        return [
            (tokens[max(0, i - self.order + 1) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def probability(self, history, word):
        count = self.counts[history, word]
        total = self.totals[history]
        if not history:
            return (count + 0.1) / (total + 0.1 * (len(self.vocabulary) + 1))
        backoff_mass = 4 * max(total, 1) ** 0.8
        return (count + backoff_mass * self.probability(history[1:], word)) / (
            total + backoff_mass
        )

    def row(self, text):
        events = self.events(text)
        return (
            len(events),
            sum(word in self.vocabulary for _, word in events),
            self.totals[()],
            sum(math.log10(self.probability((), word)) for _, word in events),
            sum(math.log10(self.probability(*event)) for event in events),
        )


def assert_matches_reference(table, rows, order, block_bytes):
    model = ReferenceLanguageModel([text for _, text, train in rows if train], order)
    documents = table([(*row, "clash") for row in rows], SCHEMA)
    actual = score_texts(
        documents, F.col("train"), order=order, block_bytes=block_bytes
    ).collect()
    expected = [(doc_id, bool(train), *model.row(text)) for doc_id, text, train in rows]
    ordered = [
        sorted(rows, key=lambda row: str(row[:4]))
        for rows in (map(tuple, actual), expected)
    ]
    for actual_row, expected_row in zip(*ordered, strict=True):
        assert actual_row[:5] == expected_row[:5]
        assert actual_row[5:] == pytest.approx(expected_row[5:], rel=1e-9, abs=1e-9)


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_automaton_scores_match_recursive_reference(table, order):
    rows = [
        (n, plain.generate_text(n, n * 7, vocabulary=30 + n), n % 4 > 0)
        for n in range(40)
    ]
    rows += [
        (None, None, True),
        (50, "", False),
        (51, " \t", None),
        (52, "W1 É é\xa0w2", False),
    ]
    rows += [(53, "w1 w2 w1", True)] * 2 + [(54, plain.generate_text(1, 30_000), True)]
    assert_matches_reference(table, rows, order, block_bytes=2_000)


def test_conditional_probabilities_sum_to_one():
    model = ReferenceLanguageModel(
        [plain.generate_text(n, 50, vocabulary=9) for n in range(5)] + [""], order=3
    )
    for history in [(), (END,), ("w1",), (END, "w1"), ("w1", "w2"), ("unknown", "w1")]:
        outcomes = [*model.vocabulary, "unknown"]
        assert sum(
            model.probability(history, word) for word in outcomes
        ) == pytest.approx(1)


def test_held_out_text_scores_higher_in_training_word_order_than_reversed(table):
    sentence = "the quick brown fox jumps over a lazy dog"
    rows = [(0, sentence, False, ""), (1, " ".join(sentence.split()[::-1]), False, "")]
    rows += [(2, sentence, True, "")] * 5
    scores = {
        row.doc_id: row
        for row in score_texts(table(rows, SCHEMA), F.col("train")).collect()
    }
    assert scores[0].base_score == pytest.approx(scores[1].base_score)
    assert scores[0].score > scores[0].base_score > scores[1].score


@pytest.mark.parametrize("rows", [[], [(1, "a b", False), (2, None, False)]])
def test_handles_empty_training_set(table, rows):
    assert_matches_reference(table, rows, order=3, block_bytes=1)
