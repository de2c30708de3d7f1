"""Compare the SVM cost path (regularization path) with analytic solutions."""

import math

import pytest
from pyspark.sql import functions as F

from mailwinnow.models.cost_path import cost_path
from mailwinnow.models.svm.training import TOLERANCE
from mailwinnow.sources.tables import create_small_table
from tests.brute_force import Corpus


@pytest.fixture(scope="module")
def two_words(spark):
    texts = {"spam": "prize", "ham": "minutes"}
    rows = [(split, *pair) for split in ("train", "val") for pair in texts.items()]
    rows.append(("test", "ham", "prize"))
    schema = "mail_id long, split string, label string, text string"
    return create_small_table(
        spark, [(mail_id, *row) for mail_id, row in enumerate(rows)], schema
    )


def test_cost_path_matches_analytic_solution_for_orthogonal_mails(two_words):
    path = cost_path(two_words, [4, 0.25, 0.5, 0.25]).collect()
    assert [row.c for row in path] == [0.25, 0.5, 4]
    for row in path:
        weight = min(row.c, 1)
        minimum = weight**2 + 2 * row.c * (1 - weight)
        assert row.lower_bound - 1e-6 <= minimum <= row.objective + 1e-6
        assert row.val_hinge_loss == pytest.approx(
            1 - weight, abs=math.sqrt(TOLERANCE * minimum)
        )
        assert row.train_accuracy == row.val_accuracy == 1
    assert [(row.best, row.simplest) for row in path] == [
        (True, True),
        *[(False, False)] * 2,
    ]


def test_cost_path_requires_costs_and_validation_data(two_words):
    with pytest.raises(ValueError, match="at least one cost"):
        cost_path(two_words, [])
    with pytest.raises(ValueError, match="held-out"):
        cost_path(two_words.where(F.col("split") != "val"), [1])
