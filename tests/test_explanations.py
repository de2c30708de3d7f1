"""Compare prediction explanations with hand-computed values for a few synthetic mails.

Under the model, "prize" and "win" are each k times as likely in spam as in ham, and the reverse
holds for "agenda" and "notes", where k = 1 + sqrt(1/2). All four have the same IDF.
"""

import math

import pytest

from mailwinnow.cli import main
from mailwinnow.models.documents import prepare_inbox_documents
from mailwinnow.models.naive_bayes import NaiveBayes
from mailwinnow.models.store import save_model
from mailwinnow.queries import inputs
from mailwinnow.sources.tables import create_small_table
from mailwinnow.sources.versions import StoredTable
from tests.comparing import assert_same_rows


def test_cli_ranks_terms_for_predicted_label(spark, tmp_path):
    train = [(1, "spam", "prize win"), (2, "ham", "agenda notes")]
    model = NaiveBayes().fit(
        create_small_table(spark, train, "mail_id long, label string, text string")
    )
    save_model(spark, model, f"{tmp_path}/model")
    mails = [(1, "win win <b>prize</b> prize agenda news")] * 2
    mails += [(2, "prize notes"), (3, "unknown words"), (4, None)]
    create_small_table(spark, mails, "mail_id long, message string").write.parquet(
        f"{tmp_path}/inbox"
    )
    main(
        [
            "explain",
            *(f"{tmp_path}/{name}" for name in ("inbox", "model", "why")),
            "--top",
            "2",
        ]
    )
    log_ratio = math.log(1 + math.sqrt(0.5))
    expected = [
        (1, "spam", 1, "prize", log_ratio * 2 / 3),
        (1, "spam", 2, "win", log_ratio * 2 / 3),
        (2, "ham", 1, "notes", log_ratio * math.sqrt(0.5)),
        (2, "ham", 2, "prize", -log_ratio * math.sqrt(0.5)),
        (3, "ham", 0, None, None),
        (4, "ham", 0, None, None),
    ]
    assert_same_rows(StoredTable(spark, f"{tmp_path}/why").read(), expected)


def test_contributions_sum_to_score_margin_excluding_prior(spark, odd_tables):
    model = inputs.naive_bayes(spark, odd_tables)
    documents = prepare_inbox_documents(inputs.inbox(spark, odd_tables))
    totals = dict(
        model.explain(documents, 10_000)
        .groupBy("mail_id")
        .sum("contribution")
        .collect()
    )
    prior_log_odds = math.log(model.n_mails["spam"] / model.n_mails["ham"])
    for mail in model.predict(documents).collect():
        spam_margin = mail.spam_score - mail.ham_score - prior_log_odds
        expected = spam_margin if mail.prediction == "spam" else -spam_margin
        assert (totals[mail.mail_id] or 0) == pytest.approx(expected, abs=1e-9)
