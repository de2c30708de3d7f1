"""Compare the backtest with a reference model fitted for each month, using synthetic mails."""

import random
from datetime import date

import numpy as np
import pytest

from mailwinnow.cli import main
from mailwinnow.jobs.backtest import backtest
from mailwinnow.models.naive_bayes import NaiveBayes
from mailwinnow.models.tfidf import Tfidf
from mailwinnow.sources.tables import create_small_table
from tests import brute_force, made_up
from tests.comparing import assert_same_rows, to_tuples

INVALID_DATES = [
    None,
    "",
    "N/A",
    "2023-02-29",
    "1900-02-29",
    "2023-13-01",
    "2023-04-31",
    "2023-01-00",
    "0000-01-01",
    "2023-1-05",
    " 2023-01-05",
    "2023-01-05\n",
    "2023-01-05 10:00",
    "2023-01",
    "12023-01-05",
    "２０２３-01-05",
    "2023-01-0\x005",
]


def archive(spark, mails):
    rows = [(mail_id, *mail) for mail_id, mail in enumerate(mails)]
    schema = "mail_id long, message string, spam_ham string, sent_date string"
    return create_small_table(spark, rows, schema)


def reference_monthly_backtest(mails, min_df, max_words):
    rows = [
        (mail_id, brute_force.plain(mail[0]), mail[1])
        for mail_id, mail in enumerate(mails)
    ]
    months = np.array([day[:7] for _, _, day in mails])
    first_month, *later_months = sorted(set(months.tolist()))
    yield first_month, 0, 0, int((months == first_month).sum()), None, None, None
    for month in later_months:
        corpus = brute_force.Corpus(rows, min_df, max_words, train=months < month)
        is_correct = corpus.is_right(corpus.naive_bayes())[months == month]
        error_signs = corpus.signs[months == month][~is_correct].tolist()
        counts = int(corpus.train.sum()), len(corpus.terms), len(is_correct)
        yield month, *counts, error_signs.count(1), error_signs.count(-1), float(
            is_correct.mean()
        )


@pytest.mark.parametrize("min_df, max_words, months_per_pass", [(1, 1, 3), (2, 2, 12)])
def test_monthly_metrics_match_reference(spark, min_df, max_words, months_per_pass):
    rng = random.Random(1)
    days = [
        date(2022, 11, 30),
        date(2022, 12, 1),
        date(2023, 1, 9),
        date(2023, 4, 2),
        date.max,
    ]
    labels = rng.choices(["spam", "ham"], k=200)
    mails = [
        (made_up.generate_message(rng, label), label, str(rng.choice(days)))
        for label in labels
    ]
    mails += [
        (made_up.SPAM_CAMPAIGN["message"], "spam", str(rng.choice(days)))
        for _ in range(100)
    ]
    report = backtest(
        archive(spark, mails), NaiveBayes(Tfidf(min_df, max_words)), months_per_pass
    )
    assert_same_rows(report, reference_monthly_backtest(mails, min_df, max_words))


def test_handles_edge_case_dates_and_insufficient_training_data(spark):
    mails = [
        (None, "spam", "0001-01-01"),
        ("?", "ham", "0001-01-31"),
        ("prize", "spam", "1582-10-10"),
        ("agenda", "ham", "1582-10-31"),
        ("prize", "ham", "2000-02-29"),
        ("agenda", "ham", "2000-02-01"),
        ("unseen", "spam", "2000-02-02"),
        ("ignored", "SPAM", "1999-01-01"),
        *[("ignored", "spam", day) for day in INVALID_DATES],
    ]
    assert to_tuples(backtest(archive(spark, mails))) == [
        ("0001-01", 0, 0, 2, None, None, None),
        ("1582-10", 2, 0, 2, None, None, None),
        ("2000-02", 4, 2, 3, 1, 1, 1 / 3),
    ]
    assert to_tuples(backtest(archive(spark, mails[7:]))) == []


def test_cli_counts_terms_when_training_data_lacks_a_class(spark, tmp_path, capsys):
    mails = [("big prize", "spam", "2023-01-01"), ("agenda", "ham", "2023-02-01")]
    archive(spark, mails).write.parquet(f"{tmp_path}/mails")
    main(["backtest", f"{tmp_path}/mails", "--max-words", "2"])
    assert "|2023-02|1|3|1|NULL|NULL|NULL|" in capsys.readouterr().out.replace(" ", "")
