from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from mailwinnow.models.naive_bayes import NaiveBayes
from mailwinnow.models.store import load_model, save_model
from mailwinnow.queries import naive_bayes as queries
from mailwinnow.queries import naive_bayes_sql, new_mail
from tests import brute_force
from tests.comparing import assert_same_rows, to_tuples, run_sql


@pytest.fixture
def train(spark):
    rows = [
        (1, "free free money", "spam"),
        (2, "free now", "spam"),
        (3, "meeting now", "ham"),
    ]
    return spark.createDataFrame(rows, "mail_id long, text string, label string")


def test_scores_match_worked_example(spark, train):
    texts = enumerate(["free", "meeting", "", "unknown words"])
    scored = (
        NaiveBayes()
        .fit(train)
        .predict(spark.createDataFrame(texts, ["mail_id", "text"]))
    )
    scores = [F.round(name, 6) for name in ("ham_score", "spam_score")]
    expected = [
        (0, -2.785254, -1.389038, "spam"),
        (1, -2.199714, -2.322264, "ham"),
        (2, -1.098612, -0.405465, "spam"),
        (3, -1.098612, -0.405465, "spam"),
    ]
    assert_same_rows(scored.select("mail_id", *scores, "prediction"), expected)


def test_invalid_training_data_raises_descriptive_errors(train):
    with pytest.raises(ValueError, match="labelled ham"):
        NaiveBayes().fit(train.where("label = 'spam'"))
    with pytest.raises(ValueError, match="no term"):
        NaiveBayes().fit(train, min_df=3)
    with pytest.raises(ValueError, match="'HAM'"):
        NaiveBayes().fit(train.replace("ham", "HAM"))


def test_save_overwrites_existing_model(spark, train, tmp_path):
    save_model(spark, NaiveBayes().fit(train), str(tmp_path))
    new_model = NaiveBayes().fit(train, max_words=2)
    save_model(spark, new_model, str(tmp_path))
    loaded_model = load_model(spark, str(tmp_path))
    assert loaded_model.n_terms == 8
    assert_same_rows(loaded_model.predict(train), new_model.predict(train))


def test_hashed_model_has_bounded_size_and_stores_no_raw_terms(train):
    model = NaiveBayes().fit(train, n_slots=2)
    assert (
        model.n_terms <= 2
        and "string" not in dict(model.tfidf.vocabulary.rows.dtypes).values()
    )


@pytest.mark.parametrize("tables", ["odd_tables", "medium_tables"])
def test_hashed_predictions_match_exact_within_tolerance(spark, request, tables):
    folder = request.getfixturevalue(tables)
    exact = run_sql(naive_bayes_sql.NB_PREDICT, folder).drop_columns(
        ["ham_score", "spam_score"]
    )
    hashed = to_tuples(queries.nb_hashed_predict(spark, folder))
    assert len(hashed) == exact.num_rows
    assert len(set(hashed) - set(to_tuples(exact))) <= 0.005 * exact.num_rows


def test_refits_with_best_params(spark, odd_tables):
    grid = to_tuples(run_sql(naive_bayes_sql.NB_GRID_SEARCH, odd_tables))
    ((min_df, max_words, _, cv_accuracy, _),) = (row for row in grid if row[-1])
    corpus = brute_force.Corpus(
        brute_force.Corpus.of_archive(odd_tables).rows, min_df, max_words
    )
    accuracy = float(
        corpus.is_right(corpus.naive_bayes())[corpus.split == "val"].mean()
    )
    expected = [(min_df, max_words, cv_accuracy, accuracy)]
    assert_same_rows(queries.best_params(spark, odd_tables), expected)


def test_grid_search_matches_reference(spark, odd_tables):
    archive = brute_force.Corpus.of_archive(odd_tables)
    rows = archive.rows[: archive.train.sum()]
    signs = archive.signs[archive.train]
    folds = (np.where(signs > 0, np.cumsum(signs > 0), np.cumsum(signs < 0)) - 1) % 3
    expected = []
    for params in product((1, 2), (1, 2)):
        fits = [
            brute_force.Corpus(rows, *params, train=folds != fold) for fold in range(3)
        ]
        correct_by_fold = [fit.is_right(fit.naive_bayes())[~fit.train] for fit in fits]
        cv_accuracy = float(
            np.mean([is_correct.mean() for is_correct in correct_by_fold])
        )
        expected.append(
            (*params, int(np.concatenate(correct_by_fold).sum()), cv_accuracy)
        )
    best = max(expected, key=lambda row: round(row[-1], 12))
    expected_with_best_flag = [(*row, row is best) for row in expected]
    assert_same_rows(queries.nb_grid_search(spark, odd_tables), expected_with_best_flag)


def test_retraining_with_verdicts_matches_reference(spark, odd_tables):
    def verdict_sort_key(verdict):
        return verdict["reported_at"], verdict["verdict_id"]

    mails, inbox = (brute_force.table(odd_tables, name) for name in ("mails", "inbox"))
    texts = {
        mail["mail_id"]: brute_force.plain(mail["message"]) for mail in inbox + mails
    }
    labels = {
        row["mail_id"]: row["spam_ham"]
        for row in mails
        + sorted(brute_force.table(odd_tables, "verdicts"), key=verdict_sort_key)
        if row["spam_ham"] in ("spam", "ham") and row["mail_id"] in texts
    }
    archive = brute_force.Corpus.of_archive(odd_tables)
    n_old = int(archive.train.sum())
    corrected = {
        mail_id: (mail_id, texts[mail_id], label) for mail_id, label in labels.items()
    }
    held_out = [corrected.pop(mail_id) for mail_id in archive.ids[n_old:]]
    expected = []
    for name, rows in [
        ("old", archive.rows[:n_old]),
        ("new", list(corrected.values())),
    ]:
        split = np.append(["train"] * len(rows), archive.split[n_old:])
        fit = brute_force.Corpus(rows + held_out, train=split == "train")
        for split_name in ("val", "test"):
            is_correct = fit.is_right(fit.naive_bayes())[split == split_name]
            counts = len(rows), len(fit.terms), len(is_correct), int(is_correct.sum())
            expected.append((name, split_name, *counts, float(is_correct.mean())))
    assert_same_rows(new_mail.nb_retrain_with_verdicts(spark, odd_tables), expected)
