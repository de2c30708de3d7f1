"""Test the SVM models against exact reference solutions."""

import random
from functools import cache

import numpy as np
import pytest
from mailwinnow.models.store import load_model, save_model
from mailwinnow.models.svm import Svm, fit_svms, solver
from mailwinnow.models.text_svm import TextSvm
from mailwinnow.operators.labels import LABELS
from mailwinnow.plans.lookup import BROADCAST_LIMIT_SETTING
from mailwinnow.queries import inputs
from tests.brute_force import Corpus
from tests.comparing import assert_same_rows

archive = cache(Corpus.of_archive)


@pytest.fixture(params=["odd_tables", "medium_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def make_labeled_points(spark, coordinates, labels):
    rows = [
        (n, label, list(range(len(point))), [float(x) for x in point])
        for n, (point, label) in enumerate(zip(coordinates, labels))
    ]
    return spark.createDataFrame(rows, ["id", "label", "indices", "values"])


def validate_and_get_decisions(result, corpus):
    """Validate IDs, splits and predictions, then return the decision values in corpus order."""
    rows_by_id = {row.mail_id: row for row in result.collect()}
    ordered = [rows_by_id.pop(mail_id) for mail_id in corpus.ids]
    assert not rows_by_id and [row["split"] for row in ordered] == list(corpus.split)
    assert all((row.prediction == "spam") == (row.decision > 0) for row in ordered)
    return np.array([row.decision for row in ordered])


def agreement_with_linear_svm(decisions, corpus, features):
    exact_decisions, _ = corpus.svm(features @ features[corpus.train].T)
    return np.mean((decisions > 0) == (exact_decisions > 0))


def test_two_point_fit_matches_analytic_weights(spark):
    candidates = [Svm(c=0.1), Svm(c=10), Svm(c=10, gamma="auto")]
    model = fit_svms(
        make_labeled_points(spark, [[-1], [1]], ["ham", "spam"]), 1, candidates
    )
    assert model.weights.rows.first().weights == pytest.approx([0.2, 1.0], rel=0.02)
    assert model.fit_of == [0, 1, 1]


@pytest.mark.parametrize("kernel, gamma, n_points", [("rbf", 1.0, 4), ("poly", 1.0, 6)])
def test_kernels_classify_linearly_inseparable_data(spark, kernel, gamma, n_points):
    angles = np.arange(n_points) * 2 * np.pi / n_points
    circle_df = make_labeled_points(
        spark, zip(np.cos(angles), np.sin(angles)), ["ham", "spam"] * n_points
    )
    predicted = fit_svms(circle_df, 2, [Svm(10, kernel, gamma), Svm(10)]).predict(
        circle_df
    )
    assert {
        row.candidate for row in predicted.collect() if row.prediction != row.label
    } == {1}


def test_sequential_fits_match_batched_fits(spark, set_conf):
    df = make_labeled_points(
        spark, [[-1, 0], [1, 1], [0, 2], [0, 2]], ["ham", "spam", "spam", "ham"]
    )
    candidates = [Svm(c=0.1), Svm(c=1), Svm(kernel="rbf")]
    expected = fit_svms(df, 2, candidates).predict(df).collect()
    set_conf(BROADCAST_LIMIT_SETTING, 64)
    assert_same_rows(fit_svms(df, 2, candidates).predict(df), expected)


@pytest.mark.parametrize("broadcast_limit", [2**27, 40])
def test_cache_eviction_does_not_change_fit(
    spark, set_conf, monkeypatch, broadcast_limit
):
    df = make_labeled_points(
        spark, np.random.default_rng(0).normal(size=(12, 2)), LABELS * 6
    )
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    expected = fit_svms(df, 2, [Svm()], tolerance=0.1).fits[0].objective
    original_advance = solver._advance

    def evict_cache_and_advance(*args):
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        return original_advance(*args)

    monkeypatch.setattr(solver, "_advance", evict_cache_and_advance)
    set_conf(BROADCAST_LIMIT_SETTING, broadcast_limit)
    actual = fit_svms(df, 2, [Svm()], tolerance=0.1).fits[0].objective
    assert actual == pytest.approx(expected, rel=1e-4)


def test_gamma_accounts_for_duplicate_rows_and_zeros(spark):
    matrix = np.array([[1, 0], [0, 2], [0, 2], [0, 2], [0, 0]])
    df = make_labeled_points(spark, matrix, ["ham", "spam", "spam", "ham", "ham"])
    model = fit_svms(
        df, 2, [Svm(kernel="rbf", gamma=gamma) for gamma in ("scale", "auto")]
    )
    assert [feature_map.gamma for feature_map in model.maps] == pytest.approx(
        [0.5 / matrix.var(), 0.5]
    )


def test_rejects_invalid_labels_and_kernel(spark):
    with pytest.raises(ValueError, match="labelled ham"):
        fit_svms(make_labeled_points(spark, [[1]], ["spam"]), 1, [Svm()])
    with pytest.raises(ValueError, match="other than spam and ham"):
        fit_svms(
            make_labeled_points(spark, [[1], [2], [3]], ["spam", "ham", "eggs"]),
            1,
            [Svm()],
        )
    with pytest.raises(ValueError, match="invalid settings"):
        Svm(kernel="sigmoid")


def assert_term_weights(result, corpus):
    rows = sorted(result.collect())
    assert [row.term for row in rows] == corpus.terms
    ((intercept, objective, n_train),) = {row[2:] for row in rows}
    weights = np.array([row.weight for row in rows])
    margin_violations = (1 - corpus.signs * (corpus.matrix @ weights + intercept))[
        corpus.train
    ]
    assert n_train == len(margin_violations)
    assert objective == pytest.approx(
        weights @ weights / 2 + margin_violations.clip(0).sum(), rel=1e-6
    )
    assert objective <= 1.02 * corpus.svm(corpus.kernel("linear"))[1]


@pytest.mark.parametrize("broadcast_limit", [2**27, 2_000])
def test_kernels_learn_majority_label_per_campaign(spark, set_conf, broadcast_limit):
    """Use synthetic random-word campaigns with label noise and more campaigns than landmarks."""
    rng = random.Random(0)
    words = [f"w{n}" for n in range(40)]
    campaigns = [
        (" ".join(rng.sample(words, 5)), rng.sample(LABELS, 2)) for _ in range(400)
    ]
    mails = rng.choices(campaigns, [200] + [1] * 399, k=4000)
    rows = [
        (n, text, labels[rng.random() < 0.1]) for n, (text, labels) in enumerate(mails)
    ]
    corpus, kernels = Corpus(rows), ("rbf", "poly")
    documents = spark.createDataFrame(rows, ["mail_id", "text", "label"])

    set_conf(BROADCAST_LIMIT_SETTING, broadcast_limit)
    train = documents.where(f"mail_id < {corpus.train.sum()}")
    model = TextSvm([Svm(kernel=kernel) for kernel in kernels]).fit(train)
    predicted = sorted(model.predict(documents).collect())
    for candidate, kernel in enumerate(kernels):
        decisions = np.array(
            [row.decision for row in predicted if row.candidate == candidate]
        )
        exact_decisions, _ = corpus.svm(corpus.kernel(kernel))
        exact_accuracy = corpus.is_right(exact_decisions)[~corpus.train].mean()
        assert corpus.is_right(decisions)[~corpus.train].mean() >= exact_accuracy - 0.02


@pytest.mark.parametrize("spam_share", [0.5, 0.05])
def test_kernels_handle_long_near_duplicates_and_class_imbalance(spark, spam_share):
    """Use synthetic mails; 20% are exact or near duplicates of a ham text of 5,000 distinct words."""
    rng = random.Random(1)
    campaign_words = [f"wide{n}" for n in range(5_000)]
    rows = []
    for mail_id in range(900):
        label = LABELS[rng.random() < spam_share]
        words = [f"{rng.choice([label, 'any'])}{rng.randrange(60)}" for _ in range(12)]
        if mail_id % 5 == 0:
            label, words = "ham", campaign_words + words[: mail_id % 3]
        rows.append((mail_id, " ".join(words), label))
    corpus, kernels = Corpus(rows), ("rbf", "poly")
    documents = spark.createDataFrame(rows, ["mail_id", "text", "label"])
    train = documents.where(f"mail_id < {corpus.train.sum()}")
    model = TextSvm([Svm(kernel=kernel) for kernel in kernels]).fit(
        train, n_landmarks=100
    )
    gram = model.svms.landmarks.gram
    class_vectors = [
        corpus.matrix[corpus.train & (corpus.signs == sign)] for sign in (-1, 1)
    ]
    ham, spam = (np.unique(vectors, axis=0).sum(0) for vectors in class_vectors)
    assert np.diag(gram) == pytest.approx(np.ones(100), rel=1e-5)
    assert gram[-1, -2] == pytest.approx(
        ham @ spam / np.linalg.norm(ham) / np.linalg.norm(spam)
    )
    assert (
        model.svms.landmarks.table.rows.where("array_contains(places, 0)").count()
        >= 5_000
    )
    predicted = sorted(model.predict(documents).collect())
    for candidate, kernel in enumerate(kernels):
        decisions = np.array(
            [row.decision for row in predicted if row.candidate == candidate]
        )
        exact_accuracy = corpus.is_right(corpus.svm(corpus.kernel(kernel))[0])[
            ~corpus.train
        ].mean()
        assert corpus.is_right(decisions)[~corpus.train].mean() >= exact_accuracy - 0.02


def test_fit_raises_when_solver_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr(solver, "MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="did not converge"):
        fit_svms(make_labeled_points(spark, [[-1], [2]], LABELS), 1, [Svm()])


def test_warm_start_reduces_passes_and_duality_gap_bounds_optimum(
    spark, medium_tables, set_conf
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    corpus = archive(medium_tables)
    train = inputs.train_documents(spark, medium_tables)
    c_values = [10, 0.1, 5, 1]
    warm_start_fits = TextSvm([Svm(c) for c in c_values]).fit(train).svms.fits
    (cold_start_fit,) = TextSvm([Svm(10)]).fit(train).svms.fits
    for c, fit in zip([*c_values, 10], [*warm_start_fits, cold_start_fit]):
        _, minimum = corpus.svm(corpus.kernel("linear"), c)
        assert (
            0.999 * fit.lower_bound
            <= minimum
            <= fit.objective
            <= 1.015 * fit.lower_bound
        )
    assert warm_start_fits[0].n_passes < cold_start_fit.n_passes <= 45


@pytest.mark.parametrize("kernel", ["linear", "rbf"])
def test_save_and_load_preserves_predictions(spark, odd_tables, tmp_path, kernel):
    documents = inputs.documents(spark, odd_tables)
    model = TextSvm([Svm(kernel=kernel)], tolerance=0.1).fit(documents)
    save_model(spark, model, str(tmp_path))
    assert_same_rows(
        load_model(spark, str(tmp_path)).predict(documents), model.predict(documents)
    )


def assert_model_selection_report(result, corpus):
    train, val, test = corpus.gated_report()
    (report,) = result.collect()
    assert report[:5] == (train[1], val[1], test[1], val[4], pytest.approx(val[3]))
    decisions, _ = corpus.svm(
        corpus.kernel(report.svm_kernel, report.svm_gamma), report.svm_c
    )
    is_correct = corpus.is_right(decisions)
    assert report.svm_val_accuracy >= is_correct[corpus.split == "val"].mean() - 0.03
    if report.nb_val_accuracy > report.svm_val_accuracy:
        assert (report.chosen, report.test_accuracy) == ("nb", pytest.approx(test[3]))
    else:
        assert report.chosen == "svm"
        assert report.test_accuracy >= is_correct[corpus.split == "test"].mean() - 0.03
