"""Boundary-value tests with hand-computed expected results for a few synthetic mails.

The model is trained on "prize" once as spam and "agenda" once as ham. Each feature vector is
one-hot, so a term has likelihood 2/3 under its own label and 1/3 under the other.
"""

import math
from datetime import date, datetime, timedelta

import pytest

from mailwinnow.models.naive_bayes import NaiveBayes
from mailwinnow.models.store import save_model
from mailwinnow.operators import monitoring
from mailwinnow.operators.evaluation import threshold_sweep
from mailwinnow.queries import cleaning, training
from mailwinnow.sources.tables import (
    MAX_STOP_WORDS_SETTING,
    SCHEMAS,
    collect_stop_words,
    create_small_table,
)
from mailwinnow.streaming.feeds import backfill, append_to_feed
from mailwinnow.streaming.inbox import (
    DailySpamShare,
    ScoreInbox,
    SenderTotals,
    WordTotals,
)
from mailwinnow.streaming.verdicts import CheckVerdicts, LearnFromVerdicts
from tests import brute_force
from tests.comparing import assert_same_rows

NOON = datetime(2024, 2, 1, 12)
TICK = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(hours=168)
FIRST, SECOND = date(2024, 2, 1), date(2024, 2, 2)
INBOX = [
    (1, "ann", "", "prize prize", NOON - HOUR, NOON),
    (1, "ann", "", "prize prize", NOON - HOUR, NOON),
    (2, "ann", "http://x", "<b>agenda</b> news", NOON - HOUR - TICK, NOON),
    (3, None, "!", None, None, NOON + DAY),
]
VERDICTS = [
    (10, 1, "ham", NOON - TICK),
    (11, 1, "ham", NOON + WEEK),
    (12, 1, "spam", NOON + WEEK),
    (12, 1, "spam", NOON + WEEK),
    (13, 2, "ham", NOON),
    (9, 2, "spam", NOON + WEEK + TICK),
    (14, 3, "SPAM", NOON + DAY),
    (15, 4, "spam", NOON),
]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(1, "spam", "prize"), (2, "ham", "agenda")]
    return NaiveBayes().fit(
        create_small_table(spark, rows, "mail_id long, label string, text string")
    )


@pytest.fixture(scope="module")
def model_folder(spark, model, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("model"))
    save_model(spark, model, folder)
    return folder


@pytest.fixture(scope="module")
def inbox(spark):
    return create_small_table(spark, INBOX, SCHEMAS["inbox"])


@pytest.fixture(scope="module")
def verdicts(spark):
    return create_small_table(spark, VERDICTS, SCHEMAS["verdicts"])


def assert_stream_output(job, feeds, expected):
    """Assert the output starts empty and has the same schema and expected rows after a backfill."""
    initial_df = job.result()
    assert initial_df.count() == 0
    result_df = backfill(job, feeds, n_batches=1)
    assert result_df.dtypes == initial_df.dtypes
    assert_same_rows(result_df, expected)


def test_streamed_scores(spark, tmp_path, model_folder, inbox):
    job = ScoreInbox(spark, f"{tmp_path}/job", f"{tmp_path}/feed", model_folder)
    high_score = math.log(1 / 3)
    low_score = math.log(1 / 6)
    log_prior = math.log(1 / 2)
    expected = [
        (1, low_score, high_score, 2 / 3, "spam"),
        (2, high_score, low_score, 1 / 3, "ham"),
        (3, log_prior, log_prior, 1 / 2, "ham"),
    ]
    assert_stream_output(job, {job.inbox_folder: inbox}, expected)


def test_delay_of_exactly_one_hour_is_not_late(spark, tmp_path, model_folder, inbox):
    job = DailySpamShare(spark, f"{tmp_path}/job", f"{tmp_path}/feed", model_folder)
    expected = [(FIRST, 2, 1, 1, 0.5), (SECOND, 1, 0, 0, 0.0)]
    assert_stream_output(job, {job.inbox_folder: inbox}, expected)


def test_sender_totals(spark, tmp_path, inbox):
    job = SenderTotals(spark, f"{tmp_path}/job", f"{tmp_path}/feed")
    expected = [("ann", 2, 1, 3 / 16, FIRST), ("", 1, 0, 1.0, SECOND)]
    assert_stream_output(job, {job.inbox_folder: inbox}, expected)


def test_word_totals(spark, tmp_path, inbox):
    job = WordTotals(spark, f"{tmp_path}/job", f"{tmp_path}/feed", ["news"])
    assert_stream_output(
        job, {job.inbox_folder: inbox}, [("prize", 2, 1), ("agenda", 1, 1)]
    )


def test_verdict_join_window_spans_arrival_to_168_hours_inclusive(
    spark, tmp_path, model_folder, inbox, verdicts
):
    job = CheckVerdicts(
        spark, f"{tmp_path}/job", f"{tmp_path}/a", f"{tmp_path}/b", model_folder
    )
    expected = [
        (11, 1, "ham", "spam", False),
        (12, 1, "spam", "spam", True),
        (13, 2, "ham", "ham", True),
    ]
    assert_stream_output(
        job, {job.inbox_folder: inbox, job.verdict_folder: verdicts}, expected
    )


def test_early_verdicts_are_evicted_after_their_mail_arrives(
    spark, tmp_path, model_folder, inbox, verdicts
):
    job = CheckVerdicts(
        spark, f"{tmp_path}/job", f"{tmp_path}/a", f"{tmp_path}/b", model_folder
    )
    for mail_ids, verdict_ids in [
        ([], [12, 13]),
        ([1], []),
        ([], [15]),
        ([3], []),
        ([2], []),
    ]:
        append_to_feed(inbox.where(inbox.mail_id.isin(mail_ids)), job.inbox_folder)
        append_to_feed(
            verdicts.where(verdicts.verdict_id.isin(verdict_ids)), job.verdict_folder
        )
        job.catch_up()
    assert_same_rows(job.early_verdicts.read().select("verdict_id"), [(13,), (15,)])
    assert_same_rows(
        job.result(), [(12, 1, "spam", "spam", True), (13, 2, "ham", "ham", True)]
    )


def test_model_trains_on_latest_verdict_with_highest_id_as_tiebreaker(
    spark, tmp_path, model, inbox, verdicts
):
    job = LearnFromVerdicts(spark, f"{tmp_path}/job", f"{tmp_path}/feed", inbox, model)
    expected = [
        ("ham", "agenda", 1, math.log(2 / 3), math.log(1 / 4)),
        ("ham", "prize", 1, math.log(1 / 3), math.log(1 / 4)),
        ("spam", "agenda", 3, math.log(2 / 5), math.log(3 / 4)),
        ("spam", "prize", 3, math.log(3 / 5), math.log(3 / 4)),
    ]
    assert_same_rows(
        backfill(job, {job.verdict_folder: verdicts}, n_batches=1), expected
    )


def test_daily_accuracy_with_tied_verdicts(spark, verdicts):
    rows = [(1, NOON, "spam"), (2, NOON, "ham"), (3, NOON + DAY, "ham")]
    scored_df = create_small_table(
        spark, rows, "mail_id long, received_at timestamp_ntz, prediction string"
    )
    expected = [(FIRST, 2, 2, 1, 0.5, False), (SECOND, 1, 0, 0, None, None)]
    assert_same_rows(
        monitoring.daily_accuracy(scored_df, verdicts, target=0.5), expected
    )


def test_unknown_terms_and_top_terms(model, inbox):
    expected = [(FIRST, 2, 4, 1, 0.25, 0), (SECOND, 1, 0, 0, None, 1)]
    assert_same_rows(
        monitoring.daily_unknown_terms(inbox, model.tfidf.vocabulary), expected
    )
    expected_top_terms = [
        ("spam", 1, "prize", math.log(2), 1),
        ("ham", 1, "agenda", math.log(2), 1),
    ]
    assert_same_rows(model.top_terms(1), expected_top_terms)


def test_probability_equal_to_threshold_is_not_flagged(spark):
    rows = [("spam", 0.57), ("ham", 0.07), ("spam", 1.0), ("ham", 0.0)]
    sweep_df = threshold_sweep(
        create_small_table(spark, rows, "label string, spam_probability double")
    )
    expected = [(6, 2, 1, 0.75), (7, 2, 0, 1.0), (56, 2, 0, 1.0), (57, 1, 0, 0.75)]
    assert_same_rows(sweep_df.where("threshold_percent IN (6, 7, 56, 57)"), expected)


def test_cleaning_and_stratified_folds_handle_nul_characters_and_nulls(spark, tmp_path):
    messages = [
        None,
        "",
        "a\0b",
        "<b>",
        '<img src="http://x">!',
        '<img src="http://x"',
    ] + [""] * 4
    rows = [(n, None, "\0", text, "ham", None) for n, text in enumerate(messages)]
    create_small_table(spark, rows, SCHEMAS["mails"]).write.parquet(
        f"{tmp_path}/mails.parquet"
    )
    stripped_df = cleaning.strip_nul(spark, str(tmp_path)).where("mail_id < 3")
    expected = [
        (n, None, "", text, "ham", None) for n, text in enumerate([None, "", "ab"])
    ]
    assert_same_rows(stripped_df, expected)
    impact_df = cleaning.cleaning_impact(spark, str(tmp_path)).where(
        "column_name = 'message'"
    )
    assert_same_rows(impact_df, [("message", 1, 1, 2, 1, 1, 1, 46, 11)])
    expected_folds = zip(
        sorted(range(10), key=brute_force.draw), ["ham"] * 6, [0, 1, 2] * 2
    )
    assert_same_rows(training.stratified_folds(spark, str(tmp_path)), expected_folds)


def test_max_stop_words_is_configurable(spark, set_conf):
    words_df = create_small_table(spark, [("b",), ("a",)], "word string")
    set_conf(MAX_STOP_WORDS_SETTING, 2)
    assert collect_stop_words(words_df) == ["a", "b"]
    set_conf(MAX_STOP_WORDS_SETTING, 1)
    with pytest.raises(ValueError, match="maxStopWords"):
        collect_stop_words(words_df)
