"""Test that streaming jobs match batch results, including after a mid-batch failure."""

import os
import re

import pytest
from pyspark.errors import StreamingQueryException

from mailwinnow.models.store import load_model
from mailwinnow.queries import inputs, streams, streams_sql
from mailwinnow.sources import versions
from mailwinnow.streaming.exports import AppendExports, MergeExports
from mailwinnow.streaming.feeds import BATCH_BYTES_SETTING, append_to_feed
from mailwinnow.streaming.inbox import ScoreInbox
from mailwinnow.streaming.job import StreamJob
from mailwinnow.streaming.verdicts import LearnFromVerdicts
from tests import brute_force, made_up
from tests.comparing import assert_same_rows, to_tuples, run_sql


@pytest.fixture
def stop_after_every_write(monkeypatch):
    """Inject a failure after every table write and restart each job until it succeeds."""
    original_touch = versions.touch
    original_catch_up = StreamJob.catch_up
    failures = []

    def commit_then_fail(spark, path):
        original_touch(spark, path)
        raise InterruptedError("made-up failure")

    def restart_until_done(job):
        with monkeypatch.context() as patch:
            patch.setattr(versions, "touch", commit_then_fail)
            while True:
                try:
                    return original_catch_up(job)
                except StreamingQueryException as error:
                    assert "made-up failure" in str(error) and len(failures) < 10
                    failures.append(error)

    monkeypatch.setattr(StreamJob, "catch_up", restart_until_done)
    yield
    assert len(failures) >= 2


def expected_cleaned_rows(data_dir):
    files = brute_force.table(data_dir, "mail_files")
    files.sort(key=lambda file: (file["exported_at"], file["file_id"]))
    return [
        (file["file_id"], *brute_force.clean_and_featurize(fields))
        for file in files
        for fields in brute_force.records(file["content"])
    ]


def write_export(feed_dir, filename, *records):
    feed_dir.mkdir(exist_ok=True)
    (feed_dir / filename).write_text("\n".join([",".join(made_up.HEADER), *records]))


@pytest.mark.parametrize(
    "name",
    [
        "stream_score_inbox",
        "stream_daily_spam_share",
        "stream_sender_features",
        "stream_word_counts",
        "stream_verdict_check",
        "stream_nb_update",
    ],
)
def test_recovers_from_failures_between_writes(
    spark, odd_tables, stop_after_every_write, name
):
    expected = run_sql(getattr(streams_sql, name.upper()), odd_tables)
    assert_same_rows(getattr(streams, name)(spark, odd_tables), expected)


def test_each_export_is_cleaned_exactly_once(spark, odd_tables, stop_after_every_write):
    expected = expected_cleaned_rows(odd_tables)
    assert_same_rows(streams.stream_clean_files(spark, odd_tables), expected)


def test_upsert_keeps_latest_record_per_id(spark, odd_tables, stop_after_every_write):
    latest_by_id = {
        int(message_id): (int(message_id), file_id, *rest)
        for file_id, message_id, *rest in expected_cleaned_rows(odd_tables)
        if re.fullmatch("[0-9]{1,18}", message_id)
    }
    assert_same_rows(
        streams.clean_files_upsert(spark, odd_tables), latest_by_id.values()
    )


def test_late_arriving_export_does_not_overwrite_newer_records(spark, tmp_path):
    job = MergeExports(spark, f"{tmp_path}/job", f"{tmp_path}/feed")
    write_export(
        tmp_path / "feed",
        "1_20240102000000.csv",
        "1,new",
        "2,first",
        "2,second",
        "x,bad",
    )
    job.catch_up()
    write_export(tmp_path / "feed", "2_20240101000000.csv", "1,old", "3,old")
    write_export(tmp_path / "feed", "undated.csv", "1,undated")
    job.catch_up()
    senders = job.result().select("message_id", "sender")
    assert_same_rows(senders, [(1, "new"), (2, "second"), (3, "old")])
    assert_same_rows(job.quarantine.read().select("sender"), [("bad",), ("undated",)])


def test_ingests_files_of_any_age_and_tolerates_empty_files(spark, tmp_path):
    job = AppendExports(spark, f"{tmp_path}/job", f"{tmp_path}/feed")
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed/1_20240101000000.csv").touch()
    job.catch_up()
    write_export(tmp_path / "feed", "2_20240101000000.csv", "5")
    os.utime(tmp_path / "feed/2_20240101000000.csv", (1e6, 1e6))
    job.catch_up()
    job.catch_up()
    assert to_tuples(job.result().select("file_id", "message_id")) == [(2, "5")]


@pytest.mark.parametrize("kind", [AppendExports, MergeExports])
def test_result_is_empty_until_first_file_arrives(spark, tmp_path, kind):
    job = kind(spark, f"{tmp_path}/job", f"{tmp_path}/feed")
    empty_df = job.result()
    write_export(tmp_path / "feed", "1_20240101000000.csv", "1")
    job.catch_up()
    assert empty_df.count() == 0 and empty_df.dtypes == job.result().dtypes


def test_running_job_processes_new_mail_incrementally(spark, odd_tables, tmp_path):
    inbox = inputs.inbox(spark, odd_tables)
    feed_dir = f"{tmp_path}/feed"
    job = ScoreInbox(
        spark, f"{tmp_path}/job", feed_dir, inputs.naive_bayes_folder(spark, odd_tables)
    )
    append_to_feed(inbox.where("mail_id < 320"), feed_dir)
    query = job.start("200 milliseconds")
    try:
        query.processAllAvailable()
        assert job.result().count() == 30
        append_to_feed(inbox, feed_dir)
        query.processAllAvailable()
    finally:
        query.stop()
    job.catch_up()
    assert_same_rows(job.result().select("mail_id"), inbox.select("mail_id").distinct())


def test_replaying_verdicts_is_idempotent(spark, odd_tables, tmp_path):
    initial_model = load_model(spark, inputs.naive_bayes_folder(spark, odd_tables))
    inbox = inputs.inbox(spark, odd_tables)
    feed_dir = f"{tmp_path}/feed"
    job = LearnFromVerdicts(spark, f"{tmp_path}/job", feed_dir, inbox, initial_model)
    for _ in range(2):
        append_to_feed(inputs.verdicts(spark, odd_tables), feed_dir)
        job.catch_up()
        assert_same_rows(
            job.result(), run_sql(streams_sql.STREAM_NB_UPDATE, odd_tables)
        )


def test_backlog_runs_as_jvm_only_micro_batches_with_column_pruning(
    spark, odd_tables, tmp_path, set_conf, capsys
):
    set_conf(BATCH_BYTES_SETTING, 1)
    inbox = inputs.inbox(spark, odd_tables)
    feed_dir = f"{tmp_path}/feed"
    job = ScoreInbox(
        spark, f"{tmp_path}/job", feed_dir, inputs.naive_bayes_folder(spark, odd_tables)
    )
    append_to_feed(inbox.repartition(2), feed_dir)
    query = job.start()
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert (
        "ReadSchema: struct<mail_id:bigint,message:string>" in plan
        and "Arrow" not in plan
    )
    assert len(job.predictions.versions()) == 2
