"""Queries that backfill whole tables through the streaming jobs, restarting between batches."""

from pyspark.sql import DataFrame, SparkSession

from mailwinnow.plans.scratch import scratch_path
from mailwinnow.queries import inputs
from mailwinnow.sources.exports import unpack_exports
from mailwinnow.sources.tables import read_stop_words, read_table
from mailwinnow.streaming.exports import AppendExports, MergeExports
from mailwinnow.streaming.feeds import backfill
from mailwinnow.streaming.inbox import (
    DailySpamShare,
    ScoreInbox,
    SenderTotals,
    WordTotals,
)
from mailwinnow.streaming.verdicts import CheckVerdicts, LearnFromVerdicts


def stream_clean_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest each export file once as it arrives and return all cleaned records."""
    feed_dir = scratch_path(spark, "feed")
    job = AppendExports(spark, scratch_path(spark, "job"), feed_dir)
    return backfill(
        job, {feed_dir: read_table(spark, sf_dir, "mail_files")}, unpack_exports
    )


def clean_files_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the latest cleaned record per message from exports that may arrive out of order."""
    feed_dir = scratch_path(spark, "feed")
    job = MergeExports(spark, scratch_path(spark, "job"), feed_dir)
    return backfill(
        job, {feed_dir: read_table(spark, sf_dir, "mail_files")}, unpack_exports
    )


def stream_score_inbox(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score incoming mail with a saved model, deduplicating replayed records."""
    feed_dir = scratch_path(spark, "feed")
    model_dir = inputs.naive_bayes_folder(spark, sf_dir)
    job = ScoreInbox(spark, scratch_path(spark, "job"), feed_dir, model_dir)
    scored = backfill(job, {feed_dir: inputs.inbox(spark, sf_dir)})
    return scored.select("mail_id", "spam_probability", "prediction")


def stream_daily_spam_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count mail and predicted spam by sent date, updating the totals for late-arriving mail."""
    feed_dir = scratch_path(spark, "feed")
    model_dir = inputs.naive_bayes_folder(spark, sf_dir)
    job = DailySpamShare(spark, scratch_path(spark, "job"), feed_dir, model_dir)
    return backfill(job, {feed_dir: inputs.inbox(spark, sf_dir)})


def stream_sender_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute running mail, URL and punctuation aggregates per sender."""
    feed_dir = scratch_path(spark, "feed")
    job = SenderTotals(spark, scratch_path(spark, "job"), feed_dir)
    return backfill(job, {feed_dir: inputs.inbox(spark, sf_dir)})


def stream_word_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute running word counts over incoming mail."""
    feed_dir = scratch_path(spark, "feed")
    job = WordTotals(
        spark, scratch_path(spark, "job"), feed_dir, read_stop_words(spark, sf_dir)
    )
    return backfill(job, {feed_dir: inputs.inbox(spark, sf_dir)})


def stream_verdict_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each mail's prediction to the verdicts reported within seven days of its receipt."""
    mail_dir = scratch_path(spark, "feed")
    verdict_dir = scratch_path(spark, "feed")
    model_dir = inputs.naive_bayes_folder(spark, sf_dir)
    job = CheckVerdicts(
        spark, scratch_path(spark, "job"), mail_dir, verdict_dir, model_dir
    )
    tables = {
        mail_dir: inputs.inbox(spark, sf_dir),
        verdict_dir: inputs.verdicts(spark, sf_dir),
    }
    return backfill(job, tables)


def stream_nb_update(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update Naive Bayes incrementally from incoming verdicts and return its final parameters."""
    feed_dir = scratch_path(spark, "feed")
    model = inputs.naive_bayes(spark, sf_dir)
    inbox = inputs.inbox(spark, sf_dir)
    job = LearnFromVerdicts(spark, scratch_path(spark, "job"), feed_dir, inbox, model)
    return backfill(job, {feed_dir: inputs.verdicts(spark, sf_dir)})
