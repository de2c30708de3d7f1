"""Evaluate and incrementally train the classifier on incoming user verdicts."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailwinnow.functions.markup import to_plain_text
from mailwinnow.models.documents import prepare_mail_documents
from mailwinnow.models.naive_bayes import NaiveBayesModel
from mailwinnow.models.store import load_model, load_spam_filter, save_model
from mailwinnow.operators.labels import is_valid_label
from mailwinnow.operators.verdicts import counting_verdicts, once_per_mail
from mailwinnow.plans.key_ranges import KeyRanges
from mailwinnow.plans.lookup import LookupTable
from mailwinnow.plans.scratch import materialize
from mailwinnow.sources.versions import KeyedTable, StoredTable
from mailwinnow.streaming.feeds import inbox_feed, verdict_feed
from mailwinnow.streaming.job import StreamJob


@dataclass
class CheckVerdicts(StreamJob):
    """Join each valid verdict to its mail's prediction if reported within `horizon` of receipt.

    Either side may arrive first and the other arbitrarily late, so a stream-stream join could never
    evict state. It would also skew a mail with many verdicts onto one task. Instead, both sides are
    stored as narrow tables sorted by `mail_id`, and each batch joins its new rows to the other
    side, scanning only the relevant id ranges. Compaction keeps the file count low and removes
    early verdicts whose mail has since arrived.
    """

    inbox_folder: str
    verdict_folder: str
    model_folder: str
    horizon: timedelta = timedelta(days=7)

    def __post_init__(self) -> None:
        self.model = load_spam_filter(self.spark, self.model_folder)
        self.predictions, self.early_verdicts = (
            StoredTable(self.spark, f"{self.folder}/{name}", sorted_by="mail_id")
            for name in ("predictions", "early_verdicts")
        )
        self.matches = StoredTable(self.spark, f"{self.folder}/matches")

    def stream(self) -> DataFrame:
        mails = inbox_feed(self.spark, self.inbox_folder, "message", "received_at")
        verdicts = verdict_feed(self.spark, self.verdict_folder).where(
            is_valid_label("spam_ham")
        )
        return mails.unionByName(verdicts, allowMissingColumns=True)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        is_mail = F.col("verdict_id").isNull()
        scored = self.model.predict(
            prepare_mail_documents(batch.where(is_mail), "received_at")
        )
        new_predictions = materialize(
            scored.select("mail_id", "received_at", "prediction")
        )
        self.predictions.append(new_predictions, batch_id)
        verdicts = batch.where(~is_mail).select(
            "verdict_id", "mail_id", "spam_ham", "reported_at"
        )
        joined = _with_predictions(
            verdicts, _filter_by_batch_id_ranges(verdicts, self.predictions.read())
        )
        unmatched_verdicts = joined.where(F.col("prediction").isNull()).select(
            *verdicts.columns
        )
        self.early_verdicts.append(unmatched_verdicts, batch_id, self._still_waiting)
        if self.early_verdicts.current(before=batch_id):
            pending_verdicts = _filter_by_batch_id_ranges(
                new_predictions, self.early_verdicts.read(before=batch_id)
            )
            joined = joined.unionByName(
                _with_predictions(pending_verdicts, new_predictions)
            )

        received_at = F.col("received_at")
        is_within_horizon = F.col("reported_at").between(
            received_at, received_at + self.horizon
        )
        matches = joined.where(is_within_horizon).select(
            "verdict_id",
            "mail_id",
            F.col("spam_ham").alias("verdict"),
            "prediction",
            (F.col("spam_ham") == F.col("prediction")).alias("agrees"),
        )
        self.matches.append(matches, batch_id)

    def result(self) -> DataFrame:
        return self.matches.read_or_empty(
            "verdict_id long, mail_id long, verdict string, prediction string, agrees boolean"
        )

    def _still_waiting(self, verdicts: DataFrame) -> DataFrame:
        joined = _with_predictions(
            verdicts, _filter_by_batch_id_ranges(verdicts, self.predictions.read())
        )
        return joined.where(F.col("prediction").isNull()).select(*verdicts.columns)


@dataclass
class LearnFromVerdicts(StreamJob):
    """Incrementally train a fixed-vocabulary Naive Bayes model on inbox mail labelled by verdicts.

    Each mail contributes once, under its latest verdict. A newer verdict with a different label
    moves the mail's weights to that label; stale or duplicate verdicts are ignored. The initial
    model is saved once, and each batch appends a delta covering only the terms in its mails.
    """

    verdict_folder: str
    inbox: DataFrame
    first_model: NaiveBayesModel

    def __post_init__(self) -> None:
        save_model(self.spark, self.first_model, f"{self.folder}/model", number=0)
        self.changes = StoredTable(self.spark, f"{self.folder}/changes")
        self.applied = KeyedTable(
            self.spark, f"{self.folder}/applied", "mail_id", sorted_by="mail_id"
        )

    def stream(self) -> DataFrame:
        return verdict_feed(self.spark, self.verdict_folder, keep_replays=True)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        id_ranges = KeyRanges.covering(batch, "mail_id")
        verdict_lookup = LookupTable.store(
            self._newer_verdicts(batch, batch_id, id_ranges), "mail_id"
        )
        inbox = id_ranges.of(self.inbox.select("mail_id", "message"))
        mails = materialize(once_per_mail(verdict_lookup.attach(inbox)))
        label_deltas = F.array(
            F.struct(F.col("verdict.spam_ham").alias("label"), F.lit(1).alias("times")),
            F.struct(
                F.col("earlier.spam_ham").alias("label"), F.lit(-1).alias("times")
            ),
        )
        documents = (
            mails.where(
                ~F.col("verdict.spam_ham").eqNullSafe(F.col("earlier.spam_ham"))
            )
            .select(
                "mail_id",
                to_plain_text("message").alias("text"),
                F.inline(label_deltas),
            )
            .dropna(subset="label")
        )
        self.changes.append(self.first_model.changes(documents), batch_id)
        self.applied.upsert(mails.select("mail_id", "verdict"), batch_id)

    def model(self) -> NaiveBayesModel:
        """Load the model with all committed updates applied."""
        return load_learned_model(self.spark, self.folder)

    def result(self) -> DataFrame:
        return self.model().parameters().drop("weight_sum")

    def _newer_verdicts(
        self, batch: DataFrame, batch_id: int, id_ranges: KeyRanges
    ) -> DataFrame:
        """Return the batch's verdicts that are a mail's first or supersede its `earlier` one."""
        latest_verdicts = counting_verdicts(batch)
        has_history = self.applied.current(before=batch_id)
        applied = (
            self.applied.read(before=batch_id)
            if has_history
            else latest_verdicts.limit(0)
        )
        previous_verdicts = id_ranges.of(applied).join(
            latest_verdicts, "mail_id", "left_semi"
        )
        return latest_verdicts.join(
            previous_verdicts.toDF("mail_id", "earlier"), "mail_id", "left"
        ).where(F.col("earlier").isNull() | (F.col("verdict") > F.col("earlier")))


def load_learned_model(spark: SparkSession, job_folder: str) -> NaiveBayesModel:
    """Load a `LearnFromVerdicts` job's initial model and apply its stored deltas."""
    initial_model = load_model(spark, f"{job_folder}/model")
    changes = StoredTable(spark, f"{job_folder}/changes")
    return (
        initial_model.with_changes(changes.read())
        if changes.current()
        else initial_model
    )


def _filter_by_batch_id_ranges(batch: DataFrame, stored_rows: DataFrame) -> DataFrame:
    """Filter stored rows to a few ranges covering the batch's mail ids, enabling data skipping."""
    return KeyRanges.covering(batch, "mail_id").of(stored_rows)


def _with_predictions(verdicts: DataFrame, predictions: DataFrame) -> DataFrame:
    matched_predictions = predictions.join(
        verdicts.select("mail_id").distinct(), "mail_id", "left_semi"
    )
    return LookupTable.store(matched_predictions, "mail_id").attach(verdicts, "left")
