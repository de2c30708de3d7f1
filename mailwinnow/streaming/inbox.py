"""Streaming jobs that classify and aggregate incoming mail.

No watermarks are used, so each mail is counted once, however late it or a duplicate arrives.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailwinnow.functions.columns import null_to_empty
from mailwinnow.models.documents import prepare_mail_documents
from mailwinnow.models.store import load_model, load_spam_filter
from mailwinnow.operators.cleaning import INBOX_TEXT_COLUMNS, with_row_features
from mailwinnow.operators.corpus import count_words
from mailwinnow.operators.labels import SPAM
from mailwinnow.sources.tables import create_small_table
from mailwinnow.sources.versions import KeyedTable, StoredTable
from mailwinnow.streaming.feeds import inbox_feed
from mailwinnow.streaming.job import StreamJob


@dataclass
class ScoreInbox(StreamJob):
    """Score each mail with a saved classifier and append the prediction to a stored table."""

    inbox_folder: str
    model_folder: str

    def __post_init__(self) -> None:
        self.model = load_model(self.spark, self.model_folder)
        self.predictions = StoredTable(self.spark, f"{self.folder}/predictions")

    def stream(self) -> DataFrame:
        return inbox_feed(self.spark, self.inbox_folder, "message")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.predictions.append(
            self.model.predict(prepare_mail_documents(batch)), batch_id
        )

    def result(self) -> DataFrame:
        if self.predictions.current():
            return self.predictions.read()
        return self.model.predict(
            create_small_table(self.spark, [], "mail_id bigint, text string")
        )


@dataclass
class DailySpamShare(StreamJob):
    """Count total mail, predicted spam and mail received over an hour late, by sent date.

    Falls back to the received date when `sent_at` is null.
    """

    inbox_folder: str
    model_folder: str

    def __post_init__(self) -> None:
        self.model = load_spam_filter(self.spark, self.model_folder)
        self.days = KeyedTable(self.spark, f"{self.folder}/days", "sent_day")

    def stream(self) -> DataFrame:
        mails = inbox_feed(
            self.spark, self.inbox_folder, "message", "sent_at", "received_at"
        )
        return mails.select(
            "mail_id",
            "message",
            F.coalesce("sent_at", "received_at").cast("date").alias("sent_day"),
            F.expr("received_at > sent_at + INTERVAL 1 HOUR").alias("is_late"),
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        aggregations = {
            "n_mails": F.count("*"),
            "n_spam": F.count_if(F.col("prediction") == SPAM),
            "n_late": F.count_if("is_late"),
        }
        daily_counts = (
            self.model.predict(prepare_mail_documents(batch, "sent_day", "is_late"))
            .groupBy("sent_day")
            .agg(*[expr.alias(name) for name, expr in aggregations.items()])
        )
        if self.days.current():
            existing_counts = self.days.read().join(
                batch.select("sent_day").distinct(), "sent_day"
            )
            daily_counts = (
                daily_counts.unionByName(existing_counts)
                .groupBy("sent_day")
                .agg(*[F.sum(name).alias(name) for name in aggregations])
            )
        self.days.upsert(daily_counts, batch_id)

    def result(self) -> DataFrame:
        daily_counts = self.days.read_or_empty(
            "sent_day date, n_mails long, n_spam long, n_late long"
        )
        return daily_counts.withColumn("spam_share", F.col("n_spam") / F.col("n_mails"))


@dataclass
class SenderTotals(StreamJob):
    """Maintain each sender's mail and URL counts, mean punctuation ratio and last received date."""

    inbox_folder: str

    output_mode = "update"

    def __post_init__(self) -> None:
        self.senders = KeyedTable(self.spark, f"{self.folder}/senders", "sender")

    def stream(self) -> DataFrame:
        mails = inbox_feed(
            self.spark, self.inbox_folder, *INBOX_TEXT_COLUMNS, "received_at"
        )
        return (
            with_row_features(mails, INBOX_TEXT_COLUMNS)
            .groupBy(null_to_empty("sender").alias("sender"))
            .agg(
                F.count("*").alias("n_mails"),
                F.sum("url_count").alias("total_urls"),
                F.avg("special_symbol_ratio").alias("mean_ratio"),
                F.max("received_at").cast("date").alias("last_day"),
            )
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.senders.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        return self.senders.read_or_empty(
            "sender string, n_mails long, total_urls long, mean_ratio double, last_day date"
        )


@dataclass
class WordTotals(StreamJob):
    """Maintain the word vector vocabulary, with occurrence and mail counts per word."""

    inbox_folder: str
    stop_words: Collection[str]

    output_mode = "update"

    def __post_init__(self) -> None:
        self.words = KeyedTable(self.spark, f"{self.folder}/words", "word")

    def stream(self) -> DataFrame:
        return count_words(
            inbox_feed(self.spark, self.inbox_folder, "message"), self.stop_words
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.words.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        return self.words.read_or_empty("word string, n_occurrences long, n_mails long")
