"""Input tables and models shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from mailwinnow.models.documents import prepare_archive_documents
from mailwinnow.models.naive_bayes import NaiveBayes, NaiveBayesModel
from mailwinnow.models.store import save_model
from mailwinnow.models.word2vec import WordVectors
from mailwinnow.operators.splits import TRAIN, filter_splits
from mailwinnow.plans.parallelism import repartition_small_scan
from mailwinnow.plans.scratch import scratch_path
from mailwinnow.sources.exports import unpack_exports
from mailwinnow.sources.tables import read_table


def mails(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the labelled mail archive."""
    return read_table(spark, sf_dir, "mails")


def repartitioned_mails(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repartition a small archive across all cores, for work far costlier than the shuffle."""
    return repartition_small_scan(mails(spark, sf_dir), "mail_id")


def inbox(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read new mail, including replayed duplicates."""
    return read_table(spark, sf_dir, "inbox")


def verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read user verdicts, including replayed duplicates."""
    return read_table(spark, sf_dir, "verdicts")


def documents(spark: SparkSession, sf_dir: str, *extra_columns: str) -> DataFrame:
    """Return archived mails with a valid label, split 60/20/20 into train, validation and test."""
    return prepare_archive_documents(mails(spark, sf_dir), *extra_columns)


def train_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training split of the archive."""
    return filter_splits(documents(spark, sf_dir), TRAIN)


def naive_bayes(spark: SparkSession, sf_dir: str) -> NaiveBayesModel:
    """Fit Naive Bayes on the training split."""
    return NaiveBayes().fit(train_documents(spark, sf_dir))


def naive_bayes_folder(spark: SparkSession, sf_dir: str) -> str:
    """Save the `naive_bayes` model to a new scratch directory and return its path."""
    model_dir = scratch_path(spark, "model")
    save_model(spark, naive_bayes(spark, sf_dir), model_dir)
    return model_dir


def stored_vectors(spark: SparkSession, sf_dir: str) -> WordVectors:
    """Load the word vectors bundled with the dataset."""
    return WordVectors.from_table(read_table(spark, sf_dir, "stored_vectors"))


def export_folder(spark: SparkSession, sf_dir: str) -> str:
    """Unpack the raw CSV exports in `mail_files` to a new scratch directory and return its path."""
    export_dir = scratch_path(spark, "exports")
    unpack_exports(read_table(spark, sf_dir, "mail_files"), export_dir)
    return export_dir
