"""Queries that prepare the archive for training: labels, splits, folds and TF-IDF."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailwinnow.functions.markup import to_plain_text
from mailwinnow.functions.terms import phrase_length
from mailwinnow.jobs.training_data import validate_for_training
from mailwinnow.models.svm.gamma import gamma_values
from mailwinnow.models.tfidf import Tfidf
from mailwinnow.operators.labels import label_counts, filter_labelled
from mailwinnow.operators.splits import TRAIN, filter_splits, split_by_id, with_folds
from mailwinnow.plans.scratch import scratch_path
from mailwinnow.queries import inputs


def labeled_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store valid mails, quarantine the rest, and return each mail's text and label status."""
    valid, quarantined = validate_for_training(
        inputs.mails(spark, sf_dir),
        scratch_path(spark, "training"),
        scratch_path(spark, "quarantine"),
    )
    return valid.unionByName(quarantined)


def train_val_test_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the deterministic 60/20/20 split of the labelled mails."""
    return _split_mails(spark, sf_dir).select("mail_id", "label", "split")


def split_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the row count, class balance and null message count of each split."""
    return (
        _split_mails(spark, sf_dir)
        .groupBy("split")
        .agg(
            F.count("*").alias("n_rows"),
            *label_counts("label"),
            F.count_if(F.col("message").isNull()).alias("n_missing_text"),
        )
    )


def stratified_folds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign the training mails to three folds, stratified by label."""
    train = filter_splits(_split_mails(spark, sf_dir), TRAIN)
    return with_folds(train.select("mail_id", "label", "draw")).drop("draw")


def term_ngrams(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the occurrences of each unigram and bigram in each cleaned message."""
    mails = inputs.repartitioned_mails(spark, sf_dir)
    texts = mails.select("mail_id", to_plain_text("message").alias("text"))
    return (
        Tfidf(max_words=2)
        .term_counts(texts)
        .dropna(subset="term")
        .select(
            "mail_id", "term", phrase_length("term").alias("n_words"), "n_occurrences"
        )
    )


def term_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the indexed training vocabulary with document frequency and IDF."""
    model = Tfidf().fit(inputs.train_documents(spark, sf_dir)).indexed()
    return model.vocabulary.rows.select("term", "term_index", "df", "idf")


def bigram_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the retraining vocabulary: unigrams and bigrams in at least two training mails."""
    model = Tfidf(min_df=2, max_words=2).fit(inputs.train_documents(spark, sf_dir))
    return model.vocabulary.rows.select(
        "term", phrase_length("term").alias("n_words"), "df", "idf"
    )


def tfidf(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit TF-IDF on the training split and return L2-normalised weights for all labelled mails."""
    documents = Tfidf().tokenised(inputs.documents(spark, sf_dir).drop("draw", "label"))
    model = Tfidf().fit(filter_splits(documents, TRAIN))
    return model.weights(documents).select("mail_id", "term", "split", "weight")


def kernel_gamma(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the SVM kernel's `scale` and `auto` gamma values for the training matrix."""
    train = Tfidf().tokenised(
        inputs.train_documents(spark, sf_dir).select("mail_id", "text")
    )
    model = Tfidf().fit(train)
    entries = model.weights(train).withColumn("copies", F.lit(1))
    return gamma_values(entries, model.n_documents, model.vocabulary.n_rows)


def _split_mails(spark: SparkSession, sf_dir: str) -> DataFrame:
    return split_by_id(filter_labelled(inputs.mails(spark, sf_dir)))
