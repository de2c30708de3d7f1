"""Queries for mail tokenisation and word counts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailwinnow.functions import tokens
from mailwinnow.operators import corpus, sketches
from mailwinnow.queries.inputs import repartitioned_mails
from mailwinnow.sources.tables import read_stop_words


def word_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenise each raw message into lower-case words and punctuation."""
    return _tokens_per_mail(
        repartitioned_mails(spark, sf_dir), tokens.word_tokens("message")
    )


def drop_punctuation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenise each message and remove punctuation, keeping stop words."""
    filtered_tokens = tokens.drop_punctuation(tokens.word_tokens("message"))
    return _tokens_per_mail(repartitioned_mails(spark, sf_dir), filtered_tokens)


def drop_stop_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenise each message and remove stop words, keeping punctuation."""
    filtered_tokens = tokens.drop_stop_words(
        tokens.word_tokens("message"), read_stop_words(spark, sf_dir)
    )
    return _tokens_per_mail(repartitioned_mails(spark, sf_dir), filtered_tokens)


def normalize_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenise each message, remove punctuation and stop words, and count the removals of each."""
    return (
        repartitioned_mails(spark, sf_dir)
        .withColumn("all", tokens.word_tokens("message"))
        .withColumn("words", tokens.drop_punctuation("all"))
        .withColumn(
            "tokens", tokens.drop_stop_words("words", read_stop_words(spark, sf_dir))
        )
        .select(
            "mail_id",
            *_joined_tokens(),
            (F.size("all") - F.size("words")).cast("long").alias("n_punctuation"),
            (F.size("words") - F.size("tokens")).cast("long").alias("n_stop"),
        )
    )


def cell_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the embedding corpus by tokenising every cell and column name in the mails table."""
    stop_words = read_stop_words(spark, sf_dir)
    sentences = corpus.cell_sentences(
        repartitioned_mails(spark, sf_dir), stop_words, keep=["mail_id"]
    )
    return sentences.select("mail_id", "column_name", *_joined_tokens())


def word_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each word in the cleaned messages to build the word vector vocabulary."""
    return corpus.count_words(
        repartitioned_mails(spark, sf_dir), read_stop_words(spark, sf_dir)
    )


def approx_vocabulary_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the distinct word, term and bigram counts for model sizing."""
    return sketches.vocabulary_sizes(
        repartitioned_mails(spark, sf_dir), read_stop_words(spark, sf_dir)
    )


def approx_frequent_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find stop word candidates: words that make up roughly 0.1% or more of all occurrences."""
    return sketches.frequent_words(
        repartitioned_mails(spark, sf_dir), read_stop_words(spark, sf_dir)
    )


def _tokens_per_mail(mails: DataFrame, tokens_col: Column) -> DataFrame:
    return mails.withColumn("tokens", tokens_col).select("mail_id", *_joined_tokens())


def _joined_tokens() -> list[Column]:
    n_tokens = F.size("tokens").cast("long")
    return [F.array_join("tokens", " ").alias("tokens"), n_tokens.alias("n_tokens")]
