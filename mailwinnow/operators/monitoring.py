"""Monitor saved models for accuracy and vocabulary drift on incoming mail."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailwinnow.functions.markup import to_plain_text
from mailwinnow.functions.terms import terms
from mailwinnow.operators.corpus import count_words
from mailwinnow.operators.evaluation import TARGET_ACCURACY
from mailwinnow.operators.verdicts import counting_verdicts, once_per_mail
from mailwinnow.plans.lookup import LookupTable


def daily_accuracy(
    predictions: DataFrame, verdicts: DataFrame, target: float = TARGET_ACCURACY
) -> DataFrame:
    """Compute accuracy against each mail's effective verdict, grouped by `received_at` date."""
    return (
        predictions.join(counting_verdicts(verdicts), "mail_id", "left")
        .groupBy(F.col("received_at").cast("date").alias("received_day"))
        .agg(
            F.count("*").alias("n_mails"),
            F.count("verdict").alias("n_judged"),
            F.count_if(F.col("prediction") == F.col("verdict.spam_ham")).alias(
                "n_correct"
            ),
        )
        .withColumn("accuracy", F.try_divide("n_correct", "n_judged"))
        .withColumn("below_target", F.col("accuracy") < target)
    )


def daily_unknown_terms(inbox: DataFrame, vocabulary: LookupTable) -> DataFrame:
    """Count out-of-vocabulary term occurrences and mails with no known terms per day."""
    occurrences = once_per_mail(inbox).select(
        "mail_id",
        F.col("received_at").cast("date").alias("received_day"),
        F.explode_outer(terms(to_plain_text("message"))).alias("term"),
    )
    n_terms = F.sum("n_terms")
    n_unknown = F.sum(F.col("n_terms") - F.col("n_known"))
    return (
        vocabulary.select("df")
        .attach(occurrences, "left")
        .groupBy("mail_id", "received_day")
        .agg(F.count("term").alias("n_terms"), F.count("df").alias("n_known"))
        .groupBy("received_day")
        .agg(
            F.count("*").alias("n_mails"),
            n_terms.alias("n_terms"),
            n_unknown.alias("n_unknown"),
            F.try_divide(n_unknown, n_terms).alias("unknown_share"),
            F.count_if(F.col("n_known") == 0).alias("n_blind"),
        )
    )


def words_without_vector(
    inbox: DataFrame, vectors: DataFrame, stop_words: Collection[str]
) -> DataFrame:
    """Return inbox words missing from the word-vector table, with counts and first-seen date."""
    first_day = F.min("received_at").cast("date").alias("first_day")
    word_counts = count_words(once_per_mail(inbox), stop_words, first_day)
    return word_counts.join(vectors.select("word"), "word", "left_anti")
