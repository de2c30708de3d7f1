"""Profile a mail archive by label, sender and remote image."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailwinnow.functions.columns import null_to_empty, count_array_items
from mailwinnow.functions.markup import image_links, strip_nul
from mailwinnow.operators.cleaning import FEATURE_TYPES, with_row_features
from mailwinnow.operators.labels import label_counts, filter_labelled
from mailwinnow.plans.ranking import aggregate_with_median
from mailwinnow.plans.scratch import materialize


def profile_by_label(mails: DataFrame) -> DataFrame:
    """Compute each feature's counts, mean, population standard deviation and maximum per label."""
    return (
        _unpivot_features(mails)
        .groupBy("label", "feature")
        .agg(
            F.count("*").alias("n_mails"),
            F.count_if(F.col("value") > 0).alias("n_nonzero"),
            F.avg("value").alias("mean_value"),
            F.stddev_pop("value").alias("std_value"),
            F.max("value").alias("max_value"),
        )
    )


def quantiles_by_label(
    mails: DataFrame,
    percents: Sequence[int] = (25, 50, 75, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate each feature's quantiles per label using fixed-size mergeable sketches."""
    probabilities = [percent / 100 for percent in percents]
    quantiles = (
        _unpivot_features(mails)
        .groupBy("label", "feature")
        .agg(
            F.count("*").alias("n_mails"),
            F.percentile_approx("value", probabilities, int(1 / rank_error)).alias(
                "estimates"
            ),
        )
    )
    by_percent = F.inline(F.arrays_zip(F.lit(list(percents)), "estimates"))
    return quantiles.select(
        "*", by_percent.alias("quantile_percent", "estimate")
    ).select("label", "feature", "quantile_percent", "n_mails", "estimate")


def profile_by_sender(mails: DataFrame) -> DataFrame:
    """Compute label counts, total URLs and the exact median punctuation ratio per sender."""
    features = materialize(
        with_row_features(mails).select(
            "mail_id",
            null_to_empty("sender").alias("sender"),
            "spam_ham",
            *FEATURE_TYPES,
        )
    )
    return aggregate_with_median(
        features,
        "sender",
        "special_symbol_ratio",
        "mail_id",
        F.count("*").alias("n_mails"),
        *label_counts("spam_ham"),
        F.sum("url_count").alias("total_urls"),
    ).withColumnRenamed("median", "median_ratio")


def profile_by_image(mails: DataFrame) -> DataFrame:
    """Count occurrences, mails by label and distinct senders per remote image."""
    link_counts = count_array_items(image_links(strip_nul("message")), "link")
    return (
        mails.select("sender", "spam_ham", F.inline(link_counts))
        .groupBy("link")
        .agg(
            F.sum("n_occurrences").alias("n_uses"),
            F.count("*").alias("n_mails"),
            *label_counts("spam_ham"),
            F.count_distinct("sender").alias("n_senders"),
        )
    )


def _unpivot_features(mails: DataFrame) -> DataFrame:
    features = with_row_features(filter_labelled(mails))
    return features.unpivot("label", list(FEATURE_TYPES), "feature", "value")
