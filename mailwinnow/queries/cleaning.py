"""Queries that clean the archive and profile its two spam features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailwinnow.functions import markup
from mailwinnow.functions.columns import null_to_empty
from mailwinnow.operators import cleaning, profiles
from mailwinnow.queries.inputs import mails, repartitioned_mails


def strip_nul(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove NUL characters from every text column, preserving null values."""
    cleaned_columns = {
        name: F.replace(name, F.lit("\0")) for name in cleaning.MAIL_TEXT_COLUMNS
    }
    return mails(spark, sf_dir).withColumns(cleaned_columns)


def strip_html(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Strip NULs and HTML tags from each message and count how many of each were removed."""
    return mails(spark, sf_dir).select(
        "mail_id",
        markup.to_plain_text("message").alias("text"),
        F.regexp_count(null_to_empty("message"), F.lit(r"\x00"))
        .cast("long")
        .alias("n_nuls"),
        markup.tag_count(markup.strip_nul("message")).alias("n_tags"),
    )


def image_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per remote image link in each message, with its zero-based position."""
    links = markup.image_links(markup.strip_nul("message"))
    return mails(spark, sf_dir).select(
        "mail_id", F.posexplode(links).alias("link_no", "link")
    )


def url_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the URLs in each raw message."""
    return mails(spark, sf_dir).select(
        "mail_id", markup.url_count("message").alias("url_count")
    )


def symbol_ratio(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the ASCII punctuation ratio of each raw message."""
    return mails(spark, sf_dir).select(
        "mail_id",
        F.length(null_to_empty("message")).cast("long").alias("n_chars"),
        markup.symbol_count("message").alias("n_symbols"),
        markup.symbol_ratio("message").alias("symbol_ratio"),
    )


def clean_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove NULs and HTML tags from every text column."""
    return cleaning.clean_columns(mails(spark, sf_dir), cleaning.MAIL_TEXT_COLUMNS)


def image_link_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Like `clean_cells`, but replace values containing remote images with the image links."""
    archive = mails(spark, sf_dir)
    return cleaning.clean_columns(
        archive, cleaning.MAIL_TEXT_COLUMNS, prefer_links=True
    )


def row_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each mail's URL count and punctuation ratio, summed over its cleaned text columns."""
    features = cleaning.with_row_features(repartitioned_mails(spark, sf_dir))
    return features.select("mail_id", *cleaning.FEATURE_TYPES)


def cleaning_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the effect of cleaning on each column, including dropped image links."""
    return cleaning.cleaning_impact(repartitioned_mails(spark, sf_dir))


def feature_profile_by_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile both features by label to assess how well they separate spam from ham."""
    return profiles.profile_by_label(repartitioned_mails(spark, sf_dir))


def approx_feature_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate quantiles of both features per label."""
    return profiles.quantiles_by_label(repartitioned_mails(spark, sf_dir))


def sender_feature_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile labels, URLs and the median punctuation ratio per sender, including bulk senders."""
    return profiles.profile_by_sender(repartitioned_mails(spark, sf_dir))


def image_links_by_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count spam and ham mails per remote image to find images that identify campaigns."""
    return profiles.profile_by_image(mails(spark, sf_dir))
