"""Train a multiclass classifier on a table's labelled rows and predict a label for every row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailwinnow.functions.columns import quoted_col, require_columns
from mailwinnow.functions.markup import to_plain_text
from mailwinnow.models.multiclass import MulticlassModel, MulticlassNaiveBayes
from mailwinnow.models.store import load_model, save_model
from mailwinnow.operators.splits import TRAIN, filter_splits, split_by_id
from mailwinnow.plans.parallelism import repartition_small_scan

# Split assigned to unlabelled rows.
NEW_SPLIT = "new"


def label_texts(
    df: DataFrame,
    id_column: str,
    text_column: str,
    label_column: str,
    model_folder: str,
    estimator: MulticlassNaiveBayes = MulticlassNaiveBayes(),
) -> DataFrame:
    """Train and save a model; return each row's `split`, `label`, `prediction` and `probability`.

    Ids must be unique and non-null. Rows with a null or empty label go to the `new` split; other
    labels are used verbatim. Labelled rows are split 60/20/20 and the model is fitted on the train
    split only, so the validation and test splits estimate its accuracy on new rows. Predictions
    come from the reloaded model.
    """
    spark = df.sparkSession
    documents = prepare_split_documents(df, id_column, text_column, label_column)
    documents = estimator.vectoriser.tokenised(documents)
    save_model(spark, estimator.fit(filter_splits(documents, TRAIN)), model_folder)
    predictions_df = load_model(spark, model_folder).predict(documents)
    return predictions_df.select(
        F.col("mail_id").alias(id_column), "split", "label", "prediction", "probability"
    )


def apply_labels(
    df: DataFrame, id_column: str, text_column: str, model_folder: str
) -> DataFrame:
    """Return each row's `prediction` and `probability` using the model saved by `label_texts`.

    Ids must be unique and non-null.
    """
    require_columns(df, id_column, text_column)
    model = load_model(df.sparkSession, model_folder)
    if not isinstance(model, MulticlassModel):
        raise ValueError(
            f"the model in {model_folder} was not stored by a labelling job"
        )
    texts_df = repartition_small_scan(
        df.select(quoted_col(id_column), quoted_col(text_column)).toDF(
            "mail_id", "text"
        )
    )
    predictions_df = model.predict(
        texts_df.withColumn("text", to_plain_text(F.col("text").cast("string")))
    )
    return predictions_df.withColumnRenamed("mail_id", id_column)


def prepare_split_documents(
    df: DataFrame, id_column: str, text_column: str, label_column: str
) -> DataFrame:
    """Convert rows to documents with a `label`, `split` and cleaned `text`."""
    require_columns(df, id_column, text_column, label_column)
    label = quoted_col(label_column)
    documents = df.select(
        quoted_col(id_column).alias("mail_id"),
        quoted_col(text_column).cast("string").alias("text"),
        F.when(label.cast("string") != "", label).alias("label"),
    )
    is_unlabelled = F.col("label").isNull()
    split_df = split_by_id(documents.where(~is_unlabelled)).drop("draw")
    split_df = repartition_small_scan(
        split_df.union(
            documents.where(is_unlabelled).withColumn("split", F.lit(NEW_SPLIT))
        ),
        "mail_id",
    )
    return split_df.withColumn("text", to_plain_text("text"))
