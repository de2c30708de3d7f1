"""Adapt the binary classifiers to train on and predict any two label values."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailwinnow.models.naive_bayes import NaiveBayes, NaiveBayesModel
from mailwinnow.models.text_svm import TextSvm, TextSvmModel
from mailwinnow.operators.labels import SPAM, spam_if


@dataclass(frozen=True)
class OwnLabels:
    """A model with its original labels for ham and spam, as strings, and their Spark data type."""

    model: NaiveBayesModel | TextSvmModel
    labels: Sequence[str]
    label_type: str = "string"

    @classmethod
    def fit(cls, estimator: NaiveBayes | TextSvm, train: DataFrame) -> "OwnLabels":
        """Fit on the documents with a non-null `label`. The greater label is encoded as spam."""
        label_str = F.col("label").cast("string")
        train = train.where(F.col("label").isNotNull())
        labels_df = (
            train.select("label").distinct().orderBy("label").limit(3).select(label_str)
        )
        labels = [label for (label,) in labels_df.collect()]
        if len(labels) != 2:
            raise ValueError(f"this model takes exactly two labels, but found {labels}")
        model = estimator.fit(
            train.withColumn("label", spam_if(label_str == labels[1]))
        )
        return cls(model, labels, dict(train.dtypes)["label"])

    def predict(self, documents: DataFrame) -> DataFrame:
        """Return the model's predictions, mapped to the original labels."""
        return self.translate(self.model.predict(documents))

    def translate(self, df: DataFrame, *columns: str) -> DataFrame:
        """Map ham and spam to the original labels in `columns` (default: `prediction`)."""
        ham, spam = (F.lit(label).cast(self.label_type) for label in self.labels)
        columns = columns or ["prediction"]
        return df.withColumns(
            {c: F.when(F.col(c) == SPAM, spam).otherwise(ham) for c in columns}
        )
