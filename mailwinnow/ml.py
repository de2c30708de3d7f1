"""The text classifiers as `pyspark.ml` stages, for pipelines, parameter maps and Spark's tuners.

They read raw text and labels of any orderable type, and predict in those labels, so they need no
indexer before or after them. Rows need no id, and all their columns are kept.
"""

from abc import abstractmethod
from typing import Any

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasInputCol,
    HasLabelCol,
    HasOutputCol,
    HasPredictionCol,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailwinnow.functions.columns import quoted_col, null_to_empty, require_columns
from mailwinnow.functions.markup import to_plain_text
from mailwinnow.models.multiclass import MulticlassModel, MulticlassNaiveBayes
from mailwinnow.models.own_labels import OwnLabels
from mailwinnow.models.store import load_model, save_model
from mailwinnow.models.svm import Svm
from mailwinnow.models.text_svm import TextSvm
from mailwinnow.models.tfidf import Tfidf
from mailwinnow.operators.evaluation import accuracy
from mailwinnow.plans.scratch import materialize_texts


def _param(name: str, doc: str, converter: Any) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class _Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for stages that take params as keyword arguments and support ML persistence."""

    _defaults: dict[str, Any] = {}

    def __init__(self, **params: Any):
        super().__init__()
        self._setDefault(**self._defaults)
        self.setParams(**params)

    def setParams(self, **params: Any) -> "_Stage":
        """Set parameters by name."""
        return self._set(**params)


class MarkupStripper(_Stage, Transformer, HasInputCol, HasOutputCol):
    """Strips NULs and HTML tags from `inputCol` into `outputCol`. Nulls become empty strings."""

    _defaults = {"inputCol": "message", "outputCol": "text"}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.getInputCol())
        return dataset.withColumn(
            self.getOutputCol(), to_plain_text(quoted_col(self.getInputCol()))
        )


class _TextColumns(_Stage, HasPredictionCol):
    textCol = _param("textCol", "the column of texts", TypeConverters.toString)
    scoreCol = _param(
        "scoreCol",
        "the column for the probability of the prediction, or for an SVM's decision value",
        TypeConverters.toString,
    )

    _defaults = {"textCol": "text", "scoreCol": "score"}

    def _texts(self, dataset: DataFrame, **extra_columns: Any) -> DataFrame:
        """Assign an id to each text and materialize the result so ids are stable across reads."""
        text_col = self.getOrDefault(self.textCol)
        require_columns(dataset, text_col)
        columns = {
            "mail_id": F.monotonically_increasing_id(),
            "text": null_to_empty(quoted_col(text_col)),
        }
        aliased_columns = [
            column.alias(name) for name, column in (columns | extra_columns).items()
        ]
        return materialize_texts(dataset.select(aliased_columns))


class TextClassificationModel(_TextColumns, Model):
    """Adds `predictionCol` and `scoreCol`, overwriting existing columns with the same names."""

    def __init__(
        self, fitted: MulticlassModel | OwnLabels | None = None, **params: Any
    ):
        super().__init__(**params)
        self.fitted = fitted

    def write(self) -> "_ModelWriter":
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> "_ModelReader":
        return _ModelReader(cls)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        documents = self._texts(dataset, row=F.struct("*"))
        predictions = self.fitted.predict(documents.drop("row"))
        output_to_source = {
            self.getPredictionCol(): "prediction",
            self.getOrDefault(self.scoreCol): (
                "probability"
                if isinstance(self.fitted, MulticlassModel)
                else "decision"
            ),
        }
        input_columns = [
            F.col("row")[name].alias(name)
            for name in dataset.columns
            if name not in output_to_source
        ]
        output_columns = [
            F.col(source).alias(name) for name, source in output_to_source.items()
        ]
        return documents.join(predictions, "mail_id").select(
            *input_columns, *output_columns
        )


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        save_model(self.sparkSession, self.instance.fitted, f"{path}/model")


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> TextClassificationModel:
        stage = super().load(path)
        stage.fitted = load_model(self.sparkSession, f"{path}/model")
        return stage


class _TextClassifier(_TextColumns, Estimator, HasLabelCol):
    """Base estimator for TF-IDF classifiers. Rows with a null label are excluded from training."""

    minDF = _param(
        "minDF", "terms in fewer training rows are ignored", TypeConverters.toInt
    )
    maxWords = _param("maxWords", "the most words in a term", TypeConverters.toInt)

    _defaults = _TextColumns._defaults | {
        "minDF": Tfidf.min_df,
        "maxWords": Tfidf.max_words,
    }

    @abstractmethod
    def _fit_documents(
        self, train_df: DataFrame, vectoriser: Tfidf
    ) -> MulticlassModel | OwnLabels:
        """Fit the underlying mailwinnow model."""

    def _fit(self, dataset: DataFrame) -> TextClassificationModel:
        require_columns(dataset, self.getLabelCol())
        train_df = self._texts(dataset, label=quoted_col(self.getLabelCol()))
        fitted = self._fit_documents(
            train_df, Tfidf(*map(self.getOrDefault, ["minDF", "maxWords"]))
        )
        param_names = ("textCol", "predictionCol", "scoreCol")
        return TextClassificationModel(
            fitted, **{name: self.getOrDefault(name) for name in param_names}
        )


class NaiveBayesClassifier(_TextClassifier):
    """Multinomial Naive Bayes on TF-IDF features, for any number of classes."""

    alpha = _param("alpha", "the additive smoothing", TypeConverters.toFloat)

    _defaults = _TextClassifier._defaults | {"alpha": MulticlassNaiveBayes.alpha}

    def _fit_documents(self, train_df: DataFrame, vectoriser: Tfidf) -> MulticlassModel:
        return MulticlassNaiveBayes(vectoriser, self.getOrDefault(self.alpha)).fit(
            train_df
        )


class SvmClassifier(_TextClassifier):
    """Binary SVM on TF-IDF features. A positive decision value predicts the greater label."""

    c = _param("c", "the cost of a margin violation", TypeConverters.toFloat)
    kernel = _param("kernel", "linear, rbf or poly", TypeConverters.toString)
    gamma = _param("gamma", "scale, auto or a number", TypeConverters.identity)

    _defaults = _TextClassifier._defaults | {
        "c": Svm.c,
        "kernel": Svm.kernel,
        "gamma": Svm.gamma,
    }

    def _fit_documents(self, train_df: DataFrame, vectoriser: Tfidf) -> OwnLabels:
        svm = Svm(*map(self.getOrDefault, ["c", "kernel", "gamma"]))
        return OwnLabels.fit(TextSvm([svm], vectoriser), train_df)


class AccuracyEvaluator(_Stage, Evaluator, HasLabelCol, HasPredictionCol):
    """Computes accuracy over labelled rows. Spark's built-in evaluator requires numeric labels."""

    def _evaluate(self, dataset: DataFrame) -> float:
        predictions = dataset.select(
            quoted_col(self.getLabelCol()), quoted_col(self.getPredictionCol())
        )
        return accuracy(
            predictions.toDF("label", "prediction").where(F.col("label").isNotNull())
        )
