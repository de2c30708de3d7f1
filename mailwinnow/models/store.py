"""Save and load models as Parquet tables plus one small JSON file."""

from pyspark.sql import SparkSession

from mailwinnow.models.multiclass import MulticlassModel
from mailwinnow.models.naive_bayes import NaiveBayesModel
from mailwinnow.models.own_labels import OwnLabels
from mailwinnow.models.text_svm import TextSvmModel
from mailwinnow.models.word2vec import WordVectors
from mailwinnow.sources.filesystem import read_json, write_json
from mailwinnow.sources.versions import VersionedFolder

SpamFilter = NaiveBayesModel | TextSvmModel
Model = SpamFilter | OwnLabels | MulticlassModel | WordVectors

_MODEL_TYPES = {
    "naive_bayes": NaiveBayesModel,
    "multiclass_naive_bayes": MulticlassModel,
    "svm": TextSvmModel,
    "word_vectors": WordVectors,
}


def save_model(
    spark: SparkSession, model: Model, folder: str, number: int | None = None
) -> None:
    """Publish the model as the latest version. Readers see the previous one until this finishes."""
    labels = None
    if isinstance(model, OwnLabels):
        model, labels = model.model, [model.labels, model.label_type]
    (kind,) = (name for name, cls in _MODEL_TYPES.items() if isinstance(model, cls))

    def write(path: str) -> None:
        metadata = {"kind": kind, "labels": labels, "values": model.write_tables(path)}
        write_json(spark, f"{path}/model.json", metadata)

    VersionedFolder(spark, folder).publish(write, number)


def load_model(spark: SparkSession, folder: str) -> Model:
    """Load the latest model version in the folder, with the labels that it was trained on."""
    path = VersionedFolder(spark, folder).latest()
    metadata = read_json(spark, f"{path}/model.json")
    model = _MODEL_TYPES[metadata["kind"]].read_tables(spark, path, metadata["values"])
    return OwnLabels(model, *metadata["labels"]) if metadata.get("labels") else model


def load_spam_filter(spark: SparkSession, folder: str) -> SpamFilter:
    """Load a binary classifier that predicts `ham` or `spam`, regardless of its original labels."""
    model = load_model(spark, folder)
    if not isinstance(model, SpamFilter | OwnLabels):
        raise ValueError(f"the model in {folder} does not tell spam from ham")
    return model.model if isinstance(model, OwnLabels) else model
