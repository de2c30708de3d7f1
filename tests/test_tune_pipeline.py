"""Tests for tuning, saving and loading `pyspark.ml` pipelines, using synthetic mails."""

import pytest
from pyspark.ml import Pipeline

from mailwinnow.jobs.tune_pipeline import load_pipeline, tune_pipeline
from mailwinnow.ml import AccuracyEvaluator, MarkupStripper, NaiveBayesClassifier
from mailwinnow.sources.tables import create_small_table

# The classes can only be distinguished by word order.
MESSAGES = {0: "<p>pay them</p>", 1: "<b>them</b> pay"}


class ErrorEvaluator(AccuracyEvaluator):
    def _evaluate(self, dataset):
        return 1 - super()._evaluate(dataset)

    def isLargerBetter(self):
        return False


@pytest.fixture(scope="module")
def mails(spark):
    rows = [(mail_id, MESSAGES[mail_id % 2], mail_id % 2) for mail_id in range(60)]
    return create_small_table(spark, rows, "mail_id long, message string, label int")


def test_saves_first_best_pipeline_and_overwrites_on_rerun(spark, mails, tmp_path):
    classifier = NaiveBayesClassifier()
    model_dir = str(tmp_path)
    pipeline = Pipeline(stages=[MarkupStripper(), classifier])
    test_df = create_small_table(spark, MESSAGES.items(), "kind int, message string")

    def predict_with_saved_pipeline():
        predicted = load_pipeline(spark, model_dir).transform(test_df)
        return dict(predicted.select("kind", "prediction").collect())

    grid = [{classifier.maxWords: n_words} for n_words in (1, 2, 3)]
    result = tune_pipeline(
        mails, pipeline, grid, ErrorEvaluator(), model_dir, parallelism=2
    )
    assert result.best == 1 and result.metrics[0] > 0 and result.metrics[1:] == [0, 0]
    assert predict_with_saved_pipeline() == {0: 0, 1: 1}

    flipped_df = mails.withColumn("label", 1 - mails.label)
    assert tune_pipeline(
        flipped_df, pipeline, grid[1:2], AccuracyEvaluator(), model_dir
    ).metrics == [1]
    assert predict_with_saved_pipeline() == {0: 1, 1: 0}


def test_requires_id_column_and_non_empty_param_grid(mails, tmp_path):
    pipeline = Pipeline(stages=[MarkupStripper(), NaiveBayesClassifier()])
    with pytest.raises(ValueError, match="mail_id"):
        tune_pipeline(
            mails.drop("mail_id"), pipeline, [{}], AccuracyEvaluator(), str(tmp_path)
        )
    with pytest.raises(ValueError, match="parameter map"):
        tune_pipeline(mails, pipeline, [], AccuracyEvaluator(), str(tmp_path))
