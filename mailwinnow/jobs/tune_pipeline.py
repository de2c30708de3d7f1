"""Tune a `pyspark.ml` pipeline on a deterministic split and save the best model for other jobs.

Spark's built-in tuners split randomly, so their splits depend on the file layout. Splitting by id
makes results comparable across runs and with the library's other models.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import Any

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param import Param
from pyspark.sql import DataFrame, SparkSession

from mailwinnow.functions.columns import require_columns
from mailwinnow.operators.splits import TRAIN, VAL, filter_splits, split_by_id
from mailwinnow.plans.parallelism import run_concurrently, repartition_small_scan
from mailwinnow.sources.versions import VersionedFolder


@dataclass(frozen=True)
class TuningResult:
    """The validation metric of each parameter map, and the place of the one that was stored."""

    metrics: list[float]
    best: int


def tune_pipeline(
    mails: DataFrame,
    pipeline: Pipeline,
    param_grid: Sequence[Mapping[Param, Any]],
    evaluator: Evaluator,
    model_folder: str,
    parallelism: int = 4,
) -> TuningResult:
    """Fit each parameter map on the train split, and store the best on the validation split.

    The mails are labelled and have a unique `mail_id`. Of equally good maps the first wins, and it
    is stored as it was validated, so the test split stays unseen. It replaces an earlier pipeline
    in the folder atomically. Up to `parallelism` maps are fitted side by side.
    """
    require_columns(mails, "mail_id")
    if not param_grid:
        raise ValueError("the grid needs at least one parameter map")
    spark = mails.sparkSession
    split_df = repartition_small_scan(split_by_id(mails), "mail_id")

    def fit_and_evaluate(params: Mapping[Param, Any]) -> tuple[PipelineModel, float]:
        model = pipeline.fit(filter_splits(split_df, TRAIN), dict(params))
        return model, evaluator.evaluate(model.transform(filter_splits(split_df, VAL)))

    batches = batched(
        [partial(fit_and_evaluate, params) for params in param_grid], parallelism
    )
    models, metrics = zip(
        *(result for batch in batches for result in run_concurrently(spark, batch))
    )
    best_index = metrics.index(
        max(metrics) if evaluator.isLargerBetter() else min(metrics)
    )
    VersionedFolder(spark, model_folder).publish(models[best_index].save)
    return TuningResult(list(metrics), best_index)


def load_pipeline(spark: SparkSession, model_folder: str) -> PipelineModel:
    """Load the latest pipeline that `tune_pipeline` saved to the folder."""
    return PipelineModel.load(VersionedFolder(spark, model_folder).latest())
