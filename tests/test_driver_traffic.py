"""Test that models exceeding their share of the broadcast limit are not collected to the driver."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from mailwinnow.models.svm import training
from mailwinnow.models.svm.kernels import KernelMap
from mailwinnow.models.svm.landmarks import Landmarks
from mailwinnow.models.svm.model import Fit, SvmModel
from mailwinnow.models.text_svm import TextSvmModel
from mailwinnow.models.tfidf import Tfidf, TfidfModel
from mailwinnow.plans.lookup import BROADCAST_LIMIT_SETTING, ModelTable
from mailwinnow.plans.scratch import materialize
from tests.traffic import measure_traffic

N_FEATURES = 200_000


def test_large_table_in_small_files_is_not_broadcast(spark, set_conf):
    weights = F.array_repeat(F.col("id") % 1000 / 7, 15).alias("weights")
    table = ModelTable.store(spark.range(N_FEATURES).select("id", weights), "id")
    set_conf(BROADCAST_LIMIT_SETTING, table.n_bytes)
    facts = spark.range(10 * N_FEATURES).select((F.col("id") % N_FEATURES).alias("id"))
    with measure_traffic(spark) as metrics:
        (total,) = table.attach(facts, "left").agg(F.sum(F.size("weights"))).first()
    assert total == 150 * N_FEATURES and metrics.result_bytes < 8 * N_FEATURES


def test_weights_are_joined_to_terms_without_collecting(spark, set_conf):
    ids = spark.range(N_FEATURES)
    terms = ModelTable.store(
        ids.selectExpr("md5(string(id)) AS term", "id AS term_index"), "term"
    )
    weights = ModelTable.store(
        ids.selectExpr("id AS index", "array(sin(id)) AS weights"), "index"
    )
    kernel_maps = [KernelMap("linear", 0.0, 1.0, np.zeros((0, 0)))]
    svms = SvmModel(
        weights, Landmarks.none(), kernel_maps, [Fit(0, np.zeros(1), 1.0)], [0]
    )
    set_conf(BROADCAST_LIMIT_SETTING, weights.n_bytes)
    with measure_traffic(spark) as metrics:
        result_df = materialize(
            TextSvmModel(TfidfModel(Tfidf(), terms, 2), svms).term_weights()
        )
    assert metrics.result_bytes < 2 * N_FEATURES
    expected = N_FEATURES, pytest.approx(np.sin(np.arange(N_FEATURES)).sum())
    assert tuple(result_df.agg(F.count("*"), F.sum("weight")).first()) == expected


def test_high_dimensional_class_means_are_not_collected(spark, set_conf):
    nnz = N_FEATURES // 200
    vectors = spark.range(200).selectExpr(
        "if(id % 2 = 0, 'ham', 'spam') AS label",
        f"sequence(id * {nnz}, (id + 1) * {nnz} - 1) AS indices",
        f"array_repeat(1 / sqrt({nnz}), {nnz}) AS values",
    )
    examples, _ = training._deduplicate_examples(vectors)
    landmarks = Landmarks.choose(examples, 3)
    set_conf(BROADCAST_LIMIT_SETTING, 2 * landmarks.table.n_bytes)
    with measure_traffic(spark) as metrics:
        prepared_df, compute_products = landmarks.prepare(examples)
    assert metrics.result_bytes < 12 * N_FEATURES
    (batch,) = prepared_df.toArrow().combine_chunks().to_batches()
    assert compute_products(batch).sum(0) == pytest.approx([1, 10, 10], rel=1e-4)


def make_disjoint_examples(spark, n_rows, nnz):
    """Build synthetic unit vectors with disjoint features and `nnz` nonzero entries each."""
    vectors = spark.range(n_rows).selectExpr(
        "if(id % 2 = 0, 'ham', 'spam') AS label",
        f"sequence(id * {nnz}, (id + 1) * {nnz} - 1) AS indices",
        f"array_repeat(1 / sqrt({nnz}), {nnz}) AS values",
    )
    return training._deduplicate_examples(vectors)[0]


def test_landmarks_over_per_model_broadcast_limit_are_not_collected(spark, set_conf):
    examples = make_disjoint_examples(spark, 8, N_FEATURES // 8)
    landmarks = Landmarks.choose(examples, 10)
    set_conf(BROADCAST_LIMIT_SETTING, 2 * landmarks.table.n_bytes)
    with measure_traffic(spark) as metrics:
        prepared_df, compute_products = landmarks.prepare(examples)
    assert metrics.result_bytes < 12 * N_FEATURES
    (batch,) = prepared_df.toArrow().combine_chunks().to_batches()
    assert compute_products(batch).sum(0) == pytest.approx([1] * 8 + [2, 2], rel=1e-4)
