"""Test driver, task and disk usage when training SVMs with many features or rows."""

import pickle
from pathlib import Path

import numpy as np
import pytest

from mailwinnow.models.svm import Svm, exchange, fit_svms, training
from mailwinnow.models.svm.landmarks import N_MEANS, Landmarks
from mailwinnow.plans.lookup import BROADCAST_LIMIT_SETTING
from tests.traffic import measure_traffic


def vectors(spark, n_rows):
    """Build sparse vectors with one feature for the label and one unique to the row."""
    return spark.range(n_rows).selectExpr(
        "if(id % 2 = 0, 'ham', 'spam') AS label",
        "array(id % 2, id + 2) AS indices",
        "array(0.6d, 0.8d) AS values",
    )


def test_high_dimensional_weights_are_not_collected(spark, monkeypatch):
    tree_sum, sizes = exchange._tree_sum, []

    def spy_tree_sum(arrays):
        sizes.append(len(pickle.dumps(total := tree_sum(arrays))))
        return total

    monkeypatch.setattr(exchange, "_tree_sum", spy_tree_sum)
    model = fit_svms(
        vectors(spark, 4), 400_000, [Svm(c) for c in (0.1, 0.2, 0.3)], tolerance=0.1
    )
    assert model.weights.n_rows == 400_000 and max(sizes) < 10_000
    assert all(fit.objective <= 1.1 * fit.lower_bound for fit in model.fits)


def test_shuffle_files_do_not_accumulate_across_passes(spark):
    sc = spark.sparkContext
    local_dirs = list(
        sc._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def get_shuffle_ids():
        files = (
            file
            for folder in local_dirs
            for file in Path(folder).glob("*/shuffle_*.data")
        )
        return {file.name.split("_")[1] for file in files}

    count_steps = exchange.PassSteps(
        send=lambda n: np.ones((1, n)),
        work=lambda _, n, sent: ((n or 0) + 1, [np.array(n or 0)], sent),
        n_sums=1,
        receive=lambda n, sums: (n, [sums.sum()]),
    )
    initial_shuffle_ids = get_shuffle_ids()
    blocks = sc.parallelize([None], 1)
    sharded = exchange.ShuffleExchange(
        spark, blocks, lambda _: (np.arange(3), None), 3, 3
    )
    assert [sharded.run(count_steps) for _ in range(11)] == [
        ([n], [3]) for n in range(11)
    ]
    assert len(get_shuffle_ids() - initial_shuffle_ids) <= 8
    sharded.close()


def test_only_class_means_are_joined_when_they_exceed_broadcast_limit(spark, set_conf):
    examples, _ = training._deduplicate_examples(vectors(spark, 300))
    landmarks = Landmarks.choose(examples, 6)

    def collect_batch_and_products():
        prepared_df, compute_products = landmarks.prepare(examples)
        (batch,) = (
            prepared_df.toArrow().sort_by("fingerprint").combine_chunks().to_batches()
        )
        return batch, compute_products(batch)

    _, expected = collect_batch_and_products()
    set_conf(BROADCAST_LIMIT_SETTING, landmarks.table.n_bytes // 2)
    batch, products = collect_batch_and_products()
    assert len(batch["products"][0]) == N_MEANS and products == pytest.approx(expected)


def test_partitions_are_sized_for_at_most_64_mb_of_entries(spark):
    examples, _ = training._deduplicate_examples(vectors(spark, 4))
    n_entries = 20_000_000 * spark.sparkContext.defaultParallelism
    blocks, _ = training._blocks(examples, n_entries, Landmarks.none(), [])
    assert 12 * n_entries / blocks.getNumPartitions() <= 64e6


def test_pass_shuffles_exact_values_without_feature_indices(spark):
    n_features, n_tasks, n_active = 200_000, 3, 50_000

    def sample_indices(task):
        return np.sort(
            np.random.default_rng(task).choice(n_features, n_active, replace=False)
        )

    def sample_values(n):
        return np.random.default_rng(0).normal(size=(1, n)).astype(np.float32)

    echo_steps = exchange.PassSteps(
        send=sample_values,
        work=lambda indices, _, sent: (
            None,
            [np.sum(sent == sample_values(50_000)[:, indices // 4])],
            sent,
        ),
        n_sums=1,
        receive=lambda n, sums: (n, [np.rint(sums / sample_values(n)).sum()]),
    )
    blocks = spark.sparkContext.parallelize(range(n_tasks), n_tasks)
    sharded = exchange.ShuffleExchange(
        spark, blocks, lambda n: [sample_indices(n)] * 2, n_features, 50_000
    )
    sharded.run(echo_steps)
    with measure_traffic(spark) as metrics:
        assert sharded.run(echo_steps) == ([n_tasks * n_active], [n_tasks * n_active])
    sharded.close()
    assert metrics.shuffled_bytes < 2 * 4 * n_tasks * n_active


def test_cost_path_retains_only_weights_of_completed_fits(spark, monkeypatch):
    sparse_weights = training.sparse_weights
    sizes = []

    def spy_sparse_weights(parts):
        sizes.extend(len(pickle.dumps(part)) for part in parts)
        return sparse_weights(parts)

    monkeypatch.setattr(training, "sparse_weights", spy_sparse_weights)
    model = fit_svms(
        vectors(spark, 4), 10_000, [Svm(c) for c in (0.1, 0.2, 0.3)], tolerance=0.1
    )
    assert len(sizes) == 3 and max(sizes[:2]) < 5 * 10_000
    assert all(fit.objective <= 1.1 * fit.lower_bound for fit in model.fits)
