import random
import statistics
import threading
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from mailwinnow.operators.cleaning import with_row_features
from mailwinnow.plans.lookup import LookupTable
from mailwinnow.plans.parallelism import (
    MAX_CONCURRENT_STORAGE_REQUESTS,
    run_storage_requests,
    repartition_small_scan,
)
from mailwinnow.plans.ranking import aggregate_with_median, number_rows
from mailwinnow.plans.scratch import (
    materialize,
    materialize_job,
    scratch_path,
    scratch_scope,
)
from mailwinnow.queries import cleaning, naive_bayes, training
from mailwinnow.sources.tables import read_table
from tests.comparing import assert_same_rows


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def largest_partition_share(df):
    sizes = [n for _, n in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed_facts(spark):
    """Return facts where a matched hot key, an unmatched hot key and null each cover 25% of rows."""
    key = F.expr("CASE id % 4 WHEN 0 THEN 1 WHEN 1 THEN -1 WHEN 2 THEN id END")
    return spark.range(20_000, numPartitions=8).select(key.alias("key"), "id")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_matches_regular_join(spark, skewed_facts, tiny_broadcasts, how):
    lookup_df = spark.range(10_000).select(
        F.col("id").alias("key"), F.expr("nullif(id, 1)").alias("v")
    )
    joined = LookupTable.store(lookup_df, "key").attach(skewed_facts, how)
    assert_same_rows(joined, skewed_facts.join(lookup_df, "key", how))


def test_lookup_join_avoids_partition_skew_on_hot_keys(
    spark, skewed_facts, tiny_broadcasts, set_conf
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    table = LookupTable.store(spark.range(10_000).toDF("key"), "key")
    assert largest_partition_share(table.attach(skewed_facts, "left")) < 0.15


def test_number_rows_avoids_partition_skew_on_leading_sort_key(skewed_facts, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    ranked = number_rows(skewed_facts, ["key", "id"], "rank")
    assert [row.rank for row in ranked.orderBy("key", "id").collect()] == list(
        range(20_000)
    )
    assert largest_partition_share(ranked) < 0.2


def test_number_rows_handles_empty_input(spark):
    assert number_rows(spark.range(0), ["id"], "rank").count() == 0


def test_medians_are_exact(spark):
    rng = random.Random(0)
    rows = [
        (n, rng.choice([0, n % 40, n]), float(rng.randrange(9))) for n in range(600)
    ]
    df = spark.createDataFrame(rows, "id long, key long, value double")
    groups = {key: [value for _, k, value in rows if k == key] for _, key, _ in rows}
    assert_same_rows(
        aggregate_with_median(df, "key", "value", "id", F.count("*").alias("n")),
        [
            (key, len(values), statistics.median(values))
            for key, values in groups.items()
        ],
    )


def test_large_input_is_not_repartitioned(spark):
    df = spark.range(1000, numPartitions=spark.sparkContext.defaultParallelism + 1)
    assert repartition_small_scan(df, "id") is df


def test_scratch_scope_uses_checkpoint_dir_and_removes_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = materialize(spark.range(3))
    before = set(checkpoint_dir.rglob("*"))
    with scratch_scope(spark):
        materialize(spark.range(3))
        assert set(checkpoint_dir.rglob("*")) > before
    assert set(checkpoint_dir.rglob("*")) == before and outer_df.count() == 3


def test_materialize_job_removes_intermediates_and_restores_conf(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    original_conf = spark.conf.getAll
    before = set(checkpoint_dir.rglob("_SUCCESS"))
    result = materialize_job(spark, lambda: materialize(materialize(spark.range(3))))
    assert (
        result.count() == 3 and len(set(checkpoint_dir.rglob("_SUCCESS")) - before) == 1
    )
    assert spark.conf.getAll == original_conf


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context))


def test_cleaning_plan_has_no_shuffle_or_python_udf(spark, small_tables, capsys):
    plan = get_query_plan(
        with_row_features(read_table(spark, small_tables, "mails")), capsys
    )
    assert "Exchange" not in plan and "Python" not in plan and "Arrow" not in plan


def test_scan_prunes_unused_columns(spark, small_tables, capsys):
    plan = get_query_plan(cleaning.url_count(spark, small_tables), capsys)
    assert "ReadSchema: struct<mail_id:bigint,message:string>" in plan


def test_split_pushes_down_filter_without_shuffle_or_window(
    spark, small_tables, capsys
):
    plan = get_query_plan(training.train_val_test_split(spark, small_tables), capsys)
    assert (
        "In(spam_ham, [ham,spam])" in plan
        and "Exchange" not in plan
        and "Window" not in plan
    )


def test_naive_bayes_scores_in_the_jvm(spark, small_tables, capsys):
    plan = get_query_plan(naive_bayes.nb_predict(spark, small_tables), capsys)
    assert not any(
        node in plan for node in ("Python", "Arrow", "SinglePartition", "NestedLoop")
    )


@pytest.mark.parametrize("query", [naive_bayes.nb_predict, training.tfidf])
def test_fit_and_predict_tokenise_once_with_large_vocabulary(
    spark, odd_tables, tiny_broadcasts, monkeypatch, capsys, query
):
    original_write = DataFrameWriter.parquet
    plans = []

    def capture_plan_and_write(writer, *args):
        plans.append(get_query_plan(writer._df, capsys))
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(get_query_plan(query(spark, odd_tables), capsys))
    assert sum(plan.count("lower(") for plan in plans) == 1
    assert not any("Window" in plan for plan in plans)


def test_storage_requests_run_concurrently_and_stop_on_error():
    barrier = threading.Barrier(MAX_CONCURRENT_STORAGE_REQUESTS, timeout=30)
    run_storage_requests(
        range(2 * MAX_CONCURRENT_STORAGE_REQUESTS), lambda _: barrier.wait()
    )
    with pytest.raises(ZeroDivisionError):
        run_storage_requests(count(-5_000), lambda n: 1 / n)
