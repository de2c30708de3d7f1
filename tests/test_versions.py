import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from mailwinnow.sources.versions import KeyedTable, StoredTable
from tests.comparing import assert_same_rows


def make_batch(spark, start, end, value):
    return spark.range(start, end, numPartitions=2).withColumn("value", F.lit(value))


def test_upserts_match_reference_dict_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id", max_versions=3)
    expected = {}
    for value, (start, end) in enumerate(
        [(0, 5), (3, 8), (4, 5), (0, 0), (7, 9), (0, 8)]
    ):
        table.upsert(make_batch(spark, start, end, value))
        if value:
            assert_same_rows(table.read(before=value), expected.items())
        expected |= dict.fromkeys(range(start, end), value)
    assert_same_rows(table.read(), expected.items())
    assert len(table.current()) == 3 and len(table.superseded()) == 3


def test_append_is_idempotent_per_version(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    for version, value in [(0, "a"), (1, "b"), (1, "again")]:
        table.append(make_batch(spark, 0, 1, value), version)
    assert_same_rows(table.read(), [(0, "a"), (0, "b")])


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id")
    table.upsert(make_batch(spark, 0, 2, "old"))
    failing_expr = F.when(F.col("id") == 1, F.raise_error("stop")).otherwise("new")
    with pytest.raises(PySparkException):
        table.upsert(make_batch(spark, 0, 2, failing_expr))
    assert_same_rows(table.read(), [(0, "old"), (1, "old")])
    table.upsert(make_batch(spark, 1, 2, "new"))
    assert_same_rows(table.read(), [(0, "old"), (1, "new")])


def test_read_raises_without_committed_version(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no finished version"):
        StoredTable(spark, str(tmp_path)).read()


def test_compaction_limits_file_count_and_preserves_version_history(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    max_file_count = 0
    for version in range(40):
        table.append(spark.range(version, version + 1, numPartitions=1), version)
        max_file_count = max(max_file_count, len(table.read().inputFiles()))
    table.append(spark.range(5), 39)
    assert max_file_count <= 8
    assert_same_rows(table.read(), spark.range(40))
    assert_same_rows(table.read(before=31), spark.range(31))
