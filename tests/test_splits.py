from collections import Counter

import pytest
from pyspark.sql import functions as F

from mailwinnow.operators import splits
from tests import brute_force
from tests.comparing import assert_same_rows


def expected_split(n_rows):
    return zip(
        sorted(range(n_rows), key=brute_force.draw), brute_force.expected_splits(n_rows)
    )


@pytest.mark.parametrize("n_rows", [0, 1, 2, 3, 10, 11, 399])
def test_split_sizes_and_assignments_are_exact(spark, n_rows):
    df = spark.range(n_rows).toDF("mail_id").repartition(3)
    assert_same_rows(splits.split_by_id(df).drop("draw"), expected_split(n_rows))


def test_refines_oversized_boundary_buckets(spark, monkeypatch):
    monkeypatch.setattr(splits, "_PREFIX_STEP", 1)
    monkeypatch.setattr(splits, "_MAX_BORDER_ROWS", 5)
    df = spark.range(3000).toDF("mail_id")
    assert_same_rows(splits.split_by_id(df).drop("draw"), expected_split(3000))


def test_distributes_exact_duplicates_across_splits(spark):
    duplicates_df = spark.range(11).select(
        F.lit("7").alias("record"), F.lit("same").alias("text")
    )
    split_rows = splits.split_records(duplicates_df, "record", ["text"]).collect()
    assert Counter(row["split"] for row in split_rows) == {
        "train": 6,
        "val": 2,
        "test": 3,
    }
    assert sorted(row.mail_id for row in split_rows) == list(range(11))


def test_breaks_ties_by_text_when_id_spans_split_boundary(spark):
    rows = [(str(i % 3), f"text {i:02}") for i in range(40)]
    ordered = sorted(rows, key=lambda row: (brute_force.draw(row[0]), row[1]))
    df = spark.createDataFrame(rows, ["record", "text"])
    split_df = splits.split_records(df, "record", ["text"], shares=(2, 1, 1))
    expected = zip(
        (text for _, text in ordered), ["train"] * 20 + ["val"] * 10 + ["test"] * 10
    )
    assert_same_rows(split_df.select("text", "split"), expected)
    assert_same_rows(split_df.select("mail_id"), spark.range(40))
