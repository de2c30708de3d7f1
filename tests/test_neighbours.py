"""Test nearest-word search against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from mailwinnow.cli import main
from mailwinnow.models.neighbours import nearest_words
from mailwinnow.models.store import save_model
from mailwinnow.models.word2vec import WordVectors
from mailwinnow.plans.lookup import LookupTable
from mailwinnow.sources.tables import create_small_table
from tests.comparing import assert_same_rows, to_tuples


def make_word_vectors(spark, vectors):
    df = create_small_table(spark, vectors.items(), "word string, vector array<float>")
    return WordVectors.from_table(df)


def make_lookup_requests(spark, words):
    return create_small_table(spark, enumerate(words), "lookup_id long, word string")


def test_handles_ties_negative_similarities_and_missing_words(spark):
    vectors = {
        "east": [2, 0],
        "é": [1, 0],
        "Z": [5, 0],
        "north": [0, 1],
        "west": [-1, 0],
    }
    vectors |= {
        "zero": [0, 0],
        "none": None,
        "nan": [math.nan, 1],
        "far": [math.inf, 0],
    }
    words = ["east", "East", " east", None, "", "zero", "none", "nan", "far", "east"]
    expected = [(1, "Z", 1.0), (2, "é", 1.0), (3, "north", 0.0), (4, "west", -1.0)]
    assert_same_rows(
        nearest_words(
            make_word_vectors(spark, vectors), make_lookup_requests(spark, words)
        ),
        [(lookup_id, "east", *row) for lookup_id in (0, 9) for row in expected],
    )


@pytest.mark.parametrize("block_words", [25, 10_000])
def test_blockwise_search_matches_brute_force_with_duplicate_vectors(
    spark, block_words
):
    matrix = (
        np.random.default_rng(0).normal(size=(150, 6)).astype(np.float32).astype(float)
    )
    matrix[::3] = matrix[0]
    vectors = {f"w{i}": vector.tolist() for i, vector in enumerate(matrix)}
    words, expected = list(vectors)[:110], []
    for lookup_id, word in enumerate(words):
        cosines = {
            other: math.sumprod(vectors[word], y)
            / math.hypot(*vectors[word])
            / math.hypot(*y)
            for other, y in vectors.items()
            if other != word
        }
        top_k = sorted(cosines, key=lambda other: (-round(cosines[other], 9), other))[
            :7
        ]
        expected += [
            (lookup_id, word, n, other, cosines[other])
            for n, other in enumerate(top_k, 1)
        ]
    actual = nearest_words(
        make_word_vectors(spark, vectors),
        make_lookup_requests(spark, words),
        7,
        block_words,
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("vectors", [{}, {"alone": [1, 2]}])
def test_returns_no_rows_when_vocabulary_has_fewer_than_two_words(spark, vectors):
    assert (
        to_tuples(
            nearest_words(
                make_word_vectors(spark, vectors),
                make_lookup_requests(spark, ["alone"]),
            )
        )
        == []
    )


def test_broadcast_size_estimate_includes_strings_in_arrays(spark):
    df = create_small_table(
        spark, [("a", ["x" * 5000] * 2), ("b", None)], "k string, v array<string>"
    )
    assert LookupTable.measure(df, "k").n_bytes > 10_000


def test_cli_prints_nearest_neighbours(spark, tmp_path, capsys):
    save_model(
        spark,
        make_word_vectors(spark, {"a": [1, 0], "b": [3, 0], "c": [0, 1]}),
        str(tmp_path),
    )
    main(["similar", str(tmp_path), "a", "--top", "1"])
    output = capsys.readouterr().out.replace(" ", "")
    assert "|a|1|b|1.0|" in output and "|c|" not in output
