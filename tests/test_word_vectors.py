import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from mailwinnow.models import word2vec
from mailwinnow.models.store import load_model, save_model
from mailwinnow.models.word2vec import Word2Vec, WordVectors
from mailwinnow.plans.fan_out import FanOut
from mailwinnow.plans.lookup import BROADCAST_LIMIT_SETTING
from mailwinnow.plans.scratch import materialize
from mailwinnow.queries import inputs
from mailwinnow.sources.tables import read_stop_words
from tests import brute_force
from tests.comparing import assert_same_rows, to_tuples
from tests.traffic import measure_traffic

SMALL_WORD2VEC = Word2Vec(dimension=8, epochs=2)


def make_sentences_df(spark, sentences):
    return spark.createDataFrame(
        [(tokens,) for tokens in sentences], "tokens array<string>"
    )


def cosine_similarity(left, right):
    return np.dot(left, right) / np.linalg.norm(left) / np.linalg.norm(right)


def test_model_trained_on_edge_case_sentences_round_trips(spark, tmp_path, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    sentences = [[], None, ["alone"], ["\0", "😀"], *[["again"] * 9_999 + ["end"]] * 10]
    model = SMALL_WORD2VEC.fit(make_sentences_df(spark, sentences))
    save_model(spark, model, str(tmp_path))
    rows = to_tuples(load_model(spark, str(tmp_path)).rows)
    assert sorted(rows) == sorted(to_tuples(model.rows))
    expected_counts = {"alone": 1, "\0": 1, "😀": 1, "again": 99_990, "end": 10}
    assert_same_rows([row[:2] for row in rows], expected_counts.items())
    assert all(0 < np.linalg.norm(row[2]) < 100 for row in rows)


def test_long_sentences_are_not_truncated(spark):
    rng = random.Random(0)
    sentence = [f"{topic}{rng.randrange(20)}" for topic in "abc" for _ in range(12_000)]
    model = Word2Vec(dimension=16).fit(make_sentences_df(spark, [sentence]))
    vectors = dict(to_tuples(model.rows.select("word", "vector")))
    assert (
        cosine_similarity(vectors["c1"], vectors["c2"])
        > cosine_similarity(vectors["c1"], vectors["b1"]) + 0.3
    )


def test_fit_applies_min_count_and_is_deterministic(spark):
    sentences_df = make_sentences_df(spark, [["a", "b", "once", "a"], ["b", "a"]])
    estimator = Word2Vec(dimension=4, min_count=2, epochs=1, thinning=1)
    first, second = (
        sorted(to_tuples(estimator.fit(sentences_df).rows)) for _ in range(2)
    )
    assert first == second and [row[:2] for row in first] == [("a", 3), ("b", 2)]


def test_empty_corpus_produces_empty_model(spark):
    assert SMALL_WORD2VEC.fit(make_sentences_df(spark, [[]])).rows.count() == 0


def test_warm_start_rejects_dimension_mismatch(spark, odd_tables):
    with pytest.raises(ValueError, match="100 dimensions"):
        SMALL_WORD2VEC.fit(
            make_sentences_df(spark, [["a"]]),
            start=inputs.stored_vectors(spark, odd_tables),
        )


def test_more_shards_do_not_degrade_embedding_quality(spark, medium_tables):
    stop_words = read_stop_words(spark, medium_tables)
    mails = brute_force.table(medium_tables, "mails")
    sentences = [
        brute_force.words(brute_force.plain(m["message"]), stop_words) for m in mails
    ]
    similarity_gaps = []
    for n_shards in (4, 64, 256):
        model = Word2Vec(n_shards=n_shards, merge_fan_in=64).fit(
            make_sentences_df(spark, sentences)
        )
        vectors = dict(to_tuples(model.rows.select("word", "vector")))
        similarity_gaps.append(
            brute_force.cooccurrence_similarity_gap(sentences, vectors)
        )
    assert similarity_gaps[0] > 0.2 and min(similarity_gaps) > 0.9 * similarity_gaps[0]


def test_vectors_are_independent_of_parallelism_partitioning_and_merge_fan_in(
    spark, monkeypatch
):
    rng = random.Random(0)
    sentences = [[f"w{rng.randrange(30)}" for _ in range(9)] for _ in range(200)]
    sentences += [["a", "b"]] * 50

    def fit_vectors(df, **params):
        model = Word2Vec(dimension=4, epochs=2, n_shards=12, **params).fit(df)
        return np.array([row[2] for row in sorted(to_tuples(model.rows))])

    expected = fit_vectors(make_sentences_df(spark, sentences))
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    reordered_df = make_sentences_df(spark, sentences[::-1]).repartition(3)
    assert np.array_equal(fit_vectors(reordered_df), expected)
    assert fit_vectors(reordered_df, merge_fan_in=3) == pytest.approx(
        expected, abs=1e-5
    )


def test_new_word_is_embedded_near_cooccurring_pretrained_words(spark):
    rng = random.Random(0)
    np_rng = np.random.default_rng(0)
    centroids = dict(zip("abcd", np_rng.normal(0, 0.4, (4, 32))))
    pretrained_rows = [
        (f"{topic}{n}", (centroid + np_rng.normal(0, 0.2, 32)).tolist())
        for topic, centroid in centroids.items()
        for n in range(200)
    ]
    sentences = [
        [f"{topic}{rng.randrange(200)}" for _ in range(12)]
        + [f"new-{topic}"] * (n < 30)
        for topic in centroids
        for n in range(300)
    ]
    pretrained_df = spark.createDataFrame(
        pretrained_rows, "word string, vector array<float>"
    )
    initial_model = WordVectors.from_table(pretrained_df)
    model = Word2Vec(dimension=32, n_shards=4).fit(
        make_sentences_df(spark, sentences), initial_model
    )
    vectors = dict(to_tuples(model.rows.select("word", "vector")))
    for topic, centroid in centroids.items():
        new_vector = vectors[f"new-{topic}"]
        assert cosine_similarity(new_vector, centroid) > 0.6 and np.linalg.norm(
            new_vector
        ) > 0.25 * np.linalg.norm(centroid)


def test_fan_out_spreads_hot_key_across_partitions(spark):
    requests_df = spark.range(256).selectExpr(
        "explode(array('the', concat('w', id % 50), 'unknown')) AS word",
        "int(id) AS shard",
    )
    states_df = (
        requests_df.where("word <> 'unknown'")
        .selectExpr("word", "md5(word) AS state")
        .distinct()
    )
    replicated_df = FanOut.plan(requests_df, "word", 256, width=4, n_tasks=16).hand_out(
        states_df, requests_df
    )
    rows = to_tuples(
        replicated_df.selectExpr("word", "shard", "state", "spark_partition_id()")
    )
    assert_same_rows([row[:3] for row in rows], requests_df.join(states_df, "word"))
    assert max(Counter(row[3] for row in rows if row[0] == "the").values()) <= 48


def test_fan_out_tree_produces_same_vectors_as_plain_join(spark, monkeypatch):
    sentences_df = make_sentences_df(
        spark, [["the", f"w{n % 50}", f"w{n % 7}"] for n in range(512)]
    )
    estimator = Word2Vec(
        dimension=4, epochs=1, thinning=1, n_shards=256, merge_fan_in=16
    )
    fan_out_rows = sorted(to_tuples(estimator.fit(sentences_df).rows))
    monkeypatch.setattr(
        FanOut, "hand_out", lambda _, df, requests_df: requests_df.join(df, "word")
    )
    assert fan_out_rows == sorted(to_tuples(estimator.fit(sentences_df).rows))


def test_rare_word_states_are_shuffled_once_between_training_rounds(spark):
    n_words, state_bytes = 4_000, 800
    sentences = [
        ["the", *(f"w{n}x{k}" for k in range(10))] for n in range(n_words // 10)
    ]
    with measure_traffic(spark) as metrics:
        model = Word2Vec(n_shards=2).fit(make_sentences_df(spark, sentences))
    assert model.rows.count() == n_words + 1
    assert metrics.shuffled_bytes < 3 * n_words * state_bytes


def test_new_word_is_initialized_from_all_pretrained_words_in_context_window():
    corpus = pa.table(
        {"tokens": [["a", "b", "new", "a"]] * 1_500, "sentence": range(1_500)}
    )
    model = pa.table({"word": ["a", "b", "new"], "is_stored": [True, True, None]})
    states = np.array([[1, 0], [0, 1], [9, 9]], np.float32)
    counts, sums = word2vec._init_new_words(2, 0, corpus, model, states)
    assert counts.tolist() == [0, 0, 4_500] and sums.tolist() == [
        [0, 0],
        [0, 0],
        [3_000, 1_500],
    ]


def test_small_lookup_does_not_shuffle_large_model(spark, set_conf):
    n_words = 5_000
    vector_expr = "transform(sequence(1, 100), k -> float(sin(100 * id + k))) AS vector"
    vectors_df = materialize(
        spark.range(n_words).selectExpr("concat('w', id) AS word", vector_expr)
    )
    vectors = dict(to_tuples(vectors_df))
    lookups = list(enumerate(["w1", "w1", "w70", "W1", "", None, None]))
    lookups_df = spark.createDataFrame(lookups * 2, "lookup_id long, word string")
    set_conf(BROADCAST_LIMIT_SETTING, 100_000)
    with measure_traffic(spark) as metrics:
        actual = to_tuples(WordVectors(vectors_df, 100).lookup(lookups_df))
    assert sorted(actual) == sorted(
        [(n, w, w in vectors, vectors.get(w)) for n, w in lookups] * 2
    )
    assert metrics.shuffled_bytes < 10 * n_words


def test_random_initial_states_are_not_materialized_before_first_merge(spark):
    n_words, state_bytes = 4_000, 800
    sentences_df = make_sentences_df(spark, [[f"w{n}" for n in range(n_words)]] * 2)
    with measure_traffic(spark) as metrics:
        model = Word2Vec(n_shards=2, epochs=1).fit(sentences_df)
    assert model.rows.count() == n_words
    assert metrics.written_bytes < 3.5 * n_words * state_bytes
