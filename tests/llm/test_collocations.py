"""Test phrase counts and collocations against a pure Python reference implementation."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mailwinnow.llm import phrase_counts
from mailwinnow.llm.collocations import find_collocations, rank_collocations
from mailwinnow.llm.hat_trie import HatTrie
from mailwinnow.llm.phrase_counts import PhraseCountConfig, count_phrases
from mailwinnow.llm.support import bloom
from tests.llm import plain

SCHEMA = "lang string, text string"


def count_ngrams(rows, max_words=5):
    counts = Counter()
    for lang, text in rows:
        group = "und" if lang is None else lang
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", text or ""):
            words = plain.words(segment, r"[^\x20\x09]+")
            counts[group, ()] += len(words)
            for size in range(1, max_words + 1):
                counts.update(
                    (group, phrase) for phrase in zip(*(words[n:] for n in range(size)))
                )
    return counts


def reference_collocations(rows, min_count, top_k=2000, absorbed_percent=100):
    counts, by_group = count_ngrams(rows), {}
    frequent = {
        key: n for key, n in counts.items() if n >= min_count and len(key[1]) > 1
    }
    subsumed = {
        (group, words[start:end])
        for (group, words), n in frequent.items()
        for end in range(len(words) + 1)
        for start in range(end)
        if end - start < len(words)
        and 100 * n >= absorbed_percent * counts[group, words[start:end]]
    }
    for group, words in frequent.keys() - subsumed:
        count, total = counts[group, words], counts[group, ()]
        split_counts = [
            (counts[group, words[:k]], counts[group, words[k:]])
            for k in range(1, len(words))
        ]
        splits = [
            (left, right, total, 1000 * count * total // (left * right))
            for left, right in split_counts
        ]
        by_group.setdefault(group, []).append(
            (" ".join(words), count, *min(splits, key=lambda s: s[3]))
        )
    return [
        (group, rank, *row)
        for group, rows in by_group.items()
        for rank, row in enumerate(
            sorted(rows, key=lambda r: (-r[5], -r[1], r[0].encode())), 1
        )
        if rank <= top_k
    ]


def generate_corpus():
    """Generate a multi-language corpus with duplicates, ties, unusual whitespace and a long text."""
    rows = [
        (["en", "de", None, "und"][n % 4], plain.generate_text(n, 150, 40))
        for n in range(60)
    ]
    rows += [("en", "New\tYork  CITY, new york city! É a\x0bÉ a; é a b \0 z")] * 4
    rows += [("", "\U0001f600 x. ￮ x. ha ha ha ha ha ha ha")] * 3
    rows += [
        ("en", None),
        (None, None),
        ("fr", ""),
        ("fr", " .,\n"),
        ("a\nb", "c d. c d. c d"),
    ]
    return [*rows, ("de", plain.generate_text(99, 30_000, 200))]


@pytest.mark.parametrize("width", [2, 3, 6])
def test_hat_trie_matches_counter_across_bursts(width):
    rng = np.random.default_rng(width)
    trie = HatTrie(width, burst_size=8)
    expected = Counter()
    for size in (0, 1, 30, 500, 4000, 4000, 9):
        sequences = (40 ** rng.random((width, size))).astype(np.int32)
        counts = rng.integers(1, 2**40, size)
        trie.add(sequences, counts)
        for sequence, count in zip(sequences.T.tolist(), counts.tolist()):
            expected[tuple(sequence)] += count
    sequences, counts = trie.items()
    actual = zip(map(tuple, sequences.T.tolist()), counts.tolist())
    assert sorted(actual) == sorted(expected.items())
    assert (trie.n_bursts > 0) == (width > 2)


@pytest.mark.parametrize(("top", "percent"), [(2000, 100), (7, 60)])
def test_collocations_match_reference(table, top, percent):
    df = table(generate_corpus(), SCHEMA).withColumns(
        dict.fromkeys(["group", "count", "key"], F.lit(1))
    )
    actual = find_collocations(
        df, PhraseCountConfig(3), top=top, absorbed_percent=percent
    )
    assert plain.bag(actual) == plain.bag(
        reference_collocations(generate_corpus(), 3, top, percent)
    )


def test_results_unchanged_by_spills_stages_saturated_bloom_filter_and_shuffle_joins(
    table, monkeypatch, tiny_broadcasts
):
    monkeypatch.setattr(bloom, "MAX_BYTES", 64)
    low_memory_config = PhraseCountConfig(
        3, burst_size=4, batch_bytes=2000, trie_bytes=40_000, fan_out=2
    )
    actual = find_collocations(
        table(generate_corpus(), SCHEMA).repartition(5), low_memory_config
    )
    assert plain.bag(actual) == plain.bag(reference_collocations(generate_corpus(), 3))


def test_skewed_prefix_is_split_across_partitions(table, monkeypatch):
    def finish_with_partition_id(_, runs, merge_runs=phrase_counts._merge_runs):
        merged = merge_runs(runs).spelled_out()
        return merged.set_column(
            0, "group", [[str(runs["partition"][0])] * len(merged)]
        )

    monkeypatch.setattr(
        phrase_counts._CountingPass, "_finish", finish_with_partition_id
    )
    df = table(
        [("en", f"of the w{n}. a{n} b c. d e{n} f") for n in range(3000)], SCHEMA
    )
    counts_df = count_phrases(
        df.toDF("group", "text"), PhraseCountConfig(1, 3, merge_bytes=8000)
    )
    partition_sizes = [
        n for _, n in counts_df.where("n_words = 3").groupBy("group").count().collect()
    ]
    assert sum(partition_sizes) == 9000 and max(partition_sizes) < 1000


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(table):
    joint = 10**13 + 7
    left = 3 * 10**13 + 1
    right = 7 * 10**14 + 3
    total = 9 * 10**15 + 11
    counts = {
        "": total,
        "x": left,
        "y": total,
        "z": left,
        "x y": right,
        "y z": right,
        "x y z": joint,
    }
    rows = [
        ("en", phrase, len(phrase.split()), count) for phrase, count in counts.items()
    ]
    ranked_df = rank_collocations(
        table(rows, "group string, phrase string, n_words int, count long"), None, 100
    )
    actual = ranked_df.where("phrase = 'x y z'").first()
    assert actual[3:] == (
        joint,
        left,
        right,
        total,
        1000 * joint * total // (left * right),
    )


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", "one rare phrase")]])
def test_returns_no_rows_without_frequent_phrases(table, rows):
    assert find_collocations(table(rows, SCHEMA), by=None).collect() == []
