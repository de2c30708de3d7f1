import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from mailwinnow.llm.jaccard_filters import OrderedSets, find_verified_pairs
from mailwinnow.llm.jaccard_join import JaccardJoin
from tests.llm import plain

SCHEMA = "doc_id long, text string"


def build_shingles(text, width):
    words = plain.words(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(1, len(words) - width + 1))
        if words
    }


def jaccard_similarity(a, b):
    return Fraction(len(a & b), len(a | b) or 1)


def make_numbered_text(start, stop):
    return " ".join(f"n{i}" for i in range(start, stop))


def generate_corpus():
    texts = [
        plain.apply_random_edits(plain.generate_text(n % 3, 120), n, n % 5)
        for n in range(150)
    ]
    texts += [
        plain.generate_text(1, 60) + " " + plain.generate_text(100 + n, 3 + n)
        for n in range(20)
    ]
    texts += [make_numbered_text(2 * n, 2 * n + 60) for n in range(25)]
    texts += [
        make_numbered_text(1000, 1012),
        make_numbered_text(1000, 1011),
        make_numbered_text(1000, 1010),
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "A b",
        "a\tB",
        "b a",
        "a",
        "É",
        "é",
        "a a a a",
        "a a a a a a",
    ]
    long_text = plain.generate_text(7, 30_000, vocabulary=10**6)
    texts += [
        long_text,
        plain.apply_random_edits(long_text, 0, 200),
        long_text[: len(long_text) // 2],
    ]
    random.Random(0).shuffle(texts)
    id_edge_cases = [
        (None, "a b"),
        (None, "alone here"),
        (5, texts[5]),
        (6, "same id other text"),
    ]
    return [*enumerate(texts), *id_edge_cases]


@pytest.mark.parametrize(
    "join",
    [JaccardJoin(3, 0.9), JaccardJoin(5, 0.8, block_bytes=9_000, chunk_shingles=2_000)],
)
def test_groups_match_brute_force(table, join):
    ids, texts = zip(*generate_corpus())
    shingle_sets = [build_shingles(text, join.shingle_words) for text in texts]
    min_similarity = Fraction(str(join.threshold))
    groups = plain.reference_connected_components(
        ids,
        lambda a, b: jaccard_similarity(shingle_sets[a], shingle_sets[b])
        >= min_similarity,
    )
    expected = [
        (i, len(shingles), group_id, n_links)
        for i, shingles, (n_links, group_id) in zip(ids, shingle_sets, groups)
    ]
    df = table(
        [(*row, 1, 2) for row in generate_corpus()],
        f"{SCHEMA}, node int, component_id int",
    )
    assert plain.bag(join.groups(df)) == plain.bag(expected)


@pytest.mark.parametrize("threshold", ["0.3", "0.5", "0.75", "0.9", "1"])
def test_filters_have_no_false_negatives(threshold):
    rng = random.Random(threshold)
    min_similarity = Fraction(threshold)
    shared_tokens = [
        sorted(rng.sample(range(14), rng.randint(1, 14))) for _ in range(150)
    ]
    n_singletons = [rng.choice([0, 0, 1, 2]) for _ in shared_tokens]
    full_sets = [
        {*tokens, *((row, n) for n in range(n_singletons[row]))}
        for row, tokens in enumerate(shared_tokens)
    ]
    lengths = np.array(list(map(len, shared_tokens)))
    row_ids = np.arange(len(shared_tokens))
    ordered_sets = OrderedSets(
        np.concatenate(shared_tokens), lengths, lengths + n_singletons
    )
    left, right, _ = find_verified_pairs(
        ordered_sets, row_ids, row_ids, row_ids[:, None] < row_ids, min_similarity
    )
    expected = [
        (a, b)
        for a, b in combinations(row_ids, 2)
        if jaccard_similarity(full_sets[a], full_sets[b]) >= min_similarity
    ]
    assert list(zip(left, right)) == expected


def test_pair_at_threshold_is_reported_once_despite_exact_duplicates(table):
    rows = [
        (4, make_numbered_text(0, 12)),
        (3, make_numbered_text(0, 12)),
        (2, make_numbered_text(0, 11)),
        (1, make_numbered_text(0, 10)),
    ]
    assert plain.bag(JaccardJoin(3, 0.9).similar_pairs(table(rows, SCHEMA))) == {
        (2, 3, 0.9): 1
    }


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(table):
    expected = [
        (1, make_numbered_text(0, 50), "a"),
        (1, "other", "b"),
        (None, "third", None),
        (7, None, "c"),
    ]
    duplicates = [
        (2, make_numbered_text(1, 50), "d"),
        (None, make_numbered_text(0, 50), "e"),
        expected[0],
        expected[1],
    ]
    df = table(duplicates + expected, f"{SCHEMA}, digest string")
    assert plain.bag(JaccardJoin().keep_one_per_group(df)) == plain.bag(expected)


def test_empty_table_returns_no_groups(table):
    assert JaccardJoin().groups(table([], SCHEMA)).collect() == []
