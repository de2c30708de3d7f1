import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mailwinnow.llm.decontamination import Decontaminator, remove_spans
from mailwinnow.llm.fm_index import FmIndex, suffix_array
from mailwinnow.plans.lookup import BROADCAST_LIMIT_SETTING
from tests.llm import plain

ITEM_SCHEMA = "item_id long, text string"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(1, 3), max_size=200),
    st.lists(st.integers(1, 4), min_size=1, max_size=4),
)
def test_fm_index_matches_linear_scan(text, phrase):
    terminated = [*text, 0]
    expected_suffix_array = sorted(
        range(len(terminated)), key=lambda start: terminated[start:]
    )
    assert suffix_array(np.array(terminated)).tolist() == expected_suffix_array
    index = FmIndex(np.array(text), 5)
    length = np.array([len(phrase)])
    (range_start,), (count,) = index.search(np.array(phrase), length, length)
    expected = [i for i in range(len(text)) if text[i : i + len(phrase)] == phrase]
    assert sorted(index.locate(range_start + np.arange(count))) == expected


def reference_contamination_row(text, items):
    ngram_index = {}
    for item_id, item_text in items:
        item_words = plain.words(item_text, WORD_PATTERN)
        for start in range(max(1, len(item_words) - 12) if item_words else 0):
            ngram_index.setdefault(tuple(item_words[start : start + 13]), set()).add(
                item_id
            )
    words = plain.words(text, WORD_PATTERN)
    hit_positions = set()
    item_ids = set()
    for width in set(map(len, ngram_index)):
        for start in range(len(words) - width + 1):
            if matched_ids := ngram_index.get(tuple(words[start : start + width])):
                hit_positions.update(range(start, start + width))
                item_ids |= matched_ids - {None}
    return (
        text,
        len(words),
        len(hit_positions),
        tuple(sorted(item_ids)),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("broadcast_limit", [2**27, 700])
def test_contamination_matches_reference_with_single_or_sharded_index(
    table, set_conf, broadcast_limit
):
    set_conf(BROADCAST_LIMIT_SETTING, broadcast_limit)
    passages = [plain.generate_text(i, 12 + 4 * i) for i in range(6)]
    items = [*enumerate(passages), (10, passages[2]), (10, "É b"), (11, "z " * 20)]
    items += [(None, "nameless"), (12, None), (13, "?!"), (1, passages[1])]
    texts = [
        f"{plain.generate_text(50 + n, 60 * n)} {passages[n % 6]}" for n in range(12)
    ]
    texts += [
        plain.apply_random_edits(passages[5], n, 1).upper().replace(" ", ", ")
        for n in range(8)
    ]
    texts += [
        "É",
        "b",
        "é b",
        "É-B",
        "É_b É b",
        "z " * 12,
        "z " * 50_000,
        "nameless",
        None,
        "",
        "",
    ]
    texts += ["nameless" + " y" * 19, "nameless" + " y" * 20, " ".join(passages)]
    documents = table(
        [(text, "old", 1) for text in texts], "text string, spans string, n_hit int"
    )
    actual = (
        Decontaminator(table(items, ITEM_SCHEMA), shard_bytes=3_000)
        .find(documents)
        .collect()
    )
    rows = [
        (r.text, r.n_words, r.n_hit, tuple(r.item_ids), r.contaminated) for r in actual
    ]
    assert plain.bag(rows) == plain.bag(
        reference_contamination_row(text, items) for text in texts
    )


@pytest.mark.parametrize("window_words", [4, 6, 13])
def test_matches_every_full_window_but_not_shorter_ngrams(table, window_words):
    item_words = [f"w{i}" for i in range(41)]
    cases = [
        (
            " ".join(item_words[start : start + width]),
            width if width == window_words else 0,
        )
        for width in (window_words - 1, window_words)
        for start in range(len(item_words) - width + 1)
    ]
    decontaminator = Decontaminator(
        table([(1, " ".join(item_words))], ITEM_SCHEMA), window_words=window_words
    )
    actual = decontaminator.find(table(cases, "text string, expected long")).select(
        "text", "n_hit"
    )
    assert plain.bag(actual) == plain.bag(cases)


def test_overlapping_and_adjacent_matches_are_removed_as_one_span(table):
    decontaminator = Decontaminator(
        table([(1, "a b c d"), (2, "e")], ITEM_SCHEMA), window_words=3
    )
    documents = table([("😀 x A, b c d e! y a b z e",), (None,)], "text string")
    text_row, null_row = (
        decontaminator.find(documents).select("spans", remove_spans("text")).collect()
    )
    assert list(map(tuple, text_row[0])) == [(2, 5, 4, 14), (11, 1, 24, 25)]
    assert text_row[1] == "😀 x ! y a b z "
    assert tuple(null_row) == ([], None)


def test_filter_preserves_clean_rows_and_conflicting_columns(table):
    rows = [("leak", "a"), ("leak" + " y" * 20, "b"), (None, None), (None, None)]
    decontaminator = Decontaminator(
        table([("first", "leak")], "item_id string, text string")
    )
    clean_df = decontaminator.keep_clean(
        table(rows, "text string, contaminated string")
    )
    assert plain.bag(clean_df) == plain.bag(rows[1:])


def test_handles_empty_tables(table):
    decontaminator = Decontaminator(table([], ITEM_SCHEMA))
    actual = decontaminator.find(table([("a b",)], "text string")).first()
    assert (actual.n_words, actual.n_hit, actual.item_ids, actual.contaminated) == (
        2,
        0,
        [],
        False,
    )
    assert decontaminator.find(table([], "text string")).collect() == []
