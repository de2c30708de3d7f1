"""Test fill-in-the-middle against a row-by-row reference implementation."""

import hashlib
import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mailwinnow.llm.fill_in_middle import FillInMiddle, split_units
from tests.llm import plain

UNIT_PATTERNS = {
    "token": "[A-Za-z]+|[^A-Za-z]",
    "character": "(?s).",
    "line": "[^\n]*\n|[^\n]+",
}
SCHEMA = "doc_id long, text string"
ADDED_COLUMNS = ["n_units", "form", "prefix_chars", "middle_chars", "output"]


def reference_fill_in_middle(doc_id, text, settings):
    text = text or ""
    units = re.findall(UNIT_PATTERNS[settings.unit], text)
    digest = hashlib.sha256(
        f"{settings.seed}:{'' if doc_id is None else doc_id}".encode()
    )
    hash_values = [
        int(digest.hexdigest()[start : start + 8], 16) for start in range(0, 32, 8)
    ]
    if (
        not text
        or re.search("<[PSM]>", text)
        or hash_values[2] % 100 >= settings.percent
    ):
        return len(units), "plain", None, None, text
    low, high = sorted(value % (len(units) + 1) for value in hash_values[:2])
    prefix, middle, suffix = map("".join, (units[:low], units[low:high], units[high:]))
    if hash_values[3] % 100 < settings.spm_percent:
        return (
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


@given(
    st.lists(st.text("ab Z\n\0é€\U0001f600"), min_size=2),
    st.sampled_from(sorted(UNIT_PATTERNS)),
)
def test_split_units_matches_regex(texts, unit):
    expected = [re.findall(UNIT_PATTERNS[unit], text) for text in texts[1:]]
    assert split_units(pa.array(texts)[1:], unit).to_pylist() == expected


@pytest.mark.parametrize(
    "settings",
    [FillInMiddle(), FillInMiddle("character", 100, 50, 7), FillInMiddle("line", 50)],
)
def test_edge_case_texts_match_reference_and_round_trip(table, settings):
    texts = [
        None,
        "",
        "a",
        "word",
        "<",
        "<S",
        "M><P",
        "a <M> b",
        "<S>",
        "é́\0\r\n\U0001f600 x\n",
    ]
    texts = texts * 30 + [plain.generate_text(0, 400_000)] * 2
    rows = [
        *enumerate(texts, -5),
        (None, "no id at all"),
        *[(7, "twice the same row")] * 2,
    ]
    conflicting_df = table(rows, SCHEMA).withColumns(
        dict.fromkeys([*ADDED_COLUMNS, "result"], F.lit(0))
    )
    actual = settings.apply(conflicting_df).select(
        "doc_id", *ADDED_COLUMNS, settings.restore(), "result"
    )
    expected = [
        (i, *reference_fill_in_middle(i, text, settings), text or "", 0)
        for i, text in rows
    ]
    assert plain.bag(actual) == plain.bag(expected)
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}
    assert any(row[4] == 0 for row in expected)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_table_and_null_text(table, rows):
    actual = FillInMiddle().apply(table(rows, SCHEMA))
    assert plain.bag(actual) == plain.bag(
        (*row, 0, "plain", None, None, "") for row in rows
    )


@pytest.mark.parametrize("mark", ["", "<S>", "<S>>", "aba", "x<"])
def test_rejects_ambiguous_sentinel_tokens(mark):
    with pytest.raises(ValueError, match="ambiguous"):
        FillInMiddle(prefix_mark=mark)
