"""Detect and mask personally identifiable information (PII).

Regular expressions reliably detect e-mail addresses, IPv4 addresses, card numbers and international
phone numbers. A `SpanTagger` also runs over every word to find what the patterns cannot express,
such as names, street addresses and numbers in other formats. No shuffle is needed.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailwinnow.llm.span_tagger import SpanTagger
from mailwinnow.llm.support.arrays import lengths_to_offsets
from mailwinnow.llm.support.batches import (
    to_bytes_and_lengths,
    sanitise_text,
    with_computed_columns,
)
from mailwinnow.llm.support.spans import replace_spans
from mailwinnow.llm.support.words import byte_class, in_byte_class

_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
)
# Prefilter: every valid pattern match contains at least one of these bytes.
_PII_HINT_BYTES = byte_class(rb"[0-9@]")


def _extract_digits(found: str) -> list[int]:
    return [int(character) for character in found if character.isdigit()]


def _is_email(found: str) -> bool:
    return "@" in found


def _is_ip(found: str) -> bool:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_card(found: str) -> bool:
    digits = _extract_digits(found)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(found: str) -> bool:
    return 8 <= len(_extract_digits(found)) <= 15


# The regex and validator for each kind. The first two also match their leading run on its own,
# which the validator rejects. Otherwise the regex would be retried at every character of that run.
PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)?", _is_email),
    "ip": (r"[0-9]++(?:(?:\.[0-9]++){3})?", _is_ip),
    "card": (r"[0-9](?:[\x20-]?[0-9]++)+", _is_card),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone),
}


def find_personal_data(
    documents: DataFrame,
    tagger: SpanTagger,
    text: str = "text",
    precision_bias: float = 2.0,
) -> DataFrame:
    """Add or replace `spans`, an array of structs with `kind`, `start`, `end` and `by_pattern`.

    Offsets are in code points and end-exclusive. Within a kind, pattern matches are leftmost and
    non-overlapping. A match that fails validation is dropped entirely; all others are kept. The
    tagger's spans are added only where they overlap no match. Spans are sorted by kind (in
    `PATTERNS` order, then by name) and then by start. A higher `precision_bias` makes the tagger
    add fewer spans.

    A null or empty text has no spans, texts are never truncated, and rows are never dropped or
    merged. Empty input returns an empty DataFrame.
    """
    kind_order = {kind: index for index, kind in enumerate(PATTERNS)}

    def find_spans(texts: pa.Array) -> dict:
        data, lengths = to_bytes_and_lengths(texts)
        hint_offsets = np.searchsorted(
            np.flatnonzero(in_byte_class(data, _PII_HINT_BYTES)),
            lengths_to_offsets(lengths),
        )
        pattern_spans = [[] for _ in lengths]
        tagger_spans = [[] for _ in lengths]
        for row in np.flatnonzero(np.diff(hint_offsets)).tolist():
            pattern_spans[row] = list(find_pattern_matches(texts[row].as_py()))
        for row, kind, start, end in tagger.find(texts, precision_bias):
            tagger_spans[row].append((kind, start, end, False))
        spans = [
            matches + _drop_overlapping_spans(predictions, matches)
            for matches, predictions in zip(pattern_spans, tagger_spans)
        ]
        for row_spans in spans:
            row_spans.sort(
                key=lambda span: (kind_order.get(span[0], len(kind_order)), span)
            )
        return {"spans": spans}

    return with_computed_columns(
        documents, find_spans, _SPANS_SCHEMA, sanitise_text(text), batch_bytes=2**21
    )


def mask_spans(text: Column | str, spans: Column | str = "spans") -> Column:
    """Replace each span with a placeholder for its kind, such as `[EMAIL]`. Null text stays null."""

    def with_placeholder(span: Column) -> Column:
        return span.withField(
            "replacement", F.format_string("[%s]", F.upper(span["kind"]))
        )

    return replace_spans(text, F.transform(spans, with_placeholder))


def find_pattern_matches(text: str) -> Iterator[tuple[str, int, int, bool]]:
    """Yield a span for each match of `PATTERNS` that passes validation."""
    for kind, (pattern, is_valid) in PATTERNS.items():
        if kind != "email" or "@" in text:
            for match in re.finditer(pattern, text):
                if is_valid(match[0]):
                    yield kind, *match.span(), True


def _drop_overlapping_spans(
    spans: list[tuple], priority_spans: list[tuple]
) -> list[tuple]:
    """Return the spans that do not overlap any of `priority_spans`."""
    if not spans or not priority_spans:
        return spans
    starts, ends = zip(*sorted(priority_span[1:3] for priority_span in priority_spans))
    running_max_end = [0, *accumulate(ends, max)]
    return [
        span
        for span in spans
        if running_max_end[bisect_left(starts, span[2])] <= span[1]
    ]
