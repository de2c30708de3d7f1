"""Replace text spans specified by code point offsets."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span, a struct of `start`, `end` and `replacement`, in one pass over the text.

    Overlapping spans are merged and use the first span's replacement. Null text stays null.
    """

    @F.arrow_udf("string")
    def replace(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        edited_texts = (
            _apply_replacements(text.as_py(), text_spans.as_py())
            for text, text_spans in zip(texts, span_lists)
        )
        return pa.array(edited_texts, pa.string())

    return replace(F.make_valid_utf8(text), spans)


def _apply_replacements(text: str | None, spans: list[dict] | None) -> str | None:
    if not text or not spans:
        return text
    pieces, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= cursor:
            pieces += [text[cursor : span["start"]], span["replacement"]]
        cursor = max(cursor, span["end"])
    return "".join(pieces) + text[cursor:]
