"""Fill-in-the-middle (FIM): move a random span of each text to its end (Bavarian et al., 2022).

A model trained on these texts learns to infill a span given its prefix and suffix. Each batch is
processed with vectorised Arrow kernels: texts are split into units, which are flattened, indexed
within their text, filtered by segment and rejoined. Units are never converted to Python objects
or exploded into rows, and no shuffle is needed.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailwinnow.functions.columns import quoted_col, null_to_empty
from mailwinnow.llm.support.arrays import lengths_to_offsets
from mailwinnow.llm.support.batches import (
    to_bytes_and_lengths,
    to_list_array,
    sanitise_text,
    with_computed_columns,
)
from mailwinnow.llm.support.words import byte_class

# Output formats: unchanged, prefix-suffix-middle and suffix-prefix-middle.
PLAIN, PSM, SPM = "plain", "psm", "spm"

# A token is a run of ASCII letters or any other single character. A line includes its line feed.
UNITS = ("token", "character", "line")

_OUTPUT_SCHEMA = (
    "n_units long, form string, prefix_chars long, middle_chars long, output string"
)
_UTF8_START_BYTES = byte_class(rb"[^\x80-\xBF]")
_LETTER = byte_class(rb"[A-Za-z]")
_LINE_FEED = byte_class(rb"\n")


@dataclass(frozen=True)
class FillInMiddle:
    """Applies FIM to `percent` of the texts, using the SPM format for `spm_percent` of those.

    Both split points are sampled uniformly from the unit boundaries, including the start and end
    of the text. All randomness is derived from the SHA-256 of the seed and the row id, so reruns
    are deterministic. Use a different seed for each epoch.
    """

    unit: str = "token"
    percent: int = 90
    spm_percent: int = 20
    seed: int = 1
    prefix_mark: str = "<P>"
    suffix_mark: str = "<S>"
    middle_mark: str = "<M>"

    def __post_init__(self):
        if self.unit not in UNITS or not {self.percent, self.spm_percent} <= set(
            range(101)
        ):
            raise ValueError(f"invalid settings: {self}")
        markers = self._marks
        if len(set(markers)) < len(markers) or any(
            _markers_overlap(*pair) for pair in product(markers, markers)
        ):
            raise ValueError(
                f"marks that can overlap make the output ambiguous: {markers}"
            )

    def apply(
        self, documents: DataFrame, id: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Add `n_units`, `form`, `prefix_chars`, `middle_chars` and the new text as `output`.

        Existing columns with these names are replaced. Null texts are treated as empty. Texts that
        are empty or contain a marker stay in plain format, with null segment lengths. Texts are
        never truncated, and equal split points give an empty middle. Rows with the same id,
        including null, get the same random values. No rows are dropped or merged. Empty input
        produces empty output.
        """
        digest = F.sha2(
            F.concat(
                F.lit(f"{self.seed}:"), null_to_empty(quoted_col(id).cast("string"))
            ),
            256,
        )
        return with_computed_columns(
            documents,
            self._rearrange,
            _OUTPUT_SCHEMA,
            sanitise_text(text),
            F.unhex(digest),
        )

    def restore(self, output: str = "output", form: str = "form") -> Column:
        """Reconstruct the original text using only the `output` and `form` columns."""
        prefix_marker, suffix_marker, middle_marker = self._marks
        text = quoted_col(output)

        def extract_between(start_marker: str, end_marker: str) -> Column:
            return F.substring_index(
                F.substring_index(text, end_marker, 1), start_marker, -1
            )

        middle = F.substring_index(text, middle_marker, -1)
        psm = F.concat(
            extract_between(prefix_marker, suffix_marker),
            middle,
            extract_between(suffix_marker, middle_marker),
        )
        spm = F.concat(
            extract_between(prefix_marker, middle_marker),
            middle,
            extract_between(suffix_marker, prefix_marker),
        )
        return (
            F.when(quoted_col(form) == PSM, psm)
            .when(quoted_col(form) == SPM, spm)
            .otherwise(text)
        )

    @property
    def _marks(self) -> tuple[str, str, str]:
        return self.prefix_mark, self.suffix_mark, self.middle_mark

    def _rearrange(self, texts: pa.Array, digests: pa.Array) -> dict[str, pa.Array]:
        random_ints = (
            to_bytes_and_lengths(digests)[0]
            .view(">u4")
            .reshape(-1, 8)
            .T.astype(np.int64)
        )
        units = split_units(texts, self.unit)
        n_units = pc.list_value_length(units).cast(pa.int64()).to_numpy()
        prefix, middle, suffix = join_segments(
            units, *np.sort(random_ints[:2] % (n_units + 1), axis=0)
        )

        is_plain = pa.array((n_units == 0) | (random_ints[2] % 100 >= self.percent))
        for marker in self._marks:
            is_plain = pc.or_(is_plain, pc.match_substring(texts, marker))
        is_spm = pa.array(random_ints[3] % 100 < self.spm_percent)
        prefix_part = _concat(self.prefix_mark, prefix)
        suffix_part = _concat(self.suffix_mark, suffix)
        first = pc.if_else(is_spm, suffix_part, prefix_part)
        second = pc.if_else(is_spm, prefix_part, suffix_part)

        def count_chars(segment: pa.Array) -> pa.Array:
            return pc.if_else(is_plain, None, pc.utf8_length(segment).cast(pa.int64()))

        return {
            "n_units": n_units,
            "form": pc.if_else(is_plain, PLAIN, pc.if_else(is_spm, SPM, PSM)),
            "prefix_chars": count_chars(prefix),
            "middle_chars": count_chars(middle),
            "output": pc.if_else(
                is_plain, texts, _concat(first, second, self.middle_mark, middle)
            ),
        }


def split_units(texts: pa.Array, unit: str) -> pa.ListArray:
    """Split each text into a list of units that share the input's byte buffer."""
    data, sizes = to_bytes_and_lengths(texts)
    text_starts = lengths_to_offsets(sizes)
    padded = pa.array(np.pad(data, 1))

    def match_bytes(table: bytes) -> pa.Array:
        return pc.take(pa.array(np.frombuffer(table, np.uint8)), padded).cast(
            pa.bool_()
        )

    # Index i in the boundary masks is the position before byte i; the last is the end of the data.
    is_boundary = (
        match_bytes(_LINE_FEED)[:-1]
        if unit == "line"
        else match_bytes(_UTF8_START_BYTES)[1:]
    )
    if unit == "token":
        is_letter = match_bytes(_LETTER)
        is_boundary = pc.and_not(is_boundary, pc.and_(is_letter[:-1], is_letter[1:]))
    is_text_boundary = np.zeros(len(is_boundary), bool)
    is_text_boundary[text_starts] = True
    offsets = pc.indices_nonzero(pc.or_(is_boundary, pa.array(is_text_boundary))).cast(
        pa.int32()
    )
    units = pa.StringArray.from_buffers(
        len(offsets) - 1, offsets.buffers()[1], pa.py_buffer(data)
    )
    return to_list_array(
        units, np.diff(offsets.to_numpy().searchsorted(text_starts.astype(np.int32)))
    )


def join_segments(units: pa.ListArray, *split_points: np.ndarray) -> list[pa.Array]:
    """Split each list at the given ascending unit offsets and join each segment into a string."""
    flat = pc.list_flatten(units)
    parents = pc.list_parent_indices(units)
    positions = pa.array(
        np.arange(len(flat), dtype=np.int32) + units.offsets[0].as_py()
    )
    ordinals = pc.subtract(positions, pc.take(units.offsets, parents))
    segment_ids = pa.scalar(0, pa.int8())
    for split_point in split_points:
        is_after_split = pc.greater_equal(
            ordinals, pc.take(pa.array(split_point, pa.int32()), parents)
        )
        segment_ids = pc.add(segment_ids, is_after_split.cast(pa.int8()))
    lengths = np.diff(
        [*split_points, pc.list_value_length(units).to_numpy()], axis=0, prepend=0
    )
    segment_units = (
        flat.filter(pc.equal(segment_ids, np.int8(i))) for i in range(len(lengths))
    )
    return [
        pc.binary_join(lists, "")
        for lists in map(to_list_array, segment_units, lengths)
    ]


def _concat(*parts: pa.Array | str) -> pa.Array:
    return pc.binary_join_element_wise(*parts, "")


def _markers_overlap(marker: str, other: str) -> bool:
    """Return whether `other` is a proper substring of `marker` or can start partway through it."""
    starts_inside = any(
        other.startswith(marker[start:]) for start in range(1, len(marker))
    )
    return starts_inside or other != marker and other in marker
