"""Tests for lossless sequence packing and Hilbert curve ordering."""

import os
import random
import zlib
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mailwinnow.llm import queries, token_ids
from mailwinnow.llm.hilbert import HilbertCurve, hilbert_keys
from mailwinnow.llm.packing import ID_TYPE, SequencePacker
from tests.llm import plain

SCHEMA = "doc_id long, text string"
WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"


def tokenizer_file(name=WORD_LEVEL):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_texts(texts, tokenizer_name=WORD_LEVEL):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def reference_packing(rows, length, tokenizer_name=WORD_LEVEL):
    """Pack documents token by token in Hilbert order and return the resulting pieces."""
    documents = [
        [*ids, 2] for ids in encode_texts([text for _, text in rows], tokenizer_name)
    ]
    keys = [
        HilbertCurve().keys(np.array(ids), np.array([len(ids)]))[0] for ids in documents
    ]
    order = sorted(
        range(len(rows)), key=lambda n: (keys[n], rows[n][0] is not None, rows[n][0])
    )
    pieces, position = [], 0
    for n in order:
        for start, token in enumerate(documents[n]):
            if start == 0 or position % length == 0:
                pieces.append(
                    (rows[n][0], start, len(documents[n]), divmod(position, length), [])
                )
            pieces[-1][-1].append(token)
            position += 1
    return [
        (doc_id, start, len(ids), size, *location, np.array(ids, ID_TYPE).tobytes())
        for doc_id, start, size, location, ids in pieces
    ]


@pytest.mark.parametrize(("n_dimensions", "n_bits"), [(2, 5), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(n_dimensions, n_bits):
    cells = np.array(list(product(range(2**n_bits), repeat=n_dimensions))).T
    keys = hilbert_keys(cells, n_bits)
    assert sorted(keys) == list(range(len(keys)))
    assert (np.abs(np.diff(cells[:, np.argsort(keys)])).sum(0) == 1).all()


@pytest.mark.parametrize("memory", [100, 2**20])
def test_cached_word_encoding_matches_full_text_encoding(monkeypatch, memory):
    monkeypatch.setattr(token_ids, "_MAX_REMEMBERED_BYTES", memory)
    encoder = token_ids.create_encoder(Path(tokenizer_file()).read_text("utf-8"))
    assert isinstance(encoder, token_ids.WordEncoder)
    rng = random.Random(0)
    fragments = [
        *" \t\n\x0b\x1c\x85\xa0 \0.,!?'’-7²İΣſḰ\U0001f600中",
        "  ",
        "The",
        "it'S",
        "n't",
    ]
    fragments += ["<|endoftext|>", "<|ENDOFTEXT|>", "</w>", "ße", "...", " ", " ", " "]
    char_texts = [f"{chr(n)} x{chr(n)}{chr(n)}." for n in range(0x460)]
    random_batches = [
        ["".join(rng.choices(fragments, k=n % 25)) for n in range(400)]
        for _ in range(5)
    ]
    for texts in ([""], char_texts, *random_batches):
        ids, lengths = encoder.encode(pa.array(texts))
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])
        ] == encode_texts(texts)


@pytest.mark.parametrize("name", [WORD_LEVEL, BYTE_LEVEL])
def test_packing_matches_reference_on_edge_case_rows(table, set_conf, name):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    texts = [
        None,
        "",
        " \n",
        plain.generate_text(0, 20_000),
        *["a third are copies"] * 40,
    ]
    texts += [plain.generate_text(n, n) for n in range(70)]
    rows = [
        *enumerate(texts),
        (None, "no id"),
        (None, None),
        (5, texts[5]),
        (5, "an id again"),
    ]
    conflicting_columns = dict.fromkeys(["ids", "row", "position", "length"], F.lit(0))
    documents = table(rows, SCHEMA).withColumns(conflicting_columns).repartition(3)
    actual = SequencePacker(tokenizer_file(name), length=64).pieces(documents)
    assert plain.bag(actual) == plain.bag(reference_packing(rows, 64, name))


@pytest.mark.parametrize(("n_words", "n_pads"), [(4, 6), (5, 0), (3, 0)])
def test_sequences_are_padded_unless_their_length_is_a_power_of_two(
    table, n_words, n_pads
):
    packer = SequencePacker(tokenizer_file(), length=16 if n_pads else 8, pad_id=9)
    text = " ".join(["word"] * n_words)
    sequences = sorted(
        packer.sequences(packer.pieces(table([(2, text), (1, text)], SCHEMA))).collect()
    )
    ids = np.frombuffer(b"".join(row.ids for row in sequences), ID_TYPE)
    assert ids.tolist() == [*encode_texts([text])[0], 2] * 2 + [9] * n_pads
    assert (sequences[0].doc_ids, sequences[0].offsets) == ([1, 2], [0, n_words + 1])


def test_empty_input_produces_no_sequences(table):
    packer = SequencePacker(tokenizer_file())
    assert packer.sequences(packer.pieces(table([], SCHEMA))).collect() == []


def test_sample_corpus_is_packed_losslessly_and_clustered_by_language(
    spark, medium_tables
):
    documents = pq.read_table(f"{medium_tables}/documents.parquet").to_pylist()
    expected = reference_packing(
        [(row["doc_id"], row["text"]) for row in documents], 4096
    )
    manifest = [(*piece[:3], zlib.crc32(piece[6]), *piece[3:6]) for piece in expected]
    assert plain.bag(queries.packed_pieces(spark, medium_tables)) == plain.bag(manifest)

    def count_language_changes(doc_ids):
        return sum(
            lang_by_id[first] != lang_by_id[second]
            for first, second in pairwise(doc_ids)
        )

    lang_by_id = {row["doc_id"]: row["lang"] for row in documents}
    assert (
        count_language_changes(piece[0] for piece in expected)
        < count_language_changes(lang_by_id) / 3
    )
