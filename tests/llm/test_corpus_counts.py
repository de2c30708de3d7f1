"""Test corpus counts with varying numbers of aggregation levels between blocks and shards."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mailwinnow.llm.support import corpus_counts
from mailwinnow.llm.support.arrays import splitmix64
from mailwinnow.llm.support.batches import to_bytes_and_lengths, to_list_array
from mailwinnow.llm.support.corpus_counts import BlockedCorpus
from tests.llm import plain


def collect_token_counts(df):
    def count_block_tokens(block):
        return np.unique(next(block.ngram_keys()), return_counts=True)

    def map_totals_to_tokens(block, totals):
        key_indices = np.unique(next(block.ngram_keys()), return_inverse=True)[1]
        return {"counts": to_list_array(totals[key_indices], block.lengths)}

    corpus = BlockedCorpus.store(df, F.col("id"), F.col("text"), F.lit(True), 1_000)
    totals = corpus.count(count_block_tokens)
    return (
        dict(
            corpus.map_blocks(
                map_totals_to_tokens, "counts array<long>", totals
            ).collect()
        ),
        totals,
    )


@pytest.mark.parametrize("fan_out", [4, 16, 1024])
def test_counts_are_independent_of_fan_out(table, monkeypatch, fan_out):
    monkeypatch.setattr(corpus_counts, "FAN_OUT", fan_out)
    monkeypatch.setattr(corpus_counts, "TOKENS_PER_SHARD", 150)
    texts = [
        f"{plain.generate_text(n, 60).lower()} own{n} {'often ' * 9}" for n in range(80)
    ]
    texts += ["", "often " * 700, texts[0]]
    actual, totals = collect_token_counts(
        table(list(enumerate(texts)), "id long, text string")
    )
    tokens = [[*text.split(), None] for text in texts]
    expected = Counter(token for text in tokens for token in text)
    assert actual == {
        n: [expected[token] for token in text] for n, text in enumerate(tokens)
    }
    assert totals.n_distinct == len(expected)
    assert (
        totals.answers.groupBy("block").count().agg(F.max("count")).first()[0]
        <= fan_out
    )


def test_multi_level_aggregation_handles_empty_corpus(table, monkeypatch):
    monkeypatch.setattr(corpus_counts, "FAN_OUT", 2)
    actual, totals = collect_token_counts(table([], "id long, text string"))
    assert (actual, totals.n_distinct) == ({}, 0)


@pytest.mark.parametrize("n_blocks", [25, 250])
def test_rows_per_block_and_keys_per_receiver_stay_bounded(monkeypatch, n_blocks):
    fan_out, n_keys = 16, 2_000
    monkeypatch.setattr(corpus_counts, "FAN_OUT", fan_out)
    key_buffers = dict(
        enumerate(splitmix64(np.arange(n_blocks * n_keys)).reshape(n_blocks, 1, n_keys))
    )
    for level in corpus_counts._levels(n_blocks):
        requests = []
        for sender, chunks in key_buffers.items():
            keys = np.unique(np.concatenate(chunks).view("<u8"))
            requests.append(
                corpus_counts._build_count_requests(
                    sender, keys, np.ones(len(keys)), level
                )
            )
        key_buffers = {}
        for batch in requests:
            data, sizes = to_bytes_and_lengths(batch["keys"])
            for receiver, chunk in zip(
                batch["shard"].to_pylist(), np.split(data, sizes.cumsum())
            ):
                key_buffers.setdefault(receiver, []).append(chunk)
        assert sum(map(len, requests)) <= (fan_out + 2) * n_blocks
        assert (
            max(sum(map(len, chunks)) for chunks in key_buffers.values())
            <= 3 * 8 * n_keys
        )
