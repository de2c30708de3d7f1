"""Exact k-nearest-neighbour search over word vectors, by cosine similarity.

The distinct query words and the vocabulary are each hash-partitioned into blocks of bounded size.
A task multiplies one block of each and keeps the local top k per query word, and a window merges
these results. Word pairs are never cross-joined into rows, and no process needs the whole model.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailwinnow.functions.columns import quoted_col, require_columns
from mailwinnow.models.word2vec import WordVectors
from mailwinnow.plans.lookup import LookupTable
from mailwinnow.plans.scratch import materialize_with_totals

N_NEIGHBOURS = 10
BLOCK_WORDS = 32_768

# Cosines are rounded to this many decimals so that summation order does not affect the ranking.
_DECIMALS = 9

# Approximate number of cosines that a task holds in memory at a time.
_COSINES_PER_BATCH = 2**21

_CANDIDATES_SCHEMA = "word string, neighbour string, similarity double, rounded bigint"


def nearest_words(
    model: WordVectors,
    requests: DataFrame,
    n_neighbours: int = N_NEIGHBOURS,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return one row per request and nearest neighbour of its `word`.

    Adds `place` (the 1-based rank, with ties broken lexicographically), `neighbour` and
    `similarity`. A word is not its own neighbour, but another word with the same vector can be.
    Null, zero and non-finite vectors count as out of vocabulary, and null or out-of-vocabulary
    words produce no rows. Query words are deduplicated before the search.
    """
    require_columns(requests, "word")
    if n_neighbours < 1:
        raise ValueError(f"n_neighbours must be positive: {n_neighbours}")
    sq_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    vocab_df = model.rows.select("word", "vector").where(
        (sq_norm > 0) & (sq_norm < math.inf)
    )
    query_df, totals = materialize_with_totals(
        vocab_df.join(requests.select("word").distinct(), "word"), n_words=F.count("*")
    )

    def count_blocks(n_words: int) -> int:
        min_blocks = math.sqrt(requests.sparkSession.sparkContext.defaultParallelism)
        return math.ceil(max(n_words / block_words, min_blocks))

    grid_shape = count_blocks(totals["n_words"]), count_blocks(model.rows.count())
    rank = F.row_number().over(
        Window.partitionBy("word").orderBy(F.desc("rounded"), "neighbour")
    )
    sorted_neighbours = F.sort_array(
        F.collect_list(F.struct("place", "neighbour", "similarity"))
    )
    neighbours_df = (
        _top_k_per_tile(query_df, vocab_df, *grid_shape, n_neighbours)
        .withColumn("place", rank)
        .where(F.col("place") <= n_neighbours)
        .groupBy("word")
        .agg(sorted_neighbours.alias("all"))
        .selectExpr(
            "word", "all.neighbour AS _neighbours", "all.similarity AS _similarities"
        )
    )
    joined_df = LookupTable.store(neighbours_df, "word").attach(requests)
    new_columns = {
        "place": F.col("_at") + 1,
        "neighbour": F.col("_neighbour"),
        "similarity": F.col("_similarities")[F.col("_at")],
    }
    return joined_df.select(
        "*", F.posexplode("_neighbours").alias("_at", "_neighbour")
    ).select(
        *[quoted_col(name) for name in requests.columns if name not in new_columns],
        *[value.alias(name) for name, value in new_columns.items()],
    )


def _top_k_per_tile(
    query_df: DataFrame,
    vocab_df: DataFrame,
    n_rows: int,
    n_columns: int,
    n_neighbours: int,
) -> DataFrame:
    """Cogroup each query block with each vocabulary block and return each tile's top candidates."""

    def assign_tiles(
        df: DataFrame, key: str, n_blocks: int, other: str, n_other: int
    ) -> DataFrame:
        return df.withColumn(key, F.pmod(F.hash("word"), n_blocks)).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))
        )

    def search(query_block: pa.Table, vocab_block: pa.Table) -> pa.Table:
        return _search_tile(query_block, vocab_block.sort_by("word"), n_neighbours)

    left, right = (
        side.repartition(n_rows * n_columns, "_row", "_column").groupBy(
            "_row", "_column"
        )
        for side in (
            assign_tiles(query_df, "_row", n_rows, "_column", n_columns),
            assign_tiles(vocab_df, "_column", n_columns, "_row", n_rows),
        )
    )
    return left.cogroup(right).applyInArrow(search, _CANDIDATES_SCHEMA)


def _search_tile(queries: pa.Table, vocab: pa.Table, n_neighbours: int) -> pa.Table:
    """Return the most similar words in `vocab` for each query. `vocab` must be sorted by word."""
    matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(queries) and len(vocab):
        query_vectors = _unit_vectors(queries)
        vocab_vectors = _unit_vectors(vocab)
        # Keep one extra candidate, since the query word may match itself.
        k = min(n_neighbours + 1, len(vocab))
        batch_size = _COSINES_PER_BATCH // len(vocab) + 1
        for start in range(0, len(queries), batch_size):
            cosines = query_vectors[start : start + batch_size] @ vocab_vectors.T
            sort_keys = np.arange(len(vocab)) - _quantize_cosines(cosines) * len(vocab)
            top_indices = np.argpartition(sort_keys, k - 1, axis=1)[:, :k].ravel()
            rows = np.repeat(np.arange(len(cosines)), k)
            matches.append((start + rows, top_indices, cosines[rows, top_indices]))
    rows, top_indices, cosines = map(np.concatenate, zip(*matches))
    pairs = {
        "word": queries["word"].take(rows),
        "neighbour": vocab["word"].take(top_indices),
    }
    table = pa.table(
        pairs | {"similarity": cosines, "rounded": _quantize_cosines(cosines)}
    )
    return table.filter(pc.not_equal(table["word"], table["neighbour"]))


def _unit_vectors(words: pa.Table) -> np.ndarray:
    vectors = (
        pc.list_flatten(words["vector"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(words), -1)
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _quantize_cosines(cosines: np.ndarray) -> np.ndarray:
    return np.rint(cosines * 10**_DECIMALS).astype(np.int64)
