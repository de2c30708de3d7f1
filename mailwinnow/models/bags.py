"""Join document terms to a vocabulary of any size while keeping each document in one partition.

A plain join on the term spreads a document across all partitions, and regrouping it takes a second
shuffle of about one row per term. Instead, whole documents are hash-partitioned into blocks, and
each block fetches the vocabulary rows for its distinct terms. A frequent term is therefore shuffled
only once per block and does not become a hot key.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailwinnow.plans.lookup import LookupTable

BLOCK_COLUMN = "_block"

# Target size of a block's join hash table, assuming that no term in the block repeats.
BLOCK_BYTES = 384 * 2**20
_HASHING_BYTES = 64

# Terms never contain commas.
_SEPARATOR = ","


def look_up_terms(
    table: LookupTable,
    documents: DataFrame,
    keys: Sequence[str],
    bag: Column,
    how: str = "left",
) -> DataFrame:
    """Return one row per document and `term` with the keys, `n_occurrences` and lookup columns.

    With a left join, a document without terms yields one row of nulls. If the table is too large to
    broadcast, the documents are read more than once, and grouping by `BLOCK_COLUMN` needs no shuffle.
    """
    if table.fits_broadcast():
        term_counts = documents.select(
            *keys, F.lit(0).alias(BLOCK_COLUMN), F.inline_outer(bag)
        )
        return table.attach(term_counts, how)
    bags = documents.select(*keys, bag.alias("_bag"))
    n_blocks = _block_count(table, bags)
    # A non-nullable block id needs no null filter, so both sides of the join reuse one shuffle.
    block_id = F.zeroifnull(F.pmod(F.hash(F.col("_keys").cast("string")), n_blocks))
    # A delimited string of terms has half the shuffle size of an array of structs.
    packed = bags.select(
        F.struct(*keys).alias("_keys"),
        F.array_join(F.col("_bag.term").cast("array<string>"), _SEPARATOR).alias(
            "_terms"
        ),
        F.col("_bag.n_occurrences").cast("array<int>").alias("_counts"),
    )
    terms = F.when(F.size("_counts") > 0, F.split("_terms", _SEPARATOR))
    exploded_terms = F.inline_outer(F.arrays_zip(terms, "_counts")).alias(
        "term", "n_occurrences"
    )
    term_counts = (
        packed.repartitionById(n_blocks, block_id)
        .select("_keys.*", block_id.alias(BLOCK_COLUMN), "_terms", "_counts")
        .select(*keys, BLOCK_COLUMN, exploded_terms)
        .withColumn("term", F.col("term").cast(table.rows.schema["term"].dataType))
        .withColumn("n_occurrences", F.col("n_occurrences").cast("long"))
    )
    matched_terms = (
        term_counts.select(BLOCK_COLUMN, "term")
        .distinct()
        .join(table.rows.hint("merge"), "term")
    )
    block_lookup = matched_terms.repartitionById(n_blocks, BLOCK_COLUMN).hint(
        "shuffle_hash"
    )
    return term_counts.join(block_lookup, [BLOCK_COLUMN, "term"], how)


def _block_count(table: LookupTable, bags: DataFrame) -> int:
    """Return a block count that bounds per-block memory and is a multiple of the core count."""
    n_terms = bags.agg(F.sum(F.array_size("_bag.n_occurrences"))).first()[0] or 1
    n_bytes = n_terms * (table.n_bytes / table.n_rows + _HASHING_BYTES)
    n_cores = bags.sparkSession.sparkContext.defaultParallelism
    return n_cores * math.ceil(n_bytes / (n_cores * BLOCK_BYTES))
