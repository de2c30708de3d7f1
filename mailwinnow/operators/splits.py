"""Deterministic, exact-size train/val/test splits (60/20/20 by default) and stratified folds.

Rows are ordered by `draw`, the MD5 hash of a seed and the row id, so assignment is independent of
row order and file layout.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from mailwinnow.functions.columns import quoted_col
from mailwinnow.operators.labels import HAM, SPAM
from mailwinnow.plans.ranking import number_rows

TRAIN, VAL, TEST = "train", "val", "test"
SEED = 42
SHARES = (60, 20, 20)
N_FOLDS = 3

# The boundary search extends a hash prefix by `_PREFIX_STEP` hex digits per pass, until its bucket
# has at most `_MAX_BORDER_ROWS` rows.
_PREFIX_STEP = 3
_MAX_BORDER_ROWS = 20_000


def split_boundaries(n_rows: int, shares: Sequence[int] = SHARES) -> tuple[int, int]:
    """Return the starting ranks of the validation and test splits."""
    train, val, test = shares
    if min(shares) <= 0:
        raise ValueError(f"the shares of the splits must be positive: {shares}")
    n_train = train * n_rows // (train + val + test)
    return n_train, n_train + val * (n_rows - n_train) // (val + test)


def with_draw_hash(rows: DataFrame, seed: int = SEED) -> DataFrame:
    """Add a `draw` column containing the seeded hash of `mail_id`."""
    return rows.withColumn("draw", _draw_hash(F.col("mail_id"), seed))


def split_by_id(rows: DataFrame, seed: int = SEED) -> DataFrame:
    """Add `draw` and `split` to rows with a unique `mail_id`.

    The input is not sorted or shuffled. Hash-prefix histograms, which scan only the ids, locate
    the two boundary rows, and every row is then compared against them.
    """
    hashed = with_draw_hash(rows, seed)
    sort_key = F.struct("draw", "mail_id")
    bounds = [
        F.struct(F.lit(draw_hash).alias("draw"), F.lit(mail_id).alias("mail_id"))
        for draw_hash, mail_id in _find_boundary_rows(hashed.select("draw", "mail_id"))
    ]
    return hashed.withColumn(
        "split", _assign_split(sort_key, *(bounds or [sort_key, sort_key]))
    )


def split_records(
    rows: DataFrame,
    id_column: str,
    tiebreakers: Sequence[str],
    seed: int = SEED,
    shares: Sequence[int] = SHARES,
) -> DataFrame:
    """Add `draw`, `split` and a new unique `mail_id` to rows that may have duplicate ids.

    Rows whose id spans a split boundary are ordered by the `tiebreakers` columns. These may hold
    long text, so all other rows are ordered by a hash of them. Even exact duplicates are assigned
    individually to keep the split sizes exact.
    """
    hashed = rows.withColumns(
        {
            "draw": _draw_hash(quoted_col(id_column), seed),
            "_copy": F.monotonically_increasing_id(),
        }
    )
    ranked = number_rows(
        hashed, ["draw", F.xxhash64(*tiebreakers), "_copy"], "mail_id"
    ).drop("_copy")
    starts = split_boundaries(ranked.count(), shares)
    is_boundary = F.col("mail_id").isin(*starts, *(start - 1 for start in starts))
    hashes = dict(ranked.where(is_boundary).select("mail_id", "draw").collect())
    reranked = ranked
    for draw_hash in {
        hashes[i] for i in starts if hashes.get(i - 1, "") == hashes.get(i)
    }:
        tied_rows = ranked.where(F.col("draw") == draw_hash)
        first_rank = tied_rows.agg(F.min("mail_id")).first()[0]
        ranked_ties = number_rows(tied_rows, [*tiebreakers, "mail_id"], "_rank")
        reranked = reranked.where(F.col("draw") != draw_hash).unionByName(
            ranked_ties.withColumn("mail_id", first_rank + F.col("_rank")).drop("_rank")
        )
    return reranked.withColumn("split", _assign_split(F.col("mail_id"), *starts))


def filter_splits(rows: DataFrame, *splits: str) -> DataFrame:
    """Return the rows in the given splits."""
    return rows.where(F.col("split").isin(*splits))


def with_folds(train: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Add a stratified `fold` column, assigned round-robin in hash order within each label."""
    ranked = number_rows(train, ["label", "draw", "mail_id"], "_rank")
    n_ham = ranked.where(F.col("label") == HAM).count()
    rank_in_label = F.col("_rank") - F.when(F.col("label") == SPAM, n_ham).otherwise(0)
    return ranked.withColumn("fold", (rank_in_label % n_folds).cast("int")).drop(
        "_rank"
    )


def _draw_hash(row_id: Column, seed: int) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), row_id.cast("string")))


def _assign_split(
    place: Column, val_start: Column | int, test_start: Column | int
) -> Column:
    return (
        F.when(place < val_start, TRAIN).when(place < test_start, VAL).otherwise(TEST)
    )


def _find_boundary_rows(keys: DataFrame) -> list[Row]:
    """Return the keys of the first validation and test rows, or an empty list for empty input."""
    buckets = _prefix_histogram(keys, "")
    n_rows = sum(size for _, size in buckets)
    if n_rows == 0:
        return []
    targets = [
        _find_rank_bucket(keys, buckets, rank) for rank in split_boundaries(n_rows)
    ]
    is_candidate = F.col("draw").startswith(targets[0][0]) | F.col("draw").startswith(
        targets[1][0]
    )
    rows = sorted(keys.where(is_candidate).collect())
    return [
        [row for row in rows if row.draw.startswith(prefix)][rank]
        for prefix, rank in targets
    ]


def _find_rank_bucket(
    keys: DataFrame, buckets: list[Row], rank: int
) -> tuple[str, int]:
    """Return the hash prefix of a small bucket containing `rank`, and the offset within it."""
    for prefix, size in buckets:
        if rank < size:
            break
        rank -= size
    if size <= _MAX_BORDER_ROWS:
        return prefix, rank
    if len(prefix) == 32:
        raise ValueError("mail_id is not unique; use split_records")
    return _find_rank_bucket(keys, _prefix_histogram(keys, prefix), rank)


def _prefix_histogram(keys: DataFrame, prefix: str) -> list[Row]:
    bucket = F.substring("draw", 1, len(prefix) + _PREFIX_STEP)
    return sorted(
        keys.where(F.col("draw").startswith(prefix)).groupBy(bucket).count().collect()
    )
