"""Find collocations: phrases that occur far more often than expected from their parts by chance.

A phrase's cohesion is limited by its weakest split, so it gets the minimum score over all split
points. Counts come from `count_phrases`; the remaining work is joins on frequent phrases only.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailwinnow.functions.columns import quoted_col
from mailwinnow.llm.phrase_counts import PhraseCountConfig, count_phrases
from mailwinnow.llm.support.batches import sanitise_text
from mailwinnow.plans.lookup import LookupTable
from mailwinnow.plans.ranking import number_rows
from mailwinnow.plans.scratch import materialize, materialize_job

UNKNOWN_GROUP = "und"
SCORE_SCALE = 1000


def find_collocations(
    df: DataFrame,
    count_config: PhraseCountConfig = PhraseCountConfig(),
    *,
    text: str = "text",
    by: str | None = "lang",
    top: int | None = 2000,
    absorbed_percent: int = 100,
) -> DataFrame:
    """Return the `top` collocations per value of `by`. See `rank_collocations` for the schema.

    Texts are never truncated, and null text is treated as empty. Rows with a null `by` value go to
    the `und` group, as do all rows if `by` is None. Duplicate rows count separately and other
    columns are ignored. The result is empty if the input is empty or has no frequent phrases.
    """
    group_key = F.make_valid_utf8(quoted_col(by).cast("string")) if by else F.lit(None)
    texts_df = df.select(
        F.coalesce(group_key, F.lit(UNKNOWN_GROUP)).alias("group"),
        sanitise_text(text).alias("text"),
    )

    def count_and_rank() -> DataFrame:
        return rank_collocations(
            count_phrases(texts_df, count_config), top, absorbed_percent
        )

    return materialize_job(df.sparkSession, count_and_rank)


def rank_collocations(
    counts_df: DataFrame, top: int | None, absorbed_percent: int
) -> DataFrame:
    """Score and rank the multi-word phrases in the output of `count_phrases`.

    The output columns are `group`, `rank` (1-based), `phrase`, its `count`, the `left_count` and
    `right_count` of its parts, `group_words` and `score`. The score is the floor of
    1000 * count * group_words / (left_count * right_count), computed exactly. If split points tie,
    the first is used. Ranking ties are broken by count, then by the phrase's byte order.

    A phrase is excluded if a longer frequent phrase contains it and has at least
    `absorbed_percent` percent of its count.
    """
    phrases_df = counts_df.where(F.col("n_words") > 1)
    candidates_df = phrases_df.join(
        _find_subsumed_phrases(phrases_df, absorbed_percent),
        ["group", "phrase"],
        "left_anti",
    )
    sort_keys = ["group", F.desc("score"), F.desc("count"), "phrase"]
    ranked_df = number_rows(
        materialize(_score(candidates_df, counts_df)), sort_keys, "place"
    )
    group_offsets_df = materialize(
        ranked_df.groupBy("group").agg(F.min("place").alias("first"))
    )
    rank = (F.col("place") - F.col("first") + 1).alias("rank")
    result_df = ranked_df.join(group_offsets_df, "group").select(
        "group",
        rank,
        "phrase",
        "count",
        "left_count",
        "right_count",
        "group_words",
        "score",
    )
    return result_df if top is None else result_df.where(F.col("rank") <= top)


def _find_subsumed_phrases(phrases_df: DataFrame, min_percent: int) -> DataFrame:
    """Find phrases contained in a longer one with at least `min_percent` percent of their count.

    Checking one-word extensions is enough, since longer extensions cannot be more frequent.
    """
    subphrases = F.array(
        _first_words(F.col("n_words") - 1), _drop_first_words(F.lit(1))
    )
    extension_counts_df = (
        phrases_df.where(F.col("n_words") > 2)
        .select("group", F.explode(subphrases).alias("phrase"), "count")
        .groupBy("group", "phrase")
        .agg(F.max("count").alias("most"))
    )
    is_subsumed = 100 * _to_decimal("most") >= min_percent * _to_decimal("count")
    return phrases_df.join(extension_counts_df, ["group", "phrase"]).where(is_subsumed)


def _score(phrases_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Score each phrase at its lowest-scoring split point.

    The subphrases are skewed join keys, which `LookupTable` can handle.
    """

    def build_join_key(phrase: Column) -> Column:
        return F.concat_ws("\n", "group", phrase).alias("key")

    count_lookup = LookupTable.measure(
        counts_df.select(build_join_key(F.col("phrase")), "count"), "key"
    )
    splits_df = phrases_df.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1))
    )
    subphrases = {
        "left_count": _first_words(F.col("cut")),
        "right_count": _drop_first_words(F.col("cut")),
        "group_words": F.lit(""),
    }
    for count_column, subphrase in subphrases.items():
        keyed_df = (
            splits_df if count_lookup.fits_broadcast() else materialize(splits_df)
        ).select("*", build_join_key(subphrase))
        splits_df = (
            count_lookup.select(F.col("count").alias(count_column))
            .attach(keyed_df)
            .drop("key")
        )
    numerator = _to_decimal("count") * _to_decimal("group_words") * SCORE_SCALE
    score = F.call_function(
        "div", numerator, _to_decimal("left_count") * _to_decimal("right_count")
    )
    min_score_split = F.min(F.struct(score.alias("score"), "cut", *subphrases)).alias(
        "loosest"
    )
    group_columns = ["group", "phrase", "count"]
    return (
        splits_df.groupBy(group_columns)
        .agg(min_score_split)
        .select(*group_columns, "loosest.*")
    )


def _first_words(n: Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), 1, n), " ")


def _drop_first_words(n: Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), n + 1, F.col("n_words")), " ")


def _to_decimal(column_name: str) -> Column:
    return F.col(column_name).cast("decimal(19, 0)")
