"""Five-stage pipeline that turns raw documents into training shards.

Each stage takes the SparkSession, the previous stage's output and the corpus table directory. All
stages preserve the `documents` schema, except that the last adds `shard` and `slot`.

In every stage, texts are never truncated, empty input gives empty output, and extra columns pass
through unchanged regardless of name, except that the last stage overwrites `shard` and `slot`.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from mailwinnow.llm.decontamination import Decontaminator
from mailwinnow.llm.jaccard_join import JaccardJoin
from mailwinnow.llm.mixing import Mixture, cycled_weights, word_count
from mailwinnow.llm.queries import N_SHARDS, SOURCE_WEIGHTS, quality_classifier
from mailwinnow.llm.sharding import assign_shards
from mailwinnow.llm.tables import read_corpus_table
from mailwinnow.plans.parallelism import repartition_small_scan
from mailwinnow.plans.scratch import RollingScratch, scratch_scope


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the corpus labels.

    Null text is scored as empty, a null `n_chars` is a distinct value, and other nulls have no
    effect. The threshold is inclusive, and duplicate rows are either all kept or all dropped.
    """
    return quality_classifier(spark, sf_dir).keep_accepted(repartition_small_scan(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster, using a Jaccard threshold of 0.8 on five-word shingles.

    The smallest id is kept, with nulls last and ties broken by row hash. Duplicate rows are kept
    once. Texts that are null or have no words never match and are always kept.
    """
    return JaccardJoin(shingle_words=5, threshold=0.8).keep_one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the text.

    Null and empty texts count as clean, other nulls have no effect, and duplicate rows are either
    all kept or all dropped.
    """
    return Decontaminator(read_corpus_table(spark, sf_dir, "benchmark")).keep_clean(
        docs
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source's word count matches its weight.

    Null is a separate source and comes last in the cyclic weight assignment. Texts that are null
    or have no words contribute nothing and are dropped. Duplicate rows count separately, and ties
    are broken by seeded row hashes.
    """
    return Mixture(cycled_weights(docs, SOURCE_WEIGHTS)).apply(docs, word_count("text"))


def shard_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a shard and a slot, preserving the source mixture in every shard.

    Null is a separate source. Rows with other nulls or empty texts are assigned normally, each
    duplicate row gets its own slot, and ties in fractional rank are broken by source order.
    """
    return assign_shards(docs, N_SHARDS)


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table.

    Each stage's output is checkpointed as Parquet on shared storage, so losing an executor does
    not recompute earlier stages. A stage's scratch data is released before the next one starts.
    """

    def write_stage_output(stage: Callable, docs: DataFrame, path: str) -> None:
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)

    docs, checkpoints = read_corpus_table(spark, sf_dir, "documents"), RollingScratch(
        spark
    )
    for _, stage in STAGES:
        docs = spark.read.parquet(
            checkpoints.replace(partial(write_stage_output, stage, docs))
        )
    return docs
