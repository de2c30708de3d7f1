"""Predefined reports over full corpus tables, given a Spark session and a corpus directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailwinnow.functions.columns import null_to_empty
from mailwinnow.llm.collocations import find_collocations
from mailwinnow.llm.decontamination import Decontaminator
from mailwinnow.llm.embedding_dedup import near_duplicate_groups
from mailwinnow.llm.fill_in_middle import FillInMiddle
from mailwinnow.llm.html_text import BlockThresholds, default_stop_words
from mailwinnow.llm.jaccard_join import JaccardJoin
from mailwinnow.llm.language_id import LanguageIdentifier
from mailwinnow.llm.language_model import score_texts
from mailwinnow.llm.mixing import Mixture, cycled_weights, word_count
from mailwinnow.llm.packing import SequencePacker
from mailwinnow.llm.personal_data import PATTERNS, find_personal_data
from mailwinnow.llm.quality import QualityClassifier
from mailwinnow.llm.sharding import assign_shards
from mailwinnow.llm.span_tagger import SpanTagger
from mailwinnow.llm.tables import read_corpus_table
from mailwinnow.plans.parallelism import repartition_small_scan
from mailwinnow.plans.scratch import materialize

N_SHARDS = 8
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_NAME = "word_bpe_49k.json"


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    documents = _columns(spark, corpus_dir, "documents", "doc_id", "text", "lang")
    held_out = _in_fold(0, of=5)
    predictions = LanguageIdentifier.fit(documents.where(~held_out)).predict(documents)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_classifier(spark: SparkSession, corpus_dir: str) -> QualityClassifier:
    """Fit a quality classifier on the corpus, holding out a quarter of the labels."""
    labels = read_corpus_table(spark, corpus_dir, "labels").where(~_in_fold(2, of=4))
    documents = read_corpus_table(spark, corpus_dir, "documents")
    return QualityClassifier.fit(documents, labels, metadata=["n_chars"])


def document_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it is at least 0.7."""
    documents = _columns(spark, corpus_dir, "documents", "doc_id", "text", "n_chars")
    scored_df = quality_classifier(spark, corpus_dir).predict(documents)
    return scored_df.select(
        "doc_id", _in_fold(2, of=4).alias("held_out"), "score", "predicted"
    )


def document_likelihoods(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return document log10 probabilities under unigram and trigram models fit on a 90% split."""
    documents = _columns(spark, corpus_dir, "documents", "doc_id", "text")
    return score_texts(documents, train_on=~_in_fold(0, of=10)).select(
        "doc_id",
        (~F.col("trained")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def similar_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.9 on three-word shingles."""
    documents = _columns(spark, corpus_dir, "documents", "doc_id", "text")
    return JaccardJoin(shingle_words=3, threshold=0.9).groups(documents)


def document_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Build a manifest of document sizes, checksums and positions in eight row-balanced shards.

    `law` is the balancing criterion. `grown_shard`, the assignment after adding a shard, is null
    because balancing by row count moves rows between all shards when the shard count changes.
    """
    text = null_to_empty("text").cast("binary")
    manifest = read_corpus_table(spark, corpus_dir, "documents").select(
        "doc_id",
        "source",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return assign_shards(manifest, N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def personal_data_report(documents: DataFrame, labelled_df: DataFrame) -> DataFrame:
    """Report PII per document: pattern match counts, a digest of those matches, and all spans.

    `labelled_df` contains the texts and spans used to train the tagger.
    """

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])
    texts = repartition_small_scan(documents.select("doc_id", "text"))
    return find_personal_data(texts, SpanTagger.fit(labelled_df)).select(
        "doc_id",
        *[count_matches(kind).alias(f"n_{kind}") for kind in PATTERNS],
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def similar_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group near-duplicate embeddings within each label at a cosine threshold of 0.98."""
    return near_duplicate_groups(
        read_corpus_table(spark, corpus_dir, "embeddings"), within="label"
    )


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of each web page and report its length."""
    pages = _columns(spark, corpus_dir, "pages", "page_id", "url", "html")
    extracted_df = BlockThresholds(default_stop_words()).extract(pages)
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars)


def benchmark_overlap(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages and hash the matched item ids."""
    documents = _columns(spark, corpus_dir, "documents", "doc_id", "text")
    overlaps = Decontaminator(read_corpus_table(spark, corpus_dir, "benchmark")).find(
        documents
    )
    items = F.array_join(F.array_sort(F.col("item_ids").cast("array<string>")), ",")
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"),
        "contaminated",
    )


def source_mixture(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count the words sampled from each document, cycling weights 5, 2 and 1 over the sources."""
    documents = read_corpus_table(spark, corpus_dir, "documents")
    sizes = materialize(
        documents.select("doc_id", "source", word_count("text").alias("size"))
    )
    plan = Mixture(cycled_weights(sizes, SOURCE_WEIGHTS)).plan(sizes, F.col("size"))
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def language_collocations(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language among those with at least 100 occurrences.

    `a` is the phrase count, `l` and `r` the counts for its weakest split, and `n` the word total.
    """
    collocations = find_collocations(
        _columns(spark, corpus_dir, "documents", "text", "lang")
    )
    return collocations.toDF("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def infilling_examples(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's fill-in-the-middle split and its transformed and restored digests."""
    infilling = FillInMiddle()
    return infilling.apply(
        _columns(spark, corpus_dir, "documents", "doc_id", "text")
    ).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infilling.restore(), 256).alias("restored_sha256"),
    )


def packed_pieces(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build a manifest of chunk positions and checksums for packed 4,096-token sequences.

    `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable.
    """
    packer = SequencePacker(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
    )
    return packer.pieces(
        _columns(spark, corpus_dir, "documents", "doc_id", "text")
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def _columns(
    spark: SparkSession, corpus_dir: str, table: str, *columns: str
) -> DataFrame:
    return repartition_small_scan(
        read_corpus_table(spark, corpus_dir, table).select(*columns)
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether `crc32(doc_id) % of` equals `fold`. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
