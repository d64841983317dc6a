"""Predefined queries, each applying one corpus operator to the full tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic), ``benchmark`` (item_id,
text) and ``pages`` (page_id, url, html), each stored as ``<table>.parquet``.
"""

from __future__ import annotations

import logging
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thawline.llm import (
    decontamination,
    jaccard,
    mixing,
    perplexity,
    repeats,
    token_files,
    toxicity,
    url_filter,
)
from thawline.llm.extraction import extract_main_text, train_extractor
from thawline.llm.frames import get_document_texts
from thawline.llm.layouts import generate_training_pages
from thawline.sinks.scratch import scratch_folder
from thawline.sources.tables import table_path

logger = logging.getLogger(__name__)

SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
TOXIC_SCORE = 0.7
URL_RULES = [
    {"host": "net", "path": "/", "action": "block"},
    {"host": "example.net", "path": "/en/", "action": "allow"},
    {"host": "example.com", "path": "/de/", "action": "block"},
    {"host": "org", "path": "/fr/", "action": "allow"},
]


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def build_standard_mix(documents: DataFrame) -> DataFrame:
    """Mix sources with cyclic weights 5, 2, 1, a budget of 1.5x the total word count and at most two epochs."""
    word_counts = mixing.count_document_words(documents)
    return mixing.mix_sources(
        word_counts,
        mixing.assign_cyclic_weights(word_counts, SOURCE_WEIGHTS),
        BUDGET_SHARE,
        MAX_EPOCHS,
    )


def build_standard_token_index(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files to a new directory in shared scratch space, then read back and return their index."""
    spark = documents.sparkSession
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    output_dir = scratch_folder(spark, "tokens")
    token_files.write_token_files(
        documents, output_dir, os.path.join(tokenizer_dir, TOKENIZER_FILE), END_ID
    )
    logger.info("token files written to %s", output_dir)
    return token_files.read_token_files(spark, output_dir, with_ids=False)


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def train_standard_toxicity_model(
    spark: SparkSession, data_dir: str
) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents in ``data_dir``, holding out a third for evaluation."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return toxicity.train_toxicity_model(documents, labels.filter(~_is_held_out()))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix takes from each document."""
    mix = build_standard_mix(read_corpus_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source")


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it meets the base rules and its language's perplexity bounds."""
    return perplexity.evaluate_quality(read_corpus_table(spark, data_dir, "documents"))


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's location in the Huffman-coded token files and a checksum of its decoded token ids."""
    return build_standard_token_index(read_corpus_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return per-document removal counts and a hash of the remaining bytes."""
    return repeats.remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    score = train_standard_toxicity_model(spark, data_dir).score(F.col("text"))
    documents = get_document_texts(read_corpus_table(spark, data_dir, "documents"))
    scored = documents.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarize the matching benchmark items."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.compute_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether the standard URL rules allow each page, directly or through its aliases."""
    rules = spark.createDataFrame(pa.Table.from_pylist(URL_RULES))
    return url_filter.apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), rules
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, using an extractor trained on a sample of the pages."""
    pages = read_corpus_table(spark, data_dir, "pages")
    texts = extract_main_text(pages, train_extractor(generate_training_pages(pages)))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs whose five-word shingles have Jaccard similarity >= 0.8."""
    return jaccard.find_similar_groups(read_corpus_table(spark, data_dir, "documents"))


QUERIES = {
    query.__name__: query
    for query in (
        source_mix,
        perplexity_quality,
        token_index,
        repeated_passages,
        toxicity_scores,
        benchmark_contamination,
        url_verdicts,
        page_texts,
        near_duplicate_groups,
    )
}
