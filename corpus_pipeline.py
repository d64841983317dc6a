"""Five-stage corpus pipeline from raw documents to token files, where each stage consumes the previous stage's output.

Each stage takes a SparkSession, the current documents and the data directory containing ``labels`` and ``benchmark``.
All stages except the last preserve the input columns. Through the mixing stage, input rows with a null ID are dropped,
input rows are deduplicated by ID, null text is treated as empty, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thawline.llm import queries
from thawline.llm.decontamination import compute_contamination
from thawline.llm.frames import build_lookup, deduplicate_by_key, checkpoint_to_scratch
from thawline.llm.jaccard import find_similar_groups
from thawline.llm.mixing import build_mixed_corpus


def _exclude_rejected(docs: DataFrame, rejected_docs: DataFrame) -> DataFrame:
    rejected_lookup = build_lookup(
        rejected_docs.select("doc_id"), ["doc_id"], "rejected"
    )
    return rejected_lookup.join(
        deduplicate_by_key(docs, "doc_id", "text"), None, "left_anti"
    ).to(docs.schema)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score below the toxicity threshold. If there are no training labels, all are kept."""
    score = queries.train_standard_toxicity_model(spark, sf_dir).score(F.col("text"))
    return deduplicate_by_key(docs, "doc_id", "text").filter(
        score < queries.TOXIC_SCORE
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each group of exact or near duplicates. Documents with no words are always kept."""
    return _exclude_rejected(
        docs, find_similar_groups(docs).filter(F.col("component_id") != F.col("doc_id"))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in which benchmark passages account for less than 5% of the words."""
    benchmark = queries.read_corpus_table(spark, sf_dir, "benchmark")
    return _exclude_rejected(
        docs, compute_contamination(docs, benchmark).filter("contaminated")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled copy of a document, truncated to its source's budget. Empty documents are dropped."""
    mixed_docs = build_mixed_corpus(docs, queries.build_standard_mix(docs))
    if "n_chars" not in docs.columns:
        return mixed_docs
    return mixed_docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows, including duplicates, to Huffman-coded token files and return the index read back from them."""
    return queries.build_standard_token_index(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
    ("token_files", write_tokens),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to the shared scratch directory."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_to_scratch(stage(spark, docs, sf_dir), name)
    return docs
