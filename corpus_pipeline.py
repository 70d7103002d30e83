"""Turn raw documents into packed training sequences with two quality filters, two deduplication stages and packing.

Each stage consumes the previous stage's output. All but the last only filter rows, preserving every input column
and value. Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from quotemill.llm.exact_dedup import drop_exact_duplicates
from quotemill.llm.frames import store
from quotemill.llm.near_dedup import drop_near_duplicates
from quotemill.llm.quality_classifier import drop_low_quality
from quotemill.llm.quality_rules import filter_by_rules
from quotemill.llm.queries import (
    train_corpus_quality_model,
    read_table,
    pack_training_pieces,
)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts. Duplicate rows get the same result."""
    return filter_by_rules(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a low quality score. Null text is scored as empty, and duplicate rows get the same score.

    The model is trained on the raw documents in ``sf_dir`` because the rules leave too few negative examples.
    """
    return drop_low_quality(docs, train_corpus_quality_model(spark, sf_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then lowest id. Null counts as empty."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's token ids into sequences. Long texts are split; a null text yields only the end token."""
    return pack_training_pieces(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
