"""Queries that run each operator on a full table, given a Spark session and a data directory.

Results report counts and digests instead of texts and token ids. Output files go under the shared scratch directory.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.exact_dedup import normalize_for_dedup, mark_exact_duplicates
from quotemill.llm.frames import text_or_empty
from quotemill.llm.language_id import identify_language, train_language_model
from quotemill.llm.near_dedup import cluster_near_duplicates
from quotemill.llm.packing import pack_documents
from quotemill.llm.pieces import sample_pieces
from quotemill.llm.quality_classifier import (
    QualityModel,
    score_quality,
    train_quality_model,
)
from quotemill.llm.quality_rules import apply_rules
from quotemill.llm.token_store import TokenStore, with_checksums
from quotemill.llm.tokenization import resolve_vocabulary_path
from quotemill.llm.warc import WebArchive
from quotemill.runtime import new_scratch_path
from quotemill.sources.inputs import input_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 1
SEQUENCE_TOKENS = 4096


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, name))


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a row's ``doc_id`` hashes to ``fold`` out of ``num_folds`` folds."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and whether it passes the quality rules."""
    results = apply_rules(read_table(spark, data_dir, "documents"))
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return results.select("doc_id", *count_cols, "base_failed", "kept")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_training_pieces(read_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def pack_training_pieces(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` with the default tokenizer and sequence length, and add a checksum for each piece."""
    pieces = pack_documents(
        docs, resolve_vocabulary_path(WORD_TOKENIZER), END_ID, SEQUENCE_TOKENS
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "piece",
        "start",
        "length",
        checksum,
        "sequence_id",
        "offset",
        "token_ids",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(3, 1)
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a new web archive and read back each page's record metadata."""
    archive = WebArchive(spark, new_scratch_path(spark, "archive")).write(
        read_table(spark, data_dir, "pages")
    )
    return archive.records().select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a quarter of the documents from training to measure accuracy."""
    scored = score_quality(
        read_table(spark, data_dir, "documents"),
        train_corpus_quality_model(spark, data_dir),
    )
    return scored.select(
        "doc_id", in_fold(4, 2).alias("held_out"), "score", "predicted"
    )


def train_corpus_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a quality model using only the positive labels, excluding held-out documents."""
    docs, labels = (
        read_table(spark, data_dir, name).filter(~in_fold(4, 2))
        for name in ("documents", "labels")
    )
    return train_quality_model(docs, labels.filter("quality = 1"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to a new token store and read back their offsets, token counts and checksums."""
    docs = read_table(spark, data_dir, "documents")
    store = TokenStore(spark, new_scratch_path(spark, "tokens")).write(
        docs, resolve_vocabulary_path(WORD_TOKENIZER), END_ID
    )
    return with_checksums(store.documents())


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the id of the group's retained document."""
    marked = mark_exact_duplicates(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = F.sha2(normalize_for_dedup(text_or_empty()), 256).alias("text_sha256")
    return marked.select("doc_id", "keep_id", "group_size", "kept", digest)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is retained."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled SentencePiece ids and whether they decode to the original text."""
    encoded = sample_pieces(
        read_table(spark, data_dir, "documents"), resolve_vocabulary_path(PIECE_MODEL)
    )
    return encoded.select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_pieces"),
        "piece_ids",
        "lossless",
    )
