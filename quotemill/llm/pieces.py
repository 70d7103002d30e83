"""SentencePiece encoding with reproducible segmentation sampling, and lossless decoding. Neither needs a shuffle."""

from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.batches import (
    BATCH_BYTES,
    to_binary_array,
    unpack_binary_array,
    to_list_array,
    sizes_to_offsets,
    slice_by_budget,
)
from quotemill.llm.frames import (
    cache_per_worker,
    make_text_udf,
    text_or_empty,
    with_struct_fields,
)
from quotemill.llm.piece_lattice import PieceSampler, read_vocabulary


def sample_pieces(
    docs: DataFrame,
    model_file: str | Path,
    alpha: float = 0.5,
    seed: int = 0,
    key_col: str = "doc_id",
) -> DataFrame:
    """Add ``piece_ids``, a sampled segmentation of the full ``text``, and ``lossless``, whether it round-trips.

    A row's ids depend only on its text, its ``key_col`` value and ``seed``, not on partitioning, retries or other rows.
    Use a different seed for each epoch. A higher ``alpha`` favours the most likely segmentation; equally likely ones
    are sampled equally often. Text is not normalised, and characters without a piece, including a literal space
    marker, use byte fallback.

    Null or empty text yields no ids, null keys are valid, duplicate rows get the same ids, and empty input yields empty
    output. Other columns are preserved unless an output column has the same name.
    """
    spark = docs.sparkSession
    model = Path(model_file).read_bytes()
    get_sampler = cache_per_worker(spark, PieceSampler, model, alpha)
    get_piece_bytes = _broadcast_piece_bytes(spark, model)

    def encode(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        ids = to_list_array(*get_sampler().sample(texts, seeds.to_numpy()))
        lossless = pc.equal(
            _decode_to_bytes(ids, get_piece_bytes()), texts.cast(pa.binary())
        )
        return pa.StructArray.from_arrays([ids, lossless], ["piece_ids", "lossless"])

    encode_udf = make_text_udf(encode, "piece_ids array<int>, lossless boolean")
    return with_struct_fields(
        docs,
        encode_udf(
            text_or_empty(), F.xxhash64(F.lit(seed), F.col(key_col).cast("string"))
        ),
    )


def decode_pieces(df: DataFrame, model_file: str | Path) -> DataFrame:
    """Decode ``piece_ids`` into a ``decoded`` text column.

    Null and empty lists decode to an empty string, and null and control ids are skipped. Invalid UTF-8 is replaced with
    U+FFFD. An id outside the vocabulary raises an error.
    """
    get_piece_bytes = _broadcast_piece_bytes(
        df.sparkSession, Path(model_file).read_bytes()
    )

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for chunk in slice_by_budget(_get_list_lengths(ids) + 1, BATCH_BYTES):
                yield _decode_to_bytes(ids[chunk], get_piece_bytes())

    return df.withColumn(
        "decoded",
        F.make_valid_utf8(F.arrow_udf(decode, "binary")("piece_ids").cast("string")),
    )


def _broadcast_piece_bytes(spark: SparkSession, model: bytes) -> Callable[[], pa.Array]:
    return cache_per_worker(spark, pa.array, read_vocabulary(model).spellings)


def _get_list_lengths(ids: pa.Array) -> np.ndarray:
    return pc.list_value_length(ids).fill_null(0).to_numpy()


def _decode_to_bytes(ids: pa.Array, piece_bytes: pa.Array) -> pa.Array:
    """Decode each list of ids to bytes, stripping the leading space added during encoding."""
    data, piece_offsets = unpack_binary_array(piece_bytes.take(ids.flatten()))
    decoded = to_binary_array(
        data, piece_offsets[sizes_to_offsets(_get_list_lengths(ids))]
    )
    return pc.if_else(
        pc.starts_with(decoded, " "),
        pc.binary_replace_slice(decoded, 0, 1, b""),
        decoded,
    )
