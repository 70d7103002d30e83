"""Store web pages in dictionary-compressed WARC archives with payload deduplication.

Records are compressed individually to allow random access. To offset the resulting loss in compression ratio, a
Zstandard dictionary is trained on a sample of the records and embedded in every file.

Tasks write directly to the target folder, using file names unique to each attempt, and emit each record's location.
Spark commits these locations as the ``index`` table, and only indexed files belong to the archive. At worst, a lost
executor therefore leaves orphan files.
"""

import hashlib
import re
import uuid
from base64 import b32encode
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quotemill.llm import warc_format
from quotemill.llm.batches import BATCH_BYTES, ROW_OVERHEAD_BYTES
from quotemill.llm.frames import text_or_empty
from quotemill.llm.warc_format import Record
from quotemill.runtime import materialize_as_table
from quotemill.sources.folders import HadoopFolder

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:blank"
SAMPLED_BYTES = 8 << 10

INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

_PAGE_ID = re.compile(r"<urn:quotemill:page:(-?\d+):")
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")
_BLANK_PAGE = {
    "page_id": None,
    "url": None,
    "payload": b"",
    "sha1": b"",
    "size": 0,
    "original": None,
}


class WebArchive:
    """A WARC archive in a folder that executors must be able to access via PyArrow (shared disk, HDFS, S3 or GCS)."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = HadoopFolder(spark, folder).uri

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 0,
        sample_records: int = 2000,
        dictionary_bytes: int = 112 << 10,
        file_bytes: int = 256 << 20,
        level: int = 3,
    ) -> "WebArchive":
        """Write one record per ``page_id, url, html`` row. An existing archive is never overwritten.

        The payload is the full HTML as UTF-8, or empty if null. Identical payloads of at least ``min_revisit_bytes``
        are deduplicated: the row with the highest id is a ``response`` and the rest are ``revisit`` records. Null ids
        sort lowest, and all rows tied for the highest id, including duplicates, are responses. A null or empty URL is
        written as ``about:blank``; spaces and control characters in URLs are percent-encoded. Other columns are
        ignored, and empty input produces no WARC files. The dictionary is trained on at most ``sample_records``
        records, with payloads truncated to 8 KiB.
        """
        folder = self._folder
        date = (
            f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        )
        payload = text_or_empty("html").cast("binary").alias("payload")
        df = pages.select(
            F.col("page_id").cast("long"), F.col("url").cast("string"), payload
        )
        df = df.withColumns(
            {"sha1": F.unhex(F.sha1("payload")), "size": F.length("payload")}
        )
        samples = [
            _build_record(page, date).to_bytes()
            for page in _sample_pages(df, sample_records)
        ]
        dictionary = warc_format.train_dictionary(samples, dictionary_bytes)

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            compress = warc_format.create_record_compressor(dictionary, level).compress
            frames = (
                (page["page_id"], compress(_build_record(page, date).to_bytes()))
                for page in _iter_rows(batches)
            )
            return _iter_record_batches(
                _write_frames(
                    frames,
                    folder,
                    warc_format.build_dictionary_frame(dictionary),
                    file_bytes,
                ),
                INDEX_SCHEMA,
            )

        entries = _deduplicate_payloads(df, min_revisit_bytes).mapInArrow(
            write_files, from_arrow_schema(INDEX_SCHEMA)
        )
        entries.write.parquet(f"{folder}/index")
        return self

    def index(self) -> DataFrame:
        """Return the location of each record's frame as ``page_id, file, offset, length``."""
        return self._spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
            f"{self._folder}/index"
        )

    def records(self) -> DataFrame:
        """Read all records as ``page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload``.

        A revisit record has a null payload, the size and digest of the original payload, and the response's page id
        in ``refers_to``. Raises an error if a response's payload does not match its digest.
        """
        folder = self._folder

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, path = _resolve_file_system(folder)
            for entry in _iter_rows(batches):
                with fs.open_input_file(f"{path}/{entry['file']}") as stream:
                    yield from _iter_record_batches(
                        map(_record_to_row, warc_format.read_records(stream)),
                        RECORD_SCHEMA,
                    )

        file_names = self.index().select("file").distinct()
        num_partitions = 2 * self._spark.sparkContext.defaultParallelism
        return file_names.repartition(num_partitions).mapInArrow(
            read_files, from_arrow_schema(RECORD_SCHEMA)
        )

    def records_at(self, entries: DataFrame) -> DataFrame:
        """Like :meth:`records`, but read only the frames referenced by the given :meth:`index` entries."""
        folder = self._folder

        def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            fs, path = _resolve_file_system(folder)
            for file_name, file_entries in groupby(
                _iter_rows(batches), itemgetter("file")
            ):
                with fs.open_input_file(f"{path}/{file_name}") as stream:
                    decompress = warc_format.open_archive(stream).decompress
                    for entry in file_entries:
                        frame = stream.read_at(entry["length"], entry["offset"])
                        yield _record_to_row(
                            warc_format.parse_record(decompress(frame))
                        )

        sorted_entries = entries.select(
            "file", "offset", "length"
        ).sortWithinPartitions("file", "offset")
        return sorted_entries.mapInArrow(
            lambda batches: _iter_record_batches(read_frames(batches), RECORD_SCHEMA),
            from_arrow_schema(RECORD_SCHEMA),
        )


def _sample_pages(df: DataFrame, sample_size: int) -> list[dict]:
    """Randomly sample up to ``sample_size`` truncated pages, plus a blank page so the result is never empty."""
    fraction = min(sample_size / max(df.count(), 1), 1.0)
    truncated = df.sample(fraction, seed=0).withColumn(
        "payload", F.substring("payload", 1, SAMPLED_BYTES)
    )
    pages = (
        truncated.orderBy("sha1", "page_id").limit(sample_size).toArrow().to_pylist()
    )
    return [_BLANK_PAGE | page for page in [{}, *pages]]


def _deduplicate_payloads(df: DataFrame, min_bytes: int) -> DataFrame:
    """Replace duplicate payloads with a reference to the ``original``. Uses SHA-256, as SHA-1 collisions can be crafted."""
    df = df.withColumn("content", F.unhex(F.sha2("payload", 256)))
    latest = F.max(F.struct("page_id", "url")).alias("original")
    groups = (
        df.where(F.col("size") >= min_bytes)
        .groupBy("content")
        .agg(latest, F.count("*").alias("copies"))
    )
    duplicates = materialize_as_table(groups.where("copies > 1").drop("copies"))
    is_revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(
        F.col("original.page_id")
    )
    output_cols = {
        "original": F.when(is_revisit, F.col("original")),
        "payload": F.when(~is_revisit, F.col("payload")),
    }
    return (
        df.join(duplicates, "content", "left").withColumns(output_cols).drop("content")
    )


def _build_record(page: dict, date: str) -> Record:
    digest = b32encode(page["sha1"]).decode()
    original = page["original"]

    def format_record_id(page_id: int | None) -> str:
        return (
            f"<urn:quotemill:page:{'' if page_id is None else page_id}:{date}:{digest}>"
        )

    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": format_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": format_record_id(original["page_id"]),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Truncated": "length",
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": str(page["size"]),
    }
    return Record(fields, http_headers, page["payload"] or b"")


def _encode_target_uri(url: str | None) -> str:
    return _UNSAFE_IN_URL.sub(lambda match: quote(match[0]), url or UNKNOWN_URL)


def _record_to_row(record: Record) -> dict:
    def parse_page_id(field: str) -> int | None:
        match = _PAGE_ID.match(record.fields.get(field, ""))
        return match and int(match[1])

    digest = record.fields["warc-payload-digest"].removeprefix("sha1:")
    is_revisit = record.fields["warc-type"] == "revisit"
    if (
        not is_revisit
        and b32encode(hashlib.sha1(record.payload).digest()).decode() != digest
    ):
        raise ValueError(
            f"The payload of {record.fields['warc-record-id']} does not match its digest"
        )
    return {
        "page_id": parse_page_id("warc-record-id"),
        "url": record.fields["warc-target-uri"],
        "record_type": record.fields["warc-type"],
        "refers_to": parse_page_id("warc-refers-to"),
        "payload_bytes": (
            int(record.http["content-length"]) if is_revisit else len(record.payload)
        ),
        "payload_digest": digest,
        "payload": None if is_revisit else record.payload,
    }


def _write_frames(
    frames: Iterator[tuple[int, bytes]], folder: str, header: bytes, file_bytes: int
) -> Iterator[dict]:
    """Write frames to new files, rolling over at ``file_bytes``, and yield an index entry per frame."""
    fs, path = _resolve_file_system(folder)
    for first in frames:
        file_name = f"{uuid.uuid4().hex}.warc.zst"
        offset = len(header)
        with fs.open_output_stream(
            f"{path}/{file_name}", compression=None, buffer_size=BATCH_BYTES
        ) as stream:
            stream.write(header)
            for page_id, frame in chain([first], frames):
                stream.write(frame)
                yield {
                    "page_id": page_id,
                    "file": file_name,
                    "offset": offset,
                    "length": len(frame),
                }
                offset += len(frame)
                if offset >= file_bytes:
                    break


def _resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", folder), safe="/:@"))


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 64):
            yield from batch[start : start + 64].to_pylist()


def _iter_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += ROW_OVERHEAD_BYTES + len(row.get("payload") or b"")
        if buffered_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
