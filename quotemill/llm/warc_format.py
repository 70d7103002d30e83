"""Read and write WARC 1.1 records as ``.warc.zst``: a dictionary in a skippable frame, then one frame per record."""

import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO, NamedTuple

import zstandard

# The skippable frame that holds the dictionary starts with this magic number, followed by the content length.
DICTIONARY_MAGIC = 0x184D2A5D
FRAME_HEADER = "<II"
FRAME_HEADER_BYTES = struct.calcsize(FRAME_HEADER)
READ_BYTES = 16 << 10

_BLANK_LINE = b"\r\n\r\n"


class Record(NamedTuple):
    """A WARC record: its header ``fields``, the ``http`` headers of its content block, and its payload."""

    fields: Mapping[str, str]
    http: Mapping[str, str]
    payload: bytes

    def to_bytes(self) -> bytes:
        block = _encode_headers("HTTP/1.1 200 OK", self.http) + self.payload
        fields = {
            **self.fields,
            "Content-Type": "application/http;msgtype=response",
            "Content-Length": len(block),
        }
        return _encode_headers("WARC/1.1", fields) + block + _BLANK_LINE


def parse_record(data: bytes) -> Record:
    """Parse a single WARC record, lowercasing all field and header names."""
    warc_header, _, rest = data.partition(_BLANK_LINE)
    fields = _fields(warc_header)
    if (
        not warc_header.startswith(b"WARC/")
        or rest[int(fields["content-length"]) :] != _BLANK_LINE
    ):
        raise ValueError("A frame does not hold exactly one WARC record")
    block = rest.removesuffix(_BLANK_LINE)
    if not fields.get("content-type", "").startswith("application/http"):
        return Record(fields, {}, block)
    http_header, _, payload = block.partition(_BLANK_LINE)
    return Record(fields, _fields(http_header), payload)


def train_dictionary(records: Sequence[bytes], max_bytes: int) -> bytes:
    """Train a dictionary of at most ``max_bytes``. Small inputs are repeated because training needs many samples."""
    samples = list(records) * -(-100 // len(records))
    return zstandard.train_dictionary(max_bytes, samples, k=1024, d=8).as_bytes()


def build_dictionary_frame(dictionary: bytes) -> bytes:
    compressed = zstandard.compress(dictionary)
    return struct.pack(FRAME_HEADER, DICTIONARY_MAGIC, len(compressed)) + compressed


def create_record_compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )


def open_archive(stream: BinaryIO) -> zstandard.ZstdDecompressor:
    """Return a decompressor using the archive's dictionary, if any, and position the stream at the first record."""
    magic, size = struct.unpack(
        FRAME_HEADER, stream.read(FRAME_HEADER_BYTES).ljust(FRAME_HEADER_BYTES)
    )
    if magic != DICTIONARY_MAGIC:
        stream.seek(0)
        return zstandard.ZstdDecompressor()
    dictionary = stream.read(size)
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield each record, holding one in memory at a time. Raises an error if the archive is corrupt or truncated."""
    decompressor, data = open_archive(stream), b""
    while data := data or stream.read(READ_BYTES):
        frame_decoder = decompressor.decompressobj()
        chunks = [frame_decoder.decompress(data)]
        while not frame_decoder.eof:
            if not (data := stream.read(READ_BYTES)):
                raise ValueError("The archive ends inside a record")
            chunks.append(frame_decoder.decompress(data))
        yield parse_record(b"".join(chunks))
        data = frame_decoder.unused_data


def _encode_headers(first_line: str, fields: Mapping[str, object]) -> bytes:
    return (
        "\r\n".join(
            [first_line, *(f"{name}: {value}" for name, value in fields.items())]
        ).encode()
        + _BLANK_LINE
    )


def _fields(header: bytes) -> dict[str, str]:
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}
