"""Reader for Zstandard WARC archives: a dictionary in a leading skippable frame, then one frame per record."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from riverloom.llm.warc_splits import (
    DICTIONARY_MAGIC,
    SKIPPABLE_HEADER_BYTES,
    SKIPPABLE_MAGICS,
    Split,
    find_splits,
    open_archive,
    parse_skippable_header,
)
from riverloom.runtime import save

_FRAME_START = re.compile(re.escape(zstandard.FRAME_HEADER))

BLANK_LINE = b"\r\n\r\n"

# Versions and record types defined by the WARC standard. Untargeted types do not require a target URI.
_VERSIONS = ("WARC/1.0", "WARC/1.1")
_UNTARGETED_TYPES = ("warcinfo", "metadata")
_RECORD_TYPES = (
    *_UNTARGETED_TYPES,
    "response",
    "resource",
    "request",
    "revisit",
    "conversion",
    "continuation",
)

_MANDATORY_FIELDS = {
    "warc-type": re.compile("|".join(_RECORD_TYPES)),
    "warc-record-id": re.compile(r"<[^\s<>]+:[^\s<>]+>"),
    "warc-date": re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?"),
    "content-length": re.compile("[0-9]{1,18}"),
}
_HEADER_FOLD = re.compile(r"\r\n[ \t]+")
_HTTP_CONTENT_LENGTH = re.compile(
    rb"\r\ncontent-length:[ \t]*([0-9]{1,18})\b", re.IGNORECASE
)

_FEED_BYTES = 4 << 10
_BATCH_BYTES = 8 << 20

RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
        "refers_to": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "problem": pa.string(),
    }
)
_SPLIT_SCHEMA = pa.schema(
    {"path": pa.string()} | dict.fromkeys(Split._fields, pa.int64())
)


class WarcError(ValueError):
    """Raised when an archive or record is malformed."""


def read_warc(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    max_record_bytes: int = 1 << 30,
    split_bytes: int | None = None,
) -> DataFrame:
    """Read the ``*.warc.zst`` files under ``path`` into one ``RECORD_SCHEMA`` row per record.

    Validates mandatory headers, the content length, the record terminator and any digests. With ``strict``,
    a corrupt record raises an error. Otherwise it produces a row with only ``path``, ``offset`` and ``problem``
    set, and reading resumes at the next frame. Header names are lowercased. A revisit record has an empty
    ``payload``, while its ``payload_bytes`` and ``payload_digest`` describe the payload it references. An empty
    directory or archive produces no rows.

    The read strategy does not depend on archive size. By default Spark loads each archive in full, which works
    on any storage backend but is limited to 2 GB per file. With ``split_bytes``, tasks instead read frame-aligned
    splits of about that size through PyArrow file systems, keeping memory usage bounded.
    """
    files_df = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc.zst", recursiveFileLookup="true"
    )

    def decode_records(source_df: DataFrame, records_of: Callable) -> DataFrame:
        return source_df.mapInArrow(
            partial(_decode_batches, records_of, strict, max_record_bytes),
            from_arrow_schema(RECORD_SCHEMA),
        )

    if split_bytes is None:
        return decode_records(files_df.select("path", "content"), _read_archive_records)
    paths_df = files_df.select("path").repartition(max(files_df.count(), 1))
    splits = save(
        paths_df.mapInArrow(
            partial(_plan_splits, split_bytes), from_arrow_schema(_SPLIT_SCHEMA)
        )
    )
    return decode_records(
        splits.df.repartition(max(splits.rows, 1)), _read_split_records
    )


def _plan_splits(
    split_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch["path"].to_pylist():
            with open_archive(path) as archive:
                rows = [
                    split._asdict() | {"path": path}
                    for split in find_splits(archive, split_bytes)
                ]
            yield pa.RecordBatch.from_pylist(rows, _SPLIT_SCHEMA)


def _read_archive_records(archives: pa.RecordBatch, limit: int) -> Iterator[dict]:
    for path, content in zip(archives["path"].to_pylist(), archives["content"]):
        for record in decode_archive(memoryview(content.as_buffer()).cast("B"), limit):
            yield record | {"path": path}


def _read_split_records(splits: pa.RecordBatch, limit: int) -> Iterator[dict]:
    """Decode each split with its dictionary prepended. Only the split containing a dictionary reports its errors."""
    for row in splits.to_pylist():
        path, split = row.pop("path"), Split(**row)
        with open_archive(path) as archive:
            dictionary = archive.read_at(
                split.dictionary_end - split.dictionary_start, split.dictionary_start
            )
            frames = dictionary + archive.read_at(split.end - split.start, split.start)
        for record in decode_archive(memoryview(frames), limit):
            if (offset := record["offset"] - len(dictionary)) >= 0:
                yield record | {"path": path, "offset": split.start + offset}


def _decode_batches(
    records_of: Callable, strict: bool, limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for record in records_of(batch, limit):
            if strict and "problem" in record:
                raise WarcError(
                    f"{record['path']} at byte {record['offset']}: {record['problem']}"
                )
            rows.append(record)
            buffered_bytes += len(record.get("payload", b"")) + _FEED_BYTES
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def decode_archive(
    archive: memoryview | bytes, max_record_bytes: int = 1 << 30
) -> Iterator[dict]:
    """Yield the records of an archive, plus an ``offset`` and ``problem`` entry for each corrupt byte range."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(archive):
        end = None
        try:
            magic, size = parse_skippable_header(
                archive[offset : offset + SKIPPABLE_HEADER_BYTES]
            )
            if magic not in SKIPPABLE_MAGICS:
                record, end = _decompress_frame(
                    decompressor, archive, offset, max_record_bytes
                )
                yield parse_record(record) | {"offset": offset}
            elif offset + SKIPPABLE_HEADER_BYTES + size > len(archive):
                raise WarcError("a skippable frame is cut off")
            else:
                end = offset + SKIPPABLE_HEADER_BYTES + size
                if magic == DICTIONARY_MAGIC:
                    decompressor = _make_decompressor(
                        bytes(archive[end - size : end]), max_record_bytes
                    )
        except (WarcError, zstandard.ZstdError) as error:
            yield {"offset": offset, "problem": str(error)}
        if end is None:
            next_frame = _FRAME_START.search(archive, offset + 1)
            end = next_frame.start() if next_frame else len(archive)
        offset = end


def _make_decompressor(dict_data: bytes, limit: int) -> zstandard.ZstdDecompressor:
    """Create a decompressor from a dictionary that is stored either raw or as a compressed frame."""
    if dict_data.startswith(zstandard.FRAME_HEADER):
        dict_data, _ = _decompress_frame(
            zstandard.ZstdDecompressor(), dict_data, 0, limit
        )
    return zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dict_data)
    )


def _decompress_frame(
    decompressor: zstandard.ZstdDecompressor,
    data: memoryview | bytes,
    offset: int,
    limit: int,
) -> tuple[bytes, int]:
    """Decompress the frame at ``offset`` and return its content and end offset."""
    frame = decompressor.decompressobj()
    content = bytearray()
    while not frame.eof:
        if offset >= len(data):
            raise WarcError("a frame is cut off")
        chunk = data[offset : offset + _FEED_BYTES]
        content += frame.decompress(chunk)
        offset += len(chunk)
        if len(content) > limit:
            raise WarcError(f"a frame holds more than {limit} bytes")
    return bytes(content), offset - len(frame.unused_data)


def parse_record(record: bytes) -> dict:
    """Validate and parse a decompressed frame, which must contain exactly one WARC record."""
    raw_headers, separator, body = record.partition(BLANK_LINE)
    version, *lines = _HEADER_FOLD.sub(" ", raw_headers.decode(errors="replace")).split(
        "\r\n"
    )
    if version not in _VERSIONS or not separator:
        raise WarcError("no WARC header")
    headers = _parse_headers(lines)
    length = int(headers["content-length"])
    if body[length:] != BLANK_LINE:
        raise WarcError(f"the record does not end after its content-length of {length}")

    block = payload = body[:length]
    http_head = None
    if headers.get("content-type", "").lower().startswith("application/http"):
        http_head, _, payload = block.partition(BLANK_LINE)
    _check_digest(headers, "warc-block-digest", block)
    payload_bytes = len(payload)
    if headers["warc-type"] == "revisit":
        length_match = _HTTP_CONTENT_LENGTH.search(http_head or b"")
        payload_bytes = int(length_match[1]) if length_match else None
    elif "warc-truncated" not in headers and "warc-segment-number" not in headers:
        _check_digest(headers, "warc-payload-digest", payload)
    return {
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "target_uri": headers.get("warc-target-uri"),
        "refers_to": headers.get("warc-refers-to"),
        "headers": headers,
        "http_head": http_head,
        "payload": payload,
        "payload_bytes": payload_bytes,
        "payload_digest": headers.get("warc-payload-digest"),
    }


def _parse_headers(lines: list[str]) -> dict[str, str]:
    headers: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        if not colon or not name or name in headers and name in _MANDATORY_FIELDS:
            raise WarcError(f"bad header line {line[:40]!r}")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    for name, pattern in _MANDATORY_FIELDS.items():
        if not pattern.fullmatch(headers.get(name, "")):
            raise WarcError(f"{name} is missing or malformed")
    if headers["warc-type"] not in _UNTARGETED_TYPES and not headers.get(
        "warc-target-uri"
    ):
        raise WarcError("warc-target-uri is missing")
    if headers["warc-type"] == "revisit" and "warc-profile" not in headers:
        raise WarcError("warc-profile is missing")
    return headers


def _check_digest(headers: dict[str, str], header_name: str, content: bytes) -> None:
    algorithm, _, expected = headers.get(header_name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        actual = hashlib.new(algorithm, content)
        base32 = base64.b32encode(actual.digest()).decode().lower()
        if expected.rstrip("=") not in (base32.rstrip("="), actual.hexdigest()):
            raise WarcError(f"{header_name} does not match")
