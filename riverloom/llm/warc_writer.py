"""Write web pages to Zstandard WARC archives, deduplicating identical payloads."""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverloom.llm.warc_reader import BLANK_LINE
from riverloom.llm.warc_splits import (
    DICTIONARY_MAGIC,
    SKIPPABLE_HEADER,
    resolve_filesystem,
)
from riverloom.llm.words import chunk_bounds
from riverloom.operators.skew import lookup_join
from riverloom.runtime import (
    get_file_system,
    aliased_columns,
    qualify_path,
    save,
    ensure_parallelism,
)

_PAGE_URN = "urn:page:"

# Standard WARC profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")

# Each archive's compression dictionary is trained on this many bytes of its first records.
_SAMPLE_BYTES = 1 << 20
_DICTIONARY_BYTES = 32 << 10


def write_warc(
    pages_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = 64 << 20,
) -> int:
    """Write one WARC record per ``page_id, url, html`` row to a new ``folder`` and return the record count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ID becomes
    the response record and the others become revisit records referencing it. Null HTML is written as an empty
    payload, HTML is never truncated, and a missing URL falls back to the page's URN. Rows with a null ID are
    dropped, duplicate rows are each written, empty input leaves the folder empty, and other columns are ignored.

    Each task rolls over to a new archive after ``archive_bytes`` of records, so every archive can be read in full.
    Archives are written to a temporary path and then renamed. Pages are sorted within each partition, so retries
    are idempotent: a retried task overwrites its own files, and readers never see duplicate or partial output.
    """
    spark = pages_df.sparkSession
    fs, path = get_file_system(spark, folder)
    if fs.exists(path):
        raise FileExistsError(f"{folder} exists already")
    fs.mkdirs(path)

    payloads_df = pages_df.filter("page_id IS NOT NULL").selectExpr(
        "page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    payloads_df = payloads_df.selectExpr(
        "*", "unhex(sha2(payload, 256)) AS content_key"
    )
    keys_df = save(
        payloads_df.filter(f"length(payload) >= {min_revisit_bytes}").drop("payload")
    ).df
    responses_df = (
        keys_df.groupBy("content_key")
        .agg(*aliased_columns(response="max(struct(page_id, url))", copies="count(1)"))
        .filter("copies > 1")
        .selectExpr(
            "content_key",
            "response.page_id AS response_id",
            "response.url AS response_url",
        )
    )
    revisits = save(
        lookup_join(keys_df, save(responses_df), "content_key")
        .filter("page_id < response_id")
        .drop("url")
        .distinct()
    )
    records_df = ensure_parallelism(payloads_df).join(
        revisits.side(), ["page_id", "content_key"], "left"
    )
    records_df = records_df.sortWithinPartitions("page_id", "content_key", "url").drop(
        "content_key"
    )

    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write_partition = partial(
        _write_partition, qualify_path(spark, folder), date, archive_bytes
    )
    return (
        records_df.mapInArrow(write_partition, "records long")
        .agg(F.sum("records"))
        .first()[0]
        or 0
    )


def parse_page_id(record_id: Column | str) -> Column:
    """Extract the page ID from a record ID written by :func:`write_warc`. Other record IDs yield null."""
    return F.regexp_extract(record_id, f"^<{_PAGE_URN}(-?[0-9]+)>$", 1).try_cast("long")


def _write_partition(
    folder: str, date: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[start:end]
        for batch in batches
        for start, end in chunk_bounds(batch["payload"])
    )
    records = (
        _serialize_record(date, **page)
        for chunk in chunks
        for page in chunk.to_pylist()
    )
    for file_index, first_record in enumerate(records):
        fs, path = resolve_filesystem(folder)
        temp_path = f"{path}/.draft-{uuid.uuid4().hex}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_SAMPLE_BYTES
        ) as stream:
            count = write_archive(
                _take_up_to_bytes(archive_bytes, chain([first_record], records)), stream
            )
        fs.move(
            temp_path,
            f"{path}/pages-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.zst",
        )
        yield pa.record_batch({"records": [count]})


def _take_up_to_bytes(byte_budget: int, records: Iterator[bytes]) -> Iterator[bytes]:
    """Yield records until their total size reaches or exceeds ``byte_budget``."""
    for record in records:
        yield record
        if (byte_budget := byte_budget - len(record)) <= 0:
            return


def write_archive(records: Iterator[bytes], stream: BinaryIO) -> int:
    """Write a dictionary frame followed by one frame per record, and return the record count."""
    sample = list(_take_up_to_bytes(_SAMPLE_BYTES, records))
    sample_bytes = sum(map(len, sample))
    try:
        dictionary = zstandard.train_dictionary(
            min(_DICTIONARY_BYTES, sample_bytes // 8), sample, k=256, d=8, f=18
        )
    except zstandard.ZstdError:
        # Too few records to train on, so fall back to the first bytes of the sample as a raw dictionary.
        dictionary = zstandard.ZstdCompressionDict(b"".join(sample)[:1024])
    compressed_dict = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    stream.write(
        struct.pack(SKIPPABLE_HEADER, DICTIONARY_MAGIC, len(compressed_dict))
        + compressed_dict
    )
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    count = 0
    for count, record in enumerate(chain(sample, records), start=1):
        stream.write(compressor.compress(record))
    return count


def _serialize_record(
    date: str,
    page_id: int,
    url: str | None,
    payload: bytes,
    response_id: int | None,
    response_url: str | None,
) -> bytes:
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    headers = {
        "WARC-Type": "response" if response_id is None else "revisit",
        "WARC-Record-ID": f"<{_PAGE_URN}{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(url, page_id),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
    }
    if response_id is None:
        block += payload
    else:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = f"<{_PAGE_URN}{response_id}>"
        headers["WARC-Refers-To-Target-URI"] = _target_uri(response_url, response_id)
        headers["WARC-Refers-To-Date"] = date
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    )
    return b"".join([header_text.encode(), BLANK_LINE, block, BLANK_LINE])


def _target_uri(url: str | None, page_id: int) -> str:
    return (
        _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), url)
        if url
        else f"{_PAGE_URN}{page_id}"
    )
