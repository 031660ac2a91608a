"""Tests for reading and writing WARC archives. The valid and corrupt records defined here are synthetic."""

import base64
import hashlib
import io
import random
import struct

import pyarrow as pa
import pytest
import zstandard

from riverloom.llm import jobs
from riverloom.llm.warc_reader import decode_archive, read_warc
from riverloom.llm.warc_splits import find_splits
from riverloom.llm.warc_writer import parse_page_id, write_archive, write_warc
from tests.llm.support import (
    generate_random_words,
    get_physical_plan,
    read_sample_rows,
    with_clashing_columns,
)


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(payload=b"body"):
    header = (
        "WARC/1.0\r\nWARC-Type: resource\r\nwarc-record-id: <urn:x:1>\r\nWARC-Date: 2024-01-01T00:00:00Z\r\n"
        f"WARC-Target-URI: http://a.example/\r\nX-Note: folded\r\n\tline\r\nWARC-Block-Digest: sha1:{digest(payload)}"
        f"\r\nContent-Length: {len(payload)}\r\n\r\n"
    )
    return header.encode() + payload + b"\r\n\r\n"


def make_skippable_frame(magic, content):
    return struct.pack("<II", magic, len(content)) + content


@pytest.mark.parametrize("stored", [None, bytes, zstandard.compress])
def test_decodes_archives_from_third_party_writers(stored):
    payloads = [
        " ".join(generate_random_words(50, seed)).encode() for seed in range(200)
    ] + [b"", record()]
    dictionary = stored and zstandard.train_dictionary(
        2000, [record(payload) for payload in payloads]
    )
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    )
    dictionary_frame = (
        make_skippable_frame(0x184D2A5D, stored(dictionary.as_bytes()))
        if stored
        else b""
    )
    frames = (compressor.compress(record(payload)) for payload in payloads)
    records = list(
        decode_archive(
            dictionary_frame
            + make_skippable_frame(0x184D2A50, b"extension").join(frames)
        )
    )
    assert [decoded["payload"] for decoded in records] == payloads
    assert (
        records[0]["offset"] == len(dictionary_frame)
        and records[0]["headers"]["x-note"] == "folded line"
    )


@pytest.mark.parametrize(
    "damaged, problem",
    [
        (record().replace(b"WARC/1.0", b"HTTP/1.1"), "no WARC header"),
        (record().replace(b"Length: 4", b"Length: 3"), "does not end"),
        (record().replace(b"Length: 4", b"Length: 99"), "does not end"),
        (
            record().replace(b"Length: 4", b"Length: -4"),
            "content-length is missing or malformed",
        ),
        (record().replace(b"WARC-Date", b"Date"), "warc-date"),
        (record().replace(b"resource", b"other"), "warc-type"),
        (record().replace(b"WARC-Target", b"Target"), "warc-target-uri"),
        (record().replace(b"X-Note:", b"X-Note"), "bad header line"),
        (record().replace(b"body", b"bodx"), "digest does not match"),
        (record() * 2, "does not end"),
    ],
)
def test_reports_malformed_record_and_continues_reading(damaged, problem):
    malformed_record, valid_record = decode_archive(
        zstandard.compress(damaged) + zstandard.compress(record())
    )
    assert problem in malformed_record["problem"] and valid_record["payload"] == b"body"


def test_corrupt_frames_are_reported_or_raise_in_strict_mode(spark, tmp_path):
    stream = io.BytesIO()
    write_archive(
        iter([record(b"one"), record(b"two"), record(b"three"), record(b"four")]),
        stream,
    )
    archive = bytearray(stream.getvalue())
    assert (
        "more than 100 bytes"
        in next(decode_archive(zstandard.compress(record()), 100))["problem"]
    )
    archive[list(decode_archive(archive))[2]["offset"] - 2] ^= 0xFF
    (tmp_path / "damaged.warc.zst").write_bytes(archive[:-3])
    rows = read_warc(spark, str(tmp_path), strict=False).orderBy("offset").collect()
    assert [row.payload for row in rows] == [
        b"one",
        None,
        b"three",
        None,
    ] and "cut off" in rows[3].problem
    with pytest.raises(Exception, match="damaged.warc.zst at byte"):
        read_warc(spark, str(tmp_path)).collect()


def build_warc_archive(payloads):
    write_archive(map(record, payloads), stream := io.BytesIO())
    return stream.getvalue()


def test_splits_align_with_record_boundaries_and_ignore_embedded_frames(monkeypatch):
    monkeypatch.setattr("riverloom.llm.warc_splits._WINDOW_BYTES", 100)
    random_bytes = random.Random(1).randbytes(200_000)
    embedded_frame = zstandard.compress(record())
    frames = [
        zstandard.compress(record(payload))
        for payload in (b"", random_bytes + embedded_frame * 2, bytes(500_000))
    ]
    assert embedded_frame in frames[1]
    frames.append(zstandard.ZstdCompressor(write_checksum=True).compress(record()))
    archive = b"".join(frames)
    assert [
        archive[split.start : split.end]
        for split in find_splits(pa.BufferReader(archive), 1)
    ] == frames


@pytest.mark.parametrize("damaged", [False, True])
def test_large_archive_split_across_partitions_matches_unsplit_read(
    spark, tmp_path, damaged
):
    payloads = [
        " ".join(generate_random_words(80, seed)).encode() for seed in range(300)
    ]
    archive = bytearray(
        build_warc_archive(payloads[:200]) + build_warc_archive(payloads[200:])
    )
    if damaged:
        for i, decoded in enumerate(list(decode_archive(archive))[5::11]):
            archive[decoded["offset"] + i] ^= 0xFF
        del archive[-3:]
    (tmp_path / "two in one 100%.warc.zst").write_bytes(archive)
    (tmp_path / "small.warc.zst").write_bytes(build_warc_archive([b"small"]))
    unsplit_df, split_df = (
        read_warc(spark, str(tmp_path), not damaged, split_bytes=size)
        for size in (None, 10_000)
    )
    rows = split_df.orderBy("path", "offset").collect()
    assert rows == unsplit_df.orderBy("path", "offset").collect()
    assert (
        any(row.problem for row in rows)
        if damaged
        else [row.payload for row in rows] == [b"small", *payloads]
    )
    assert split_df.selectExpr("spark_partition_id()").distinct().count() > 10


def create_pages_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def test_pages_round_trip_and_duplicates_become_revisit_records(
    spark, tmp_path, without_broadcasts
):
    long_page = "é\r\n\r\n" * 1_000_000
    rows = [
        (1, "http://a.example/ x\r\nWARC-Type: y", "same"),
        (9, None, "same"),
        (-4, "", "same"),
        (-4, "", "same"),
    ]
    rows += [
        (2, "u:2", None),
        (3, "u:3", ""),
        (5, "u:5", long_page),
        (None, "u:6", "same"),
    ]
    output_dir = str(tmp_path / "my archives 100%")
    assert (
        write_warc(create_pages_df(spark, rows), output_dir, min_revisit_bytes=1) == 7
    )
    records = (
        read_warc(spark, output_dir)
        .select(parse_page_id("record_id"), parse_page_id("refers_to"), "*")
        .collect()
    )
    assert sorted(
        (row[0], row[1], row.record_type, row.payload_bytes, row.payload)
        for row in records
    ) == [
        *[(page_id, 9, "revisit", 4, b"") for page_id in (-4, -4, 1)],
        (2, None, "response", 0, b""),
        (3, None, "response", 0, b""),
        (5, None, "response", 6_000_000, long_page.encode()),
        (9, None, "response", 4, b"same"),
    ]
    assert {row.target_uri for row in records} >= {
        "http://a.example/%20x%0D%0AWARC-Type:%20y",
        "urn:page:9",
    }
    with pytest.raises(FileExistsError):
        write_warc(create_pages_df(spark, rows), output_dir)


def test_archive_writes_are_idempotent_on_task_retry(spark, tmp_path, monkeypatch):
    dataframe_cls = type(spark.range(0))
    original_first = dataframe_cls.first
    with monkeypatch.context() as patch:
        patch.setattr(
            dataframe_cls, "first", lambda df: original_first(df) and original_first(df)
        )
        write_warc(
            create_pages_df(
                spark, [(page_id, None, f"page {page_id}") for page_id in range(20)]
            ),
            str(tmp_path / "twice"),
        )
    assert read_warc(spark, str(tmp_path / "twice")).count() == 20


def test_archives_roll_over_at_size_limit_and_use_requested_read_strategy(
    spark, tmp_path
):
    rows = [
        (page_id, None, " ".join(generate_random_words(400, page_id)))
        for page_id in range(60)
    ]
    assert (
        write_warc(
            create_pages_df(spark, rows).coalesce(1),
            str(tmp_path / "rolled"),
            archive_bytes=20_000,
        )
        == 60
    )
    sizes = [path.stat().st_size for path in (tmp_path / "rolled").iterdir()]
    assert len(sizes) > 7 and max(sizes) < 20_000
    for split_bytes in (None, min(sizes) + 1):
        records_df = read_warc(spark, str(tmp_path / "rolled"), split_bytes=split_bytes)
        actual = sorted(
            records_df.select(parse_page_id("record_id"), "payload").collect()
        )
        assert actual == [(page_id, text.encode()) for page_id, _, text in rows]
        assert "Union" not in get_physical_plan(records_df) and (
            "binaryFile" in get_physical_plan(records_df)
        ) == (split_bytes is None)


def test_empty_input_writes_no_records(spark, tmp_path):
    assert write_warc(create_pages_df(spark, []), str(tmp_path / "none")) == 0
    assert read_warc(spark, str(tmp_path / "none")).count() == 0


def test_archive_pages_reports_every_page(spark, sample, tmp_path):
    sample_pages = read_sample_rows(sample, "pages")
    rows = [(row["page_id"], row["url"], row["html"]) for row in sample_pages] + [
        (-2, None, None),
        (-1, None, ""),
    ]
    create_pages_df(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))
    expected = [
        (page_id, len(html.encode()), digest(html.encode()), "response", None)
        for page_id, _, html in rows[:-2]
    ]
    expected += [
        (-2, 0, digest(b""), "revisit", -1),
        (-1, 0, digest(b""), "response", None),
    ]
    assert sorted(
        jobs.archive_pages(spark, str(tmp_path), str(tmp_path / "warc")).collect()
    ) == sorted(expected)
    assert {path.read_bytes()[:4].hex() for path in (tmp_path / "warc").iterdir()} == {
        "5d2a4d18"
    }
