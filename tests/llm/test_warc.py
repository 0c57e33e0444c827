import gzip
import io
import re
import tracemalloc
from datetime import UTC, datetime
from hashlib import sha256

import pytest
from pyspark.errors import PythonException

from cardwarden.llm import jobs, warc
from tests.llm.corpus import PAGES, generate_text, with_conflicting_columns
from tests.support import to_multiset, create_df, run_query, write_table

# Synthetic pages, including a body and a URL that mimic WARC record syntax.
EDGE_CASE_PAGES = [
    (5, "https://a.example/1", "é" * 50),
    (3, "https://a.example/2", "é" * 50),
    (4, None, "é" * 50),
    (6, "https://a.example/short", "x" * 99),
    (7, "https://a.example/short", "x" * 99),
    (8, "https://a.example/null", None),
    (9, "", ""),
    (
        10,
        "http://ü.example/a b\r\nWARC-Type: x",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0",
    ),
    (11, "https://a.example/long", generate_text(1, 60_000)),
    (12, "https://a.example/long", generate_text(1, 60_000)),
]


def record(block: bytes, *extra_headers: str) -> bytes:
    header_lines = [
        "WARC/1.0",
        "WARC-Record-ID: <urn:x>",
        f"Content-Length: {len(block)}",
        *extra_headers,
    ]
    return "\r\n".join([*header_lines, "", ""]).encode() + block + b"\r\n\r\n"


def test_round_trip_job_matches_reference_sql(compiled, sample_dir, tmp_path):
    write_table(tmp_path, PAGES, EDGE_CASE_PAGES)
    for data_dir in (sample_dir, str(tmp_path)):
        expected = run_query(data_dir, jobs.ARCHIVED_PAGES_SQL)
        assert to_multiset(jobs.warc_round_trip(compiled, data_dir)) == to_multiset(
            expected
        )
    assert sorted(filter(None, expected["refers_to"].to_pylist())) == [3, 3, 11]


def test_chunks_contain_payload_and_running_digest(wide, tmp_path):
    pages_df = with_conflicting_columns(create_df(wide, PAGES, EDGE_CASE_PAGES))
    chunks_df = warc.chunk_pages(pages_df, chunk_bytes=7_001)
    files_df = warc.write_archives(
        chunks_df, str(tmp_path), min_revisit_bytes=2**40, file_bytes=1
    )
    assert files_df.count() == len(EDGE_CASE_PAGES)
    payloads = dict.fromkeys((page[0] for page in EDGE_CASE_PAGES), b"")
    for row in (
        warc.read_archives(files_df, str(tmp_path), 5_000).orderBy("chunk_no").collect()
    ):
        accumulated = payloads[row.page_id] = payloads[row.page_id] + row.chunk
        assert len(row.chunk) <= 5_000
        assert (row.payload_bytes, row.payload_digest) == (
            len(accumulated),
            sha256(accumulated).hexdigest(),
        )
    assert payloads == {
        page_id: (html or "").encode() for page_id, _, html in EDGE_CASE_PAGES
    }


def test_write_produces_valid_warc_and_is_idempotent(spark, tmp_path):
    rows = [
        (None, "https://a.example/", "x" * 100),
        *[(1, "https://b.example/", "x" * 100)] * 2,
    ]
    contents = []
    for _ in range(2):
        chunks_df = warc.chunk_pages(create_df(spark, PAGES, rows), chunk_bytes=30)
        warc.write_archives(chunks_df, str(tmp_path), datetime(2024, 3, 1, tzinfo=UTC))
        contents.append(
            b"".join(gzip.decompress(f.read_bytes()) for f in tmp_path.iterdir())
        )
    assert contents[0] == contents[1]
    remaining, headers_by_type = contents[0], {}
    while remaining:
        raw_header, remaining = remaining.split(b"\r\n\r\n", 1)
        headers = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", raw_header.decode()))
        size = int(headers["Content-Length"])
        assert (
            raw_header.startswith(b"WARC/1.1")
            and remaining[size : size + 4] == b"\r\n\r\n"
        )
        assert (
            headers["WARC-Date"] == "2024-03-01T00:00:00Z"
            and headers["WARC-Type"] not in headers_by_type
        )
        headers_by_type[headers["WARC-Type"]], remaining = (
            headers,
            remaining[size + 4 :],
        )
    assert (
        headers_by_type["revisit"]["WARC-Refers-To"]
        == headers_by_type["response"]["WARC-Record-ID"]
    )
    assert headers_by_type["response"]["Page-ID"] == "1"


def test_reads_uncompressed_third_party_archive(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(
        record(b"a: b\r\n\r\nc", "warc-type:", "\twarcinfo")
    )
    files_df = create_df(spark, "file_path string", [("a.warc",)])
    (row,) = warc.read_archives(files_df, str(tmp_path)).collect()
    assert (row.record_type, row.page_id, row.chunk) == (
        "warcinfo",
        None,
        b"a: b\r\n\r\nc",
    )


def test_streams_large_record_with_bounded_memory():
    stream = gzip.open(io.BytesIO(gzip.compress(record(bytes(2**25)), 1)))
    tracemalloc.start()
    row_count = sum(1 for _ in warc.read_records(stream, warc.CHUNK_BYTES))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert row_count == 2**25 // warc.CHUNK_BYTES and peak_bytes < 2**21


# Deliberately corrupted records.
@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (record(b"payload")[:-8], "cut short"),
        (record(b"payload", f"WARC-Payload-Digest: sha256:{'0' * 64}"), "digest"),
        (record(b"payload") + b"stray\r\n", "no WARC record"),
    ],
)
def test_corrupt_record_raises_value_error(content, complaint):
    with pytest.raises(ValueError, match=complaint):
        list(warc.read_records(io.BytesIO(content), 4))


def test_record_with_missing_chunk_is_not_written(spark, tmp_path):
    chunks_df = warc.chunk_pages(
        create_df(spark, PAGES, EDGE_CASE_PAGES[:1]), 10
    ).filter("chunk_no != 3")
    with pytest.raises(PythonException, match="lacks a chunk"):
        warc.write_archives(chunks_df, str(tmp_path))
    assert not list(tmp_path.glob("*.gz"))


def test_empty_input_produces_no_records(spark, tmp_path):
    write_table(tmp_path, PAGES, [])
    assert jobs.warc_round_trip(spark, str(tmp_path)).collect() == []
