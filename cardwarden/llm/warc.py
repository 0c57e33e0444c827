"""Read and write WARC 1.1 archives as a table of chunks.

A record may be too large for a single row or task, so it is streamed as rows keyed by
``record_id`` and ``chunk_no``, each with a bounded ``chunk`` of the payload. ``payload_bytes`` and
``payload_digest`` (SHA-256) are cumulative up to and including that chunk, so the ``is_last`` row
describes the full payload. Writing and reading hold one chunk of a record at a time.

Executors write and read the files through ``pyarrow.fs``, with one gzip member per record.
"""

import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, count, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when
from pyspark.sql.pandas.types import from_arrow_schema

from cardwarden.llm.columns import slice_batch, text_bytes
from cardwarden.llm.tables import salted_join, materialize, with_group_totals
from cardwarden.session import parallelism
from cardwarden.sources.files import resolve_filesystem
from cardwarden.sources.folders import Folder

CHUNK_BYTES = 2**16
MIN_REVISIT_BYTES = 100
FILE_BYTES = 2**28

CHUNK_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to_record": pa.string(),
        "chunk_no": pa.int64(),
        "is_last": pa.bool_(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "chunk": pa.binary(),
    }
)

_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"
_URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_MAX_LINE_BYTES = 2**20
_BYTES_PER_BATCH = 2**22
_GZIP_WBITS = 31

Batches = Iterator[pa.RecordBatch]


def _stream_chunks(
    record: tuple, stream: BinaryIO, size: int, chunk_bytes: int
) -> Iterator[tuple]:
    """Yield one or more chunk rows for a payload, then return the digest of the full payload."""
    digest, bytes_read = hashlib.sha256(), 0
    for chunk_no in count():
        read_size = min(chunk_bytes, size - bytes_read)
        chunk = stream.read(read_size)
        if len(chunk) < read_size:
            raise ValueError(f"record {record[0]} is cut short")
        digest.update(chunk)
        bytes_read += read_size
        yield (
            *record,
            chunk_no,
            bytes_read == size,
            bytes_read,
            digest.hexdigest(),
            chunk,
        )
        if bytes_read == size:
            return digest.hexdigest()


def _to_record_batches(rows: Iterable[tuple]) -> Batches:
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += len(row[-1]) + 256
        if buffer_bytes >= _BYTES_PER_BATCH:
            yield pa.RecordBatch.from_struct_array(
                pa.array(buffer, pa.struct(CHUNK_SCHEMA))
            )
            buffer, buffer_bytes = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(buffer, pa.struct(CHUNK_SCHEMA)))


def chunk_pages(pages: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Build a chunk table with one response record per page, using its UTF-8 HTML as the payload.

    Null or empty HTML produces one empty chunk. The record id is derived from the page's id, URL
    and payload, any of which may be null. Rows that match on all three are the same record.
    """

    def chunk_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        for page_id, url, html in zip(
            batch[0].to_pylist(), batch[1].to_pylist(), batch[2]
        ):
            payload = html.as_buffer()
            record_key = f"{page_id} {url!r} {xxhash.xxh3_128_hexdigest(payload)}"
            record = (
                uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn,
                "response",
                page_id,
                url,
                None,
            )
            yield from _stream_chunks(
                record, pa.BufferReader(payload), len(payload), chunk_bytes
            )

    return pages.select(
        col("page_id").cast("long"), "url", text_bytes("html")
    ).mapInArrow(
        lambda batches: _to_record_batches(
            chain.from_iterable(map(chunk_batch, batches))
        ),
        from_arrow_schema(CHUNK_SCHEMA),
    )


def _build_record_header(metadata: dict, record_id: str, warc_date: str) -> bytes:
    is_revisit = metadata["original"] not in (None, record_id)
    http_header = _HTTP_HEADER_TEMPLATE % metadata["payload_bytes"]
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(metadata["url"] or _PLACEHOLDER_URL, _URL_SAFE_CHARS),
        "WARC-Refers-To": f"<{metadata['original']}>" if is_revisit else None,
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Payload-Digest": f"sha256:{metadata['payload_digest']}",
        "Page-ID": metadata["page_id"],
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(http_header)
        + (0 if is_revisit else metadata["payload_bytes"]),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{lines}\r\n".encode() + http_header


def _write_record(
    stream: BinaryIO, record_id: str, rows: Iterator[dict], warc_date: str
) -> bytes:
    """Write a record's header and deduplicated chunks as one gzip member, and return the header."""
    unique_rows = (
        next(duplicates) for _, duplicates in groupby(rows, itemgetter("chunk_no"))
    )
    metadata = next(unique_rows)["head"]
    if metadata is None:
        raise ValueError(f"record {record_id} lacks its last chunk")
    compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=_GZIP_WBITS)
    header = _build_record_header(metadata, record_id, warc_date)
    stream.write(compressor.compress(header))
    if metadata["original"] in (None, record_id):
        bytes_written = 0
        for row in unique_rows:
            stream.write(compressor.compress(row["chunk"]))
            bytes_written += len(row["chunk"])
        if bytes_written != metadata["payload_bytes"]:
            raise ValueError(f"record {record_id} lacks a chunk")
    stream.write(compressor.compress(b"\r\n\r\n") + compressor.flush())
    return header


def _build_header_rows(chunks: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build one header row per record, which sorts before the record's chunks.

    ``head.original`` is the id of the first record with the same payload.
    """
    metadata_cols = ["page_id", "url", "payload_bytes", "payload_digest"]
    records = materialize(
        chunks.where("is_last").select("record_id", *metadata_cols), "warc-heads"
    )
    first_id = F.min(struct(isnull("page_id"), "page_id", "record_id"))["record_id"]
    original_id = when(col("payload_bytes") >= min_revisit_bytes, col("first"))
    return with_group_totals(
        records, ["payload_digest"], ["record_id"], first=first_id
    ).select(
        "record_id",
        lit(-1).alias("chunk_no"),
        struct(*metadata_cols, original_id.alias("original")).alias("head"),
    )


def write_archives(
    chunks: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write a chunk table of responses as ``.warc.gz`` files, and return each ``file_path``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the record with the
    lowest page id (nulls last, ties broken by record id) is the response and the others become
    revisit records. Duplicate records are written once. URLs are percent-encoded as needed.

    The writer rolls over to a new file once ``file_bytes`` is exceeded. Files are moved into place
    when complete and named by a hash of their records, so task retries are idempotent and never
    overwrite a file with different content.
    """
    location = Folder(chunks.sparkSession, folder).create()
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Batches) -> Batches:
        fs, base_path = resolve_filesystem(location)
        rows = (
            row
            for batch in batches
            for part in slice_batch(batch)
            for row in part.to_pylist()
        )
        records = groupby(rows, itemgetter("record_id"))
        for first_record in records:
            temp_path = f"{base_path}/.{uuid.uuid4().hex}"
            header_hash = xxhash.xxh3_128()
            with fs.open_output_stream(temp_path, None, _BYTES_PER_BATCH) as stream:
                for record_id, record_rows in chain([first_record], records):
                    header_hash.update(
                        _write_record(stream, record_id, record_rows, warc_date)
                    )
                    if stream.tell() > file_bytes:
                        break
            file_name = f"{header_hash.hexdigest()}.warc.gz"
            fs.move(temp_path, f"{base_path}/{file_name}")
            yield pa.record_batch({"file_path": [file_name]})

    sorted_chunks = (
        chunks.select("record_id", "chunk_no", "chunk")
        .unionByName(
            _build_header_rows(chunks, min_revisit_bytes), allowMissingColumns=True
        )
        .repartition("record_id")
        .sortWithinPartitions("record_id", "chunk_no")
    )
    return materialize(
        sorted_chunks.mapInArrow(write_partition, "file_path string"), "warc-files"
    )


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, ""
    while (
        line := stream.readline(_MAX_LINE_BYTES).decode(errors="replace").rstrip("\r\n")
    ):
        if line[0] in " \t" and name:
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            raw_name, _, value = line.partition(":")
            fields[name := raw_name.lower()] = value.strip()
    return fields


def _skip_http_header(stream: BinaryIO, size: int) -> int:
    """Skip the HTTP header at the start of a block, and return the number of bytes remaining."""
    while size and (line := stream.readline(min(size, _MAX_LINE_BYTES))):
        size -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return size


def read_records(stream: BinaryIO, chunk_bytes: int) -> Iterator[tuple]:
    """Yield chunk rows from an uncompressed archive."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if not line.strip():
            continue
        fields = _read_header_fields(stream) if line.startswith(b"WARC/1.") else {}
        if (
            not fields.get("content-length", "").isdigit()
            or "warc-record-id" not in fields
        ):
            raise ValueError(f"no WARC record starts at {line[:40]!r}")
        size = int(fields["content-length"])
        if fields.get("content-type", "").startswith("application/http"):
            size = _skip_http_header(stream, size)
        url = fields.get("warc-target-uri", _PLACEHOLDER_URL).strip("<>")
        record = (
            fields["warc-record-id"].strip("<>"),
            fields.get("warc-type"),
            int(fields["page-id"]) if "page-id" in fields else None,
            None if url == _PLACEHOLDER_URL else url,
            fields.get("warc-refers-to", "").strip("<>") or None,
        )
        digest = yield from _stream_chunks(record, stream, size, chunk_bytes)
        algorithm, _, expected_digest = (
            fields.get("warc-payload-digest", "").lower().partition(":")
        )
        can_verify = algorithm == "sha256" and len(expected_digest) == len(digest)
        if (
            can_verify
            and expected_digest != digest
            and fields.get("warc-type") != "revisit"
        ):
            raise ValueError(
                f"the payload of record {record[0]} does not match its digest"
            )


def read_archives(
    files: DataFrame, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the plain or gzipped archive at each ``file_path`` under ``folder`` into a chunk table.

    A revisit record has one empty chunk. A corrupt file, or a payload that does not match its
    record's hexadecimal SHA-256 digest, fails the job with an error that names the file.
    """
    location = Folder(files.sparkSession, folder).location

    def read_partition(batches: Batches) -> Iterator[tuple]:
        fs, base_path = resolve_filesystem(location)
        for path in (path for batch in batches for path in batch[0].to_pylist()):
            open_reader = gzip.open if path.endswith(".gz") else io.BufferedReader
            with fs.open_input_stream(f"{base_path}/{path}", None) as stream:
                try:
                    yield from read_records(open_reader(stream), chunk_bytes)
                except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                    raise ValueError(f"{path}: {error}") from error

    repartitioned = files.select("file_path").repartition(
        parallelism(files.sparkSession)
    )
    return repartitioned.mapInArrow(
        lambda batches: _to_record_batches(read_partition(batches)),
        from_arrow_schema(CHUNK_SCHEMA),
    )


def list_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record, with revisit records resolved against their targets.

    A revisit gets its target's size, digest and page id (``refers_to``). These are null if the
    target is not in ``chunks``.
    """
    records = materialize(
        chunks.where("is_last").drop("chunk", "chunk_no", "is_last"), "warc-records"
    )
    payload_cols = ["payload_bytes", "payload_digest"]
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = records.where(~is_revisit)
    targets = originals.selectExpr(
        "record_id as refers_to_record", "page_id as refers_to", *payload_cols
    )
    revisits = records.where(is_revisit).drop(*payload_cols)
    resolved = salted_join(
        revisits, targets, ["refers_to_record"], ["record_id"], "left"
    )
    return originals.unionByName(resolved, allowMissingColumns=True)
