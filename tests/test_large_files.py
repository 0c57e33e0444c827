"""Tests for chunked processing of large files in Python. File contents and corruption are synthetic."""

import io
import random
import zipfile

from cardwarden.sources import files, workbooks, xlsx
from tests.support import to_multiset, create_df

FILE_SCHEMA = "file_path string, file_bytes binary"


def test_chunked_write_preserves_file_contents(spark, tmp_path):
    sizes = (0, 1, files.CHUNK_BYTES, 2 * files.CHUNK_BYTES + 1)
    contents = {str(size): random.Random(size).randbytes(size) for size in sizes}
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    files_df = create_df(session, FILE_SCHEMA, contents.items())
    assert (
        files.split_into_chunks(files_df).selectExpr("max(length(piece))").first()[0]
        == files.CHUNK_BYTES
    )
    files.write_files(files_df.union(files_df), str(tmp_path))
    assert {file.name: file.read_bytes() for file in tmp_path.iterdir()} == contents


def test_malformed_sheet_emits_no_partial_results(spark, monkeypatch):
    monkeypatch.setattr(workbooks, "_ROWS_PER_BATCH", 100)
    valid_bytes = xlsx.workbook(zip(map(str, range(951))))
    corrupt_buffer = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(valid_bytes)) as source, zipfile.ZipFile(
        corrupt_buffer, "w"
    ) as target:
        for name in source.namelist():
            target.writestr(name, source.read(name).replace(b"</sheetData>", b""))
    assert next(xlsx.iter_sheet_rows(corrupt_buffer.getvalue(), 1)) == (
        1,
        ["0"],
        [False],
    )

    files_df = create_df(
        spark,
        FILE_SCHEMA,
        [("whole", valid_bytes), ("broken", corrupt_buffer.getvalue())],
    )
    decoded_df = workbooks.decode_workbooks(files_df, 1).selectExpr(
        "file_path", "cells[0]"
    )
    assert to_multiset(decoded_df) == to_multiset(
        [("broken", None), *(("whole", str(n)) for n in range(1, 951))]
    )
