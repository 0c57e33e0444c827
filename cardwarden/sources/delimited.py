"""Parse semicolon-delimited text with a header line, mapping fields to a schema by position.

All parsing goes through ``split_lines``, which takes complete lines as bytes. Files on disk are
split into blocks first, so that a file of any size can be parsed in parallel.
"""

import sys
from collections.abc import Iterator
from io import BufferedReader

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from cardwarden.model import Table
from cardwarden.sources.files import (
    join_path,
    resolve_filesystem,
    repartition_files,
    with_content,
)
from cardwarden.sources.folders import Folder

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A field is either quoted, with inner quotes escaped by doubling, or does not start with a quote.
FIELD_PATTERN = r'"(?:[^"]++|"")*+"|(?!")[^;]*+'

IS_UTF8 = "is_valid_utf8(string(file_bytes))"
BLOCK_BYTES = 4 * 2**20


def _describe_block(
    file: BufferedReader, offset: int, size: int
) -> tuple[int, int, int, bool]:
    """Return the offset, size, count and UTF-8 validity of the lines starting in a byte range."""
    if offset:
        file.seek(offset - 1)
        file.readline(size + 1)
    start = file.tell()
    content = file.read(offset + size - start)
    if content and not content.endswith(b"\n"):
        content += file.readline()
    is_utf8 = content.decode(errors="ignore").encode() == content
    return start, len(content), content.count(b"\n"), is_utf8


def split_into_blocks(
    files: DataFrame, root: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Split the listed files into line-aligned blocks, defined by ``offset`` and ``size_bytes``.

    ``lines_before`` counts the lines preceding each block; ``is_utf8`` applies to the whole file.
    """
    location = Folder(files.sparkSession, root).location
    block_schema = {
        "offset": pa.int64(),
        "size": pa.int64(),
        "lines": pa.int64(),
        "valid": pa.bool_(),
    }

    @arrow_udf("offset long, size long, lines long, valid boolean")
    def describe_blocks(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        fs, base_path = resolve_filesystem(location)
        for paths, offsets in batches:
            blocks = []
            for path, offset in zip(paths.to_pylist(), offsets.to_pylist()):
                with BufferedReader(
                    fs.open_input_file(join_path(base_path, path))
                ) as file:
                    blocks.append(_describe_block(file, offset, block_bytes))
            yield pa.array(blocks, pa.struct(block_schema))

    offsets = expr(f"explode(sequence(0, greatest(size_bytes - 1, 0), {block_bytes}))")
    file_window = "partition by file_path"
    return (
        repartition_files(files.withColumn("offset", offsets))
        .withColumn("block", describe_blocks("file_path", "offset"))
        .selectExpr(
            "* except (offset, size_bytes, block)",
            f"sum(block.lines) over ({file_window} order by offset) - block.lines as lines_before",
            f"every(block.valid) over ({file_window}) as is_utf8",
            "block.size as size_bytes",
            "block.offset",
        )
    )


def read_lines(blocks: DataFrame, root: str) -> DataFrame:
    """Read the blocks from ``split_into_blocks`` and parse them with ``split_lines``."""
    return split_lines(with_content(blocks.filter("is_utf8"), root), "lines_before")


def split_lines(files: DataFrame, lines_before: str = "0") -> DataFrame:
    """Split binary file content into non-empty data lines, skipping files that are not UTF-8.

    Replaces ``file_bytes`` with ``line_number``, ``line`` and ``fields``, which is null if the
    line has unbalanced quotes. The first line is treated as the header, even if it is blank.
    """
    passthrough_columns = [column for column in files.columns if column != "file_bytes"]
    lines_expr = (
        r"split(replace(try_validate_utf8(string(file_bytes)), '\r\n', '\n'), '\n')"
    )
    return (
        files.selectExpr(
            *passthrough_columns, f"posexplode({lines_expr}) as (position, line)"
        )
        .filter(f"{lines_before} + position > 0 and line != ''")
        .selectExpr(
            *passthrough_columns,
            f"{lines_before} + position + 1L as line_number",
            "line",
            rf"""case
                when not contains(line, '"') then split(line, ';')
                when line || ';' rlike r'\A(?:(?:{FIELD_PATTERN});)++\z'
                    then regexp_extract_all(line || ';', r'({FIELD_PATTERN});')
            end as fields""",
        )
    )


def parse_fields(lines: DataFrame, table: Table) -> DataFrame:
    """Parse lines with the expected field count into string columns. Empty fields become null."""

    def unquote(field: str) -> str:
        unescaped = (
            f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
        )
        return f"""case when {field} in ('', '""') then null
                        when startswith({field}, '"') then {unescaped} else {field} end"""

    return lines.filter(f"array_size(fields) = {len(table.columns)}").selectExpr(
        "* except (fields)",
        *[
            f"{unquote(f'fields[{i}]')} as {name}"
            for i, name in enumerate(table.columns)
        ],
    )


def get_malformed_lines(lines: DataFrame, table: Table) -> DataFrame:
    """Return the lines rejected by ``parse_fields``, with a ``reason`` column."""
    return lines.filter(
        f"array_size(fields) is distinct from {len(table.columns)}"
    ).selectExpr(
        "* except (fields)",
        "if(fields is null, 'bad_quotes', 'bad_field_count') as reason",
    )
