"""Read XLSX workbooks into one table. Python tasks extract the cells; Spark applies the schema."""

from collections.abc import Iterator, Sequence
from datetime import datetime
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when
from pyspark.sql.types import StructType

from cardwarden.functions.text import parse_date, parse_timestamp
from cardwarden.functions.times import DAY
from cardwarden.model import Table
from cardwarden.sources import xlsx
from cardwarden.sources.files import repartition_files

# Pickle the module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

_DECODED = Table(
    "decoded",
    "sheet_row int, cells array<string>, numeric array<boolean>, error string",
)
_DECODED_TYPES = (pa.int32(), pa.list_(pa.string()), pa.list_(pa.bool_()), pa.string())
_ROWS_PER_BATCH = 10_000


def decode_workbooks(files_df: DataFrame, width: int, min_tasks: int = 1) -> DataFrame:
    """Return the data rows of each file's first sheet, or one ``error`` row per unreadable file.

    Replaces ``file_bytes`` with ``sheet_row``, the first ``width`` ``cells``, and a ``numeric``
    flag for each cell. Row 1 is the header and is skipped.
    """
    file_schema = files_df.drop("file_bytes").schema
    file_columns = file_schema.names
    output_columns = [*file_schema.names, *_DECODED.columns]

    def to_record_batch(file: pa.RecordBatch, rows: Sequence[tuple]) -> pa.RecordBatch:
        file_arrays = file.select(file_columns).take([0] * len(rows)).columns
        return pa.record_batch(
            [*file_arrays, *map(pa.array, zip(*rows), _DECODED_TYPES)], output_columns
        )

    def decode_file(file: pa.RecordBatch) -> list[pa.RecordBatch]:
        """Buffer the whole sheet as Arrow batches so that a failed read emits no partial data."""
        try:
            sheet_rows = xlsx.iter_sheet_rows(file["file_bytes"][0].as_py(), width)
            rows = ((*row, None) for row in sheet_rows if row[0] > 1)
            return [
                to_record_batch(file, chunk) for chunk in batched(rows, _ROWS_PER_BATCH)
            ]
        except xlsx.READ_ERRORS as error:
            return [
                to_record_batch(
                    file, [(None, None, None, f"{type(error).__name__}: {error}")]
                )
            ]

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer, row_count = [], 0
            for index in range(len(batch)):
                for decoded_batch in decode_file(batch.slice(index, 1)):
                    buffer.append(decoded_batch)
                    row_count += len(decoded_batch)
                    if row_count >= _ROWS_PER_BATCH:
                        yield from pa.Table.from_batches(
                            buffer
                        ).combine_chunks().to_batches()
                        buffer, row_count = [], 0
            if buffer:
                yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()

    output_schema = StructType([*file_schema, *StructType.fromDDL(_DECODED.schema)])
    return repartition_files(files_df, min_tasks).mapInArrow(
        decode_partition, output_schema
    )


def _cast_cell(index: int, data_type: str) -> Column:
    cell = f"cells[{index}]"
    days = f"try_cast({cell} as decimal(30,15))"
    epoch = xlsx.EXCEL_EPOCH
    if data_type == "date":
        from_number = f"date'{epoch.date()}' + int(floor({days}))"
        from_text = parse_date(cell)
    elif data_type == "timestamp_ntz":
        seconds = f"cast(bigint(round({days} * {DAY})) as interval second)"
        from_number = f"timestamp_ntz'{epoch}' + {seconds}"
        from_text = parse_timestamp(cell)
    else:
        return expr(f"try_cast({cell} as {data_type})")
    in_range = f"floor({days}) between {(datetime.min - epoch).days} and {(datetime.max - epoch).days}"
    is_number = expr(f"numeric[{index}]")
    return when(is_number, expr(f"if({in_range}, {from_number}, null)")).otherwise(
        from_text
    )


def _file_columns(decoded_df: DataFrame) -> list[str]:
    return [column for column in decoded_df.columns if column not in _DECODED.columns]


def cast_cells_to_schema(decoded_df: DataFrame, table: Table) -> DataFrame:
    """Map cells to the table's column names and types by position. Failed casts become null."""
    cells = [
        _cast_cell(index, data_type).alias(name)
        for index, (name, data_type) in enumerate(table.types.items())
    ]
    return decoded_df.filter(
        f"array_max(slice(cells, 1, {len(cells)})) is not null"
    ).select(*_file_columns(decoded_df), "sheet_row", *cells)


def find_unreadable_workbooks(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.filter("error is not null").select(
        *_file_columns(decoded_df), "error"
    )
