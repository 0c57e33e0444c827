"""Export the fraud report to a new folder, partitioned by ``report_dt``."""

from collections.abc import Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from cardwarden.model import REPORT
from cardwarden.session import materialize
from cardwarden.sources import xlsx
from cardwarden.sources.files import list_files, with_content, write_files
from cardwarden.sources.workbooks import cast_cells_to_schema, decode_workbooks

# Keep each file small enough to open in a spreadsheet application.
ROWS_PER_FILE = 500_000

# Workbooks are built and read cell by cell, so tasks are sized by row count rather than bytes.
WORKBOOK_ROWS_PER_TASK = 25_000

CSV_OPTIONS = {
    "header": True,
    "sep": ";",
    "lineSep": "\n",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def sort_for_export(report: DataFrame) -> DataFrame:
    """Rebalance by report date and sort by event time. Spark splits skewed partitions."""
    rebalanced_df = report.selectExpr(*REPORT.columns).hint("rebalance", "report_dt")
    return rebalanced_df.sortWithinPartitions("report_dt", *REPORT.columns[:-1])


def export_text(report: DataFrame, folder: str) -> None:
    """Write the report as UTF-8 CSV files, each with a header."""
    writer = sort_for_export(report).write.partitionBy("report_dt")
    writer.options(**CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(folder)


def read_text_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read a CSV export. A blank field is null, and ``""`` is an empty string."""
    # Spark only distinguishes nulls from empty strings when nullValue is non-empty.
    reader = spark.read.schema(REPORT.schema).options(**CSV_OPTIONS, nullValue="\0")
    return reader.csv(folder, multiLine=True)


def export_workbooks(
    report: DataFrame, folder: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write XLSX workbooks with a header row. Each task handles one contiguous time range."""
    header = REPORT.columns

    def build_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        rows = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        for day, day_rows in groupby(rows, itemgetter(header.index("report_dt"))):
            for file_index, first_row in enumerate(day_rows):
                content = xlsx.workbook(
                    chain([header, first_row], islice(day_rows, rows_per_file - 1))
                )
                path = f"report_dt={day}/part-{partition_id:05d}-{file_index:03d}.xlsx"
                yield pa.record_batch({"file_path": [path], "file_bytes": [content]})

    report_df = materialize(report.selectExpr(*header), "report")
    sort_columns = ["report_dt", *header[:-1]]
    num_partitions = report_df.count() // WORKBOOK_ROWS_PER_TASK + 1
    sorted_df = report_df.repartitionByRange(
        num_partitions, *sort_columns
    ).sortWithinPartitions(*sort_columns)
    write_files(
        sorted_df.mapInArrow(build_workbooks, "file_path string, file_bytes binary"),
        folder,
    )


def read_workbook_export(spark: SparkSession, folder: str) -> DataFrame:
    files = materialize(
        list_files(spark, folder).filter("file_path like '%.xlsx'"), "workbooks"
    )
    num_tasks = files.count()
    cells = decode_workbooks(
        with_content(files, folder, num_tasks), len(REPORT.columns), num_tasks
    )
    return cast_cells_to_schema(cells, REPORT).select(*REPORT.columns)


def export_parquet(report: DataFrame, folder: str) -> None:
    sort_for_export(report).write.parquet(folder, partitionBy="report_dt")


EXPORT_FORMATS = {
    "csv": export_text,
    "xlsx": export_workbooks,
    "parquet": export_parquet,
}
