"""Helpers for building small test tables and comparing results."""

from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cardwarden.definitions import build_definition_sql
from cardwarden.model import OPEN_END, Table

parse_ts = datetime.fromisoformat
OPEN_END_TS = parse_ts(OPEN_END)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
}


def _to_arrow_table(table: Table, rows: Iterable[Sequence]) -> pa.Table:
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in table.types.items()]
    )
    return pa.Table.from_pylist(
        [dict(zip(table.columns, r, strict=True)) for r in rows], schema
    )


def create_df(
    spark: SparkSession, schema: Table | str, rows: Iterable[Sequence]
) -> DataFrame:
    table = Table("rows", schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(table, rows), table.schema)


def write_table(data_dir: Path, table: Table, rows: Iterable[Sequence]) -> None:
    data_dir.mkdir(exist_ok=True)
    pq.write_table(_to_arrow_table(table, rows), data_dir / f"{table.name}.parquet")


def to_multiset(rows: DataFrame | pa.Table | Iterable[Sequence]) -> Counter:
    """Return the rows as a multiset of tuples, with floats rounded to nine significant digits."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(
        tuple(
            float(f"{value:.9g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def run_query(data_dir: str, sql: str) -> pa.Table:
    """Run a query in DuckDB, with each Parquet file in the directory registered as a view."""
    with duckdb.connect(config={"threads": 1}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def run_sql_definition(data_dir: str, name: str) -> pa.Table:
    """Run the named SQL definition and return its result."""
    return run_query(data_dir, build_definition_sql(name))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
