"""Build empty or small constant DataFrames for control data."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from cardwarden.model import Table


def empty_frame(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame that lets the optimizer prune the joins and unions that use it."""
    columns = ", ".join(
        f"cast(null as {data_type}) as {name}"
        for name, data_type in table.types.items()
    )
    return spark.sql(f"select {columns} where false")


def constant_frame(
    spark: SparkSession, table: Table, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a small inline table. Values are serialized as JSON to avoid time zone conversion."""
    rows = list(rows)
    if not rows:
        return empty_frame(spark, table)
    rows_json = json.dumps(
        [dict(zip(table.columns, row, strict=True)) for row in rows], default=str
    )
    schema = f"array<struct<{table.schema}>>"
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), schema))
    )
