"""Helpers for materializing intermediate tables and joining or aggregating on skewed keys."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, explode, expr, lit, pmod, xxhash64

from cardwarden.llm.columns import document_key, unique_column_name
from cardwarden.session import parallelism, create_work_folder

SALT_COLUMN = "salt"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to Parquet in the shared work folder and read it back.

    This truncates the lineage, so losing an executor does not recompute earlier stages. The
    upstream shuffle files are no longer needed, so Spark is asked to clean them up immediately.
    """
    spark = df.sparkSession
    path = f"{create_work_folder(spark, label)}/rows"
    with _enable_shuffle_cleanup(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def with_salt(df: DataFrame, salt_by: Sequence[str]) -> DataFrame:
    """Add a deterministic, retry-safe salt that spreads each key's rows across all tasks."""
    salt = pmod(xxhash64(*salt_by), lit(parallelism(df.sparkSession)))
    return df.withColumn(SALT_COLUMN, salt.cast("int"))


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    having: Column | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add group aggregates to each row, keeping only the groups that satisfy ``having``.

    Equivalent to a window over the keys, which must not be null, but avoids shuffling a group to
    one partition: aggregates are combined map-side and replicated once per salt in the group.
    """
    df = with_salt(df, salt_by)
    groups = df.groupBy(*keys).agg(
        collect_set(SALT_COLUMN).alias("salts"),
        (lit(True) if having is None else having).alias("wanted"),
        *(agg.alias(name) for name, agg in aggregates.items()),
    )
    salted_groups = groups.filter("wanted").select(
        *keys, *aggregates, explode("salts").alias(SALT_COLUMN)
    )
    return df.join(salted_groups, [*keys, SALT_COLUMN])


def filter_groups(
    df: DataFrame, key: str, salt_by: Sequence[str], having: Column
) -> DataFrame:
    """Keep the groups that satisfy ``having``, optimized for tables of mostly single-row groups.

    Like ``with_group_totals`` without the aggregate columns. Each group's salts are stored in a
    bitmask, because collecting them into a set would make Spark sort all rows.
    """
    df, max_salt = with_salt(df, salt_by), parallelism(df.sparkSession) - 1
    groups = df.groupBy(key).agg(
        expr(f"bit_or(shiftleft(1L, {SALT_COLUMN} % 64)) as salts"),
        having.alias("wanted"),
    )
    salted_keys = (
        groups.filter("wanted")
        .selectExpr(key, "salts", "explode(sequence(0, 63)) as bit")
        .filter("getbit(salts, bit) = 1")
        .selectExpr(key, f"explode(sequence(bit, {max_salt}, 64)) as {SALT_COLUMN}")
    )
    return df.join(salted_keys, [key, SALT_COLUMN]).drop(SALT_COLUMN)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup table with one row per key, replicating each row per salt its key uses."""
    df = with_salt(df, salt_by)
    salted_lookup = df.select(*keys, SALT_COLUMN).distinct().join(lookup, list(keys))
    return df.join(salted_lookup, [*keys, SALT_COLUMN], how).drop(SALT_COLUMN)


def join_document_column(
    docs: DataFrame, lookup: DataFrame, output_col: str
) -> DataFrame:
    """Left join a column from a (``document_key``, value) table. Unmatched documents get null."""
    key_col = unique_column_name(docs, f"{output_col}_key")
    keyed_docs = docs.drop(output_col).withColumn(key_col, document_key())
    return keyed_docs.join(lookup.toDF(key_col, output_col), key_col, "left").drop(
        key_col
    )
