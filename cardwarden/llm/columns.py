"""Column expressions shared by several operators."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    isnull,
    lit,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# This many consecutive matching words count as a copied passage, regardless of line or byte count.
PASSAGE_WORDS = 51

_BYTES_PER_SLICE = 2**21


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name), lit(""))


def text_bytes(name: str = "text") -> Column:
    return text_or_empty(name).cast("binary")


def document_key() -> Column:
    """Return the key that identifies and orders documents: ID (nulls last), then text hash.

    The key is cast to the type of a stored key. Otherwise a join would add an implicit cast, and
    Spark would not recognise that the result is still partitioned by the key.
    """
    key = struct(isnull("doc_id"), "doc_id", xxhash64(text_or_empty()))
    return key.cast("struct<no_id boolean, doc_id long, text_hash long>")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    An expression referenced inside a higher-order array function is otherwise re-evaluated for
    every element, which takes quadratic time on long text.
    """
    return transform(F.array(value), lambda x: body(x))[0]


def indices(count: Column) -> Column:
    """Return the array 0, 1, ... count - 1, or an empty array if the count is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(F.array())


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def slice_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield slices of a few megabytes to limit how much is converted to Python objects at once."""
    rows_per_slice = max(1, len(batch) * _BYTES_PER_SLICE // max(batch.nbytes, 1))
    return (
        batch.slice(start, rows_per_slice)
        for start in range(0, len(batch), rows_per_slice)
    )


def apply_arrow_udf(
    factory: Callable[[], Callable], return_type: str, *cols: Column
) -> Column:
    """Apply a function that takes one Arrow array per column and returns a result for each row.

    ``factory`` creates the function once per task, so it can load a vocabulary or keep a cache.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)
    names = [str(position) for position in range(len(cols))]

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = None
        for batch in batches:
            func = func or factory()
            arrays = list(batch) if isinstance(batch, tuple) else [batch]
            for batch_slice in slice_batch(pa.record_batch(arrays, names=names)):
                yield pa.array(func(*batch_slice.columns), arrow_type)

    # The UDF is deterministic; asNondeterministic() only stops the optimiser from calling it twice.
    return arrow_udf(apply, spark_type).asNondeterministic()(*cols)


def apply_row_udf(
    factory: Callable[[], Callable], return_type: str, *cols: Column
) -> Column:
    """Like ``apply_arrow_udf``, but for a function that takes the values of one row at a time."""

    def make_batch_func() -> Callable:
        func = factory()
        return lambda *arrays: list(map(func, *(array.to_pylist() for array in arrays)))

    return apply_arrow_udf(make_batch_func, return_type, *cols)
