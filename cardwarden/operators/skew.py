"""Hot key detection and salted joins for skewed data."""

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr, xxhash64

from cardwarden.session import parallelism, run_concurrently

# Maps each key column to {hash of a hot value: number of salt buckets}.
HotKeys = Mapping[str, Mapping[int, int]]

SAMPLE_RATE = 0.02
MIN_SAMPLED_ROWS = 10

# A value is hot if its row count exceeds this fraction of the average rows per task.
HOT_KEY_SHARE = 1 / 4
# Salt buckets are hash-partitioned, so the load is balanced only if each task gets many of them.
SPLITS_PER_TASK = 32


def _sample_hot_values(rows: DataFrame, columns: Sequence[str]) -> HotKeys:
    """Sample columns for hot values in one scan. The null ``link`` row holds the sample size."""
    num_tasks = parallelism(rows.sparkSession)
    stack_args = ", ".join(f"'{column}', xxhash64({column})" for column in columns)
    top_counts = (
        rows.sample(SAMPLE_RATE, seed=1)
        .selectExpr(
            f"stack({len(columns) + 1}, {stack_args}, null, null) as (link, value)"
        )
        .groupBy("link", "value")
        .agg(expr("count(*) as sampled"))
        .filter(f"sampled >= {MIN_SAMPLED_ROWS}")
        .orderBy(desc("sampled"), "link", "value")
        .take(len(columns) * math.ceil(num_tasks / HOT_KEY_SHARE) + 1)
    )
    hot = {column: {} for column in columns}
    for key_column, value_hash, sample_count in top_counts[1:]:
        if (
            load_ratio := num_tasks * sample_count / top_counts[0].sampled
        ) > HOT_KEY_SHARE:
            hot[key_column][value_hash] = math.ceil(SPLITS_PER_TASK * load_ratio)
    return hot


def find_hot_keys(**rows_by_column: DataFrame) -> HotKeys:
    """Estimate which values of each named column would overload a task.

    Values are selected by relative frequency within their column, so at most a few per task can
    qualify. The estimate affects only partitioning. An undetected hot value is still joined
    correctly and is left to Spark's adaptive skew handling.
    """
    columns_by_df = defaultdict(list)
    for column, df in rows_by_column.items():
        columns_by_df[df].append(column)
    sampling_jobs = [
        partial(_sample_hot_values, df, columns)
        for df, columns in columns_by_df.items()
    ]
    return reduce(
        or_, run_concurrently(next(iter(columns_by_df)).sparkSession, sampling_jobs)
    )


def is_balanced(key: str, hot: HotKeys | None) -> bool:
    """Return whether a column is known to have no hot values, so windows over it are not skewed."""
    return hot is not None and key in hot and not hot[key]


def process_hot_keys_separately(
    rows: DataFrame,
    key: str,
    hot: HotKeys,
    transform: Callable[[DataFrame, HotKeys], DataFrame],
) -> DataFrame:
    """Apply a per-key transform to hot and non-hot keys separately, then union the results."""
    if is_balanced(key, hot):
        return transform(rows, hot)
    is_hot = xxhash64(key).isin(list(hot[key]))
    return transform(rows.filter(~is_hot), {**hot, key: {}}).unionByName(
        transform(rows.filter(is_hot), hot)
    )


def _salt_count_sql(key: str, hot: Mapping[int, int]) -> str:
    if not hot:
        return "1"
    hashes = ", ".join(f"{value_hash}L" for value_hash in hot)
    map_entries = ", ".join(
        f"{value_hash}L, {salt_count}" for value_hash, salt_count in hot.items()
    )
    return f"if(xxhash64({key}) in ({hashes}), map({map_entries})[xxhash64({key})], 1)"


def spread_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    spread_by: str,
    hot: HotKeys | None = None,
    how: str = "left",
    also_equal: Sequence[str] = (),
    condition: Column | None = None,
) -> DataFrame:
    """Join many left rows per key to a few right rows per key, salting the hot keys.

    A hot key's left rows are salted by hashing the ``spread_by`` expression and the input partition
    ID, so even duplicate rows can be distributed; its right rows are replicated to every salt
    bucket. Null keys never match and are always salted. The salt does not depend on row order, so
    it is deterministic across task retries. Spark still broadcasts the right side when it is small
    enough.

    Pass ``hot`` to avoid sampling ``left`` when a cheaper table has the same keys. The result has
    the left columns and, except for semi and anti joins, the right side's non-key columns.
    """
    if hot is None or key not in hot:
        hot = find_hot_keys(**{key: left})
    salt_count_expr = _salt_count_sql(key, hot[key])
    null_salt_count = SPLITS_PER_TASK * parallelism(left.sparkSession)
    salted_left = left.selectExpr(
        "*",
        f"pmod(hash({spread_by}, spark_partition_id()), if({key} is null, {null_salt_count}, {salt_count_expr}))"
        " as _salt",
    )
    right_aliases = {
        column: f"_right_{column}" for column in (key, *also_equal, "_salt")
    }
    replicated_right = right.selectExpr(
        "*", f"explode(sequence(0, {salt_count_expr} - 1)) as _salt"
    )
    join_condition = expr(
        " and ".join(
            f"{left_col} = {right_col}" for left_col, right_col in right_aliases.items()
        )
    )
    joined = salted_left.join(
        replicated_right.withColumnsRenamed(right_aliases),
        join_condition if condition is None else join_condition & condition,
        how,
    )
    return joined.drop("_salt", *right_aliases.values())


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    columns: Sequence[str],
    how: str,
    condition: str = "true",
) -> DataFrame:
    """Join on all the given columns using null-safe equality.

    Only duplicate rows can make such a key hot. Both sides of this join come directly from a
    shuffle, which adaptive query execution requires to split skewed partitions automatically.
    """
    right_aliases = {column: f"_right_{column}" for column in columns}
    key_conditions = [
        f"{left_col} <=> {right_col}" for left_col, right_col in right_aliases.items()
    ]
    join_condition = expr(" and ".join([*key_conditions, condition]))
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )
