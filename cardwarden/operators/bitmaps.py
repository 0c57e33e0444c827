"""Bitmaps of key hashes (blocked Bloom filters) for prefiltering a table without a shuffle.

A bitmap's size is bounded, so it can be broadcast regardless of table size. False positives are
possible, so an exact check must follow. Each key sets several bits in one word, which keeps the
false positive rate low even with millions of keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

BITMAP_WORDS = 2**18
BITS_PER_KEY = 3


def hash_code_sql(key: str) -> str:
    """Return SQL for a key's hash code: its word index, followed by a 6-bit offset for each bit."""
    return f"(xxhash64({key}) & {BITMAP_WORDS * 64**BITS_PER_KEY - 1}L)"


def _word_index_sql(hash_code: str) -> str:
    return f"shiftright({hash_code}, {6 * BITS_PER_KEY})"


def _bit_mask_sql(hash_code: str) -> str:
    bits = (
        f"shiftleft(1L, int(shiftright({hash_code}, {6 * n}) & 63))"
        for n in range(BITS_PER_KEY)
    )
    return f"({' | '.join(bits)})"


def _is_set_sql(hash_code: str) -> str:
    return f"({_bit_mask_sql(hash_code)} & ~_bits) = 0"


def aggregate_bitmap(hash_codes: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate the ``code`` column into a bitmap, or one per group if ``group_cols`` are given."""
    grouped = hash_codes.groupBy(
        *group_cols, expr(f"{_word_index_sql('code')} as _word")
    )
    return grouped.agg(expr(f"bit_or({_bit_mask_sql('code')}) as _bits"))


def build_bitmap(df: DataFrame, key: str) -> DataFrame:
    """Build a bitmap of the keys in ``df``. The ``union`` of two bitmaps holds the keys of both."""
    return aggregate_bitmap(df.selectExpr(f"{hash_code_sql(key)} as code"))


def _join_bitmap(df: DataFrame, key: str, bitmap: DataFrame, how: str) -> DataFrame:
    condition = f"{_word_index_sql(hash_code_sql(key))} = _word and {_is_set_sql(hash_code_sql(key))}"
    return df.join(broadcast(bitmap), expr(condition), how)


def filter_maybe_in_bitmap(df: DataFrame, key: str, bitmap: DataFrame) -> DataFrame:
    """Return all rows whose key is in the bitmap, plus any false positives."""
    return _join_bitmap(df, key, bitmap, "left_semi")


def filter_not_in_bitmap(df: DataFrame, key: str, bitmap: DataFrame) -> DataFrame:
    """Return the rows that ``filter_maybe_in_bitmap`` excludes."""
    return _join_bitmap(df, key, bitmap, "left_anti")


def flag_maybe_in_bitmap(
    df: DataFrame, key: str, bitmap: DataFrame, flag_col: str
) -> DataFrame:
    """Flag the rows ``filter_maybe_in_bitmap`` would keep. The bitmap must not be a ``union``."""
    joined = df.join(
        broadcast(bitmap),
        expr(f"{_word_index_sql(hash_code_sql(key))} = _word"),
        "left",
    )
    return joined.selectExpr(
        *df.columns, f"({_is_set_sql(hash_code_sql(key))}) is true as {flag_col}"
    )
