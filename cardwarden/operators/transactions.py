"""Typing, quarantining and merging of delivered transactions."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, stack, when

from cardwarden.functions.text import (
    empty_to_null,
    parse_amount,
    parse_id,
    parse_timestamp,
)
from cardwarden.model import FACT_COLUMNS, TRANSACTION_FILE

# Maps each error flag to the (raw column, parsed column) pair it checks.
_PARSE_CHECKS = {
    "bad_id": ("transaction_id", "trans_id"),
    "bad_date": ("transaction_date", "trans_date"),
    "bad_amount": ("amount", "amt"),
}
_TEXT_FIELDS = ("card_num", "oper_type", "oper_result", "terminal")

# Sort key for deduplication: among facts with the same id, the greatest is treated as the latest.
_DEDUP_ORDER_SQL = (
    "struct(batch_dt, trans_date, amt, oper_result, card_num, oper_type, terminal)"
)

# SQL expressions over the error flags: whether any is set, and the names of those that are.
IS_MALFORMED_SQL = f"({' or '.join(_PARSE_CHECKS)})"
ERROR_NAMES_SQL = "concat_ws(',', {})".format(
    ", ".join(f"if({f}, '{f}', null)" for f in _PARSE_CHECKS)
)


def validate_transactions(raw_df: DataFrame) -> DataFrame:
    """Add the parsed id, timestamp and amount, and flag non-empty values that fail to parse."""
    # Use a single-row generator so each field is parsed once. With a plain projection, the
    # optimizer would inline the parsers into every downstream filter on the parsed columns.
    parsed_cols = (
        parse_id("transaction_id"),
        parse_timestamp("transaction_date"),
        parse_amount("amount"),
    )
    parsed_df = raw_df.select(
        "*", stack(lit(1), *parsed_cols).alias("trans_id", "trans_date", "amt")
    )
    return parsed_df.selectExpr(
        "*",
        *[
            f"{parsed_col} is null and coalesce({raw_col}, '') != '' as {flag}"
            for flag, (raw_col, parsed_col) in _PARSE_CHECKS.items()
        ],
    )


def parse_transactions(raw_df: DataFrame) -> DataFrame:
    """Parse well-formed rows into facts. Empty strings become null; extra columns pass through."""
    extra_columns = [
        column for column in raw_df.columns if column not in TRANSACTION_FILE.columns
    ]
    return (
        validate_transactions(raw_df)
        .filter(f"not {IS_MALFORMED_SQL}")
        .withColumns({field: empty_to_null(field) for field in _TEXT_FIELDS})
        .selectExpr(*FACT_COLUMNS, *extra_columns)
    )


def get_malformed_transactions(raw_df: DataFrame) -> DataFrame:
    """The rows that ``type_transactions`` leaves out, as delivered, with their fault flags."""
    return (
        validate_transactions(raw_df)
        .filter(IS_MALFORMED_SQL)
        .selectExpr(*raw_df.columns, *_PARSE_CHECKS)
    )


def parse_and_flag_transactions(raw_df: DataFrame) -> DataFrame:
    """Return both valid and malformed rows from a single parse, with a ``malformed`` flag.

    The parsed id, timestamp and amount are null on malformed rows, and their raw counterparts are
    null on valid rows.
    """
    is_malformed = col("malformed")
    parsed_cols = {
        name: when(~is_malformed, col(name)) for _, name in _PARSE_CHECKS.values()
    }
    raw_cols = {
        name: when(is_malformed, col(name)) for name, _ in _PARSE_CHECKS.values()
    }
    text_cols = {
        f: when(is_malformed, col(f)).otherwise(empty_to_null(f)) for f in _TEXT_FIELDS
    }
    flagged_df = validate_transactions(raw_df).withColumn(
        "malformed", expr(IS_MALFORMED_SQL)
    )
    return flagged_df.withColumns(parsed_cols | raw_cols | text_cols)


def filter_raw_by_time(raw_df: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Filter raw rows to the range ``[start, end)`` before parsing.

    Well-formed timestamp strings sort chronologically, so the filter can be pushed down to the scan.
    """
    raw_timestamp = col("transaction_date")
    return raw_df.filter(
        (raw_timestamp >= start.isoformat(" ")) & (raw_timestamp < end.isoformat(" "))
    )


def deduplicate_transactions(facts_df: DataFrame) -> DataFrame:
    """Return the latest record for each ``trans_id``, with its earliest ``first_batch_dt``.

    Ties are broken by the greatest values, so the result is independent of row order and repeated
    merges are idempotent.
    """
    return (
        facts_df.filter("trans_id is not null")
        .groupBy("trans_id")
        .agg(
            expr(f"max({_DEDUP_ORDER_SQL}) as winner"),
            expr("min(first_batch_dt) as first_batch_dt"),
        )
        .selectExpr("trans_id", "winner.*", "first_batch_dt")
    )


def find_corrections(facts_df: DataFrame) -> DataFrame:
    """Return one row per id with multiple distinct versions, comparing the first and the latest."""
    changed_columns_sql = ", ".join(
        f"if(first.{column} is distinct from newest.{column}, '{column}', null)"
        for column in FACT_COLUMNS[1:]
    )
    return (
        facts_df.filter("trans_id is not null")
        .groupBy(*FACT_COLUMNS)
        .agg(expr("min(batch_dt) as batch_dt"))
        .groupBy("trans_id")
        .agg(
            expr("count(*) as variants"),
            expr(f"min({_DEDUP_ORDER_SQL}) as first"),
            expr(f"max({_DEDUP_ORDER_SQL}) as newest"),
        )
        .filter("variants > 1")
        .selectExpr(
            "trans_id",
            "variants",
            "first.batch_dt as first_batch_dt",
            "newest.batch_dt as corrected_batch_dt",
            f"concat_ws(',', {changed_columns_sql}) as changed_columns",
            "newest.amt - first.amt as amt_change",
        )
    )
