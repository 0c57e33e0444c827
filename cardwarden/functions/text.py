"""Strict parsers for raw string columns. Each returns null for invalid input."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Required formats for the fields of a transaction file. \d matches an ASCII digit, and \z,
# unlike $, rejects a trailing newline.
ID_PATTERN = r"\A\d{1,18}\z"
TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
AMOUNT_PATTERN = r"\A-?\d+(?:[.,]\d+)?\z"


def _cast_if_matches(column: str, pattern: str, value: str, data_type: str) -> Column:
    return expr(
        f"if({column} rlike r'{pattern}', try_cast({value} as {data_type}), null)"
    )


def parse_id(column: str) -> Column:
    return _cast_if_matches(column, ID_PATTERN, column, "bigint")


def parse_timestamp(column: str) -> Column:
    return _cast_if_matches(column, TIMESTAMP_PATTERN, column, "timestamp_ntz")


def parse_date(column: str) -> Column:
    return _cast_if_matches(column, DATE_PATTERN, column, "date")


def parse_amount(column: str) -> Column:
    """Parse an amount with a decimal comma or point, rounding half away from zero to two places."""
    return _cast_if_matches(
        column, AMOUNT_PATTERN, f"replace({column}, ',', '.')", "decimal(10,2)"
    )


def empty_to_null(column: str) -> Column:
    return expr(f"if({column} = '', null, {column})")


def full_name() -> Column:
    """Join last name, first name and patronymic. Null parts are empty but keep their separator."""
    return expr(
        "concat_ws(' ', coalesce(last_name, ''), coalesce(first_name, ''), "
        "coalesce(patronymic, ''))"
    )
