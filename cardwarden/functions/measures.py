"""Predicates and aggregates over transaction facts."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

SUCCEEDED = "oper_result = 'SUCCESS'"
REJECTED = "oper_result = 'REJECT'"


def sum_amount_where(amount_col: str = "amt", where: str = "true") -> Column:
    """Sum the amounts of rows that match a condition, returning zero if there are none."""
    return expr(
        f"cast(coalesce(sum(if({where}, {amount_col}, null)), 0) as decimal(20,2))"
    )


def count_where(condition: str) -> Column:
    return expr(f"count_if({condition})")
