"""Test against an embedded database. All clients and the password are synthetic."""

from dataclasses import replace
from datetime import date

import pytest

from cardwarden.model import Table
from tests.support import parse_ts

EARLY = parse_ts("2024-01-01")
MARK = parse_ts("2024-03-10 02:30:00")
LATE = parse_ts("2024-11-03 01:30:00.123456")


def client(client_id, create_dt, update_dt):
    return (
        client_id,
        " й " * 20_000,
        "",
        None,
        date(1936, 1, 1),
        "X ",
        None,
        "+0",
        create_dt,
        update_dt,
    )


def test_jvm_uses_non_utc_timezone_to_expose_timestamp_shifts(spark):
    assert (
        spark.sparkContext._jvm.java.time.ZoneId.systemDefault().getId() == "Asia/Tokyo"
    )
