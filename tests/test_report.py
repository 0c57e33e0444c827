"""Test the default and legacy daily reports against hand-computed cases. All client data is synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from cardwarden.model import ACCOUNTS, BLACKLIST, CARDS, CLIENTS, FACTS, TERMINALS
from cardwarden.operators.insights import compute_rates_by_day_and_city
from cardwarden.operators.report import fraud_report, build_legacy_report
from cardwarden.operators.rules import LABELS, WarehouseTables, classify, judge
from tests.support import OPEN_END_TS, parse_ts, to_multiset, create_df

EVE = date(2024, 1, 1)
DAY = date(2024, 1, 2)
NEXT_DAY = date(2024, 1, 3)
FAR = date(2030, 1, 1)
LONG_AGO = parse_ts("2020-01-01")
MIDNIGHT = parse_ts("2024-01-02")

# Card, time, terminal, amount, result, and the expected rule codes in the default and legacy reports.
CASES = [
    ("both ended", "02 09:00:00", "T1", 10, "SUCCESS", ["PASSPORT"], ["PASSPORT"]),
    ("listed, no expiry", "02 09:01:00", "T1", 10, "SUCCESS", ["PASSPORT"], []),
    ("listed", "02 09:02:00", "T1", 10, "SUCCESS", ["PASSPORT"], ["PASSPORT"]),
    ("lapsed", "02 09:03:00", "T1", 10, "SUCCESS", ["CONTRACT"], ["CONTRACT"]),
    ("lapsed", "02 00:00:00", "T1", 10, "SUCCESS", ["CONTRACT"], []),
    ("lapsed", "03 00:00:00", "T1", 10, "SUCCESS", [], ["CONTRACT"]),
    ("last day", "02 09:04:00", "T1", 10, "SUCCESS", [], []),
    ("renewed", "02 09:30:00", "T1", 10, "SUCCESS", [], ["CONTRACT"]),
    (
        "listed, updated",
        "02 09:31:00",
        "T1",
        10,
        "SUCCESS",
        ["PASSPORT"],
        ["PASSPORT"] * 2,
    ),
    ("just inside", "02 10:00:00", "T1", 10, "SUCCESS", [], []),
    ("just inside", "02 10:59:59", "T2", 10, "SUCCESS", ["CITY"], []),
    ("last to start", "02 11:00:00", "T1", 10, "SUCCESS", [], ["CITY"]),
    ("last to start", "02 11:30:00", "T2", 10, "REJECT", ["CITY"], []),
    ("full hour", "02 11:00:00", "T1", 10, "SUCCESS", [], ["CITY"]),
    ("full hour", "02 12:00:00", "T2", 10, "SUCCESS", [], []),
    ("overnight", "01 23:50:00", "T1", 10, "SUCCESS", [], []),
    ("overnight", "02 00:10:00", "T2", 10, "SUCCESS", ["CITY"], []),
    ("guessing", "02 13:00:00", "T1", 300, "REJECT", [], ["AMOUNT"]),
    ("guessing", "02 13:05:00", "T1", 500, "SUCCESS", [], []),
    ("guessing", "02 13:10:00", "T1", 200, "REJECT", [], []),
    ("guessing", "02 13:19:59", "T1", 100, "SUCCESS", ["AMOUNT"], []),
    ("too slow", "02 14:00:00", "T1", 300, "REJECT", [], []),
    ("too slow", "02 14:10:00", "T1", 200, "REJECT", [], []),
    ("too slow", "02 14:20:00", "T1", 100, "SUCCESS", [], []),
    ("same amount", "02 15:00:00", "T1", 200, "REJECT", [], []),
    ("same amount", "02 15:01:00", "T1", 200, "REJECT", [], []),
    ("same amount", "02 15:02:00", "T1", 100, "SUCCESS", [], []),
    ("unknown", "02 08:00:00", "T1", 10, "SUCCESS", [], []),
    ("unknown", "02 08:10:00", "T9", 10, "SUCCESS", [], []),
    ("unknown", "02 08:20:00", "T2", 10, "SUCCESS", ["CITY"], []),
    ("same second", "02 16:00:00", "T1", 10, "SUCCESS", [], []),
    ("same second", "02 16:00:00", "T2", 10, "SUCCESS", [], []),
]
PASSPORT_EXPIRY_DATES = {"both ended": EVE, "listed, no expiry": None, "last day": DAY}
CONTRACT_EXPIRY_DATES = {"both ended": EVE, "lapsed": EVE, "last day": DAY}


@pytest.fixture(scope="module")
def tables(spark):
    """Build warehouse tables that reuse each card's name as its account, client, passport and phone."""
    names = {case[0] for case in CASES} - {"unknown"}
    always_valid = (LONG_AGO, OPEN_END_TS, "N")
    until_today = (LONG_AGO, MIDNIGHT, "N")
    from_today = (MIDNIGHT, OPEN_END_TS, "N")
    terminals = [
        (name, "POS", f"city of {name}", "", *always_valid) for name in ("T1", "T2")
    ]
    facts = [
        (
            trans_id,
            parse_ts(f"2024-01-{time}"),
            card,
            "PAYMENT",
            Decimal(amt),
            result,
            terminal,
            DAY,
        )
        for trans_id, (card, time, terminal, amt, result, *_) in enumerate(CASES)
    ]
    accounts = [
        (name, CONTRACT_EXPIRY_DATES.get(name, FAR), name, *always_valid)
        for name in names - {"renewed"}
    ]
    accounts += [("renewed", EVE, "renewed", *until_today)]
    accounts += [("renewed", FAR, "renewed", *from_today)]
    clients = [
        (
            name,
            "Last",
            "First",
            None,
            None,
            name,
            PASSPORT_EXPIRY_DATES.get(name, FAR),
            name,
            *period,
        )
        for name in names
        for period in (
            [until_today, from_today] if "updated" in name else [always_valid]
        )
    ]
    return WarehouseTables(
        create_df(spark, FACTS, facts),
        create_df(
            spark,
            BLACKLIST,
            [(name, EVE, EVE) for name in names if "listed" in name] * 2,
        ),
        create_df(spark, TERMINALS.history, terminals),
        create_df(
            spark,
            CARDS.history,
            [(name.ljust(20), name, *always_valid) for name in names],
        ),
        create_df(spark, ACCOUNTS.history, accounts),
        create_df(spark, CLIENTS.history, clients),
    )


def make_report_row(card, time, event_type):
    cardholder_fields = (
        (None, "  ", None) if card == "unknown" else (card, "Last First ", card)
    )
    return parse_ts(f"2024-01-{time}"), *cardholder_fields, event_type, NEXT_DAY


def test_default_report(tables):
    expected = [
        make_report_row(card, time, code)
        for card, time, *_, codes, _ in CASES
        for code in codes
    ]
    assert to_multiset(fraud_report(tables, DAY)) == to_multiset(expected)


def test_legacy_report(tables):
    expected = [
        make_report_row(card, time, LABELS[code])
        for card, time, *_, codes in CASES
        for code in codes
    ]
    assert to_multiset(build_legacy_report(tables, DAY)) == to_multiset(expected)


def test_rates_include_grand_total_for_empty_input(tables):
    rates_df = compute_rates_by_day_and_city(judge(tables).filter("false"))
    assert to_multiset(rates_df) == to_multiset([("ALL", None, None, 0, 0, 0, 0, None)])


def test_classify_returns_first_matching_rule(spark):
    label = classify(
        {"unknowable": "id > null", "big": col("id") > 1, "positive": "id > 0"}
    )
    assert [row[0] for row in spark.range(3).select(label).collect()] == [
        None,
        "positive",
        "big",
    ]
