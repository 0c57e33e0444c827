"""Compare the full legacy-mode run with a nested-loop reference over its daily table snapshots."""

from collections import defaultdict
from datetime import timedelta

from cardwarden.functions.times import start_of_day
from cardwarden.model import ACCOUNTS, BLACKLIST, CARDS, CLIENTS, FACTS, TERMINALS
from cardwarden.operators.rules import LABELS
from cardwarden.plans.warehouse.inherited import legacy_warehouse_run
from tests.awkward import DAYS
from tests.support import to_multiset


def index(rows, column, normalise_key=lambda key: key):
    rows_by_key = defaultdict(list)
    for row in rows:
        if row[column] is not None:
            rows_by_key[normalise_key(row[column])].append(row)
    return rows_by_key


def find_latest_pattern_starts(facts, terminals):
    facts_by_card = index(facts, "card_num")

    def get_cities(fact):
        return {version.terminal_city for version in terminals[fact.terminal]} - {None}

    def get_following_txns(first_txn, minutes):
        start = first_txn.trans_date
        end = first_txn.trans_date + timedelta(minutes=minutes)
        return [
            txn
            for txn in facts_by_card[first_txn.card_num]
            if start < txn.trans_date < end
        ]

    def is_lower_amount_retry(a, b, result):
        is_decreasing = (
            a.trans_date < b.trans_date and None not in (a.amt, b.amt) and a.amt > b.amt
        )
        return is_decreasing and (a.oper_result, b.oper_result) == ("REJECT", result)

    def starts_city_pattern(a):
        return any(
            x != y
            for b in get_following_txns(a, 60)
            for x in get_cities(a)
            for y in get_cities(b)
        )

    def starts_amount_pattern(a):
        following = get_following_txns(a, 20)
        return any(
            is_lower_amount_retry(b, c, "SUCCESS")
            for b in following
            if is_lower_amount_retry(a, b, "REJECT")
            for c in following
        )

    newest_first = sorted(facts, key=lambda fact: fact.trans_date, reverse=True)
    return [
        next((fact.trans_date for fact in newest_first if starts_pattern(fact)), None)
        for starts_pattern in (starts_city_pattern, starts_amount_pattern)
    ]


def reference_report(snapshot, day):
    facts = [fact for fact in snapshot.read(FACTS).collect() if fact.trans_date]
    blacklist = index(snapshot.read(BLACKLIST).collect(), "passport_num")
    terminals, cards, accounts, clients = (
        index(snapshot.read(dimension.history).collect(), dimension.key, str.rstrip)
        for dimension in (TERMINALS, CARDS, ACCOUNTS, CLIENTS)
    )
    city_pattern_start, amount_pattern_start = find_latest_pattern_starts(
        facts, terminals
    )
    null_rows = [defaultdict(lambda: None)]
    joined_rows = (
        (fact.trans_date, account, client)
        for fact in facts
        if fact.trans_date > start_of_day(day)
        for card in cards[fact.card_num] or null_rows
        for account in accounts[card["account_num"]] or null_rows
        for client in clients[account["client"]] or null_rows
    )
    for event_time, account, client in joined_rows:
        passport = client["passport_num"]
        expiry = client["passport_valid_to"]
        rule_matches = {
            "PASSPORT": expiry and (expiry < day or passport in blacklist),
            "CONTRACT": account["valid_to"] and account["valid_to"] < day,
            "CITY": event_time == city_pattern_start,
            "AMOUNT": event_time == amount_pattern_start,
        }
        if code := next(filter(rule_matches.get, rule_matches), None):
            full_name = " ".join(client[part] or "" for part in CLIENTS.attributes[:3])
            yield event_time, passport, full_name, client["phone"], LABELS[
                code
            ], day + timedelta(days=1)


def test_legacy_report_matches_reference_for_each_daily_snapshot(
    spark, awkward_dir, store
):
    report = to_multiset(legacy_warehouse_run(spark, awkward_dir, store.root))
    expected = [
        row
        for version, day in enumerate(DAYS, 1)
        for row in reference_report(store.snapshot(version), day)
    ]
    assert len({row[4] for row in expected}) >= 3
    assert report == to_multiset(expected)
