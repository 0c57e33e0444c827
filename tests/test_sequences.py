"""Test the sequence operators against brute-force searches over all pairs and triples."""

import random
from collections import namedtuple
from datetime import timedelta
from decimal import Decimal

import pytest

from cardwarden.operators.amount_triples import amount_hits, find_decreasing_pairs
from cardwarden.operators.city_pairs import city_hits, with_partner_summary
from cardwarden.operators.lookback import with_velocity
from tests.support import parse_ts, to_multiset, create_df

TRANSACTION_SCHEMA = (
    "trans_id bigint, card_num string, trans_date timestamp_ntz, city string, amt decimal(10,2), "
    "oper_result string"
)
Use = namedtuple("Use", "id card time city amt result")

# Short windows put many block and slot boundaries into a few minutes, on both sides of the epoch.
START = parse_ts("1969-12-31 23:55:00")
LIMITS = [3, 7, 30]


def make_transactions(count=2500):
    rng = random.Random(7)

    def maybe_null(value):
        return None if rng.random() < 0.03 else value

    transactions = []
    for trans_id in range(count):
        card = rng.choice(["busy", "busy", "settled", f"card {rng.randrange(12)}"])
        city = "a" if card == "settled" and rng.random() < 0.97 else rng.choice("abcA")
        values = (
            card,
            START + timedelta(seconds=rng.randrange(600)),
            city,
            Decimal(rng.randrange(-2, 30)),
            rng.choice(["REJECT", "SUCCESS", "SUCCESS", "reject"]),
        )
        transactions.append(Use(trans_id, *map(maybe_null, values)))
    return transactions + transactions[:50]


TRANSACTIONS = make_transactions()


def seconds_between(earlier, later):
    return int((later.time - earlier.time).total_seconds())


def iter_with_predecessors(within):
    valid_txns = [txn for txn in TRANSACTIONS if txn.card and txn.time]
    for txn in valid_txns:
        yield txn, [
            t
            for t in valid_txns
            if t.card == txn.card and 0 < seconds_between(t, txn) < within
        ]


def iter_with_other_city_predecessors(within):
    for txn, predecessors in iter_with_predecessors(within):
        if txn.city and (
            partners := [t for t in predecessors if t.city and t.city != txn.city]
        ):
            yield txn, partners


@pytest.fixture(scope="module")
def uses(wide):
    return create_df(wide, TRANSACTION_SCHEMA, TRANSACTIONS)


@pytest.mark.parametrize("within", LIMITS)
def test_city_hits_report_gap_to_latest_other_city_transaction(uses, within):
    expected = [
        (t.id, min(seconds_between(p, t) for p in partners))
        for t, partners in iter_with_other_city_predecessors(within)
    ]
    assert to_multiset(
        city_hits(uses, within).select("trans_id", "city_gap")
    ) == to_multiset(expected)


@pytest.mark.parametrize("within", LIMITS)
def test_partner_summary_aggregates_all_pairs(uses, within):
    expected = []
    for txn, partners in iter_with_other_city_predecessors(within):
        times, cities = [p.time for p in partners], {p.city for p in partners}
        last_city = min(p.city for p in partners if p.time == max(times))
        expected.append(
            (txn.id, len(partners), len(cities), min(times), max(times), last_city)
        )
    summary_df = with_partner_summary(uses, within)
    assert to_multiset(
        summary_df.select("trans_id", *summary_df.columns[-5:])
    ) == to_multiset(expected)


@pytest.mark.parametrize("within", LIMITS)
def test_amount_hits_report_shortest_triple_span(uses, within):
    expected = []
    for txn, predecessors in iter_with_predecessors(within):
        if txn.result == "SUCCESS" and txn.amt is not None:
            rejects = [
                t for t in predecessors if t.result == "REJECT" and t.amt is not None
            ]
            spans = [
                seconds_between(first, txn)
                for first in rejects
                for second in rejects
                if first.time < second.time and first.amt > second.amt > txn.amt
            ]
            expected += [(txn.id, min(spans))] if spans else []
    assert expected
    assert to_multiset(
        amount_hits(uses, within).select("trans_id", "amount_gap")
    ) == to_multiset(expected)


def test_reject_burst_yields_at_most_two_pairs_per_second(spark):
    seconds = 100
    rejects_df = spark.range(50_000).selectExpr(
        "'card' as card_num",
        f"timestamp_ntz'2024-01-01' + cast(id % {seconds} as interval second) as trans_date",
        "cast(pmod(hash(id), 1000 * (1 + pmod(hash(id % 100), 97))) as decimal(10,2)) as amt",
        "'REJECT' as oper_result",
    )
    assert seconds - 1 <= find_decreasing_pairs(rejects_df).count() <= 2 * seconds


def test_velocity_lookback_crosses_block_boundaries(uses):
    expected = [
        (txn.id, None, None, None, None)
        for txn in TRANSACTIONS
        if not (txn.card and txn.time)
    ]
    for txn, predecessors in iter_with_predecessors(10**9):
        recent = [t for t in predecessors if seconds_between(t, txn) < 5]
        reject_count = sum(
            t.result == "REJECT" and seconds_between(t, txn) < 3 for t in recent
        )
        idle_seconds = min(
            (seconds_between(t, txn) for t in predecessors), default=None
        )
        expected.append(
            (
                txn.id,
                len(recent),
                sum(t.amt or 0 for t in recent),
                reject_count,
                idle_seconds,
            )
        )
    velocity_df = with_velocity(uses, within=5, rejects_within=3)
    assert to_multiset(
        velocity_df.select("trans_id", *velocity_df.columns[-4:])
    ) == to_multiset(expected)
