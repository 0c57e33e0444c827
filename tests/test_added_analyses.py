"""Test analyses against hand-computed results. All people and cards are synthetic."""

from datetime import date
from decimal import Decimal

from cardwarden import model
from cardwarden.plans.fraud.insights import (
    common_points_of_purchase,
    spending_after_detail_change,
)
from cardwarden.plans.quality.deliveries import transaction_corrections
from tests.support import parse_ts, to_multiset, write_table

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 1, day) for day in (1, 2, 3))


def make_raw_transaction(
    txn_id,
    day_and_time,
    card="card",
    terminal="T",
    amount="10",
    kind="PAYMENT",
    day=MONDAY,
):
    return (
        str(txn_id),
        f"2024-01-{day_and_time}",
        amount,
        card,
        kind,
        "SUCCESS",
        terminal,
        day,
    )


def test_resent_transaction_is_a_correction_only_if_changed(spark, tmp_path):
    rows = [
        make_raw_transaction(1, "01 10:00:00"),
        make_raw_transaction(
            1, "01 10:00:00", amount="12,50", terminal="U", day=TUESDAY
        ),
        make_raw_transaction(1, "01 10:00:00", day=WEDNESDAY),
        make_raw_transaction(2, "01 11:00:00"),
        make_raw_transaction(2, "01 11:00:00", amount="10.00", day=TUESDAY),
    ]
    write_table(tmp_path, model.TXN_DROPS, rows)
    expected = (1, 2, MONDAY, TUESDAY, "amt,terminal", Decimal("2.50"))
    assert to_multiset(transaction_corrections(spark, str(tmp_path))) == to_multiset(
        [expected]
    )


def test_flags_terminal_used_by_both_victims_before_fraud(spark, tmp_path):
    rows = [
        make_raw_transaction(1, "01 09:00:00", "a", "skimmed"),
        make_raw_transaction(2, "01 09:00:00", "b", "skimmed"),
        make_raw_transaction(3, "01 12:00:00", "a", "shop"),
        make_raw_transaction(4, "01 12:00:00", "b", "shop"),
        make_raw_transaction(5, "01 13:00:00", "a", "afterwards"),
        *[make_raw_transaction(6, "01 08:00:00", card, "shop") for card in "cde"],
    ]
    write_table(tmp_path, model.TXN_DROPS, rows)
    verdicts = {"3": "FRAUD", "4": "FRAUD", "6": "GENUINE"}
    write_table(
        tmp_path,
        model.DISPUTES,
        [(int(n), n, parse_ts("2024-02-01"), verdicts[n]) for n in verdicts],
    )
    # Two of eight visits precede fraud on the card, so the expected victim count for two cards is 0.5.
    expected = ("skimmed", 2, 2, 0.5, 1.5 / 0.5**0.5)
    assert to_multiset(common_points_of_purchase(spark, str(tmp_path))) == to_multiset(
        [expected]
    )


def test_aggregates_spending_within_one_day_after_phone_change(spark, tmp_path):
    created_at = parse_ts("2020-01-01")
    updated_at = parse_ts("2024-01-02 12:00")
    client_fields = ("client", "A", "B", "C", None, "X1", None)
    write_table(
        tmp_path,
        model.CARD_SOURCE,
        [("card".ljust(20), "account", created_at, None, MONDAY)],
    )
    write_table(
        tmp_path,
        model.ACCOUNT_SOURCE,
        [("account", None, "client", created_at, None, MONDAY)],
    )
    clients = [
        (*client_fields, "+0 1", created_at, None, MONDAY),
        (*client_fields, "+0 2", created_at, updated_at, TUESDAY),
    ]
    write_table(tmp_path, model.CLIENT_SOURCE, clients)
    rows = [
        make_raw_transaction(1, "02 11:59:59"),
        make_raw_transaction(2, "02 12:00:00", amount="20"),
        make_raw_transaction(3, "03 11:59:59", amount="300", kind="WITHDRAW"),
        make_raw_transaction(4, "03 12:00:00"),
    ]
    write_table(tmp_path, model.TXN_DROPS, rows)
    expected = ("client", updated_at, "phone", updated_at, 1, 2, 20, 300)
    assert to_multiset(
        spending_after_detail_change(spark, str(tmp_path))
    ) == to_multiset([expected])
