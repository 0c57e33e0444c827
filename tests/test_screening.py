"""Test that screening filters out clean cards without changing rule hits. All card and client data is synthetic."""

from dataclasses import replace
from datetime import date, timedelta
from decimal import Decimal

import pytest

from cardwarden.model import BLACKLIST, DIMENSIONS, FACTS, REPORT
from cardwarden.operators import bitmaps, report, rules, screening
from cardwarden.operators.rules import WarehouseTables
from cardwarden.plans.warehouse.bulk import BulkLoad
from cardwarden.plans.warehouse.view import RULE_JOIN_KEYS
from tests.support import (
    OPEN_END_TS,
    parse_ts,
    to_multiset,
    run_sql_definition,
    create_df,
)

DAY, PAST = date(2024, 3, 12), date(2024, 3, 11)
SUSPICIOUS_CARDS = ["listed", "expired", "ended", "travels", "guesses"]
CARDS = [*SUSPICIOUS_CARDS, "bystander", "clean"]


@pytest.fixture
def tables(spark, monkeypatch):
    monkeypatch.setattr(screening, "MIN_SCREENED_FACTS", 0)

    def make_table(schema, rows):
        scd_defaults = {
            "effective_from": parse_ts("2020-01-01"),
            "effective_to": OPEN_END_TS,
            "deleted_flg": "N",
        }
        return create_df(
            spark,
            schema,
            [[*map((scd_defaults | row).get, schema.columns)] for row in rows],
        )

    def make_txn(card, offset_seconds, terminal="north", amount=1, result="SUCCESS"):
        return {
            "card_num": card,
            "trans_date": parse_ts("2024-03-12 10:00")
            + timedelta(seconds=offset_seconds),
            "terminal": terminal,
            "amt": Decimal(amount),
            "oper_result": result,
        }

    facts = [make_txn(card, 0) for card in ("listed", "expired", "ended", "clean")]
    facts += [
        make_txn("travels", 59),
        make_txn("travels", 99, "unknown"),
        make_txn("travels", 3658, "south"),
    ]
    facts += [
        make_txn("guesses", 58, "north", 3, "REJECT"),
        make_txn("guesses", 1256, "north", 2, "REJECT"),
    ]
    facts += [
        make_txn("guesses", 1257),
        make_txn("bystander", 59),
        make_txn("clean", 7200, "south"),
        make_txn(None, 1),
    ]
    terminals = [
        {"terminal_id": name, "terminal_city": name} for name in ("north", "south")
    ]
    cards = [{"card_num": f"{c} ", "account_num": f"A{c}"} for c in CARDS]
    accounts = [{"account_num": f"A{c}", "client": f"C{c}"} for c in CARDS]
    clients = [
        {"client_id": f"C{c}", "passport_num": c, "passport_valid_to": DAY}
        for c in CARDS
    ]
    accounts[CARDS.index("ended")]["valid_to"] = PAST
    clients[CARDS.index("expired")]["passport_valid_to"] = PAST
    return WarehouseTables(
        make_table(FACTS, facts),
        make_table(BLACKLIST, [{"passport_num": "listed", "entry_dt": PAST}]),
        *map(
            make_table,
            [d.history for d in DIMENSIONS],
            [terminals, cards, accounts, clients],
        ),
        dict.fromkeys(RULE_JOIN_KEYS, {}),
    )


def capture_first_arguments(monkeypatch, function_name):
    captured = []
    original_function = getattr(report, function_name)

    def spy(first_arg, *args, **kwargs):
        captured.append(first_arg)
        return original_function(first_arg, *args, **kwargs)

    monkeypatch.setattr(report, function_name, spy)
    return captured


def test_daily_report_filters_to_suspicious_cards_before_wide_joins(
    tables, monkeypatch
):
    rule_inputs = capture_first_arguments(monkeypatch, "judge")
    hits_df = report.find_daily_hits(tables, DAY).select("passport", "event_type")
    assert to_multiset(hits_df) == to_multiset(
        zip(SUSPICIOUS_CARDS, ["PASSPORT", "PASSPORT", "CONTRACT", "CITY", "AMOUNT"])
    )
    assert set(to_multiset(rule_inputs[0].facts.select("card_num"))) == set(
        zip(SUSPICIOUS_CARDS)
    )
    assert to_multiset(rule_inputs[0].clients.select("passport_num")) == to_multiset(
        zip(SUSPICIOUS_CARDS)
    )


def test_screening_does_not_change_bulk_load_report(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(screening, "MIN_SCREENED_FACTS", 0)
    bulk_load = BulkLoad(spark, awkward_dir)
    published_df = bulk_load.published_hits().select(*REPORT.columns)
    assert to_multiset(published_df) == to_multiset(
        run_sql_definition(awkward_dir, "daily_warehouse_run")
    )
    (source_file,) = [file for file in published_df.inputFiles() if awkward_dir in file]
    assert source_file.endswith("blacklist_drops.parquet")


def test_legacy_report_keeps_clean_cards_sharing_a_flagged_timestamp(
    tables, monkeypatch
):
    enrichment_inputs = capture_first_arguments(monkeypatch, "enrich_transactions")
    report_df = report.build_legacy_report(tables, DAY).select("passport")
    assert to_multiset(report_df) == to_multiset(zip([*SUSPICIOUS_CARDS, "bystander"]))
    assert enrichment_inputs[0].filter("card_num = 'clean'").isEmpty()


def test_clean_facts_are_enriched_with_city_and_left_unlabelled(tables):
    labelled_df = screening.label_facts(tables, screening.suspect_cards(tables))
    assert to_multiset(labelled_df) == to_multiset(
        report.judge(tables).select(*labelled_df.columns)
    )


def test_million_key_bitmap_has_low_false_positive_rate(compiled):
    members_df = compiled.range(1_000_000)
    non_members_df = compiled.range(-100_000, 0)
    bitmap = bitmaps.build_bitmap(members_df, "id")
    assert bitmaps.filter_not_in_bitmap(members_df, "id", bitmap).count() == 0
    assert bitmaps.filter_maybe_in_bitmap(non_members_df, "id", bitmap).count() < 1_500


def test_pattern_search_is_limited_to_hours_around_candidate_matches(
    tables, monkeypatch
):
    search_inputs = []
    original_flag_patterns = rules.flag_patterns

    def flag_patterns_spy(transactions_df, *args):
        search_inputs.append(transactions_df)
        return original_flag_patterns(transactions_df, *args)

    def shift_timestamps(facts_df, minutes):
        return facts_df.withColumn(
            "trans_date", facts_df.trans_date + timedelta(minutes=minutes)
        )

    isolated_txn_df = shift_timestamps(
        tables.facts.filter("card_num = 'travels' and terminal = 'north'"), 360
    )
    cross_hour_tables = replace(
        tables, facts=shift_timestamps(tables.facts, 45).union(isolated_txn_df)
    )
    expected = to_multiset(report.hits(rules.judge(cross_hour_tables)))
    monkeypatch.setattr(rules, "flag_patterns", flag_patterns_spy)
    assert (
        to_multiset(report.find_daily_hits(cross_hour_tables, DAY)) == expected
        and len(expected) == 5
    )
    assert to_multiset(search_inputs[0].select("card_num")) == to_multiset(
        zip(["travels", "guesses"] * 3)
    )


@pytest.mark.parametrize(
    ("again", "flagged", "searches"),
    [
        (["travels", "guesses"], SUSPICIOUS_CARDS, 1),
        (["guesses"], [*SUSPICIOUS_CARDS, "bystander"], 2),
    ],
)
def test_legacy_report_searches_full_day_only_if_evening_lacks_a_pattern(
    tables, monkeypatch, again, flagged, searches
):
    repeated_df = tables.facts.filter(tables.facts.card_num.isin(again))
    evening_df = repeated_df.withColumn(
        "trans_date", repeated_df.trans_date + timedelta(hours=12)
    )
    tables = replace(tables, facts=tables.facts.union(evening_df))
    search_inputs = capture_first_arguments(monkeypatch, "latest_first_steps")
    report_rows = to_multiset(report.build_legacy_report(tables, DAY))
    assert sorted(row[1] for row in report_rows.elements()) == sorted(flagged)
    assert (
        len(search_inputs) == searches
        and search_inputs[0].count() == evening_df.count()
    )

    monkeypatch.setattr(screening, "MIN_SCREENED_FACTS", 1000)
    assert report_rows == to_multiset(report.build_legacy_report(tables, DAY))
