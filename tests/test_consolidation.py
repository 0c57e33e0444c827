"""Test cross-office fraud detection against hand-computed results. All people and places are synthetic."""

from datetime import date

from cardwarden import model
from cardwarden.operators import screening
from cardwarden.operators.rules import judge_located
from cardwarden.plans.fraud.consolidation import branch_consolidation
from cardwarden.sources.store import Store
from tests.drops import write_daily_drops
from tests.support import parse_ts, to_multiset, write_table

DAY, NEXT_DAY = date(2024, 1, 1), date(2024, 1, 2)

# Every office has a terminal T1, each in a different city.
TERMINAL_CITIES_BY_OFFICE = {
    None: {"T1": "a", "T2": "b"},
    "north": {"T1": "n"},
    "south": {"T1": "s", "T2": "a"},
}
BLACKLIST_BY_OFFICE = {None: [], "north": ["listed", "relabelled"], "south": []}

# Fields: office, card, time, terminal, amount, result, expected bank-wide label, expected local label.
CASES = [
    (None, "traveller", "10:00", "T1", 1, "SUCCESS", None, None),
    ("north", "traveller", "10:30", "T1", 1, "SUCCESS", "CITY", None),
    (None, "one city", "10:00", "T1", 1, "SUCCESS", None, None),
    ("south", "one city", "10:30", "T2", 1, "SUCCESS", None, None),
    ("north", "one city", "10:40", "T2", 1, "SUCCESS", None, None),
    ("north", "listed", "09:00", "T1", 1, "SUCCESS", "PASSPORT", "PASSPORT"),
    ("south", "listed", "12:00", "T1", 1, "SUCCESS", "PASSPORT", None),
    ("south", "listed", "12:00", "T1", 1, "SUCCESS", "PASSPORT", None),
    (None, "relabelled", "10:00", "T1", 1, "SUCCESS", "PASSPORT", None),
    (None, "relabelled", "10:30", "T2", 1, "SUCCESS", "PASSPORT", "CITY"),
    (None, "guesser", "10:00", "T1", 3, "REJECT", None, None),
    (None, "guesser", "10:01", "T1", 2, "REJECT", None, None),
    ("south", "guesser", "10:02", "T2", 1, "SUCCESS", "AMOUNT", None),
    (None, "guesser", "10:03", "T1", 1, "SUCCESS", "AMOUNT", "AMOUNT"),
    ("south", "lapsed", "10:00", "T1", 1, "SUCCESS", "CONTRACT", "CONTRACT"),
]


def make_office_deliveries(office):
    return (
        [
            ("1", f"{DAY} {time}:00", str(amount), card, "PAYMENT", result, terminal)
            for txn_office, card, time, terminal, amount, result, *_ in CASES
            if txn_office == office
        ],
        [
            (terminal, "POS", city, "street")
            for terminal, city in TERMINAL_CITIES_BY_OFFICE[office].items()
        ],
        [(DAY, passport) for passport in BLACKLIST_BY_OFFICE[office]],
    )


def write_bank_tables(data_dir):
    source_tables = (model.TXN_DROPS, model.TERMINAL_DROPS, model.BLACKLIST_DROPS)
    for table, rows in zip(source_tables, make_office_deliveries(None)):
        write_table(data_dir, table, [(*row, DAY) for row in rows])
    for office in ("north", "south"):
        transactions, *workbooks = make_office_deliveries(office)
        write_daily_drops(
            data_dir / office, DAY, map(";".join, transactions), *workbooks
        )
    files = [
        (str(f.relative_to(data_dir)), parse_ts("2024-01-02"), f.read_bytes())
        for f in data_dir.glob("*/*")
    ]
    write_table(data_dir, model.INBOX_FILES, files)

    card_nums = {case[1] for case in CASES}
    audit_values = (parse_ts("2020-01-01"), None, DAY)
    expiry_dates = {"lapsed": date(2023, 12, 31)}
    write_table(
        data_dir,
        model.CARD_SOURCE,
        [(n.ljust(20), n, *audit_values) for n in card_nums],
    )
    write_table(
        data_dir,
        model.ACCOUNT_SOURCE,
        [(n, expiry_dates.get(n), n, *audit_values) for n in card_nums],
    )
    clients = [
        (n, "A", "B", "C", None, n, None, "+0", *audit_values) for n in card_nums
    ]
    write_table(data_dir, model.CLIENT_SOURCE, clients)


def test_consolidation_detects_cross_office_fraud(spark, tmp_path, store):
    write_bank_tables(tmp_path / "data")
    expected = to_multiset(
        (
            office,
            1,
            card,
            parse_ts(f"{DAY} {time}"),
            card,
            "A B C",
            "+0",
            bank_label,
            local_label,
            NEXT_DAY,
        )
        for office, card, time, *_, bank_label, local_label in CASES
        if bank_label
    )
    assert (
        to_multiset(branch_consolidation(spark, str(tmp_path / "data"), store.root))
        == expected
    )

    office_stores = [
        Store(spark, f"{store.root}/{name}") for name in ("head_office", "branches")
    ]
    versions = [office_store.version() for office_store in office_stores]
    rerun_df = branch_consolidation(
        spark, "no deliveries", store.root, *(s.root for s in office_stores)
    )
    assert to_multiset(rerun_df) == expected
    assert [office_store.version() for office_store in office_stores] == versions


def test_cross_office_rules_evaluate_only_candidate_cards(spark, tmp_path, monkeypatch):
    write_bank_tables(tmp_path)
    evaluated_dfs = []

    def spy_judge_located(located_df, tables):
        evaluated_dfs.append(located_df)
        return judge_located(located_df, tables)

    monkeypatch.setattr(screening, "MIN_SCREENED_FACTS", 0)
    monkeypatch.setattr(
        "cardwarden.plans.fraud.consolidation.judge_located", spy_judge_located
    )
    result_df = branch_consolidation(spark, str(tmp_path))
    expected = [(*case[:2], *case[-2:]) for case in CASES if case[-2]]
    assert to_multiset(
        result_df.select("office", "card_num", "event_type", "local_type")
    ) == to_multiset(expected)
    assert evaluated_dfs[0].filter("card_num = 'one city'").isEmpty()
