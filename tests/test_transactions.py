from datetime import date
from decimal import Decimal

import pytest

from cardwarden.model import FACTS, QUARANTINE, TXN_DROPS
from cardwarden.operators.transactions import (
    get_malformed_transactions,
    parse_transactions,
)
from cardwarden.plans.warehouse.facts import (
    LATEST_FACTS,
    transaction_fact_load,
    upsert_facts,
)
from tests.support import (
    parse_ts,
    to_multiset,
    create_df,
    get_physical_plan,
    write_table,
)

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 1, day) for day in (1, 2, 3))

# The malformed values are synthetic test data.
FIELD_PARSING_CASES = {
    ("transaction_id", "trans_id", "bad_id"): (
        {"10000000003": 10000000003, "007": 7, "9" * 18: 10**18 - 1},
        ["1" * 19, "-1", "+1", " 1", "1 ", "1\n", "1.0", "1e3", "١٢"],
    ),
    ("transaction_date", "trans_date", "bad_date"): (
        {
            text: parse_ts(text)
            for text in ("2024-02-29 23:59:59", "2024-03-10 02:30:00")
        }
        | {"0001-01-01 00:00:00": parse_ts("0001-01-01")},
        [
            "2023-02-29 00:00:00",
            "2024-01-01 24:00:00",
            "2024-01-01 23:59:60",
            "2024-01-01T10:00:00",
            "2024-01-01 10:00:00Z",
            "2024-01-01 10:00:00\n",
            "2024-1-1 10:00:00",
            "2024-01-01",
            "0000-01-01 00:00:00",
        ],
    ),
    ("amount", "amt", "bad_amount"): (
        {
            "12,505": Decimal("12.51"),
            "-12.505": Decimal("-12.51"),
            "12,504" + "9" * 60: Decimal("12.50"),
            "0" * 60 + "7": Decimal("7"),
            "99999999,994": Decimal("99999999.99"),
        },
        [
            "99999999,995",
            "-100000000",
            "9" * 60,
            "1,",
            ",5",
            "+1",
            "1 000",
            "1,0,0",
            "1e2",
            " 1",
        ],
    ),
}


def make_raw_row(day=MONDAY, **fields):
    return [fields.get(column, "") for column in TXN_DROPS.columns[:-1]] + [day]


@pytest.mark.parametrize(("field", "column", "flag"), FIELD_PARSING_CASES)
def test_field_is_parsed_or_row_is_quarantined(spark, field, column, flag):
    valid_cases, invalid_values = FIELD_PARSING_CASES[field, column, flag]
    raw_values = [*valid_cases, *invalid_values, "", None]
    raw_df = create_df(
        spark, TXN_DROPS, [make_raw_row(**{field: text}) for text in raw_values]
    )

    expected = [(value,) for value in (*valid_cases.values(), None, None)]
    assert to_multiset(parse_transactions(raw_df).select(column)) == to_multiset(
        expected
    )
    assert to_multiset(
        get_malformed_transactions(raw_df).select(field, flag)
    ) == to_multiset((text, True) for text in invalid_values)


def test_downstream_filters_do_not_repeat_parsing(spark, awkward_dir):
    raw_df = spark.read.parquet(f"{awkward_dir}/{TXN_DROPS.name}.parquet")
    plan = get_physical_plan(
        parse_transactions(raw_df).filter("amt > 0 and hour(trans_date) < 6")
    )
    assert plan.count("RLIKE") == 3


def test_reloading_a_day_overwrites_only_its_partition(spark, tmp_path, store):
    initial_rows = [
        make_raw_row(day, amount=text)
        for day, text in zip([MONDAY, TUESDAY, TUESDAY], "12x")
    ]
    write_table(tmp_path / "first", TXN_DROPS, initial_rows)
    write_table(
        tmp_path / "corrected", TXN_DROPS, [make_raw_row(TUESDAY, amount="3")] * 2
    )

    transaction_fact_load(spark, str(tmp_path / "first"), store.root)
    assert store.read(QUARANTINE).count() == 1
    facts_df = transaction_fact_load(spark, str(tmp_path / "corrected"), store.root)

    assert to_multiset(facts_df.select("batch_dt", "amt")) == to_multiset(
        [(MONDAY, 1), (TUESDAY, 3), (TUESDAY, 3)]
    )
    assert store.read(QUARANTINE).isEmpty()


def test_upserts_are_order_independent_and_preserve_other_partitions(spark, store):
    def make_fact(trans_id, amt, day):
        return trans_id, None, "card", None, amt and Decimal(amt), None, None, day

    tuesday_df = create_df(
        spark, FACTS, [make_fact(1, None, TUESDAY), make_fact(1, 5, TUESDAY)]
    )
    upsert_facts(
        store,
        create_df(
            spark, FACTS, [make_fact(3, 1, WEDNESDAY), make_fact(None, 1, WEDNESDAY)]
        ),
    )
    original_files = store.read(LATEST_FACTS).inputFiles()
    for facts_df in (
        tuesday_df,
        create_df(spark, FACTS, [make_fact(1, 9, MONDAY), make_fact(2, 9, MONDAY)]),
        tuesday_df,
    ):
        upsert_facts(store, facts_df)

    assert to_multiset(store.read(LATEST_FACTS)) == to_multiset(
        [
            (*make_fact(1, 5, TUESDAY), MONDAY),
            (*make_fact(2, 9, MONDAY), MONDAY),
            (*make_fact(3, 1, WEDNESDAY), WEDNESDAY),
        ]
    )
    assert set(original_files) < set(store.read(LATEST_FACTS).inputFiles())
