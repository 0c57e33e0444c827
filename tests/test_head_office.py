"""Tests for loading head office files from disk. Handwritten files are synthetic, some deliberately malformed."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from cardwarden.model import FACTS, TERMINALS, TRANSACTION_FILE
from cardwarden.operators.history import get_current_versions
from cardwarden.plans.warehouse.head_office import (
    HELD_DAYS,
    head_office_day_run,
    run_drops,
)
from cardwarden.plans.warehouse.loader import Warehouse
from cardwarden.sources.delimited import (
    parse_fields,
    split_into_blocks,
    get_malformed_lines,
    read_lines,
)
from cardwarden.sources.deliveries import DAILY_TABLES
from cardwarden.sources.files import list_files
from tests.drops import write_daily_drops, list_relative_paths, make_transaction_file
from tests.support import to_multiset, run_sql_definition

DAYS = [date(2024, 1, number) for number in range(1, 6)]


@pytest.mark.parametrize("block_bytes", [1, 7, 2**20])
def test_parsed_lines_are_independent_of_block_size(spark, tmp_path, block_bytes):
    files = {
        "blank header": '\n1;я;;;;;"a;b"\r\n\r\n2;;;;;;"open\n3;short\n4;;;;;;конец'.encode(),
        "other encoding": "header\n5;;;;;;fine\n6;;;;;;Оплата\n".encode("cp1251"),
        "empty": b"",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    blocks = split_into_blocks(
        list_files(spark, str(tmp_path)), str(tmp_path), block_bytes
    )
    lines_df = read_lines(blocks, str(tmp_path))

    parsed_df = parse_fields(lines_df, TRANSACTION_FILE).select(
        "line_number", "transaction_id", "terminal"
    )
    assert to_multiset(parsed_df) == to_multiset([(2, "1", "a;b"), (6, "4", "конец")])
    malformed_df = get_malformed_lines(lines_df, TRANSACTION_FILE).select(
        "line_number", "reason"
    )
    assert to_multiset(malformed_df) == to_multiset(
        [(4, "bad_quotes"), (5, "bad_field_count")]
    )


def test_multipart_files_load_as_one_batch_and_unreadable_or_late_days_are_held(
    spark, tmp_path, store
):
    inbox_dir = tmp_path / "inbox"
    warehouse = Warehouse(spark, store.root, report=None)

    def run_load():
        return run_drops(
            warehouse, str(inbox_dir), str(tmp_path / "archive"), lambda day: {}
        )

    write_daily_drops(inbox_dir, DAYS[1], ["1;;;;;;"], [["T1", "POS", "a", "x"]])
    (inbox_dir / "transactions_vol02_02012024.csv").write_bytes(
        make_transaction_file("2;;;;;;")
    )
    for day in DAYS[2:]:
        write_daily_drops(inbox_dir, day)
    (inbox_dir / "transactions_04012024.csv").write_bytes(
        "header\n3;;;;Оплата;;".encode("cp1251")
    )
    held_days = {
        DAYS[3]: "transactions_04012024.csv cannot be read",
        DAYS[4]: "waits for 2024-01-04",
    }

    assert run_load() == held_days == dict(store.read(HELD_DAYS).collect())
    assert to_multiset(store.read(FACTS).select("trans_id")) == to_multiset(
        [(1,), (2,)]
    )
    assert (
        get_current_versions(store.read(TERMINALS.history)).first().deleted_flg == "Y"
    )
    assert (
        len(list_relative_paths(inbox_dir)),
        len(list_relative_paths(tmp_path / "archive")),
    ) == (6, 7)

    write_daily_drops(inbox_dir, DAYS[0])
    assert (
        run_load()
        == {DAYS[0]: "the day was never loaded, but later days were"} | held_days
    )


def test_export_from_sample_files_matches_sql_and_is_idempotent(
    compiled, sample_dir, tmp_path, store
):
    """The first two days' files contain exactly the delivered rows; the third day is unreadable."""
    for name in (f"{table.name}.parquet" for table in DAILY_TABLES):
        rows = pq.read_table(
            f"{sample_dir}/{name}", filters=[("batch_dt", "<", date(2024, 2, 29))]
        )
        pq.write_table(rows, tmp_path / name)
    result_df = head_office_day_run(compiled, sample_dir, store.root)
    first_days_df = result_df.filter("report_dt <= '2024-02-29'")
    assert to_multiset(first_days_df) == to_multiset(
        run_sql_definition(str(tmp_path), "fraud_report_export")
    )
    first_run_rows = to_multiset(result_df)
    version = store.version()
    assert (
        to_multiset(head_office_day_run(compiled, sample_dir, store.root))
        == first_run_rows
    )
    assert store.version() == version
