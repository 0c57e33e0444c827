"""Generate a small set of input deliveries with a high share of edge cases.

All names, numbers and malformed values are synthetic. Keys and values have low cardinality to force
collisions. Timestamps cluster around rule thresholds, midnight and the spring DST transition in the
test time zone, and each table is missing a day.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from cardwarden import model
from cardwarden.functions.times import start_of_day
from tests.support import OPEN_END_TS, write_table

DAYS = [date(2024, 3, day) for day in (8, 9, 10, 12, 13)]

CARDS = [f"0000 0000 0000 00{number:02d}" for number in range(24)]
ACCOUNTS = [f"00{number}" for number in range(16)]
CLIENTS = [f"c{number}" for number in range(40)]
TERMINALS = [f"T{number}" for number in range(8)]
PASSPORTS = [f"X{number}" for number in range(150)]
CITIES = ["Альфа", "Альфа", "Альфа", "альфа", "Бета ", "Бета", "", None]
NAMES = ["Аа", "Бб ", 'О"Вв', "Гг;\r\nДд", "й", "\\", "", None]


def _generate_transactions(rng: random.Random) -> list[tuple]:
    def maybe_corrupt(value: str, *edge_cases: str) -> str | None:
        return rng.choice([None, "", *edge_cases]) if rng.random() < 0.04 else value

    rows = []
    for _ in range(1500):
        batch_dt = rng.choice(DAYS[:-1])
        event_time = start_of_day(batch_dt) + timedelta(
            days=rng.choice([0, 0, 0, 0, 1, 1, -1, -2, 2]),
            hours=rng.choice([0, 0, 2, 8]),
            seconds=rng.randrange(-7, 8) * 300 + rng.choice([0, 0, 1, -1]),
        )
        row = (
            maybe_corrupt(str(rng.randrange(1200)), "12a", "1" * 19, "007"),
            maybe_corrupt(
                str(event_time), "2024-02-30 00:00:00", "2000-01-01 00:00:00"
            ),
            maybe_corrupt(
                f"{rng.randrange(1, 9)}0,00", "-1.005", "99999999,995", "1 000"
            ),
            maybe_corrupt(
                rng.choice([*CARDS[:2], rng.choice(CARDS)]), "nobody", f"{CARDS[0]} "
            ),
            maybe_corrupt(rng.choice(["PAYMENT", "WITHDRAW"])),
            maybe_corrupt(rng.choice(["SUCCESS", "REJECT"]), "reject", "SUCCESS "),
            maybe_corrupt(
                (
                    rng.choice(TERMINALS)
                    if event_time.hour == 8
                    else TERMINALS[event_time.day % 2]
                ),
                "?",
            ),
        )
        rows += [(*row, batch_dt)] * rng.choice([1] * 9 + [2])
        if rng.random() < 0.05:
            rows.append((*row, rng.choice(DAYS[:-1])))
    return rows


def _generate_snapshots(
    rng: random.Random, keys: list[str], make_attrs, days: list[date]
) -> list[tuple]:
    """Generate daily source snapshots with clock lag, so changes can predate earlier deletions."""
    created_at = datetime(2024, 1, 1)
    state = {key: (make_attrs(), created_at, None) for key in keys}
    rows = []
    for index, day in enumerate(days):
        source_time = start_of_day(day) + timedelta(hours=[-5, -1, -24, 26, 8][index])
        for key in keys:
            values, create_dt, update_dt = state[key]
            if rng.random() < 0.55:
                changed_at = source_time - timedelta(
                    minutes=rng.choice([0, 0, 30, 1440, 1500, 4000])
                )
                values = rng.choice([values, make_attrs(), make_attrs()])
                create_dt, update_dt = rng.choice(
                    [(create_dt, changed_at)] * 5
                    + [(changed_at, None), (create_dt, update_dt), (None, None)]
                )
                state[key] = (values, create_dt, update_dt)
            if rng.random() < 0.75:
                rows.append((key, *values, create_dt, update_dt, day))
    return rows


def _generate_inherited_history(
    rng: random.Random, keys: list, make_attrs
) -> list[tuple]:
    start_times = [
        start_of_day(DAYS[0]) + timedelta(hours=n) for n in (-90, -30, -29, -5, 0, 24)
    ]
    end_times = [OPEN_END_TS] * 6 + start_times
    return [
        (
            key,
            *make_attrs(),
            rng.choice(start_times),
            rng.choice(end_times),
            rng.choice("NNY"),
        )
        for key in keys
        for _ in range(rng.randrange(5))
    ]


def write_edge_case_deliveries(folder: Path, seed: int = 1) -> None:
    rng = random.Random(seed)

    def make_expiry_date() -> date | None:
        return rng.choice(
            [None, None, date(2030, 1, 1), date(2024, 4, 12), rng.choice(DAYS)]
        )

    def make_entry_date(day: date) -> date | None:
        return rng.choice(
            [None, *[day + timedelta(days=n) for n in (0, 0, -1, -3, day.day % 2)]]
        )

    def make_terminal_attrs() -> tuple:
        return tuple(
            map(rng.choice, (["ATM", "ATM", None], CITIES, ["a", "A", "", None]))
        )

    def make_card_attrs() -> tuple:
        return (rng.choice([*ACCOUNTS, ACCOUNTS[0], "unknown", None]),)

    def make_account_attrs() -> tuple:
        return make_expiry_date(), rng.choice([*CLIENTS[:12], "unknown", None])

    def make_client_attrs() -> tuple:
        passport = rng.choice([None, "", *rng.sample(PASSPORTS, 6)])
        phone = rng.choice([None, "", f"+0 {rng.randrange(40)}", rng.choice(PASSPORTS)])
        return (
            *rng.choices(NAMES, k=3),
            date(1980, 1, 1),
            passport,
            make_expiry_date(),
            phone,
        )

    default_attrs = {
        terminal: ("POS", CITIES[n % 6], "a") for n, terminal in enumerate(TERMINALS)
    }
    terminal_snapshots = [
        (
            terminal,
            *rng.choice(
                [default_attrs.get(terminal, make_terminal_attrs())] * 2
                + [make_terminal_attrs()]
            ),
            day,
        )
        for day in DAYS[:3] + DAYS[4:]
        for terminal in [*TERMINALS, "", None]
        for _ in range(rng.choice([0, 1, 1, 1, 2]))
    ]
    blacklist_entries = [
        (make_entry_date(day), passport, day)
        for day in DAYS[1:]
        for passport in rng.choices([*PASSPORTS, "", "", None], k=40)
    ]
    padded_cards = [number.ljust(20) for number in CARDS]
    disputes = [
        (
            number,
            rng.choice([str(number), f"0{number}", f"{number} ", None]),
            OPEN_END_TS,
            outcome,
        )
        for number, outcome in enumerate(
            rng.choices(["FRAUD", "fraud", "GENUINE", None], k=600)
        )
    ]
    watermarks = [
        ("dwh", "dim_cards", datetime(2024, 3, 6, 19)),
        ("other", "dim_cards", None),
    ]
    tables = {
        model.TXN_DROPS: _generate_transactions(rng),
        model.TERMINAL_DROPS: terminal_snapshots,
        model.BLACKLIST_DROPS: blacklist_entries,
        model.CARD_SOURCE: _generate_snapshots(
            rng, padded_cards, make_card_attrs, DAYS
        ),
        model.ACCOUNT_SOURCE: _generate_snapshots(
            rng, ACCOUNTS, make_account_attrs, DAYS[:2] + DAYS[3:]
        ),
        model.CLIENT_SOURCE: _generate_snapshots(rng, CLIENTS, make_client_attrs, DAYS),
        model.STORED_CARDS: _generate_inherited_history(
            rng, padded_cards, make_card_attrs
        ),
        model.STORED_TERMINALS: _generate_inherited_history(
            rng, [*TERMINALS, "gone", "", None], make_terminal_attrs
        ),
        model.STORED_WATERMARKS: watermarks,
        model.DISPUTES: disputes,
    }
    for table, rows in tables.items():
        write_table(folder, table, rows)
