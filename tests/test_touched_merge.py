"""Test that the daily merge processes only changed keys. All card data is synthetic."""

from datetime import date

from cardwarden.model import CARDS
from cardwarden.operators import history
from tests.support import OPEN_END_TS, parse_ts, to_multiset, create_df


def test_merge_skips_unchanged_keys(spark, monkeypatch):
    day, jan_1, jan_2, jan_3 = date(2024, 1, 3), *(
        parse_ts(f"2024-01-0{n}") for n in (1, 2, 3)
    )
    open_versions = [
        (card, "A", jan_2, OPEN_END_TS, "N") for card in ("same", "moved", "gone")
    ]
    history_df = create_df(
        spark, CARDS.history, [("same", "Z", jan_1, jan_2, "N"), *open_versions]
    )
    changes_df = create_df(
        spark, CARDS.source, [(c, "B", jan_1, jan_3, day) for c in ("moved", "new")]
    )
    active_keys_df = create_df(spark, "card_num string", zip(["same", "moved", "new"]))
    original_merge = history.merge_changes
    captured_dfs = []

    def merge_spy(df, *args):
        captured_dfs.append(df)
        return original_merge(df, *args)

    monkeypatch.setattr(history, "MIN_SIFTED_VERSIONS", 0)
    monkeypatch.setattr(history, "merge_changes", merge_spy)
    merge_args = (history_df, changes_df, active_keys_df, CARDS, day)
    assert to_multiset(history.merge_touched(*merge_args)) == to_multiset(
        original_merge(*merge_args)
    )
    assert to_multiset(captured_dfs[0].select("card_num")) == to_multiset(
        zip(["moved", "gone"])
    )
