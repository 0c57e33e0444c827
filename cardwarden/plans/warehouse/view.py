"""Source-agnostic read interface to the warehouse tables for fraud rules and analytics."""

from abc import ABC, abstractmethod
from datetime import date, timedelta

from pyspark.sql import DataFrame

from cardwarden.model import (
    ACCOUNTS,
    BLACKLIST,
    CARDS,
    CLIENTS,
    DIMENSIONS,
    FACTS,
    TERMINALS,
    Dimension,
    Table,
)
from cardwarden.operators.enrichment import (
    attach_city,
    flag_blacklisted,
    build_cardholder_timeline,
)
from cardwarden.operators.lookback import add_burst_key
from cardwarden.operators.rules import WarehouseTables, judge
from cardwarden.operators.screening import (
    label_facts,
    filter_by_card_bitmap,
    suspect_cards,
)
from cardwarden.operators.skew import HotKeys, find_hot_keys
from cardwarden.session import materialize
from cardwarden.sources.mark_table import read_watermark
from cardwarden.sources.store import Snapshot

HOLDER_JOIN_KEYS = ("card_num", "account_num", "client", "passport_num")
RULE_JOIN_KEYS = ("terminal", "burst", *HOLDER_JOIN_KEYS)

# ``purpose`` values for stores that contain both fact tables and all four histories.
ALL_TABLES = "all tables"
WITHOUT_REPORT = "all tables but the report"


class WarehouseView(ABC):
    facts: DataFrame
    blacklist: DataFrame

    @abstractmethod
    def history(self, dimension: Dimension) -> DataFrame:
        """Return all versions of a dimension."""

    @abstractmethod
    def prepare_joins(self, *keys: str) -> HotKeys:
        """Return the hot (skewed) values of the join keys."""

    @abstractmethod
    def last_day(self, table: Table) -> date | None:
        """Return the as-of date of the warehouse's data for a source table."""

    def typed(self, *columns: str) -> DataFrame:
        """Return the given fact columns in a form that is cheap to read repeatedly."""
        return materialize(self.facts.select(*columns), "facts")

    def located(self) -> DataFrame:
        """Return the facts enriched with the terminal's city."""
        hot_keys = self.prepare_joins("terminal")
        return attach_city(self.facts, self.history(TERMINALS), hot_keys)

    def holders(self) -> DataFrame:
        """Return the cardholder timeline with the date each passport was blacklisted."""
        hot_keys = self.prepare_joins(*HOLDER_JOIN_KEYS)
        clients = flag_blacklisted(self.history(CLIENTS), self.blacklist, hot_keys)
        return build_cardholder_timeline(
            self.history(CARDS), self.history(ACCOUNTS), clients, hot_keys
        )

    def tables(self) -> WarehouseTables:
        hot_keys = self.prepare_joins(*RULE_JOIN_KEYS)
        return WarehouseTables(
            self.facts, self.blacklist, *map(self.history, DIMENSIONS), hot_keys
        )

    def suspect_cards(self) -> DataFrame | None:
        """Return a bitmap of cards that may match a rule, or None if too few facts to prefilter."""
        return suspect_cards(self.tables())

    def suspects(self) -> WarehouseTables:
        """Return the tables prefiltered to the rows needed to find every rule match."""
        card_bitmap = self.suspect_cards()
        return filter_by_card_bitmap(self.tables(), card_bitmap)

    def labelled(self) -> DataFrame:
        """Return every fact with its ``city`` and the ``event_type`` that ``judged`` assigns."""
        card_bitmap = self.suspect_cards()
        return label_facts(self.tables(), card_bitmap)

    def judged(self) -> DataFrame:
        """Evaluate the fraud rules on every fact retrospectively, using all delivered data."""
        return judge(self.tables())


class StoredView(WarehouseView):
    """View over a loaded warehouse's stored tables. Does not read source deliveries."""

    def __init__(self, state: Snapshot):
        self.state = state
        self.facts = state.read(FACTS)
        self.blacklist = state.read(BLACKLIST)
        self._hot: dict = {}

    @staticmethod
    def fits(state: Snapshot) -> bool:
        """Return whether a store contains all tables, with no gaps or overlaps in its histories."""
        has_all_tables = state.progress.get("purpose") in (ALL_TABLES, WITHOUT_REPORT)
        return has_all_tables and "loaded_through" in state.progress

    def history(self, dimension: Dimension) -> DataFrame:
        return self.state.read(dimension.history)

    def prepare_joins(self, *keys: str) -> HotKeys:
        dim_by_key = {"account_num": CARDS, "client": ACCOUNTS, "passport_num": CLIENTS}
        facts = add_burst_key(self.facts)
        if uncached := [key for key in keys if key not in self._hot]:
            dfs = {
                key: self.history(dim_by_key[key]) if key in dim_by_key else facts
                for key in uncached
            }
            self._hot.update(find_hot_keys(**dfs))
        return self._hot

    def last_day(self, table: Table) -> date | None:
        if table != TERMINALS.source:
            return date.fromisoformat(self.state.progress["loaded_through"])
        watermark = read_watermark(self.state, TERMINALS.name)
        return watermark and watermark.date() - timedelta(days=1)

    def typed(self, *columns: str) -> DataFrame:
        return self.facts.select(*columns)
