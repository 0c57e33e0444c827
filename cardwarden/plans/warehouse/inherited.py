"""Migration from the legacy loader: continue loading, audit and repair its tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cardwarden.functions.text import empty_to_null
from cardwarden.model import (
    AUDITED_DIMENSIONS,
    CARDS,
    REPORT,
    STORED_CARDS,
    STORED_WATERMARKS,
    STORED_TERMINALS,
    TERMINAL_FILE,
    TERMINALS,
    Dimension,
    Table,
)
from cardwarden.operators.history import format_validity_dates
from cardwarden.operators.legacy import audit_history, repair_history
from cardwarden.operators.temporal import VALIDITY_COLUMNS
from cardwarden.plans.warehouse.loader import Warehouse, literal_report
from cardwarden.sources.deliveries import SOURCE_TABLES, Deliveries, read_table
from cardwarden.sources.mark_table import import_watermarks
from cardwarden.sources.store import Store

REPAIRED_CARDS = Table("dim_cards_repaired", CARDS.history.schema)
UNKEYED_TERMINALS = Table("quarantine_terminal_history", TERMINALS.history.schema)


def adopt_history(
    warehouse: Warehouse,
    dimension: Dimension,
    history: DataFrame,
    watermarks: DataFrame | None = None,
) -> None:
    """Bootstrap a dimension from another loader's history and watermarks, unless it exists."""
    draft = warehouse.begin()
    if not draft.has(dimension.history):
        draft.replace(
            dimension.history, history.selectExpr("*", "date(null) as settled_dt")
        )
        if watermarks is not None:
            import_watermarks(draft, watermarks)
        draft.commit()


def _merge_first_day(
    data_dir: str,
    root: str | None,
    dimension: Dimension,
    history: DataFrame,
    watermarks: DataFrame | None = None,
) -> DataFrame:
    spark = history.sparkSession
    warehouse = Warehouse(
        spark, root, report=None, legacy_dates=True, purpose=dimension.name
    )
    adopt_history(warehouse, dimension, history, watermarks)
    deliveries = Deliveries(spark, data_dir, [dimension.source])
    for day in deliveries.days()[:1]:
        warehouse.run_day(deliveries.inputs(day))
    return format_validity_dates(warehouse.store.read(dimension.history))


def terminal_history_merge(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Merge the first terminal snapshot into a copy of the legacy history, using legacy semantics.

    Only a new terminal or an address change opens a version, effective the following day.
    """
    history = read_table(spark, data_dir, STORED_TERMINALS)
    return _merge_first_day(data_dir, root, TERMINALS, history)


def card_history_merge(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Merge the first day's card changes into a copy of the legacy history, using its watermark."""
    history, watermarks = (
        read_table(spark, data_dir, table)
        for table in (STORED_CARDS, STORED_WATERMARKS)
    )
    return _merge_first_day(data_dir, root, CARDS, history, watermarks)


def card_history_takeover(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Migrate card history off legacy dates: repair it, then resume loading from its watermark.

    The result retains the history from before the first delivery and has no gaps or overlaps.
    """
    history, watermarks = (
        read_table(spark, data_dir, table)
        for table in (STORED_CARDS, STORED_WATERMARKS)
    )
    warehouse = Warehouse(spark, root, report=None, purpose=CARDS.name)
    adopt_history(warehouse, CARDS, repair_history(history, CARDS), watermarks)
    state = warehouse.catch_up(Deliveries(spark, data_dir, [CARDS.source]))
    return format_validity_dates(state.read(CARDS.history))


def terminal_history_takeover(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Repair the legacy terminal history and merge every daily snapshot into it.

    Legacy rows with no terminal ID are quarantined. Each terminal ends up with one open version
    and no gaps or overlaps.
    """
    cleaned_columns = {
        column: empty_to_null(column) for column in TERMINAL_FILE.columns
    }
    legacy_history = read_table(spark, data_dir, STORED_TERMINALS).withColumns(
        cleaned_columns
    )
    warehouse = Warehouse(spark, root, report=None, purpose=TERMINALS.name)
    if not warehouse.begin().has(UNKEYED_TERMINALS):
        warehouse.store.save(
            UNKEYED_TERMINALS, legacy_history.filter("terminal_id is null")
        )
    repaired = repair_history(
        legacy_history.filter("terminal_id is not null"), TERMINALS
    )
    adopt_history(warehouse, TERMINALS, repaired)
    state = warehouse.catch_up(Deliveries(spark, data_dir, [TERMINALS.source]))
    return format_validity_dates(state.read(TERMINALS.history))


def source_histories_literal(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load card, account and client history with legacy dates and return all versions."""
    warehouse = Warehouse(
        spark, root, report=None, legacy_dates=True, purpose="source histories"
    )
    state = warehouse.catch_up(Deliveries(spark, data_dir, SOURCE_TABLES))
    versions = [
        state.read(dimension.history).selectExpr(
            f"'{dimension.source.name}' as source_table",
            f"{dimension.key} as source_key",
            *VALIDITY_COLUMNS,
            "deleted_flg",
        )
        for dimension in AUDITED_DIMENSIONS
    ]
    return format_validity_dates(reduce(DataFrame.union, versions))


def legacy_warehouse_run(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load all pending days in legacy-compatible mode and return the cumulative report.

    The histories use legacy dates, and the legacy report is built on them and exported as Excel
    workbooks. This lets a deployment replace its loader before migrating downstream consumers.
    """
    warehouse = Warehouse(
        spark, root, literal_report, legacy_dates=True, export_format="xlsx"
    )
    return warehouse.catch_up(Deliveries(spark, data_dir)).read(REPORT)


def history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cards and terminals whose legacy history violates SCD Type 2 invariants."""
    histories = [
        read_table(spark, data_dir, table).selectExpr(
            f"'{table.name}' as history_table",
            f"{table.columns[0]} as history_key",
            *VALIDITY_COLUMNS,
        )
        for table in (STORED_CARDS, STORED_TERMINALS)
    ]
    keyed = reduce(DataFrame.union, histories).filter("history_key is not null")
    return audit_history(keyed, ["history_table", "history_key"])


def history_repair(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write a repaired legacy card history, with exactly one version valid at any time."""
    repaired = repair_history(read_table(spark, data_dir, STORED_CARDS), CARDS)
    return format_validity_dates(Store(spark, root).save(REPAIRED_CARDS, repaired))
