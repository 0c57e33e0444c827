"""The watermark control table: one row per schema name and loaded table."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from cardwarden.model import WATERMARK_SCHEMA_NAME, WATERMARKS
from cardwarden.sources.store import Draft, Snapshot


def _read_all_watermarks(snapshot: Snapshot) -> dict[tuple[str, str], datetime | None]:
    return {
        (schema_name, table_name): watermark and datetime.fromisoformat(watermark)
        for schema_name, table_name, watermark in snapshot.control_rows(WATERMARKS)
    }


def read_watermark(snapshot: Snapshot, table_name: str) -> datetime | None:
    """Return the warehouse's watermark for a table. None means that all rows count as new."""
    return _read_all_watermarks(snapshot).get((WATERMARK_SCHEMA_NAME, table_name))


def upsert_watermarks(
    draft: Draft, new_watermarks: Mapping[str, datetime | None]
) -> None:
    """Upsert the warehouse's watermarks for the given tables, leaving other rows unchanged.

    Watermarks never decrease, and None (from an empty batch) keeps the existing value.
    """
    watermarks = _read_all_watermarks(draft)
    for table_name, watermark in new_watermarks.items():
        candidates = [
            value
            for value in (
                watermarks.get((WATERMARK_SCHEMA_NAME, table_name)),
                watermark,
            )
            if value
        ]
        watermarks[WATERMARK_SCHEMA_NAME, table_name] = max(candidates, default=None)
    draft.replace_control_rows(
        WATERMARKS, [(*key, watermark) for key, watermark in watermarks.items()]
    )


def import_watermarks(draft: Draft, watermarks: DataFrame) -> None:
    """Seed the watermarks from another loader's table, unless the store already has its own."""
    if not draft.has(WATERMARKS):
        draft.replace_control_rows(
            WATERMARKS, watermarks.select(*WATERMARKS.columns).collect()
        )
