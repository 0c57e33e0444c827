"""Publish the report to a fixed folder that contains only the latest export.

An export is staged in the sibling folder ``<folder>_history`` and recorded in the commit. Only
after the commit is it swapped with the previous export, which is retained in the history folder.
If a run stops between the two steps, the next run completes the swap.
"""

import posixpath
import uuid

from pyspark.sql import DataFrame

from cardwarden.operators.rules import with_labels
from cardwarden.sources.export import EXPORT_FORMATS
from cardwarden.sources.folders import Folder
from cardwarden.sources.store import Draft, Snapshot


def get_export_folder(state: Snapshot) -> str | None:
    """Return the published export's location, or None before the first export."""
    return state.progress.get("export", {}).get("folder")


def stage_export(
    draft: Draft, report: DataFrame, file_format: str = "csv", folder: str | None = None
) -> None:
    """Write the labelled cumulative report to a staging folder for ``publish_export``."""
    target = Folder(
        draft.spark, folder or get_export_folder(draft) or f"{draft.store.root}/export"
    )
    if unexpected := [
        n for n in target.names() if not n.startswith(("report_dt=", "_SUCCESS", "."))
    ]:
        raise ValueError(
            f"{target.location} holds more than an export, such as {unexpected[0]}"
        )
    staged_name = f"{draft.version + 1:010d}-{uuid.uuid4().hex}"
    EXPORT_FORMATS[file_format](
        with_labels(report), f"{target.location}_history/{staged_name}"
    )
    draft.progress["export"] = {"folder": target.location, "staged": staged_name}


def publish_export(state: Snapshot) -> Snapshot:
    """Move a committed export from staging to the export folder, unless already published."""
    if folder := get_export_folder(state):
        parent = Folder(state.spark, posixpath.dirname(folder))
        name = posixpath.basename(folder)
        staged_path = f"{name}_history/{state.progress['export']['staged']}"
        if parent.exists(staged_path):
            if parent.exists(name):
                parent.move(name, f"{staged_path}-previous")
            parent.move(staged_path, name)
    return state
