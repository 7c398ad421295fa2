"""Monitoring reports for landed files and their imports."""

from ledgerlight.plans.monitoring.imports import (
    import_error_trend,
    import_status,
    inventory_file_changes,
    pending_imports,
    snapshot_list,
)
from ledgerlight.plans.monitoring.snapshots import append_only_check, snapshot_line_diff

__all__ = [
    "append_only_check",
    "import_error_trend",
    "import_status",
    "inventory_file_changes",
    "pending_imports",
    "snapshot_line_diff",
    "snapshot_list",
]
