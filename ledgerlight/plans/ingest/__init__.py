"""Ingest landed files into typed tables: inventory, repair, validation, import and auditing."""

from ledgerlight.plans.ingest.diagnostics import (
    import_column_profile,
    knit_broken_records,
    normalise_dates,
    repair_blank_surname,
    repair_extra_field,
    repair_trailing_blanks,
    type_check_errors,
)
from ledgerlight.plans.ingest.export import export_clean_snapshot
from ledgerlight.plans.ingest.headers import (
    catalog_columns,
    file_selection,
    header_check,
    line_width_profile,
    tables_with_column,
)
from ledgerlight.plans.ingest.incremental import incremental_import
from ledgerlight.plans.ingest.inventory import inventory_landed_files
from ledgerlight.plans.ingest.loader import (
    import_filer_names,
    import_receipts,
    import_resume_after_stop,
    import_selected_files,
    import_snapshot,
)
from ledgerlight.plans.ingest.lookups import prepare_lookup_tables
from ledgerlight.plans.ingest.merging import upsert_receipts
from ledgerlight.plans.ingest.publishing import publish_checked_snapshots
from ledgerlight.plans.ingest.quarantine import import_rejects, reject_field_alignment
from ledgerlight.plans.ingest.reloads import drop_replaced_tables, filer_key_index
from ledgerlight.plans.ingest.widening import widen_and_reload

__all__ = [
    "catalog_columns",
    "drop_replaced_tables",
    "export_clean_snapshot",
    "file_selection",
    "filer_key_index",
    "header_check",
    "import_column_profile",
    "import_filer_names",
    "import_receipts",
    "import_rejects",
    "import_resume_after_stop",
    "import_selected_files",
    "import_snapshot",
    "incremental_import",
    "inventory_landed_files",
    "knit_broken_records",
    "line_width_profile",
    "normalise_dates",
    "prepare_lookup_tables",
    "publish_checked_snapshots",
    "reject_field_alignment",
    "repair_blank_surname",
    "repair_extra_field",
    "repair_trailing_blanks",
    "tables_with_column",
    "type_check_errors",
    "upsert_receipts",
    "widen_and_reload",
]
