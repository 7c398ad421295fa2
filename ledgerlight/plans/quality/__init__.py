"""Data quality checks for the keys, memos and parent references in the loaded tables."""

from ledgerlight.plans.quality.chains import expense_parent_chains
from ledgerlight.plans.quality.keys import orphan_key_audit, repeated_line_keys
from ledgerlight.plans.quality.memos import (
    broken_memo_links,
    import_then_check_memos,
    memo_ref_check,
    receipts_with_memos,
)

__all__ = [
    "broken_memo_links",
    "expense_parent_chains",
    "import_then_check_memos",
    "memo_ref_check",
    "orphan_key_audit",
    "receipts_with_memos",
    "repeated_line_keys",
]
