"""Structured Streaming jobs that incrementally update warehouse tables and resume from checkpoints."""

from ledgerlight.streaming.audit import stream_import_runs
from ledgerlight.streaming.filings import (
    stream_daily_form_counts,
    stream_latest_filer_names,
)
from ledgerlight.streaming.landing import stream_import_files, stream_new_lines
from ledgerlight.streaming.receipts import (
    stream_filing_amounts,
    stream_receipt_memo_pairs,
)

__all__ = [
    "stream_daily_form_counts",
    "stream_filing_amounts",
    "stream_import_files",
    "stream_import_runs",
    "stream_latest_filer_names",
    "stream_new_lines",
    "stream_receipt_memo_pairs",
]
