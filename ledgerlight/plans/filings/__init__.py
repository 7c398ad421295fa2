"""Overviews, listings and dossiers of filings."""

from ledgerlight.plans.filings.deadlines import late_filings
from ledgerlight.plans.filings.dossiers import (
    document_links,
    filer_dossier,
    filing_dossier,
)
from ledgerlight.plans.filings.listing import (
    filing_listing_all_pages,
    filing_listing_day,
    filing_listing_form,
    filing_listing_range,
    filing_register,
)
from ledgerlight.plans.filings.overview import (
    daily_filing_counts,
    form_year_counts,
    front_page_latest,
    front_page_range,
)
from ledgerlight.plans.filings.serving import import_then_serve_dossiers

__all__ = [
    "daily_filing_counts",
    "document_links",
    "filer_dossier",
    "filing_dossier",
    "filing_listing_all_pages",
    "filing_listing_day",
    "filing_listing_form",
    "filing_listing_range",
    "filing_register",
    "form_year_counts",
    "front_page_latest",
    "front_page_range",
    "import_then_serve_dossiers",
    "late_filings",
]
