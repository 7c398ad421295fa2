"""Models for classification, forecasting, clustering, outlier detection and record repair."""

from ledgerlight.plans.models.amendment_risk import predict_amendment
from ledgerlight.plans.models.expense_codes import predict_expense_code
from ledgerlight.plans.models.outliers import unusual_filings
from ledgerlight.plans.models.realignment import (
    realign_rejected_records,
    reload_corrected_records,
)
from ledgerlight.plans.models.segments import filer_segments
from ledgerlight.plans.models.volume_forecast import forecast_filing_volume

__all__ = [
    "filer_segments",
    "forecast_filing_volume",
    "predict_amendment",
    "predict_expense_code",
    "realign_rejected_records",
    "reload_corrected_records",
    "unusual_filings",
]
