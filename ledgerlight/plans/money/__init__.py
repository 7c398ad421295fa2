"""Plans for filing amounts, amendments, contributors and transfers."""

from ledgerlight.plans.money.amendments import amendment_changes, current_amendments
from ledgerlight.plans.money.amounts import (
    filing_amount_totals,
    filing_amounts,
    snapshot_filing_amounts,
    summary_reconciliation,
    top_filings_by_amount,
)
from ledgerlight.plans.money.changes import daily_money_changes
from ledgerlight.plans.money.contributors import (
    contributor_running_totals,
    shared_contributors,
    top_contributors,
)
from ledgerlight.plans.money.gifts import deduplicate_reported_gifts
from ledgerlight.plans.money.ledger import money_ledger
from ledgerlight.plans.money.lobbying import lobbying_session_totals
from ledgerlight.plans.money.races import outside_spending_by_race
from ledgerlight.plans.money.sketches import (
    approx_amount_quantiles,
    approx_distinct_contributors,
    approx_frequent_employers,
)
from ledgerlight.plans.money.totals import filer_year_totals, receipts_rollup
from ledgerlight.plans.money.transfers import (
    committee_flow_rank,
    committee_transfers,
    money_flow_reach,
    transfer_matching,
)

__all__ = [
    "amendment_changes",
    "approx_amount_quantiles",
    "approx_distinct_contributors",
    "approx_frequent_employers",
    "committee_flow_rank",
    "committee_transfers",
    "contributor_running_totals",
    "current_amendments",
    "daily_money_changes",
    "deduplicate_reported_gifts",
    "filer_year_totals",
    "filing_amount_totals",
    "filing_amounts",
    "lobbying_session_totals",
    "money_flow_reach",
    "money_ledger",
    "outside_spending_by_race",
    "receipts_rollup",
    "shared_contributors",
    "snapshot_filing_amounts",
    "summary_reconciliation",
    "top_contributors",
    "top_filings_by_amount",
    "transfer_matching",
]
