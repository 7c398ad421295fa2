"""Entity resolution for filers and contributors."""

from ledgerlight.plans.identity.contributors import (
    contributor_spelling_groups,
    resolve_contributor_identities,
)
from ledgerlight.plans.identity.filers import filer_alias_groups, similar_filer_names
from ledgerlight.plans.identity.names import (
    filer_name_at_filing,
    filer_name_history,
    latest_filer_names,
)
from ledgerlight.plans.identity.search import name_search_index

__all__ = [
    "contributor_spelling_groups",
    "filer_alias_groups",
    "filer_name_at_filing",
    "filer_name_history",
    "latest_filer_names",
    "name_search_index",
    "resolve_contributor_identities",
    "similar_filer_names",
]
