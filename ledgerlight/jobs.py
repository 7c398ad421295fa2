"""Registry of all jobs, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgerlight import streaming
from ledgerlight.plans import (
    filings,
    identity,
    ingest,
    models,
    money,
    monitoring,
    quality,
    refresh,
)
from ledgerlight.plans.filings.serving import serve_dossiers
from ledgerlight.plans.ingest.lookups import index_filers
from ledgerlight.plans.ingest.retention import expire_versions

JOB_MODULES = (
    ingest,
    refresh,
    monitoring,
    filings,
    money,
    quality,
    identity,
    models,
    streaming,
)
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}
# These jobs take a warehouse as their data directory and need no other input.
WAREHOUSE_JOBS = {
    job.__name__: job for job in (expire_versions, index_filers, serve_dossiers)
}
