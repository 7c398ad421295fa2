"""Command-line interface for the corpus jobs: ``python -m ledgerlight.llm JOB DATA_DIR [options]``."""

from ledgerlight.cli import main
from ledgerlight.llm import jobs

if __name__ == "__main__":
    main(
        jobs={name: getattr(jobs, name) for name in jobs.__all__},
        program="ledgerlight.llm",
    )
