"""Command-line entry point for the corpus reports: ``python -m flowsentry.llm JOB DATA_DIR``."""

from flowsentry import cli
from flowsentry.llm import jobs

if __name__ == "__main__":
    cli.main(available=cli.discover_jobs(jobs))
