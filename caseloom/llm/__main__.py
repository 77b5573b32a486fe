"""Command-line entry point for the corpus jobs: ``python -m caseloom.llm JOB DATA_DIR [options]``."""

from caseloom.cli import discover_jobs, main
from caseloom.llm import queries

if __name__ == "__main__":
    main(available=discover_jobs(queries))
