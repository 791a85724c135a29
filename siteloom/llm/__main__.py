"""CLI entry point for the corpus jobs: ``python -m siteloom.llm <job> --input DIR [--output DIR]``."""

from siteloom.cli import discover_jobs, main
from siteloom.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
