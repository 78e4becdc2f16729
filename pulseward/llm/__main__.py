"""CLI entry point for the corpus jobs: `python -m pulseward.llm JOB FOLDER`."""

from pulseward.cli import discover_jobs, main
from pulseward.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
