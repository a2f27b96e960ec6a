"""Command-line entry point for the corpus jobs: ``python -m tillbook.llm --help``."""

from tillbook.cli import main
from tillbook.registry import discover_jobs

if __name__ == "__main__":
    main(jobs=discover_jobs("tillbook.llm.jobs"))
