"""Command-line interface: ``python -m riverloom.llm JOB DATA_DIR [options]``."""

from riverloom import cli
from riverloom.llm import jobs

if __name__ == "__main__":
    cli.main(jobs=cli.discover_jobs(jobs))
