"""Run a corpus job from the command line: ``python -m martwright.llm <job> <data folder>``."""

from martwright import catalog, cli
from martwright.llm import jobs

if __name__ == "__main__":
    cli.main(jobs=catalog.discover_jobs(jobs).values())
