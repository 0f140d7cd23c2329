"""Run a corpus job: ``python -m tabmill.llm JOB --input FOLDER --output FOLDER``."""

from tabmill.cli import main
from tabmill.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
