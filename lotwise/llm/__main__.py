"""Entry point for ``python -m lotwise.llm JOB --data FOLDER [--output FOLDER]``."""

from lotwise.cli import main
from lotwise.llm import jobs

if __name__ == "__main__":
    main(jobs={name: getattr(jobs, name) for name in jobs.__all__})
