"""Run a text job from the command line: ``python -m tillhouse.llm JOB TABLES``."""

from tillhouse.cli import main
from tillhouse.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
