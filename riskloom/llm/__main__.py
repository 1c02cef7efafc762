"""Run a corpus job from the command line: `python -m riskloom.llm JOB DATA_DIR [options]`."""

from riskloom.cli import build_parser, discover_jobs, main
from riskloom.llm import jobs

if __name__ == "__main__":
    main(parser=build_parser(discover_jobs(jobs), "riskloom.llm"))
