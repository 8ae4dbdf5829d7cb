"""CLI entry point: `python -m griya.llm list` and `python -m griya.llm run <job> --data <folder>`."""

from griya.__main__ import main
from griya.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
