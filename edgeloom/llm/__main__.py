"""Run one of the corpus jobs from the command line."""

from edgeloom.cli import main
from edgeloom.llm.jobs import ALL_JOBS

main(jobs={job.__name__: job for job in ALL_JOBS})
