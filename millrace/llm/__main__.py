"""Run a corpus job from the command line, or list the available jobs."""

from millrace.__main__ import main
from millrace.llm import jobs
from millrace.plans.catalog import get_module_jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
