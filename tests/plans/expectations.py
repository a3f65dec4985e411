"""Discover the jobs and map each to its expected-result SQL of the same name, if any."""

import importlib

from millrace.plans.catalog import discover_jobs

JOBS = discover_jobs()


def _load_expected_sql(job_name):
    domain = JOBS[job_name].__module__.rpartition(".")[0]
    return getattr(
        importlib.import_module(f"{domain}.expected_sql"), job_name.upper(), None
    )


EXPECTED_SQL = {name: sql for name in JOBS if (sql := _load_expected_sql(name))}
