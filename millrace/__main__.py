"""Run a job from the command line, or list the jobs."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta

from millrace.plans.catalog import discover_jobs
from millrace.session import build_session
from millrace.streaming.job import Workspace


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="millrace", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show the jobs and what they do")
    run = subparsers.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder of the input tables")
    run.add_argument(
        "--workspace", help="folder for outputs and checkpoints; reuse it to resume"
    )
    run.add_argument(
        "--every", help='keep running, with a batch at this interval: "10 seconds"'
    )
    run.add_argument("--max-files-per-batch", type=int)
    run.add_argument(
        "--read-only", action="store_true", help="return what the workspace holds"
    )
    run.add_argument(
        "--output", help="new folder for the result as Parquet; else it is shown"
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job: text, an ISO time, seconds for a duration, or JSON",
    )
    return parser


def _parse_value(text: str, annotation: str) -> object:
    if annotation in ("str", "str | None"):
        return text
    if annotation == "timedelta":
        return timedelta(seconds=float(text))
    if annotation == "date":
        return date.fromisoformat(text)
    try:
        return json.loads(text)
    except ValueError:
        return datetime.fromisoformat(text)


def _parse_job_arguments(job: Callable, args: argparse.Namespace) -> dict[str, object]:
    parameters = inspect.signature(job).parameters
    keyword_params = [
        name for name, p in parameters.items() if p.kind is p.KEYWORD_ONLY
    ]
    job_kwargs = {}
    for setting in args.set:
        name, _, raw_value = setting.partition("=")
        if name not in keyword_params:
            raise ValueError(
                f"{args.job} has no parameter {name!r}; it has {keyword_params}"
            )
        job_kwargs[name] = _parse_value(raw_value, parameters[name].annotation)
    workspace = Workspace(
        args.workspace, args.every, args.max_files_per_batch, args.read_only
    )
    if "workspace" in parameters:
        job_kwargs["workspace"] = workspace
    elif workspace != Workspace():
        raise ValueError(
            f"{args.job} is a plain query: it stores nothing and runs once"
        )
    return job_kwargs


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    jobs = jobs or discover_jobs()
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:32} {job.__doc__.splitlines()[0]}")
        return
    if args.job not in jobs:
        parser.error(f"there is no job {args.job!r}; see 'millrace list'")
    try:
        job_kwargs = _parse_job_arguments(jobs[args.job], args)
    except ValueError as error:
        parser.error(str(error))
    result = jobs[args.job](build_session(args.job), args.data, **job_kwargs)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
