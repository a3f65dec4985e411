"""Test that jobs return the same rows when their tasks fail and are retried."""

import subprocess
import sys
from pathlib import Path

from pyspark import TaskContext

from millrace import build_session
from millrace.llm import frames, jobs
from millrace.plans.catalog import get_module_jobs
from tests.support import rows, tables


def assert_recovers_from_task_failures(data_dir: str, failure_marker_dir: Path) -> None:
    spark = build_session(
        "recovery", "local[4, 3]", {"spark.sql.shuffle.partitions": "2"}
    )
    spark.sparkContext.setLogLevel("OFF")
    original_release_memory = frames._release_memory

    def fail_first_attempt():
        task_context = TaskContext.get()
        if task_context.attemptNumber() == 0:
            (failure_marker_dir / str(task_context.taskAttemptId())).touch()
            raise RuntimeError("lost on purpose, after its work was done")

    for name, job in get_module_jobs(jobs).items():
        frames._release_memory = original_release_memory
        expected = rows(job(spark, data_dir))
        failures_before = len(list(failure_marker_dir.iterdir()))
        frames._release_memory = fail_first_attempt
        assert rows(job(spark, data_dir)) == expected, name
        assert len(list(failure_marker_dir.iterdir())) > failures_before, name


def test_all_jobs_recover_from_python_map_task_failures(tmp_path):
    # The shared SparkSession never retries tasks, so this test needs a separate process.
    command = [sys.executable, "-m", __name__, tables("sf0.001"), tmp_path]
    subprocess.run(command, cwd=Path(__file__).parents[2], check=True, timeout=900)


if __name__ == "__main__":
    assert_recovers_from_task_failures(sys.argv[1], Path(sys.argv[2]))
