"""A versioned table of persons and their ratings, built from numbered incremental loads.

Jobs in the same workspace share one table, and each job merges any pending loads first.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.projection import union_all
from millrace.sinks.versioned import VersionedTable
from millrace.sources.tables import Tables
from millrace.streaming.job import Job, Workspace

_PERSON_SCHEMA = "person_id bigint, first_name string, last_name string, rating string"
_FIELDS = ("first_name", "last_name", "rating")


def load_person_table(
    spark: SparkSession, data: Tables, workspace: Workspace | None = None
) -> VersionedTable:
    """Merge all pending loads into the person table and return it."""
    with Job(spark, data, workspace, "persons") as job:
        table = VersionedTable(job.folder, _PERSON_SCHEMA, "person_id")
        job.each_batch(job.stream("person_loads"), table.merge)
    return table


def person_merge_loads(
    spark: SparkSession, data: Tables, workspace: Workspace | None = None
) -> DataFrame:
    """Merge each new load as a separate table version and return the latest version."""
    return (
        load_person_table(spark, data, workspace)
        .read()
        .withColumnRenamed("load_no", "last_load_no")
    )


def person_as_of_version(
    spark: SparkSession,
    data: Tables,
    workspace: Workspace | None = None,
    *,
    versions: Sequence[int] = (0, 5),
) -> DataFrame:
    """Return the union of the table's snapshots as of each version in ``versions``."""
    table = load_person_table(spark, data, workspace)
    return union_all(
        *(
            table.read(version).selectExpr(
                f"{int(version)} AS as_of_version", "person_id", *_FIELDS
            )
            for version in versions
        )
    )


def person_table_history(
    spark: SparkSession, data: Tables, workspace: Workspace | None = None
) -> DataFrame:
    """Return the table's version history with metrics for each merge."""
    return load_person_table(spark, data, workspace).history()


def person_expire_versions(
    spark: SparkSession,
    data: Tables,
    workspace: Workspace | None = None,
    *,
    retention: timedelta = timedelta(days=7),
) -> DataFrame:
    """Expire row versions superseded more than ``retention`` ago and return the remaining ones."""
    table = load_person_table(spark, data, workspace)
    table.expire(retention)
    return table.row_versions().selectExpr(
        "person_id", "load_no", "superseded_in", *_FIELDS
    )
