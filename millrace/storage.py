"""Access to the cluster's shared file system using Spark's Hadoop configuration."""

from __future__ import annotations

import copy
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NoReturn, Self

from pyspark.sql import DataFrame, SparkSession


class Location:
    """A file or folder on any file system that Spark can read."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._to_hadoop = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Self:
        child = copy.copy(self)
        child.path = f"{self.path}/{name}"
        return child

    def __str__(self) -> str:
        return self.path

    @property
    def _hadoop(self):
        return self._to_hadoop(self.path)

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._hadoop).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop)

    def is_file(self) -> bool:
        return self._fs.isFile(self._hadoop)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._fs.getContentSummary(self._hadoop).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children, or ``[]`` if it is missing."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._hadoop)
        )

    def make_folder(self) -> None:
        self._fs.mkdirs(self._hadoop)

    def read_text(self) -> str:
        stream = self._fs.open(self._hadoop)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small text file atomically."""
        staged_file = StagedOutput(
            self, f"{self.path.rpartition('/')[0]}/{_generate_staging_name()}"
        )
        stream = self._fs.create(staged_file._hadoop, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        staged_file.publish_as(self)

    def draft(self) -> StagedOutput:
        """Return a unique staging location in this folder that Spark's readers ignore."""
        return StagedOutput(self, f"{self.path}/{_generate_staging_name()}")


class ReadOnlyLocation(Location):
    """A read-only view of a location that another run may be writing to."""

    def _refuse(self, *_: object) -> NoReturn:
        raise PermissionError(f"{self} is open for reading only")

    make_folder = write_text = draft = _refuse


class StagedOutput(Location):
    """Output this run staged under a unique name. The library moves or deletes nothing else."""

    def __init__(self, base_location: Location, path: str):
        vars(self).update(vars(base_location), path=path)

    def publish_as(self, target: Location) -> StagedOutput:
        """Atomically rename the completed output to ``target``. Never overwrites existing data."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._fs.rename(self._hadoop, target._hadoop):
            raise OSError(f"could not rename {self} to {target}")
        return StagedOutput(self, target.path)

    def delete(self) -> None:
        self._fs.delete(self._hadoop, True)


def _generate_staging_name() -> str:
    return f"_draft-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession, prefix: str) -> Location:
    """A new folder inside the shared one that ``spark.checkpoint.dir`` names."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root is None:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="millrace-"))
        root = spark.sparkContext.getCheckpointDir()
    return Location(spark, root) / f"{prefix}-{uuid.uuid4().hex}"


def store(rows: DataFrame, prefix: str = "stage") -> DataFrame:
    """Materialize ``rows`` to a scratch Parquet table and read them back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics.
    """
    spark = rows.sparkSession
    path = create_scratch_folder(spark, prefix).path
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse within the context. Blocks lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
