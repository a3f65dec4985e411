"""Write DataFrame rows as individual files from the executors."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from millrace.storage import Location


def write_files(files_df: DataFrame, output_dir: Location) -> None:
    """Write each row's ``file_bytes`` to its ``file_path`` under ``output_dir``.

    Each file is written atomically and existing files are skipped, so tasks and batches are safe
    to retry.
    """
    output_dir.make_folder()
    uri = output_dir.uri.replace("s3a://", "s3://", 1)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = fs.FileSystem.from_uri(uri)
        ensure_dir = cache(file_system.create_dir)
        for batch in batches:
            for path, content in zip(
                batch["file_path"].to_pylist(), batch["file_bytes"]
            ):
                if ".." in path.split("/"):
                    raise ValueError(f"{path!r} leads out of the folder")
                ensure_dir(posixpath.dirname(f"{root}/{path}"))
                _write_file_atomically(
                    file_system, f"{root}/{path}", content.as_buffer()
                )
            yield batch.select(["file_path"])

    paths_df = files_df.select("file_path", "file_bytes").mapInArrow(
        write_batches, "file_path string"
    )
    paths_df.write.format("noop").mode("append").save()


def _write_file_atomically(
    file_system: fs.FileSystem, path: str, content: pa.Buffer
) -> None:
    if file_system.get_file_info(path).is_file:
        return
    staging_path = f"{posixpath.dirname(path)}/_draft-{uuid.uuid4().hex}"
    with file_system.open_output_stream(staging_path, compression=None) as stream:
        stream.write(content)
    file_system.move(staging_path, path)
