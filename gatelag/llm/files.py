"""Read and write binary files on the shared file system from Spark tasks.

Each task attempt writes uniquely named files, and a manifest committed by Spark lists the valid
ones. Orphaned files from failed or duplicate attempts are therefore never read.
"""

import posixpath
import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame


def write_file(folder_uri: str, file_index: int, suffix: str, content: bytes) -> str:
    """Write a uniquely named part file for the current task to `folder_uri` and return its name."""
    name = f"part-{TaskContext.get().partitionId():05}-{file_index:04}-{uuid.uuid4().hex[:12]}{suffix}"
    file_system, path = _resolve_filesystem(folder_uri)
    file_system.create_dir(path)
    with file_system.open_output_stream(
        posixpath.join(path, name), compression=None
    ) as file:
        file.write(content)
    return name


def open_file(uri: str) -> pa.NativeFile:
    """Open the file at `uri` for random access. Local and mounted files are memory-mapped."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


def repartition_by_file(files: DataFrame) -> DataFrame:
    """Repartition into as many partitions as files, since rows are tiny but costly to process."""
    return files.repartition(max(1, files.count()))


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))
