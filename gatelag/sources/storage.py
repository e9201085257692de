"""Small-file I/O and path checks for any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


def join(directory: str, *parts: str) -> str:
    """Join path segments onto a directory. Supports both URIs and plain paths."""
    return "/".join([directory.rstrip("/"), *parts])


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location, so that equivalent paths compare equal."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def is_within(spark: SparkSession, location: str, directory: str) -> bool:
    """Return whether `location` is `directory` itself or is nested under it."""
    return join(qualify_path(spark, location), "").startswith(
        join(qualify_path(spark, directory), "")
    )


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path exists or a glob pattern has any matches."""
    return _count_glob_matches(spark, pattern) > 0


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether `location` is a single file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.isFile(path)


def require_exists(
    spark: SparkSession, location: str, description: str = "input"
) -> None:
    """Raise a descriptive `FileNotFoundError` if `location` does not exist."""
    if not exists(spark, location):
        raise FileNotFoundError(f"The {description} is missing: {location}")


def require_no_overlap(spark: SparkSession, source: str, *targets: str) -> None:
    """Raise if writing any target would overwrite or add to `source`, which may be a glob."""
    pattern = spark._jvm.org.apache.hadoop.fs.GlobPattern(qualify_path(spark, source))
    for target in targets:
        is_nested = is_within(spark, source, target) or is_within(spark, target, source)
        if is_nested or pattern.matches(qualify_path(spark, target)):
            raise ValueError(f"The output {target} overlaps the input {source}")


def require_replaceable(spark: SparkSession, location: str, output_glob: str) -> None:
    """Raise if `location` holds anything other than previous output matching `output_glob`."""
    entry_count = _count_glob_matches(spark, join(location, "*"))
    if is_file(spark, location) or entry_count > _count_glob_matches(
        spark, join(location, output_glob)
    ):
        raise FileExistsError(
            f"{location} holds something other than an earlier output"
        )


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a unique directory under `parent` and delete only that directory on exit."""
    location = join(parent, f"scratch-{uuid.uuid4().hex}")
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)
    try:
        yield location
    finally:
        file_system.delete(path, True)


def write_json(spark: SparkSession, location: str, document: dict[str, Any]) -> None:
    """Write a JSON document, overwriting any existing one. Doubles keep their full precision.

    The document is written to a temporary file and renamed, so readers never see a partial write.
    """
    content = json.dumps(document, indent=2, ensure_ascii=False).encode()
    file_system, path = _resolve_hadoop_path(spark, location)
    if file_system.isDirectory(path):
        raise FileExistsError(f"{location} is a folder, not an earlier document")
    hadoop = spark._jvm.org.apache.hadoop.fs
    temp_path = hadoop.Path(path.getParent(), f"_draft-{uuid.uuid4().hex}")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not file_system.rename(temp_path, path):
        # Some file systems need an explicit OVERWRITE option to rename onto an existing file.
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            file_system.getUri(), file_system.getConf()
        )
        context.rename(temp_path, path, options)


def read_json(spark: SparkSession, location: str) -> dict[str, Any] | None:
    """Read a document written by `write_json`, or return None if it is missing or truncated."""
    file_system, path = _resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        return None
    stream = file_system.open(path)
    try:
        content = stream.readAllBytes()
    finally:
        stream.close()
    try:
        return json.loads(content)
    except ValueError:
        return None


def fingerprint(spark: SparkSession, location: str) -> str:
    """Hash the metadata of all files under `location` to detect changes without reading them."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(location)
    )
    digest = "hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))"
    return files_df.selectExpr(digest).first()[0]


def _count_glob_matches(spark: SparkSession, pattern: str) -> int:
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return len(file_system.globStatus(path) or ())


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
