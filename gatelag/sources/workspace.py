"""Shared working directory for checkpoints and outputs with no explicit location."""

import atexit
import shutil
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from gatelag.sources import storage

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_root_lock = threading.Lock()


def root(spark: SparkSession) -> str:
    """Return this application's directory under `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    with _root_lock:
        shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        current_dir = sc.getCheckpointDir()
        if current_dir is None or (
            shared_dir and not storage.is_within(spark, current_dir, shared_dir)
        ):
            sc.setCheckpointDir(shared_dir or create_local_temp_dir(sc.master))
        return sc.getCheckpointDir()


def create_unique_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the working directory."""
    return storage.join(root(spark), f"{prefix}-{uuid.uuid4().hex[:12]}")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    root(df.sparkSession)
    return df.checkpoint()


def create_local_temp_dir(master: str) -> str:
    """Create a temporary directory that is deleted at process exit. A cluster cannot share it."""
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="gatelag-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
