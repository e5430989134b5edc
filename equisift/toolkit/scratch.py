"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from equisift.errors import EquisiftError
from equisift.toolkit import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SHARED_FOLDER_LOCK = threading.Lock()
_TRACKED_FOLDERS: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    with _SHARED_FOLDER_LOCK:
        current_dir = context.getCheckpointDir()
        if current_dir is None:
            context.setCheckpointDir(
                configured_dir or _create_temp_folder(context.master)
            )
        elif configured_dir and not current_dir.startswith(
            files.qualify_path(spark, configured_dir)
        ):
            context.setCheckpointDir(configured_dir)
        return context.getCheckpointDir()


def _create_temp_folder(master: str) -> str:
    if not master.startswith("local"):
        raise EquisiftError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="equisift-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared folder."""
    folder = f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    if (tracked_folders := _TRACKED_FOLDERS.get()) is not None:
        tracked_folders.append(folder)
    return folder


class ScratchFolderTracker:
    """Track the scratch folders this thread creates inside a `with` block for later cleanup."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark, self._folders = spark, []

    def __enter__(self) -> ScratchFolderTracker:
        self._token = _TRACKED_FOLDERS.set(self._folders)
        return self

    def __exit__(self, *error: object) -> None:
        _TRACKED_FOLDERS.reset(self._token)

    def release(self) -> None:
        """Delete the tracked folders. Call only once no DataFrame that reads them is needed."""
        while self._folders:
            file_system, folder = files.resolve_hadoop_path(
                self._spark, self._folders.pop()
            )
            file_system.delete(folder, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so that it survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()
