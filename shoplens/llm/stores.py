"""Files that tasks write and read themselves, and tables saved between steps.

Paths may be plain, `file:`, `hdfs:`, `s3:` or `gs:`; tasks open them through
pyarrow, so any store that all executors reach will do.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame

from shoplens.sources import storage


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path, and the path inside it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


class AttemptFile:
    """A file that one task attempt writes under a name of its own.

    A task that is retried or run twice leaves an extra file that no manifest
    names, never a half-written one that readers would pick up.
    """

    def __init__(self, folder: str, name: str, ending: str):
        system, inside = opened(folder)
        system.create_dir(inside, recursive=True)
        leaf = f"{name}-{uuid.uuid4().hex[:12]}{ending}"
        self.path = f"{folder.rstrip('/')}/{leaf}"
        self._out = system.open_output_stream(f"{inside.rstrip('/')}/{leaf}", compression=None, buffer_size=1 << 20)
        self.size = 0

    def write(self, data: bytes) -> int:
        """Append; returns where the data starts."""
        at = self.size
        self._out.write(data)
        self.size += len(data)
        return at

    def close(self) -> None:
        self._out.close()


def saved(df: DataFrame, purpose: str, folder: str | None = None) -> DataFrame:
    """Write a table to the shared folder once and continue from the files.

    Later steps then neither repeat the work nor depend on the executors that
    did it.
    """
    folder = folder or storage.run_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
