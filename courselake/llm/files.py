"""Binary files in the shared folder, written and read by Spark tasks."""

from __future__ import annotations

import uuid

from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame

from courselake.functions.shipping import ship_by_value


def open_store(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """The file system behind ``uri`` and the path in it; a plain path means the local one."""
    return arrow_fs.FileSystem.from_uri(uri)


def spread(rows: DataFrame, per_task: int = 1) -> DataFrame:
    """A short list of large pieces of work, dealt to tasks by their number.

    Spark would merge the partitions of so few bytes into one if it chose their number.
    """
    return rows.repartition(-(-rows.count() // per_task) or 1)


def write_new(folder: str, stem: str, suffix: str, data: bytes) -> str:
    """Write ``data`` to a name no other task attempt can take; returns its full URI.

    Readers follow the names that successful tasks report, so files of failed
    attempts are never read.
    """
    uri = f"{folder}/{stem}-{uuid.uuid4().hex}{suffix}"
    store, path = open_store(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    with store.open_output_stream(path, compression=None) as out:
        out.write(data)
    return uri


ship_by_value(__name__)
