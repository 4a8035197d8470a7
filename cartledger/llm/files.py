"""Files that tasks write and read themselves, in a folder every machine can reach."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame


def open_new(folder: str, suffix: str):
    """A writable stream with a name of its own, and its path.

    A task that runs twice writes two files; only the one whose path reaches the
    stored list of files is ever read.
    """
    system, root = fs.FileSystem.from_uri(folder)
    system.create_dir(root, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return system.open_output_stream(f"{root}/{name}", compression=None), f"{folder}/{name}"


def one_file_a_task(files: DataFrame) -> DataFrame:
    """Deal a stored list of files out to as many tasks; by size they would share a few."""
    return files.repartition(max(files.count(), 1))


def open_stored(path: str):
    """A readable stream of a stored file."""
    system, name = fs.FileSystem.from_uri(path)
    return system.open_input_stream(name, compression=None)
