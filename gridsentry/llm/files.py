"""Files that tasks write to a shared folder: under a temporary name first, final once listed in a manifest."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame

from gridsentry.llm.storage import stored


def located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path there."""
    if path.startswith(("/", "file:")):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


class NewFile:
    """A file under a temporary name of its own, so that repeated attempts of a task don't meet."""

    def __init__(self, folder: str, name: str):
        self.name, self.temporary = name, f"{name}.{uuid.uuid4().hex}.tmp"
        system, path = located(f"{folder}/{self.temporary}")
        system.create_dir(path.rpartition("/")[0], recursive=True)
        self.stream: BinaryIO = system.open_output_stream(path, compression=None)
        self.size = 0

    def write(self, data: bytes) -> None:
        self.stream.write(data)
        self.size += len(data)


def committed(listed: DataFrame, folder: str) -> DataFrame:
    """Give the files of ``listed`` (``temporary``, ``name``, ...) their final names.

    The list is stored first and holds one successful attempt of each task.
    Renaming can be repeated after a failure; the returned manifest is complete
    once every file has its name, and readers go by it alone.
    """
    manifest = stored(listed, "written-files")

    def rename(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for temporary, name in zip(frame["temporary"], frame["name"]):
                system, source = located(f"{folder}/{temporary}")
                if system.get_file_info(source).type != fs.FileType.NotFound:
                    system.move(source, located(f"{folder}/{name}")[1])
            yield frame

    return stored(manifest.mapInPandas(rename, manifest.schema).drop("temporary"), "manifest")
