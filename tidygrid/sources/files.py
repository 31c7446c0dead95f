"""Report files in real folders: listing every entry, and reading single files.

Spark's own file sources leave out empty files and names that start with ``.``
or ``_``. An archive audit has to see lock files, partial downloads and hidden
copies too, so folders are listed by a data source of their own, with one task
per folder. It opens no file.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator, Sequence

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from tidygrid.functions.names import has_extension

LISTING = "path string, file_name string, length long, modified_at timestamp"
REPORT_EXTENSIONS = (".xls", ".xlsm")
#: Bytes of files that one task reads at about.
TASK_BYTES = 64 << 20


def open_path(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path and the path within it. Local paths are taken as they are, special characters included."""
    store = re.match(r"([A-Za-z][A-Za-z0-9+.-]*://[^/]*)(/.*)?$", path)
    if store and not path.startswith("file:"):
        found, base = fs.FileSystem.from_uri(store[1] + "/")
        return found, base.rstrip("/") + (store[2] or "/")
    return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", path)


def read_file(path: str) -> bytes:
    found, inner = open_path(path)
    with found.open_input_stream(inner, compression=None) as stream:
        return stream.read()


class FolderListing(DataSource):
    """``spark.read.format("folder_listing").option("folders", <JSON list>)``: the files directly inside each folder."""

    @classmethod
    def name(cls) -> str:
        return "folder_listing"

    def schema(self) -> str:
        return LISTING

    def reader(self, schema) -> DataSourceReader:
        return FolderReader(json.loads(self.options["folders"]))


class FolderReader(DataSourceReader):
    def __init__(self, folders: Iterable[str]) -> None:
        self.folders = list(folders)

    def partitions(self) -> Sequence[InputPartition]:
        return [InputPartition(folder) for folder in self.folders]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        folder = partition.value.rstrip("/")
        found, inner = open_path(folder)
        for entry in found.get_file_info(fs.FileSelector(inner)):
            if entry.type == fs.FileType.File:
                yield f"{folder}/{entry.base_name}", entry.base_name, entry.size, entry.mtime


def list_folders(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """(path, file_name, length, modified_at) of every file directly inside the folders; subfolders are not entered."""
    spark.dataSource.register(FolderListing)
    return spark.read.format("folder_listing").option("folders", json.dumps(list(folders))).load()


def scan_report_files(spark: SparkSession, folders: Sequence[str], extensions: Sequence[str] = REPORT_EXTENSIONS) -> DataFrame:
    """The listed files whose name ends in one of ``extensions`` (case-sensitive), dealt out for reading.

    Only names and sizes are moved, so a task that decodes these files reads
    them itself, and no other file is ever opened.
    """
    files = list_folders(spark, folders).filter(has_extension("file_name", extensions))
    size = files.groupBy().sum("length").first()[0] or 0
    return files.repartition(max(spark.sparkContext.defaultParallelism, -(-size // TASK_BYTES)), "path")
