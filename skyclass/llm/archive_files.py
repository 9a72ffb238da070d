"""List, read and write raw files from Spark tasks, in chunks of bounded size.

Spark's built-in sources load a binary file whole, and skip files that are empty or whose names start with ``_`` or
``.``. Archives are therefore opened with PyArrow, which supports shared mounts, S3, GCS and HDFS. Any folder
argument also accepts a PyArrow file system rooted at that folder, which is required to pass credentials.
"""

from __future__ import annotations

import io
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from os import PathLike
from posixpath import dirname
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

from pyarrow.fs import FileSelector, FileSystem, FileType, SubTreeFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyclass.llm.batches import map_rows
from skyclass.sources import files
from skyclass.sources.tables import create_local_table
from skyclass.sources.workspace import materialize

READ_BUFFER_BYTES = 2**20
BYTES_PER_TASK = 2**27

Folder = str | PathLike | FileSystem
# Maps the rows of a partition to files, each given as a (name, content chunks) pair.
FileGenerator = Callable[[Iterator[tuple]], Iterable[tuple[str, Iterable[bytes]]]]


@dataclass(frozen=True)
class Archives:
    """All files under a folder. ``listing`` is a materialized table of ``archive`` (relative path) and ``size``."""

    root: FileSystem
    listing: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, folder: Folder) -> Archives:
        """List the folder breadth-first, scanning the subfolders at each depth in parallel tasks."""
        root = _get_subtree_filesystem(spark, folder)
        listing = None
        folders = create_local_table(spark, [("",)], "archive string")
        while not folders.isEmpty():
            entries_df = materialize(
                map_rows(
                    folders, partial(_list_entries, root), "archive string, size bigint"
                )
            )
            listing = (listing.union(entries_df) if listing else entries_df).filter(
                "size IS NOT NULL"
            )
            folders = (
                entries_df.filter("size IS NULL")
                .select("archive")
                .repartition(spark.sparkContext.defaultParallelism)
            )
        return cls(root, listing)

    def spread(self, df: DataFrame) -> DataFrame:
        """Repartition rows that represent files or file splits, based on the total size of the files."""
        n_bytes = self.listing.agg(F.sum("size")).first()[0] or 0
        return df.repartition(
            max(
                df.sparkSession.sparkContext.defaultParallelism,
                n_bytes // BYTES_PER_TASK,
            )
        )

    def copy_to(self, folder: Folder) -> Archives:
        """Create a byte-identical replica in a new folder."""
        root = self.root
        names_df = self.spread(self.listing.select("archive"))
        return write_files(
            names_df,
            lambda rows: ((name, read_file_chunks(root, name)) for (name,) in rows),
            folder,
        )


def open_file(root: FileSystem, name: str) -> BinaryIO:
    return io.BufferedReader(root.open_input_file(name), READ_BUFFER_BYTES)


def read_range(stream: BinaryIO, start: int, end: int) -> Iterator[bytes]:
    stream.seek(start)
    return (
        stream.read(min(READ_BUFFER_BYTES, end - offset))
        for offset in range(start, end, READ_BUFFER_BYTES)
    )


def read_file_chunks(root: FileSystem, name: str) -> Iterator[bytes]:
    with root.open_input_file(name) as stream:
        yield from read_range(stream, 0, stream.size())


def write_files(rows: DataFrame, make: FileGenerator, folder: Folder) -> Archives:
    """Stream the files yielded by ``make`` into a new folder, unchanged. File names must be unique.

    Each task attempt writes its own temporary files, and only those from attempts that Spark committed are renamed
    to their final paths. A lost executor therefore leaves no partial or duplicate files.
    """
    root = _get_subtree_filesystem(rows.sparkSession, folder)
    drafts = f"_drafts-{uuid4().hex}"
    if root.get_file_info(FileSelector("", allow_not_found=True)):
        raise FileExistsError(f"{folder} is not empty")
    root.create_dir(drafts)
    try:
        schema = "archive string, size bigint"
        written = materialize(
            map_rows(
                rows,
                partial(_write_temp_files, root, drafts, make),
                f"{schema}, draft string",
            )
        )
        if duplicate := written.groupBy("archive").count().filter("count > 1").first():
            raise ValueError(f"Several files are named {duplicate.archive}")
        return Archives(
            root, materialize(map_rows(written, partial(_commit_files, root), schema))
        )
    finally:
        root.delete_dir(drafts)


def _get_subtree_filesystem(spark: SparkSession, folder: Folder) -> FileSystem:
    if isinstance(folder, FileSystem):
        return folder
    scheme, host, path = re.fullmatch(
        "([^:]+):(?://([^/]*))?(.*)", files.qualify_path(spark, str(folder))
    ).groups("")
    file_system, base_path = FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}://{host}{quote(path)}"
    )
    return SubTreeFileSystem(base_path, file_system)


def _list_entries(root: FileSystem, folders: Iterable[tuple[str]]) -> Iterator[tuple]:
    """Yield ``(path, size)`` for each entry in the folders. The size is ``None`` for directories."""
    for (folder,) in folders:
        for entry in root.get_file_info(FileSelector(folder)):
            yield entry.path, (
                None if entry.type == FileType.Directory else entry.size or 0
            )


def _write_temp_files(
    root: FileSystem, drafts: str, make: FileGenerator, rows: Iterator[tuple]
) -> Iterator[tuple]:
    for name, chunks in make(rows):
        if {"", ".", ".."} & set(name.split("/")):
            raise ValueError(f"{name!r} names no file inside the folder")
        temp_path = f"{drafts}/{uuid4().hex}"
        with root.open_output_stream(
            temp_path, compression=None, buffer_size=READ_BUFFER_BYTES
        ) as stream:
            size = sum(map(stream.write, chunks))
        yield name, size, temp_path


def _commit_files(
    root: FileSystem, written: Iterable[tuple[str, int, str]]
) -> Iterator[tuple]:
    for name, size, temp_path in written:
        if not root.get_file_info(name).is_file:
            if dirname(name):
                root.create_dir(dirname(name))
            root.move(temp_path, name)
        yield name, size
