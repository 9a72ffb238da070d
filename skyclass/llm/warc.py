"""Write pages to WARC archives, and read archives of any size in splits, tolerating corrupt data.

An archive is divided into splits at fixed byte offsets. Each task reads the records that begin in its split, starting
at the first one it can parse. That may be a false positive, such as a record embedded in another record. Each split
therefore reports its start and end offsets, and a split that does not start where the preceding splits ended is
rescanned from that offset. The result matches a sequential scan from the first byte, regardless of the split size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import BinaryIO

from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, when
from pyspark.sql.types import StructType

from skyclass.llm.archive_files import Archives, Folder, open_file, write_files
from skyclass.llm.batches import map_rows
from skyclass.llm.documents import filter_by_keys, text_or_empty
from skyclass.llm.warc_records import (
    Record,
    build_gzipped_record,
    iter_pages,
    scan_records,
)
from skyclass.sources.tables import write_table
from skyclass.sources.workspace import new_scratch_path, materialize

MAX_ARCHIVE_BYTES = 10**9
SPLIT_BYTES = 2**24
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

# Maps (archive name, split index, open archive stream, records in the split) to output rows.
SplitProcessor = Callable[[str, int, BinaryIO, list[Record]], Iterable[tuple]]


def write_pages(
    pages: DataFrame,
    folder: Folder,
    date: str = UNKNOWN_DATE,
    archive_bytes: int = MAX_ARCHIVE_BYTES,
) -> Archives:
    """Write each (``page_id``, ``url``, ``html``) row as a gzipped WARC resource record in a new folder.

    Each task streams its rows into archives, rolling over at ``archive_bytes``. A null ID or URL is omitted from the
    header, and null HTML becomes an empty block. Whitespace and control characters in URLs are percent-encoded.
    Duplicate rows are preserved, other columns are ignored, and an empty DataFrame produces an empty folder.
    """
    rows = pages.select(
        col("page_id").cast("long"), "url", text_or_empty("html").cast("binary")
    )
    return write_files(rows, partial(_build_archives, date, archive_bytes), folder)


def read_pages(archives: Archives, piece_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read every readable resource and HTTP response into a materialized table of ``page_id``, ``url`` and ``html``."""
    return map_splits(
        archives, _extract_pages, "page_id bigint, url string, html string", piece_bytes
    ).drop("archive")


def map_splits(
    archives: Archives,
    work: SplitProcessor,
    schema: str,
    piece_bytes: int = SPLIT_BYTES,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Apply ``work`` to each split and return its rows as a materialized table with an ``archive`` column.

    Across all splits, records and unreadable ranges cover every byte exactly once. An empty file has one empty range.
    """
    split_key = ["archive", "piece"]
    spark = archives.listing.sparkSession
    columns = StructType.fromDDL(schema).names
    scan_fn = partial(_scan_splits, archives.root, work, len(columns), piece_bytes)
    scan_schema = f"archive string, piece bigint, size bigint, began bigint, ended bigint, {schema}"
    preceding_splits = (
        Window.partitionBy("archive")
        .orderBy("piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    split_start = col("piece") * piece_bytes
    expected_start = least(
        greatest(F.max("ended").over(preceding_splits), split_start),
        split_start + piece_bytes,
    )

    split_indices = expr(
        f"explode(sequence(0L, greatest(size - 1, 0L) DIV {piece_bytes:d}))"
    )
    pending = archives.listing.withColumn("piece", split_indices).withColumn(
        "entry", when(split_start == 0, split_start)
    )
    result = None
    while result is None or not pending.isEmpty():
        scanned = map_rows(
            archives.spread(pending.select(*split_key, "size", "entry")),
            scan_fn,
            scan_schema,
        )
        materialized = write_table(scanned, new_scratch_path(spark), partition_by)
        result = (
            materialized
            if result is None
            else filter_by_keys(result, pending, split_key, "anti").unionByName(
                materialized
            )
        )
        boundaries = result.filter("began IS NOT NULL").select(
            *split_key, "size", "began", expected_start.alias("entry")
        )
        pending = materialize(boundaries.filter("began <> entry"))
    return result.filter("began IS NULL").select("archive", *columns)


def _scan_splits(
    root: FileSystem,
    work: SplitProcessor,
    n_columns: int,
    piece_bytes: int,
    pieces: Iterable[tuple],
) -> Iterator[tuple]:
    """Yield a boundary row for each split, followed by the rows that ``work`` produces for it.

    If the start offset is unknown, bytes before the split's first record are assumed to belong to an earlier record.
    """
    for archive, piece, size, start_offset in pieces:
        stop = min(size, (piece + 1) * piece_bytes)
        with open_file(root, archive) as stream:
            records = (
                list(scan_records(stream, start_offset or piece * piece_bytes, stop))
                if size
                else [Record(0, 0)]
            )
            if start_offset is None and not records[0].readable:
                del records[0]
            boundaries = (
                (records[0].offset, records[-1].end) if records else (stop, stop)
            )
            yield archive, piece, size, *boundaries, *[None] * n_columns
            yield from (
                (archive, piece, None, None, None, *row)
                for row in work(archive, piece, stream, records)
            )


def _build_archives(
    date: str, archive_bytes: int, pages: Iterator[tuple]
) -> Iterator[tuple[str, Iterator[bytes]]]:
    records = (build_gzipped_record(*page, date) for page in pages)

    def take_until_full(record: bytes | None) -> Iterator[bytes]:
        size = 0
        while record:
            yield record
            size += len(record)
            record = next(records, None) if size < archive_bytes else None

    for file_idx, first_record in enumerate(records):
        yield f"{TaskContext.get().partitionId():06d}-{file_idx:05d}.warc.gz", take_until_full(
            first_record
        )


def _extract_pages(
    archive: str, piece: int, stream: BinaryIO, records: list[Record]
) -> Iterator[tuple]:
    return (
        page
        for record in records
        if record.readable
        for page in iter_pages(stream, record)
    )
