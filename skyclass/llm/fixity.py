"""Verify a replica of a web archive collection with Merkle trees, and locate damaged records.

Each leaf is the SHA-256 digest of the stored bytes of a record or an unreadable byte range. The levels above are
ordered offset ranges, pieces (file splits), the archive, two levels of archives grouped by a hash of their
names, and the root. The comparison stops if the roots match. Otherwise it descends level by level, reading only
the children of mismatched nodes.

Every file in a directory is audited regardless of name, size or content, and a task holds at most the leaves of
one piece. Duplicate records get separate leaves. Two empty collections compare equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_or,
    col,
    collect_set,
    concat_ws,
    expr,
    left,
    length,
    lit,
    sha2,
    sort_array,
    substring,
    unhex,
)

from skyclass.llm.archive_files import Archives, read_range
from skyclass.llm.documents import filter_by_keys
from skyclass.llm.warc import SPLIT_BYTES, map_splits
from skyclass.llm.warc_records import Record
from skyclass.parallel import run_concurrently
from skyclass.sources.workspace import materialize

RANGE_BYTES = 2**16
ARCHIVE_LEVEL, PIECE_LEVEL, RANGE_LEVEL, RECORD_LEVEL = range(3, 7)

_NODES_SCHEMA = (
    "level int, parent string, node string, digest binary, "
    "offset bigint, length bigint, readable boolean, page_id bigint, url string"
)


@dataclass(frozen=True)
class MerkleTree:
    """Materialized node tables, one per level starting at the root. Each row holds a node's id and its parent's id."""

    levels: tuple[DataFrame, ...]
    piece_bytes: int

    @classmethod
    def build(cls, archives: Archives, piece_bytes: int = SPLIT_BYTES) -> MerkleTree:
        """Build the tree, shuffling only digests. Trees are comparable only if they use the same ``piece_bytes``."""
        nodes = map_splits(
            archives, _build_piece_nodes, _NODES_SCHEMA, piece_bytes, ["level"]
        )
        levels = [
            nodes.filter(col("level") == level)
            for level in (PIECE_LEVEL, RANGE_LEVEL, RECORD_LEVEL)
        ]
        hash_prefix = substring(sha2("node", 256), 1, 2 * (ARCHIVE_LEVEL - 1))
        levels.insert(
            0,
            materialize(
                _build_parent_nodes(levels[0]).withColumn("parent", hash_prefix)
            ),
        )
        for _ in range(ARCHIVE_LEVEL):
            levels.insert(0, materialize(_build_parent_nodes(levels[0])))
        return cls(tuple(levels), piece_bytes)

    def root(self) -> str | None:
        """Return the root digest as a hex string, or None if the collection is empty."""
        row = self.levels[0].first()
        return row and row.digest.hex()


def audit_replica(original: Archives, replica: Archives) -> DataFrame:
    """Build both trees concurrently and compare them with ``compare_merkle_trees``."""
    build_tasks = {
        "expected": partial(MerkleTree.build, original),
        "found": partial(MerkleTree.build, replica),
    }
    return compare_merkle_trees(
        **run_concurrently(original.listing.sparkSession, build_tasks)
    )


def compare_merkle_trees(expected: MerkleTree, found: MerkleTree) -> DataFrame:
    """Return ``archive``, ``offset``, ``length``, ``page_id``, ``url`` and ``status`` for each mismatched record.

    A record is ``corrupt`` if different bytes start at its offset, ``moved`` if it is intact elsewhere in
    the same archive, and otherwise ``missing``. Records found only in the replica are ``extra``.
    """
    if expected.piece_bytes != found.piece_bytes:
        raise ValueError("Only trees over pieces of the same size can be compared")
    mismatched = _find_mismatched_nodes(expected.levels[0], found.levels[0])
    for level in range(1, RECORD_LEVEL + 1):
        parents = materialize(mismatched.select(col("node").alias("parent")))
        if parents.isEmpty():
            return _classify_leaves(
                expected.levels[-1].limit(0),
                found.levels[-1].limit(0),
                found.piece_bytes,
            )
        children = [
            filter_by_keys(tree.levels[level], parents, ["parent"])
            for tree in (expected, found)
        ]
        mismatched = _find_mismatched_nodes(*children)
    return _classify_leaves(*children, found.piece_bytes)


def _find_mismatched_nodes(expected: DataFrame, found: DataFrame) -> DataFrame:
    nodes = expected.select("node", "digest", lit(1).alias("side")).union(
        found.select("node", "digest", lit(2))
    )
    return (
        nodes.groupBy("node", "digest")
        .agg(bit_or("side").alias("sides"))
        .filter("sides < 3")
        .select("node")
    )


def _classify_leaves(
    expected: DataFrame, found: DataFrame, piece_bytes: int
) -> DataFrame:
    """Classify each mismatched leaf as extra, moved, corrupt or missing."""
    leaves = expected.withColumn("side", lit(1)).unionByName(
        found.withColumn("side", lit(2))
    )

    def exists_in_both(*key_cols: str) -> Column:
        return bit_or("side").over(Window.partitionBy("archive", *key_cols)) == 3

    changed = leaves.withColumn("intact", exists_in_both("offset", "digest")).filter(
        "NOT intact"
    )
    with_moved = changed.withColumn("moved", exists_in_both("digest")).filter(
        "side = 1 OR NOT moved"
    )
    with_replaced = with_moved.withColumn(
        "replaced", exists_in_both("moved", "offset")
    ).filter("side = 1 OR NOT replaced")
    # A damaged record is split at piece boundaries, and its trailing fragments must not be reported as extra.
    first_boundary = f"offset DIV {piece_bytes:d} + 1"
    last_boundary = f"(offset + length - 1) DIV {piece_bytes:d}"
    spanned_pieces = expected.filter(f"{first_boundary} <= {last_boundary}").selectExpr(
        "archive", f"explode(sequence({first_boundary}, {last_boundary})) AS piece"
    )
    boundaries = spanned_pieces.selectExpr(
        "archive",
        f"piece * {piece_bytes:d} AS offset",
        "2 AS side",
        "false AS readable",
    )
    mismatches = with_replaced.join(boundaries, boundaries.columns, "anti")
    status = "CASE WHEN side = 2 THEN 'extra' WHEN moved THEN 'moved' WHEN replaced THEN 'corrupt' ELSE 'missing' END"
    return mismatches.select(
        "archive", "offset", "length", "page_id", "url", expr(status).alias("status")
    )


def _build_parent_nodes(nodes: DataFrame) -> DataFrame:
    """Hash the sorted children of each parent. A new node's parent id is its own id without the last two digits."""
    children = sort_array(collect_set(concat_ws(" ", F.hex("digest"), "node")))
    digest = unhex(sha2(array_join(children, "\n"), 256))
    parents = nodes.groupBy(col("parent").alias("node")).agg(digest.alias("digest"))
    return parents.withColumn("parent", left("node", length("node") - 2))


def _build_piece_nodes(
    archive: str, piece: int, stream: BinaryIO, records: list[Record]
) -> Iterator[tuple]:
    piece_id = f"{piece}:{archive}"
    ranges = []
    null_leaf_fields = [None] * 5
    for range_index, range_records in groupby(
        records, lambda record: record.offset // RANGE_BYTES
    ):
        range_id, leaves = f"{range_index}:{piece_id}", []
        for record in range_records:
            digest = hashlib.sha256()
            for chunk in read_range(stream, record.offset, record.end):
                digest.update(chunk)
            leaves.append((record.offset, digest.digest()))
            leaf_fields = (
                record.offset,
                record.end - record.offset,
                record.readable,
                record.page_id,
                record.url,
            )
            yield RECORD_LEVEL, range_id, f"{record.offset}:{archive}", digest.digest(), *leaf_fields
        ranges.append((range_index, _hash_children(leaves)))
        yield RANGE_LEVEL, piece_id, range_id, ranges[-1][1], *null_leaf_fields
    if ranges:
        yield PIECE_LEVEL, archive, piece_id, _hash_children(ranges), *null_leaf_fields


def _hash_children(children: Iterable[tuple[int, bytes]]) -> bytes:
    return hashlib.sha256(
        b"".join(offset.to_bytes(8) + digest for offset, digest in children)
    ).digest()
