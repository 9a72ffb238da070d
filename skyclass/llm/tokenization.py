"""Byte-level BPE encoding and decoding, with incremental re-encoding after appends and edits.

Token IDs match tiktoken's output without special tokens. They are stored as a single binary value of little-endian
unsigned 32-bit integers, the format that training data loaders read. Rows are processed within their partition,
without a shuffle; the vocabulary is loaded from a single size-checked file and broadcast.

Null text is treated as empty and has no tokens, and invalid UTF-8 is replaced with U+FFFD. Text is never truncated
and is encoded in linear time, even without spaces. Duplicate rows produce duplicate results. Other columns are
ignored regardless of name, and empty input returns no rows.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
)

from skyclass.llm.batches import broadcast, map_rows
from skyclass.llm.documents import text_or_empty
from skyclass.llm.prefix_bpe import SPLIT_PATTERN, Tokenizer
from skyclass.sources import files

MAX_RANKS_BYTES = 2**26

_PREFIX_TABLES_SCHEMA = "doc_id bigint, text string, last_tokens binary, ids binary"


def load_tokenizer(
    spark: SparkSession,
    filename: str,
    directory: str | None = None,
    pattern: str = SPLIT_PATTERN,
) -> Tokenizer:
    """Load a tokenizer from a rank file with one base64-encoded token and its rank per line.

    ``directory`` may be on any file system that Spark supports; it defaults to the local path in ``TOKENIZER_DIR``.
    """
    path = f"{directory or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{filename}"
    entries = (
        line.split()
        for line in files.read_bytes(spark, path, MAX_RANKS_BYTES).splitlines()
        if line.strip()
    )
    return Tokenizer(
        {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
    )


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize every row and return ``doc_id`` and ``ids``."""
    return _map_with_tokenizer(
        docs.select(_doc_id_column(), _valid_text_column()),
        tokenizer,
        _encode,
        "doc_id bigint, ids binary",
    )


def decode(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the decoded ``data``, which is null if the IDs are null, truncated or unknown.

    A token may end in the middle of a multi-byte character, so ``data`` is binary.
    """
    return _map_with_tokenizer(
        encoded_df.select(_doc_id_column(), "ids"),
        tokenizer,
        _decode,
        "doc_id bigint, ids binary, data binary",
    )


def n_tokens(ids: Column) -> Column:
    return call_function("div", length(ids), lit(4))


def build_prefix_tables(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``doc_id``, ``text``, ``ids`` and ``last_tokens``, the final token of the prefix ending at each byte.

    Store texts in this format to update them later with ``apply_edits``.
    """
    return _map_with_tokenizer(
        docs.select(_doc_id_column(), _valid_text_column()),
        tokenizer,
        _build_prefix_table,
        _PREFIX_TABLES_SCHEMA,
    )


def apply_edits(
    tables_df: DataFrame,
    tokenizer: Tokenizer,
    start: Column,
    end: Column,
    replacement: Column,
) -> DataFrame:
    """Replace the code points from ``start`` to ``end`` in each row, re-encoding only the affected region.

    ``tables_df`` is the output of ``build_prefix_tables``, and the result equals a full rebuild on the edited text.
    Offsets are clamped to the text bounds. A null ``start`` appends the replacement, a null ``end`` defaults to
    ``start``, and a null replacement is treated as empty.
    """
    edit_cols = (
        start.cast("long"),
        end.cast("long"),
        make_valid_utf8(coalesce(replacement, lit(""))),
    )
    edits_df = tables_df.select(
        _doc_id_column(), "text", "last_tokens", *edit_cols
    ).toDF("doc_id", "text", "table", "start", "end", "new")
    return _map_with_tokenizer(edits_df, tokenizer, _apply_edit, _PREFIX_TABLES_SCHEMA)


def append(tables_df: DataFrame, tokenizer: Tokenizer, suffix: Column) -> DataFrame:
    """Append ``suffix`` to each text in the output of ``build_prefix_tables`` and update its encoding."""
    return apply_edits(tables_df, tokenizer, lit(None), lit(None), suffix)


def _doc_id_column() -> Column:
    return col("doc_id").cast("long")


def _valid_text_column() -> Column:
    return make_valid_utf8(text_or_empty()).alias("text")


def _map_with_tokenizer(
    df: DataFrame, tokenizer: Tokenizer, row_fn: Callable[..., tuple], schema: str
) -> DataFrame:
    """Apply ``row_fn`` to each row. The tokenizer is broadcast so that it and its cache are reused across tasks."""
    broadcast_tokenizer = broadcast(df.sparkSession, tokenizer)

    def process_partition(partition: Iterable[tuple]) -> Iterator[tuple]:
        return (
            (doc_id, *row_fn(broadcast_tokenizer.value, *values))
            for doc_id, *values in partition
        )

    return map_rows(df, process_partition, schema)


def _encode(tokenizer: Tokenizer, text: str) -> tuple:
    return (tokenizer.encode(text),)


def _decode(tokenizer: Tokenizer, ids: bytes | None) -> tuple:
    return ids, ids and tokenizer.decode(ids)


def _build_prefix_table(tokenizer: Tokenizer, text: str) -> tuple:
    table = tokenizer.table(text)
    return text, table, tokenizer.read_ids(table)


def _apply_edit(
    tokenizer: Tokenizer,
    text: str,
    table: bytes,
    start: int | None,
    end: int | None,
    new: str,
) -> tuple:
    start = len(text) if start is None else max(start, 0)
    edited_text = text[:start] + new + text[max(start, end or 0) :]
    table = tokenizer.revise(table, text, edited_text)
    return edited_text, table, tokenizer.read_ids(table)
