"""Convert chat logs into training texts, dropping snapshots that are a prefix of a longer conversation.

A server that logs the full history on every request stores each conversation many times, at increasing lengths.
Each turn gets a rolling hash of the conversation up to that turn. A conversation whose final hash matches an
intermediate hash of another is such a snapshot. Everything runs in Spark SQL.

The rolling hash is a running sum of hashes of position and content, so even a single huge conversation can be
range-partitioned. Snapshots are detected from digests alone; the texts of ordinary conversations are shuffled once,
for rendering.

The log has the columns ``conv_id``, ``turn``, ``role`` and ``text``; others are ignored. Rows with a null
``conv_id`` are dropped, and duplicate rows count once. A null role becomes ``unknown`` and null text becomes
empty. Turns are ordered by ``turn``, nulls last, with ties broken by a content digest.
Texts are never truncated, and an empty log produces no rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    inline,
    length,
    lit,
    md5,
    replace,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from skyclass.llm.arrays import let, record, cumulative_sums
from skyclass.llm.documents import filter_by_keys, text_or_empty
from skyclass.operators.joins import join_null_safe, lookup
from skyclass.operators.running import add_running_totals
from skyclass.sources.workspace import materialize

# Conversations with more rows are numbered and hashed across range partitions, not in one task. Results are unaffected.
LONG_CONVERSATION_TURNS = 10_000

_TURN_COLUMNS = ["conv_id", "turn", "content"]
_HASH_COLUMNS = ["hash_a", "hash_b"]


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, newline, text, ``closing`` and newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"

    def defuse(self, value: Column) -> Column:
        """Escape markers in a role or text by inserting a space, so that content cannot inject a turn."""
        for marker in (self.opening, self.closing):
            value = replace(value, lit(marker), lit(f"{marker[:1]} {marker[1:]}"))
        return value


def format_turns(
    log_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render the maximal conversations with one row per turn, so that row size is independent of conversation length.

    The columns are ``conv_id``, ``n_copies``, ``n_turns``, the 1-based ``position``, the rendered ``text``, and its
    ``trained_spans`` as in ``format_chats``. Concatenating the texts in position order gives the full conversation.
    """
    turns_df = _select_turns(log_df)
    join_key = struct(*_TURN_COLUMNS).alias("key")
    prefixes_df = _compute_prefix_hashes(
        turns_df, _find_long_conversations(turns_df, LONG_CONVERSATION_TURNS)
    )
    maximal_df = materialize(
        _find_maximal_conversations(prefixes_df).withColumnRenamed(
            "position", "n_turns"
        )
    )
    maximal_turns_df = lookup(
        prefixes_df.select("conv_id", "position", join_key), maximal_df, ["conv_id"]
    )
    escaped_df = turns_df.select(
        join_key, *(template.defuse(col(name)).alias(name) for name in ("role", "text"))
    )
    rendered = inline(array(_render_turns(array(struct("role", "text")), template)))
    return (
        escaped_df.dropDuplicates(["key"])
        .join(maximal_turns_df, "key")
        .select("conv_id", "n_copies", "n_turns", "position", rendered)
    )


def format_chats(
    log_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int | None = None,
) -> DataFrame:
    """Render the maximal conversations, i.e. those that are not a prefix of a longer one.

    The columns are ``conv_id``, ``part``, ``n_copies``, ``n_turns``, ``text`` and ``trained_spans``.

    Identical conversations are deduplicated to the smallest id and counted in ``n_copies``. By default each is a
    single row (part 0) and must fit in one task; set ``turns_per_row`` to split longer ones into multiple parts. The
    spans, in code points, cover the text of the trained role up to and including the closing marker.
    """
    turns_df = _select_turns(log_df)
    long_ids_df = _find_long_conversations(
        turns_df, min(turns_per_row or LONG_CONVERSATION_TURNS, LONG_CONVERSATION_TURNS)
    )
    short_df, long_df = (
        filter_by_keys(turns_df, long_ids_df, ["conv_id"], how)
        for how in ("anti", "semi")
    )
    prefixes_df = _compute_prefix_hashes(turns_df, long_ids_df)

    part = expr(f"(position - 1) DIV {turns_per_row:d}" if turns_per_row else "0L")
    long_parts_df = filter_by_keys(prefixes_df, long_ids_df, ["conv_id"]).select(
        *_TURN_COLUMNS, part.alias("part")
    )
    turns_with_part_df = short_df.withColumn("part", lit(0)).unionByName(
        join_null_safe(long_df, long_parts_df, _TURN_COLUMNS)
    )
    parts_df = turns_with_part_df.groupBy("conv_id", "part").agg(
        collect_set(struct("turn", "role", "text")).alias("turns")
    )
    maximal_parts_df = _find_maximal_conversations(prefixes_df).select(
        "conv_id", explode(sequence(lit(0), part)).alias("part"), "n_copies"
    )

    rendered = inline(
        array(
            let(
                _sort_and_escape_turns(col("turns"), template),
                lambda sorted_turns: _render_turns(sorted_turns, template),
            )
        )
    )
    chats_df = parts_df.join(materialize(maximal_parts_df), ["conv_id", "part"])
    return chats_df.select(
        "conv_id", "part", "n_copies", size("turns").alias("n_turns"), rendered
    )


def _find_long_conversations(turns_df: DataFrame, row_threshold: int) -> DataFrame:
    return materialize(
        turns_df.groupBy("conv_id").count().filter(col("count") > row_threshold)
    )


def _compute_prefix_hashes(turns_df: DataFrame, long_ids_df: DataFrame) -> DataFrame:
    """Return a materialized table of distinct turns, each with its 1-based ``position`` and prefix hash."""
    short_df, long_df = (
        filter_by_keys(turns_df, long_ids_df, ["conv_id"], how)
        for how in ("anti", "semi")
    )
    long_digests_df = materialize(long_df.select(*_TURN_COLUMNS).distinct())
    numbered_df = materialize(
        add_running_totals(
            long_digests_df, ["conv_id"], _turn_order(), {"position": lit(1)}
        )
    )
    return materialize(
        _compute_short_prefix_hashes(short_df).unionByName(
            add_running_totals(
                numbered_df, ["conv_id"], ["position"], _rolling_hash_increments()
            )
        )
    )


def _select_turns(log_df: DataFrame) -> DataFrame:
    role = coalesce("role", lit("unknown"))
    content_hash = _hash_turn(role, text_or_empty())
    turns_df = log_df.select(
        "conv_id",
        "turn",
        role.alias("role"),
        text_or_empty().alias("text"),
        content_hash.alias("content"),
    )
    return turns_df.filter("conv_id IS NOT NULL")


def _hash_turn(role: Column, text: Column) -> Column:
    return unhex(md5(concat_ws(":", length(role), role, text)))


def _turn_order() -> list[Column]:
    return [col("turn").asc_nulls_last(), col("content")]


def _rolling_hash_increments() -> dict[str, Column]:
    """Return the increment that a numbered turn adds to each rolling hash column."""
    return {
        hash_col: xxhash64(lit(hash_col), "position", "content").cast("decimal(20,0)")
        for hash_col in _HASH_COLUMNS
    }


def _compute_short_prefix_hashes(turns_df: DataFrame) -> DataFrame:
    """Compute prefix hashes for conversations that fit in a single task."""
    turn_window = Window.partitionBy("conv_id").orderBy(*_turn_order())
    distinct_df = turns_df.select(*_TURN_COLUMNS).repartition("conv_id").distinct()
    numbered_df = distinct_df.withColumn(
        "position", row_number().over(turn_window).cast("long")
    )
    running_window = turn_window.rowsBetween(Window.unboundedPreceding, 0)
    return numbered_df.withColumns(
        {
            hash_col: F.sum(increment).over(running_window)
            for hash_col, increment in _rolling_hash_increments().items()
        }
    )


def _find_maximal_conversations(prefixes_df: DataFrame) -> DataFrame:
    """Return ``conv_id``, last ``position`` and ``n_copies`` of conversations that are not a prefix of a longer one."""
    last_turn = F.max(struct("position", *_HASH_COLUMNS)).alias("last")
    final_hashes_df = (
        prefixes_df.groupBy("conv_id").agg(last_turn).select("conv_id", "last.*")
    )
    deduplicated_df = final_hashes_df.groupBy("position", *_HASH_COLUMNS).agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
    )
    # Subtracting a turn's increment from its hash gives the hash of the preceding prefix.
    proper_prefixes_df = prefixes_df.filter("position > 1").select(
        (col("position") - 1).alias("position"),
        *(
            (col(hash_col) - increment)
            .cast(prefixes_df.schema[hash_col].dataType)
            .alias(hash_col)
            for hash_col, increment in _rolling_hash_increments().items()
        ),
    )
    return deduplicated_df.join(
        proper_prefixes_df.distinct(), ["position", *_HASH_COLUMNS], "anti"
    ).drop(*_HASH_COLUMNS)


def _sort_and_escape_turns(turns: Column, template: ChatTemplate) -> Column:
    """Sort an array of turns to match ``_turn_order`` and escape template markers."""

    def add_sort_keys(turn: Column) -> Column:
        escaped_fields = {
            name: template.defuse(turn[name]) for name in ("role", "text")
        }
        return record(
            last=turn.turn.isNull(),
            turn=turn.turn,
            content=_hash_turn(turn.role, turn.text),
            **escaped_fields,
        )

    return sort_array(transform(turns, add_sort_keys))


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    def render_turn(turn: Column) -> Column:
        return concat(
            lit(template.opening),
            turn.role,
            lit("\n"),
            turn.text,
            lit(template.closing + "\n"),
        )

    def get_trained_span(turn: Column, end: Column) -> Column:
        start = end - 1 - len(template.closing) - length(turn.text)
        return when(
            turn.role == template.trained_role,
            struct(start.alias("start"), (end - 1).alias("end")),
        )

    def concat_with_spans(texts: Column) -> Column:
        end_offsets = cumulative_sums(transform(texts, lambda text: length(text)))
        spans = array_compact(zip_with(turns, end_offsets, get_trained_span))
        return struct(array_join(texts, "").alias("text"), spans.alias("trained_spans"))

    return let(transform(turns, render_turn), concat_with_spans)
