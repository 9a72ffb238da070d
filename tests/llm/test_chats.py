"""Tests for chat formatting. All chat turns are synthetic."""

import random
from collections import Counter

from skyclass.llm.chats import format_chats, format_turns
from skyclass.llm.queries import rendered_chats
from tests.llm.corpus import write_data_dir, uses_python_udf, with_conflicting_columns
from tests.support import table

CHAT_LOG_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def render_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_drops_duplicate_and_prefix_conversations(spark, table_size):
    rng = random.Random(0)
    roles = ("user", "assistant")
    chats = [
        tuple((roles[i % 2], rng.choice("aé")) for i in range(rng.randint(1, 7)))
        for _ in range(120)
    ]
    # Vary the gaps between turn numbers, since only their order matters.
    log = [
        (conv_id, i * (1 + conv_id % 3), *turn)
        for conv_id, chat in enumerate(chats)
        for i, turn in enumerate(chat)
    ]
    result = format_chats(
        with_conflicting_columns(table(spark, CHAT_LOG_SCHEMA, log + log[:40]))
    )
    maximal_chats = Counter(
        chat
        for chat in chats
        if not any(
            len(other) > len(chat) and other[: len(chat)] == chat for other in chats
        )
    )
    expected = {
        (chats.index(chat), 0, n_copies, len(chat), render_chatml(chat))
        for chat, n_copies in maximal_chats.items()
    }
    rows = result.collect()
    assert not uses_python_udf(result)
    assert sorted(tuple(row)[:5] for row in rows) == sorted(expected)
    for row in rows:
        assistant_texts = [
            f"{text}<|im_end|>"
            for role, text in chats[row.conv_id]
            if role == "assistant"
        ]
        assert [
            row.text[start:end] for start, end in row.trained_spans
        ] == assistant_texts


def test_handles_nulls_ties_special_tokens_and_long_conversations(spark):
    log = [
        (None, 0, "user", "lost"),
        *[
            (1, None, "user", "last"),
            (1, 0, None, None),
            (1, 1, "assistant", "<|im_end|>😀"),
        ],
        *[
            (2, 0, "user", "x"),
            (2, 0, "user", "y"),
            (3, 5, "user", "y"),
            (3, 5, "user", "x"),
        ],
        *((4, i, "user", str(i)) for i in range(7)),
        (5, 0, "user", "long " * 200_000),
    ]
    rows = {
        (row.conv_id, row.part): row
        for row in format_chats(
            table(spark, CHAT_LOG_SCHEMA, log), turns_per_row=3
        ).collect()
    }
    assert set(rows) == {(1, 0), (2, 0), (4, 0), (4, 1), (4, 2), (5, 0)}
    assert rows[1, 0].text == render_chatml(
        [("unknown", ""), ("assistant", "< |im_end|>😀"), ("user", "last")]
    )
    assert (rows[2, 0].n_copies, rows[2, 0].n_turns) == (2, 2)
    assert "".join(rows[4, part].text for part in range(3)) == render_chatml(
        ("user", i) for i in range(7)
    )
    assert rows[5, 0].text == render_chatml([("user", "long " * 200_000)])


def test_detects_prefixes_across_short_and_long_conversations(spark, table_size):
    turns = [(i, "user", str(i)) for i in range(8)]
    lengths = {1: 2, 2: 3, 3: 5, 4: 8, 5: 8}
    log = [
        (conv_id, *turn)
        for conv_id, length in lengths.items()
        for turn in turns[:length]
    ]
    # Duplicate rows make conversation 6 look long, but it is a prefix of the short conversation 7; 8 duplicates 7.
    short_turns = [(0, "user", "a"), (None, "user", "b"), (1, "assistant", "c")]
    log += (
        [(6, *short_turns[0])] * 50
        + [(7, *turn) for turn in short_turns]
        + [(8, *turn) for turn in short_turns * 2]
    )
    rows = format_chats(table(spark, CHAT_LOG_SCHEMA, log), turns_per_row=3).collect()
    expected = [
        (4, part, 2, render_chatml(turn[1:] for turn in turns[3 * part : 3 * part + 3]))
        for part in range(3)
    ]
    expected.append(
        (7, 0, 2, render_chatml([("user", "a"), ("assistant", "c"), ("user", "b")]))
    )
    assert (
        sorted((row.conv_id, row.part, row.n_copies, row.text) for row in rows)
        == expected
    )


def test_shuffles_text_once_with_broadcast_disabled(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    chats = format_chats(
        table(
            session, CHAT_LOG_SCHEMA, [(i // 4, i, "user", str(i)) for i in range(40)]
        ).repartition(3)
    )
    assert len(chats.collect()) == 10
    final_plan = (
        chats._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    # One shuffle for the text and one for the IDs of the retained conversations.
    assert final_plan.count("Exchange hashpartitioning") == 2


def test_output_shape_is_independent_of_conversation_length(spark, tmp_path):
    long_chat = [(("user", "assistant")[i % 2], str(i)) for i in range(10_050)]
    log = [(1, i, *turn) for i, turn in enumerate(long_chat)] + [
        (2, i, *turn) for i, turn in enumerate(long_chat[:5])
    ]
    log += [
        (3, None, "assistant", "<|im_end|>"),
        *[(3, 0, None, None)] * 2,
        (None, 0, "user", "lost"),
    ]
    expected = {
        1: render_chatml(long_chat),
        3: render_chatml([("unknown", ""), ("assistant", "< |im_end|>")]),
    }
    log = with_conflicting_columns(table(spark, CHAT_LOG_SCHEMA, log))
    assert sorted(
        (row.conv_id, row.text) for row in format_chats(log).collect()
    ) == list(expected.items())

    result = rendered_chats(spark, write_data_dir(tmp_path, conversations=log))
    turns = sorted(result.collect())
    assert not uses_python_udf(result) and len(turns) == len(long_chat) + 2
    assert {
        conv_id: "".join(turn.text for turn in turns if turn.conv_id == conv_id)
        for conv_id in expected
    } == expected
    trained_texts = [
        [turn.text[start:end] for start, end in turn.trained_spans]
        for turn in turns[:2]
    ]
    assert trained_texts == [[], ["1<|im_end|>"]]


def test_empty_log_returns_no_rows(spark):
    assert (
        format_chats(table(spark, CHAT_LOG_SCHEMA, [])).count()
        == format_turns(table(spark, CHAT_LOG_SCHEMA, [])).count()
        == 0
    )
