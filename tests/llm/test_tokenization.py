import hashlib
import random
import struct
import subprocess
import sys
from collections import Counter

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from skyclass.llm import queries
from skyclass.llm.batches import broadcast
from skyclass.llm.prefix_bpe import SPLIT_PATTERN, Tokenizer
from skyclass.llm.tokenization import (
    append,
    apply_edits,
    decode,
    encode,
    load_tokenizer,
    build_prefix_tables,
)
from skyclass.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    write_data_dir,
    make_text,
    with_conflicting_columns,
)
from tests.support import table, collect_tuples

TEXTS = st.text() | st.text("ab 's\n\t1.é語\x1c\u0085\u00a0", max_size=60)
BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_reference_encoder(tokenizer):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )
    return lambda text: b"".join(
        struct.pack("<I", token_id) for token_id in encoding.encode_ordinary(text or "")
    )


@pytest.fixture(scope="module")
def tokenizer(spark):
    return load_tokenizer(spark, queries.RANKS_FILE)


@pytest.fixture(scope="module")
def expected_ids(tokenizer):
    return make_reference_encoder(tokenizer)


def assert_round_trip(spark, data_dir, expected_ids):
    def make_expected_row(doc_id, text):
        ids = expected_ids(text)
        return (
            doc_id,
            len(ids) // 4,
            *(
                hashlib.sha256(data).hexdigest()
                for data in (ids, (text or "").encode())
            ),
        )

    docs = collect_tuples(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    assert Counter(
        collect_tuples(queries.token_round_trip(spark, data_dir))
    ) == Counter(make_expected_row(*doc) for doc in docs)


def test_sample_encoding_matches_tiktoken(spark, sample_dir, expected_ids):
    assert_round_trip(spark, sample_dir, expected_ids)


def test_edge_case_rows_round_trip(spark, tmp_path, expected_ids):
    long_texts = [
        make_text(0, 100_000),
        make_text(1, 10_000).replace(" ", ""),
        "a" * 30_001,
        " " * 5_000 + "x",
        "=" * 3_000,
    ]
    rows = [
        *EDGE_CASE_TEXTS,
        *long_texts,
        "<|endoftext|> it's WE'LL",
        (50, "twice"),
        (50, "twice"),
        (None, "no id"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "1 AS ids", "2 AS data"
    )
    assert_round_trip(spark, write_data_dir(tmp_path, documents=docs_df), expected_ids)


def test_handles_empty_and_malformed_input(spark, tokenizer):
    assert decode(encode(documents(spark, []), tokenizer), tokenizer).count() == 0
    malformed_df = table(
        spark, "doc_id bigint, ids binary", enumerate([None, b"", b"\1\0", b"\xff" * 4])
    )
    assert dict(collect_tuples(decode(malformed_df, tokenizer).drop("ids"))) == {
        0: None,
        1: b"",
        2: None,
        3: None,
    }
    invalid_utf8_df = spark.sql("SELECT 1L AS doc_id, string(X'61FF') AS text")
    assert (
        decode(encode(invalid_utf8_df, tokenizer), tokenizer).first().data
        == "a\ufffd".encode()
    )


def test_broadcast_tokenizer_works_without_package_installed(
    spark, tokenizer, expected_ids
):
    load_expr = f"pickle.load(open({broadcast(spark, tokenizer)._path!r}, 'rb'))"
    script = f"import pickle, sys; sys.modules['skyclass'] = None; sys.stdout.buffer.write({load_expr}.encode('a word'))"
    assert subprocess.check_output([sys.executable, "-c", script]) == expected_ids(
        "a word"
    )


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_any_text_round_trips(tokenizer, expected_ids, text):
    assert (
        tokenizer.encode(text)
        == tokenizer.read_ids(tokenizer.table(text))
        == expected_ids(text)
    )
    assert tokenizer.decode(tokenizer.encode(text)) == text.encode()


def test_unicode_splitting_matches_tiktoken(tokenizer):
    characters = "".join(
        chr(code_point)
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    )
    for prefix, pattern in (("a", r"\p{L}"), ("1", r"\p{N}")):
        encoding = tiktoken.Encoding(
            "test", pat_str=pattern, mergeable_ranks=BYTE_RANKS, special_tokens={}
        )
        unsplit_chars = [
            character
            for character in characters
            if len(tokenizer.split(prefix + character)) == 1
        ]
        assert (
            "".join(unsplit_chars)
            == bytes(encoding.encode_ordinary(characters)).decode()
        )


@pytest.mark.parametrize("seed", range(20))
def test_handles_vocabularies_with_unordered_ranks_and_unreachable_tokens(seed):
    rng = random.Random(seed)

    def random_word(max_length):
        return "".join(rng.choices("ab", k=rng.randint(1, max_length)))

    merged_tokens = dict.fromkeys(
        token for _ in range(25) if len(token := random_word(5).encode()) > 1
    )
    custom_tokenizer = Tokenizer(
        BYTE_RANKS | {token: rank for rank, token in enumerate(merged_tokens, 256)}
    )
    expected_ids = make_reference_encoder(custom_tokenizer)
    text = ""
    for _ in range(200):
        start, end = sorted(rng.choices(range(len(text) + 1), k=2))
        edited = rng.choice(
            [
                random_word(5),
                random_word(60),
                text[:start] + random_word(3) + text[min(end, start + 2) :],
                text[:start],
            ]
        )
        assert custom_tokenizer.encode(edited) == expected_ids(edited)
        assert custom_tokenizer.revise(
            custom_tokenizer.table(text), text, edited
        ) == custom_tokenizer.table(edited)
        text = edited


@settings(deadline=None, max_examples=200)
@given(TEXTS, TEXTS, TEXTS, TEXTS)
def test_incremental_table_update_matches_full_rebuild(
    tokenizer, prefix, old, new, suffix
):
    before = prefix + old + suffix
    after = prefix + new + suffix
    assert tokenizer.revise(tokenizer.table(before), before, after) == tokenizer.table(
        after
    )


def test_prefix_table_encodes_every_prefix(tokenizer, expected_ids):
    word = "internationalizationofunderstanding"
    prefix_table = tokenizer.table(word)
    assert all(
        tokenizer.read_ids(prefix_table[: 4 * end]) == expected_ids(word[:end])
        for end in range(len(word) + 1)
    )


@pytest.mark.parametrize("separator", [" ", ""])
def test_edit_recomputes_only_nearby_entries(tokenizer, monkeypatch, separator):
    text = make_text(0, 4_000).replace(" ", separator)
    prefix_table = tokenizer.table(text)
    original_fill = tokenizer._fill
    recomputed_counts = []

    def fill_spy(piece, last_tokens, through=None):
        recomputed_counts.append((through or len(piece)) - len(last_tokens))
        return original_fill(piece, last_tokens, through)

    for edited in (
        text + "more",
        text[:9_000] + "new" + text[9_005:],
        text[:9_000] + ", " + text[9_000:],
    ):
        expected = tokenizer.table(edited)
        with monkeypatch.context() as patch:
            patch.setattr(tokenizer, "_fill", fill_spy)
            assert tokenizer.revise(prefix_table, text, edited) == expected
    assert sum(recomputed_counts) < 10 * tokenizer.longest


def test_edits_and_appends_update_stored_prefix_tables(spark, tokenizer, expected_ids):
    edits = [
        ("naïve word", 2, 3, "i"),
        ("grow", None, None, "ing"),
        (None, 5, 9, "new"),
        ("cut 😀", -1, 4, None),
    ]
    edits = table(
        spark,
        "doc_id bigint, text string, a int, b int, new string",
        [(i, *edit) for i, edit in enumerate(edits)],
    )
    prefix_tables_df = build_prefix_tables(edits, tokenizer).join(
        edits.drop("text"), "doc_id"
    )
    updated_df = append(
        apply_edits(prefix_tables_df, tokenizer, col("a"), col("b"), col("new")),
        tokenizer,
        lit("s"),
    )
    expected = ["naive words", "growings", "news", "😀s"]
    assert dict(collect_tuples(updated_df.select("text", "ids"))) == {
        text: expected_ids(text) for text in expected
    }
