"""Tests for secret scanning and masking. All credentials in this file are fake."""

import hashlib
import math
import os
import random
import re
import socket
import ssl
from collections import Counter
from string import ascii_letters, ascii_lowercase, digits
from unittest import TestCase

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from skyclass.llm.queries import secret_report
from skyclass.llm.secret_scan import (
    CHARACTER_CLASSES,
    mask_secrets,
    max_window_entropy,
    scan_secrets,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    write_data_dir,
    make_text,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import make_single_column_df, collect_tuples

FAKE_API_KEY = "q7Xw2LmZ9vKp4TnB8rYc1HdG6sJf3AeU"
HEX_SECRET = "9f3c07d1b8e4a26c5d70f19e83b42a6d"
TEXT_FRAGMENTS = [
    "token",
    "API_KEY",
    "apikey",
    "Passwd",
    "ſecret",
    "=",
    ":",
    " ",
    " ",
    '"',
    "'",
    "AKIA",
    "Q7X2M9K4T8B1",
]
TEXT_FRAGMENTS += [
    "😀",
    "é",
    "0123abcd",
    "deadbeefcafe",
    "short",
    "\n",
    "a.b/c+d_e-f",
    "password = ",
    "secret':'",
]


def reference_base_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", "(?ai)" + assignment_pattern, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (match.start(), priority, match.end(), kind)
        for priority, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans)]


def test_pattern_spans_match_reference_regexes(spark, tmp_path):
    texts = [
        "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=80))
        for seed in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        f"{make_text(1, 50_000)} token={HEX_SECRET} 😀" * 3,
        f"{HEX_SECRET} " * 3_000,
        "token=token=abcdefghijkl",
    ]
    report_df = secret_report(
        spark,
        write_data_dir(
            tmp_path, documents=with_conflicting_columns(documents(spark, texts))
        ),
    )
    assert not uses_python_udf(report_df)
    rows, total_counts = collect_by_doc_id(report_df), Counter()
    for doc_id, text in enumerate(texts):
        row, expected = rows[doc_id], reference_base_spans(text)
        kind_counts = Counter(span.split(":")[0] for span in expected)
        assert (row.n_assign, row.n_access, row.n_hex) == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("entropy")
        ] == expected
        total_counts += kind_counts
    assert min(total_counts[kind] for kind in ("assign", "access", "hex")) > 3


def test_reported_assignment_includes_name_but_min_length_applies_to_value(
    spark, tmp_path
):
    docs_df = documents(
        spark,
        [
            '😀 Token = "made.up.value"',
            "password = made.up.val",
            "secret=0000000000000000",
        ],
    )
    rows = collect_by_doc_id(
        secret_report(spark, write_data_dir(tmp_path, documents=docs_df))
    )
    assert [rows[i].spans for i in range(3)] == [
        "assign:2:24",
        "",
        "assign:0:23,hex:7:23",
    ]
    assert list(map(tuple, collect_by_doc_id(scan_secrets(docs_df))[0].spans)) == [
        ("assign", 11, 24)
    ]


@pytest.mark.parametrize(
    "characters", CHARACTER_CLASSES, ids=lambda char_class: char_class.kind
)
def test_incremental_entropy_matches_brute_force(spark, characters):
    rng, width = random.Random(0), characters.window
    candidates = [
        "".join(rng.choices(characters.alphabet[: 1 + n], k=width - 6 + n))
        for n in range(0, 70, 3)
    ]

    def entropy(window):
        return -sum(
            n / len(window) * math.log2(n / len(window))
            for n in Counter(window).values()
        )

    actual = collect_tuples(
        make_single_column_df(spark, candidates, "x string")
        .coalesce(1)
        .select(max_window_entropy(col("x"), characters))
    )
    expected = [
        max(entropy(text[i : i + width]) for i in range(len(text[width:]) + 1))
        for text in candidates
    ]
    assert [max_entropy for (max_entropy,) in actual] == pytest.approx(
        expected, abs=1e-9
    )


def test_detects_high_entropy_strings_unless_allowlisted(spark):
    benign_texts = [
        "123e4567-e89b-42d3-a456-9b6614c74f0d",
        f"sha384-{FAKE_API_KEY}",
        f"{FAKE_API_KEY}EXAMPLE",
        "src/main/Quickly_Jumping-Wizards/v2",
        "0a0a0a0a0A0a0a0a0A0a0a0a0A0a0a0a",
    ]
    texts = [f"é {FAKE_API_KEY}.", "z" * 200 + FAKE_API_KEY + "z" * 200, *benign_texts]
    rows = collect_by_doc_id(scan_secrets(documents(spark, texts)))
    assert [list(map(tuple, rows[i].spans)) for i in range(len(texts))] == [
        [("entropy_base64", 2, 34)],
        [("entropy_base64", 0, 432)],
        *([] for _ in benign_texts),
    ]
    assert all(
        row.spans
        for row in scan_secrets(
            documents(spark, benign_texts[1:3]), allow_list=()
        ).collect()
    )


@pytest.mark.parametrize(
    "alphabet, length",
    [
        (ascii_letters + digits, 20),
        (ascii_letters + digits + "+/", 22),
        (ascii_letters, 40),
        (ascii_lowercase, 40),
    ],
    ids=["short", "128 bits", "letters", "small letters"],
)
def test_detects_short_keys_and_keys_without_digits(spark, alphabet, length):
    texts = [
        f"use {''.join(random.Random(seed).choices(alphabet, k=length))} here"
        for seed in range(300)
    ]
    assert scan_secrets(documents(spark, texts)).filter(
        size("spans") > 0
    ).count() >= 0.9 * len(texts)


def test_low_false_positive_rate_on_long_identifiers_and_words(spark):
    names = {
        name
        for module in (F, os, socket, ssl, DataFrame, TestCase)
        for name in dir(module)
        if len(name) >= 20
    }
    names |= {
        "Geschwindigkeitsbegrenzung",
        "uncharacteristically",
        "AbstractSingletonProxyFactoryBean",
    }
    assert scan_secrets(documents(spark, list(names))).filter(
        size("spans") > 0
    ).count() <= 0.02 * len(names)


def test_long_candidate_is_scanned_without_truncation(spark):
    blob = "Zy9" * 70_000
    rows = collect_by_doc_id(
        scan_secrets(documents(spark, [blob, blob + FAKE_API_KEY]))
    )
    assert [list(map(tuple, rows[i].spans)) for i in (0, 1)] == [
        [],
        [("entropy_base64", 0, len(blob + FAKE_API_KEY))],
    ]


def test_masking_merges_overlapping_spans_and_preserves_other_content(spark):
    texts = [
        f'😀 token = "{HEX_SECRET}" and {FAKE_API_KEY}',
        HEX_SECRET,
        f"secret={HEX_SECRET}.tail!",
        *EDGE_CASE_TEXTS,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*texts, (None, HEX_SECRET), (0, texts[0])])
    )
    masked_df = mask_secrets(docs_df)
    expected = [
        '😀 token = "[SECRET]" and [SECRET]',
        "[SECRET]",
        "secret=[SECRET]!",
        *EDGE_CASE_TEXTS,
    ]
    assert masked_df.columns == docs_df.columns
    actual = Counter(collect_tuples(masked_df.select("doc_id", "text")))
    assert actual == Counter(
        [*enumerate(expected), (None, "[SECRET]"), (0, expected[0])]
    )
    assert (
        mask_secrets(docs_df.limit(0)).count()
        == scan_secrets(docs_df.limit(0)).count()
        == 0
    )
