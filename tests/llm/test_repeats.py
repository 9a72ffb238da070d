import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from skyclass.llm import packed_shuffle
from skyclass.llm.fragments import RANGE_DTYPE
from skyclass.llm.queries import repeated_spans
from skyclass.llm.repeats import remove_repeated_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    write_data_dir,
    make_text,
    with_conflicting_columns,
)
from tests.support import collect_tuples


def reference_remove_repeats(texts, width=50):
    """Return (byte length, removed spans, remaining bytes) per text, removing windows seen in earlier texts."""
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        windows = [data[i : i + width] for i in range(len(data) - width + 1)]
        removed_mask = np.zeros(len(data), bool)
        for i, window in enumerate(windows):
            if window in seen:
                removed_mask[i : i + width] = True
        seen.update(windows)
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        remaining_bytes = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        results.append(
            (len(data), list(zip(boundaries[::2], boundaries[1::2])), remaining_bytes)
        )
    return results


def make_corpus():
    rng = random.Random(0)
    passage = make_text(0, 60)
    long_text = make_text(1, 60_000)
    excerpts = [passage[rng.randrange(90) : 200 + rng.randrange(99)] for _ in range(80)]
    texts = [
        f"{make_text(10 + i, i % 9)} {excerpt} {make_text(99 + i, 9)}"
        for i, excerpt in enumerate(excerpts)
    ]
    texts += [apply_random_edits(make_text(2, 200), seed, 6) for seed in range(30)]
    texts += ["".join(rng.choices("ab", [9, 1], k=150)) for _ in range(30)]
    texts += [
        "x" * 49,
        "x" * 49,
        "y" * 50,
        "y" * 50,
        "z" * 4_000,
        "z" * 3_000,
        "\0" * 60,
        "\0" * 55,
        make_text(3, 30) * 3,
    ]
    texts += [
        "é" + "q" * 25 + "r" * 24,
        "ũ" + "q" * 25 + "r" * 24,
        long_text,
        apply_random_edits(long_text, 0, 40),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "width, hot_weight", [(50, 4_096), (50, 2), (50, 20), (23, 50)]
)
def test_removal_matches_reference_for_any_hot_anchor_threshold(
    spark, width, hot_weight
):
    texts = make_corpus()
    rows = sorted(
        remove_repeated_spans(documents(spark, texts), width, hot_weight).collect()
    )
    assert [
        (row.n_bytes, list(map(tuple, row.spans)), row.kept) for row in rows
    ] == reference_remove_repeats(texts, width)


def test_removal_matches_reference_with_coarse_buckets(spark, monkeypatch):
    monkeypatch.setattr(packed_shuffle, "FAN_OUT", 4)
    texts = make_corpus()
    rows = sorted(
        remove_repeated_spans(documents(spark, texts), hot_weight=20).collect()
    )
    assert [
        (row.n_bytes, list(map(tuple, row.spans)), row.kept) for row in rows
    ] == reference_remove_repeats(texts)


@pytest.mark.parametrize("n_buckets", [4_096, 4_097, 12_000_000, 10**9])
def test_packing_stays_dense_for_any_bucket_count(n_buckets):
    buckets = packed_shuffle.BucketHierarchy.of(n_buckets)
    records = np.zeros(2**19, RANGE_DTYPE)
    records["anchor"] = buckets.anchors(np.arange(len(records)))
    assert len(buckets.pack(records)) <= len(records) / 128


def test_report_handles_extreme_duplicate_and_null_ids(spark, tmp_path):
    text = make_text(0, 30)
    n_bytes = len(text.encode())
    rows = [
        (-(2**62), text),
        (5, "a"),
        (5, f"{text}!"),
        (2**62, None),
        (None, text),
        (None, text),
    ]
    report_df = repeated_spans(
        spark,
        write_data_dir(
            tmp_path, documents=with_conflicting_columns(documents(spark, rows))
        ),
    )
    text_hash, suffix_hash, empty_hash = (
        hashlib.sha256(remaining.encode()).hexdigest() for remaining in (text, "!", "")
    )
    expected = [
        (-(2**62), n_bytes, 0, 0, text_hash),
        (5, n_bytes + 1, n_bytes, 1, suffix_hash),
        (2**62, 0, 0, 0, empty_hash),
    ]
    assert Counter(collect_tuples(report_df)) == Counter(
        [*expected, *[(None, n_bytes, 0, 0, text_hash)] * 2]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).count() == 0
