"""Test the operators' underlying algorithms against naive reference implementations."""

import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from skyclass.llm import alignment
from skyclass.llm.alignment import has_common_subsequence, common_subsequence
from skyclass.llm.arrays import cumulative_sums
from skyclass.llm.components import connected_components
from skyclass.llm.documents import deduplicate_by_id
from skyclass.llm.suffix_automaton import SuffixAutomaton
from skyclass.llm.suffix_sort import deep_shallow_sort
from skyclass.llm.svd import right_singular_vectors
from skyclass.sources.workspace import materialize
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import table, collect_tuples

SEQUENCES = st.lists(st.integers(0, 3), max_size=14)


def reference_lcs_length(a, b):
    row, b = np.zeros(len(b) + 1, int), np.asarray(b)
    for x in a:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (b == x)))
    return row[-1]


@given(SEQUENCES, SEQUENCES)
def test_lcs_matches_reference(a, b):
    assert common_subsequence(np.array(a), np.array(b)) == (
        length := reference_lcs_length(a, b)
    )
    assert has_common_subsequence(
        np.array(a), np.array(b), length
    ) and not has_common_subsequence(np.array(a), np.array(b), length + 1)


@pytest.mark.parametrize("seed", range(6))
def test_banded_lcs_is_exact_when_min_length_is_met(seed):
    rng = np.random.default_rng(seed)
    a = rng.integers(2 + 40 * seed, size=900)
    b = np.concatenate(
        [rng.integers(9, size=20 * seed), np.delete(a, rng.integers(900, size=70))]
    )
    for left, right in ((a, b), (b, a)):
        length = reference_lcs_length(left, right)
        assert common_subsequence(left, right, length) == length
        assert common_subsequence(left, right, length + 1) <= length
        assert has_common_subsequence(
            left, right, length
        ) and not has_common_subsequence(left, right, length + 1)


def test_lcs_band_widens_only_as_needed(monkeypatch):
    band_widths, a = [], np.arange(100_000)

    def spy_common_subsequence(left, right, min_length):
        band_widths.append(len(left) + len(right) - 2 * min_length)
        return common_subsequence(left, right, min_length)

    monkeypatch.setattr(alignment, "common_subsequence", spy_common_subsequence)
    assert (
        has_common_subsequence(a, np.delete(a, range(50_000, 60_000)), 88_000)
        and band_widths == []
    )
    assert (
        has_common_subsequence(a, np.where(a % 20, a, -1), 88_000)
        and max(band_widths) < 100
    )
    assert (
        has_common_subsequence(a, np.roll(a, 400), 88_000)
        and 100 < max(band_widths) < 2_000
    )


@pytest.mark.parametrize("n", [0, 1, 2, 3_000])
def test_deep_shallow_sort(n):
    rng = np.random.default_rng(n)
    strings = (
        (rng.random((n, 50)) < 0.03) * rng.choice([1, 200, 255], (n, 50))
    ).astype(np.uint8)
    buckets = rng.integers(3, size=n)
    order, group_starts = deep_shallow_sort(strings, buckets)
    keys = [(buckets[i], strings[i].tobytes()) for i in order]
    assert sorted(order) == list(range(n))
    assert keys == sorted(keys)
    assert group_starts.tolist() == [
        i for i in range(n) if i == 0 or keys[i] != keys[i - 1]
    ]


@settings(deadline=None)
@given(st.lists(SEQUENCES, max_size=4), SEQUENCES)
def test_matching_statistics_and_occurrences_match_brute_force(sequences, text):
    automaton = SuffixAutomaton(sequences)
    actual = {
        (end, *occurrence)
        for end, length, state in automaton.matching_statistics(text)
        for occurrence in automaton.occurrences(state, length, 1)
    }
    expected = set()
    for end in range(1, len(text) + 1):
        for sequence_index, sequence in enumerate(sequences):
            for sequence_end in range(1, len(sequence) + 1):
                if match_length := len(
                    commonprefix([text[:end][::-1], sequence[:sequence_end][::-1]])
                ):
                    expected.add((end, sequence_index, sequence_end, match_length))
    assert actual == expected


def test_cumulative_sums(spark):
    arrays = [list(range(n)) for n in (0, 1, 2, 7, 8, 9, 100)]
    sums = table(spark, "x array<int>", [(array,) for array in arrays]).select(
        cumulative_sums(col("x"))
    )
    assert [actual for (actual,) in collect_tuples(sums)] == [
        np.cumsum(array).tolist() for array in arrays
    ]


def test_connected_components_of_chain_star_and_self_loop(spark):
    chain = random.Random(1).sample(range(24), 24)
    edges = [
        *zip(chain, chain[1:]),
        *((99, leaf) for leaf in range(50, 60)),
        (70, 70),
        (81, 80),
        (80, 81),
    ]
    components = dict(
        collect_tuples(connected_components(table(spark, "a bigint, b bigint", edges)))
    )
    assert components == dict.fromkeys(chain, 0) | dict.fromkeys(
        [99, *range(50, 60)], 50
    ) | {80: 80, 81: 80}


def test_singular_vectors_span_the_leading_subspace(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(200, 5)) @ rng.normal(size=(5, 40)) + 0.01 * rng.normal(
        size=(200, 40)
    )
    matrix_df = table(
        spark,
        "columns array<int>, values array<double>",
        [(range(40), row) for row in matrix.tolist()],
    )
    basis = right_singular_vectors(materialize(matrix_df.repartition(4)), 40, 5)
    assert np.allclose(
        np.abs(np.linalg.svd(matrix)[2][:5] @ basis), np.eye(5), atol=1e-3
    )


def test_deduplicate_by_id_keeps_one_row_per_non_null_id(spark):
    docs = with_conflicting_columns(
        documents(
            spark, [(1, "a"), (1, "b"), (1, None), (2, None), (None, "c"), (None, "c")]
        )
    )
    deduplicated = deduplicate_by_id(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(collect_tuples(deduplicated.select("doc_id", "text")), key=repr) == [
        (1, "b"),
        (2, None),
        (None, "c"),
        (None, "c"),
    ]
